"""DuckDB reference SQL that defines the expected results of the cleaning queries."""

from lauter.functions.sql import (
    CLEAN_TYPE,
    IS_CLOSED,
    IS_COMPLETE,
    fold_to_ascii,
    normalize_place,
)

ASCII_FOLD = f"SELECT doc_id, {fold_to_ascii('text')} AS text FROM documents"

TRIM_TEXT = """
SELECT seq, trim(name, ' ') AS name, trim(brewery_type, ' ') AS brewery_type,
       trim(country, ' ') AS country, trim(state, ' ') AS state, trim(city, ' ') AS city
FROM bronze_records
"""

LOWER_TEXT = """
SELECT seq, lower(brewery_type) AS brewery_type,
       lower(country) AS country, lower(state) AS state, lower(city) AS city
FROM bronze_records
"""

MERGE_ADDRESS = """
SELECT seq, concat_ws(', ', address_1, address_2, address_3) AS address FROM bronze_records
"""

CAST_COORDINATES = """
SELECT seq, TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
FROM bronze_records
"""

ACTIVE_FLAG = f"""
SELECT seq, {CLEAN_TYPE} AS brewery_type, NOT {IS_CLOSED} AS active_status FROM bronze_records
"""

SELECT_COLUMNS = f"""
SELECT seq, id, trim({fold_to_ascii("name")}, ' ') AS name, {CLEAN_TYPE} AS brewery_type,
       CAST(NOT {IS_CLOSED} AS VARCHAR) AS active_status,
       concat_ws(', ', address_1, address_2, address_3) AS address,
       {normalize_place("city")} AS city, {normalize_place("state")} AS state, postal_code,
       {normalize_place("country")} AS country,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
FROM bronze_records
"""

NORMALIZE_COLUMNS = f"SELECT * EXCLUDE (id, postal_code) FROM ({SELECT_COLUMNS})"

DROP_NULL_REQUIRED = f"SELECT * FROM bronze_records WHERE {IS_COMPLETE}"

DROP_COLUMNS = """
SELECT * EXCLUDE (address_1, address_2, address_3, state_province, phone, website_url)
FROM bronze_records
"""

CONFORM_SCHEMA = f"""
SELECT seq, id, name, brewery_type,
       CAST(NOT {IS_CLOSED} AS VARCHAR) AS active_status,
       concat_ws(', ', address_1, address_2, address_3) AS address,
       city, state, postal_code, country,
       TRY_CAST(latitude AS DOUBLE) AS latitude, TRY_CAST(longitude AS DOUBLE) AS longitude
FROM bronze_records
"""

FILTER_ACTIVE = "SELECT * FROM silver_breweries WHERE active_status = 'true'"

DEDUP_BY_KEY = """
SELECT *, count(*) OVER (PARTITION BY object_key, id) AS copies
FROM bronze_records
QUALIFY seq = min(seq) OVER (PARTITION BY object_key, id)
"""
