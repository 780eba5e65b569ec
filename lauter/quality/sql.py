"""DuckDB reference SQL defining the expected results of the data quality queries."""

from lauter.functions.sql import (
    CLEAN_TYPE,
    IS_CLOSED,
    IS_COMPLETE,
    HAS_VALID_COORDINATES,
    place_key,
)
from lauter.plans.sql import CRAWLS_CTE, RESPONSES_CTE
from lauter.schemas import BREWERY_TYPES, RECORD_FIELDS, REQUIRED_FIELDS, VALUE_FIELDS
from lauter.sources.sql import ALL_SNAPSHOTS_CTE, NON_EMPTY_SNAPSHOTS_CTE

ROW_COUNT_AUDIT = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT object_key,
       (SELECT count(*) FROM records r WHERE r.step = s.step) AS bronze_rows,
       (SELECT count(*) FROM first_copies r WHERE r.step = s.step) AS deduplicated_rows,
       (SELECT count(*) FROM kept r WHERE r.step = s.step) AS silver_rows,
       (SELECT count(*) FROM kept r WHERE r.step = s.step AND NOT {IS_CLOSED}) AS active_rows
FROM snapshots s
"""

CRAWL_AUDIT = f"""
WITH {CRAWLS_CTE},
tries AS (SELECT crawl_id, page, count(*) AS n FROM responses GROUP BY ALL),
ids AS (SELECT crawl_id, element ->> '$.id' AS id, count(*) AS n FROM crawled GROUP BY ALL)
SELECT crawl_id,
       (SELECT count(*) FROM responses t WHERE t.crawl_id = c.crawl_id) AS responses,
       (SELECT count(*) FROM tries t WHERE t.crawl_id = c.crawl_id) AS pages,
       (SELECT count(*) FROM tries t WHERE t.crawl_id = c.crawl_id AND n > 1) AS retried_pages,
       stop_page, stop_status, outcome,
       (SELECT count(*) FROM last_tries t
        WHERE t.crawl_id = c.crawl_id AND size > 0 AND page > stop_page) AS unread_pages,
       (SELECT count(*) FROM crawled t WHERE t.crawl_id = c.crawl_id) AS records,
       (SELECT count(id) FROM ids t WHERE t.crawl_id = c.crawl_id AND n > 1) AS repeated_ids
FROM crawls c
"""

JSON_SCHEMA_PROFILE = f"""
WITH {RESPONSES_CTE},
objects AS (SELECT crawl_id, unnest(elements) AS element FROM responses WHERE size > 0),
members AS (
    SELECT crawl_id, unnest(json_keys(element)) AS field,
           unnest(json_type(element, '$.*')) AS json_kind
    FROM objects
),
counts AS (
    SELECT crawl_id, field,
           CASE WHEN json_kind = 'VARCHAR' THEN 'string'
                WHEN json_kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_kind) END AS kind,
           count(*) AS records
    FROM members GROUP BY ALL
)
SELECT *, records / (SELECT count(*) FROM objects o WHERE o.crawl_id = c.crawl_id) AS share,
       crawl_id = min(crawl_id) OVER (PARTITION BY field, kind) AS is_new
FROM counts c
"""

_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{field}]) > 1 THEN '{field}' END"
    for field in VALUE_FIELDS
)

DUPLICATE_ID_CONFLICTS = f"""
SELECT object_key, id, count(*) AS copies,
       count(DISTINCT [{", ".join(VALUE_FIELDS)}]) AS variants,
       concat_ws(',', {_CONFLICTING_FIELDS}) AS conflicting_fields, min(seq) AS kept_seq
FROM bronze_records WHERE id IS NOT NULL GROUP BY object_key, id HAVING copies > 1
"""

_MISSING_FIELDS = ", ".join(
    f"CASE WHEN {field} IS NULL THEN '{field}' END" for field in REQUIRED_FIELDS
)

REJECTED_RECORDS_QUARANTINE = f"""
WITH {ALL_SNAPSHOTS_CTE},
judged AS (
    SELECT *, CASE WHEN id IS NULL THEN 'null_id'
                   WHEN seq > min(seq) OVER copies THEN 'duplicate'
                   WHEN NOT {IS_COMPLETE} THEN 'incomplete' END AS reason,
           bool_or({IS_COMPLETE}) OVER copies AS any_complete
    FROM records WINDOW copies AS (PARTITION BY step, id)
)
SELECT seq, object_key, id, reason, concat_ws(',', {_MISSING_FIELDS}) AS missing_fields,
       reason = 'incomplete' AND any_complete AS recoverable
FROM judged WHERE reason IS NOT NULL
"""

_VALUE_COUNTS = f"""
SELECT object_key, field, value, count(*) AS n
FROM bronze_records UNPIVOT INCLUDE NULLS (value FOR field IN ({", ".join(RECORD_FIELDS)}))
GROUP BY ALL"""

COLUMN_PROFILE = rf"""
SELECT object_key, field, sum(n)::BIGINT AS records,
       sum(if(value IS NULL, n, 0))::BIGINT AS nulls,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blanks,
       sum(if(regexp_matches(value, '[^\x00-\x7f]'), n, 0))::BIGINT AS non_ascii,
       count(value) AS distinct_values, max(length(value))::INTEGER AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       max(if(value IS NULL, 0, n)) AS top_count
FROM ({_VALUE_COUNTS}) GROUP BY ALL
"""

PLACE_SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT field, value, count(*) AS n
    FROM bronze_records UNPIVOT (value FOR field IN (country, state, city)) GROUP BY ALL
)
SELECT field, cleaned, sum(n)::BIGINT AS records, count(*) AS spellings,
       first(value ORDER BY n DESC, value) AS display_spelling, max(n) AS display_records
FROM (SELECT *, {place_key("value")} AS cleaned FROM spellings)
WHERE cleaned IS NOT NULL GROUP BY ALL
"""

DOMAIN_VALIDATION = f"""
WITH masks AS (SELECT country, state, unnest(postal_masks) AS mask FROM known_places)
SELECT id, 'blank_name' AS rule FROM silver_breweries WHERE trim(name, ' ') = ''
UNION ALL
SELECT id, 'unknown_type' FROM silver_breweries WHERE brewery_type NOT IN {BREWERY_TYPES}
UNION ALL
SELECT id, 'unknown_place' FROM silver_breweries ANTI JOIN known_places USING (country, state)
UNION ALL
SELECT id, 'postal_format' FROM silver_breweries JOIN masks USING (country, state) GROUP BY id
HAVING NOT bool_or(
    mask = regexp_replace(regexp_replace(postal_code, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g')
)
UNION ALL
SELECT id, 'bad_coordinates' FROM silver_breweries
WHERE coalesce(latitude, longitude) IS NOT NULL AND NOT {HAS_VALID_COORDINATES}
UNION ALL
SELECT id, 'outside_state' FROM silver_breweries JOIN known_places USING (country, state)
WHERE {HAS_VALID_COORDINATES} AND min_latitude + max_latitude + min_longitude + max_longitude IS NOT NULL
GROUP BY id
HAVING NOT bool_or(latitude BETWEEN min_latitude AND max_latitude
                   AND longitude BETWEEN min_longitude AND max_longitude)
"""

VOLUME_DRIFT_ALERTS = f"""
WITH {ALL_SNAPSHOTS_CTE},
placed AS (
    SELECT step, {place_key("country")} AS country, {place_key("state")} AS state FROM records
),
counts AS (
    SELECT step, country, state, sum(n)::BIGINT AS records FROM (
        SELECT *, 1 AS n FROM placed
        UNION ALL
        SELECT unnest(range(1, (SELECT count(*) FROM snapshots) + 1)), *, 0
        FROM (SELECT DISTINCT country, state FROM placed)
    ) GROUP BY ALL
),
compared AS (
    SELECT *, median(records) OVER (
        PARTITION BY country, state ORDER BY step ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    ) AS baseline
    FROM counts
)
SELECT object_key, country, state, records, baseline,
       10 * abs(records - baseline) > 3 * baseline AND abs(records - baseline) >= 5 AS alert
FROM compared JOIN snapshots USING (step) WHERE step > 1
"""

TYPE_MIX_DRIFT = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
mix AS (
    SELECT step, kind, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY step) AS part
    FROM (SELECT step, {CLEAN_TYPE} AS kind FROM records) GROUP BY step, kind
),
pairs AS (
    SELECT coalesce(b.step, a.step + 1) AS step, coalesce(b.kind, a.kind) AS brewery_type,
           coalesce(b.n, 0) AS records, coalesce(a.n, 0) AS previous_records,
           coalesce(b.part, 0) AS share, coalesce(a.part, 0) AS previous_share
    FROM mix a FULL JOIN mix b ON a.step + 1 = b.step AND a.kind IS NOT DISTINCT FROM b.kind
)
SELECT object_key, pairs.* EXCLUDE (step),
       sum(abs(share - previous_share)) OVER (PARTITION BY step) / 2 AS distance
FROM pairs JOIN snapshots USING (step) WHERE step > 1
"""

COORDINATE_REPAIRS = """
WITH tries AS (
    SELECT *, unnest([
        {turn: 0, slip: NULL, north: latitude, east: longitude},
        {turn: 1, slip: 'swapped', north: longitude, east: latitude},
        {turn: 2, slip: 'latitude_sign', north: -latitude, east: longitude},
        {turn: 3, slip: 'longitude_sign', north: latitude, east: -longitude},
        {turn: 4, slip: 'both_signs', north: -latitude, east: -longitude}
    ], recursive := true)
    FROM silver_breweries
)
SELECT id, latitude, longitude, slip, north AS repaired_latitude, east AS repaired_longitude
FROM tries JOIN known_places USING (country, state)
WHERE north BETWEEN min_latitude AND max_latitude AND east BETWEEN min_longitude AND max_longitude
QUALIFY row_number() OVER (PARTITION BY id ORDER BY turn) = 1 AND turn > 0
"""

# DuckDB measures edit distance in bytes, so replace each non-ASCII character with one byte first.
TYPE_REPAIRS = f"""
WITH strange AS (
    SELECT {CLEAN_TYPE} AS kind, count(*) AS records FROM bronze_records
    WHERE {CLEAN_TYPE} NOT IN {BREWERY_TYPES} GROUP BY kind
),
near AS (
    SELECT kind, known,
           levenshtein(regexp_replace(kind, '[^[:ascii:]]', '?', 'g'), known)::INTEGER AS edits
    FROM strange, unnest({list(BREWERY_TYPES)}) AS types(known)
    WHERE edits <= 2 AND 2 * edits < length(known)
)
SELECT kind AS brewery_type, records, known AS suggested_type, edits
FROM strange LEFT JOIN near USING (kind)
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY edits, known) = 1
"""

CITY_REPAIRS = """
WITH coded AS (
    SELECT * FROM silver_breweries WHERE trim(country, ' ') <> '' AND trim(postal_code, ' ') <> ''
),
named AS (
    SELECT country, postal_code, city AS suggested_city, count(*) AS votes,
           count(*) / sum(count(*)) OVER (PARTITION BY country, postal_code) AS share
    FROM coded WHERE trim(city, ' ') <> '' GROUP BY country, postal_code, city
)
SELECT id, named.* FROM coded JOIN named USING (country, postal_code)
WHERE coalesce(trim(city, ' '), '') = '' AND share > 0.5
"""
