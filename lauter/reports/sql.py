"""DuckDB reference SQL that defines the expected results of the report queries."""

from lauter.functions.sql import place_key
from lauter.schemas import BREWERY_TYPES

LOCATION_TYPE_ROLLUP = """
SELECT CASE WHEN grouping(country) = 1 THEN 'world' WHEN grouping(state) = 1 THEN 'country'
            WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS level,
       grouping(brewery_type) = 1 AS all_types, country, state, city, brewery_type,
       count(*) AS breweries, count(*) FILTER (active_status = 'true') AS active,
       active / breweries AS active_share
FROM silver_breweries GROUP BY ROLLUP (country, state, city), ROLLUP (brewery_type)
HAVING breweries > 0
"""

_TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (brewery_type = '{type_name}') AS {type_name}"
    for type_name in BREWERY_TYPES
)

TYPE_PIVOT_BY_STATE = f"""
SELECT country, state, {_TYPE_COUNTS},
       count(*) FILTER (brewery_type NOT IN {BREWERY_TYPES}) AS other, count(*) AS total
FROM silver_breweries GROUP BY ALL
"""

TOP_CITIES_PER_STATE = """
WITH cities AS (
    SELECT country, state, city, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY country, state) AS share
    FROM silver_breweries WHERE active_status = 'true' GROUP BY country, state, city
)
SELECT country, state,
       (row_number() OVER (PARTITION BY country, state ORDER BY n DESC, city))::INT AS city_rank,
       city, n AS total_breweries, share
FROM cities WHERE city <> '' QUALIFY city_rank <= 10
"""

AMBIGUOUS_STATE_NAMES = """
WITH trading AS (SELECT * FROM silver_breweries WHERE active_status = 'true'),
merged AS (
    SELECT state, count(*) AS merged_active, count(DISTINCT country) AS countries,
           (row_number() OVER (ORDER BY count(*) DESC, state NULLS LAST))::INT AS merged_rank
    FROM trading GROUP BY state
)
SELECT state, country, count(*) AS active, merged_active, merged_rank
FROM trading JOIN merged USING (state) WHERE countries > 1 GROUP BY ALL
"""

_NORMALIZED_PLACES = f"""
SELECT id, {place_key("country")} AS country, {place_key("state")} AS state,
       {place_key("city")} AS city
FROM bronze_records"""

APPROX_FREQUENT_CITIES = f"""
SELECT country, state, city, count(*) AS records, (sum(count(*)) OVER ())::BIGINT AS total_records
FROM ({_NORMALIZED_PLACES}) WHERE country || state || city IS NOT NULL GROUP BY country, state, city
QUALIFY records >= 0.0025 * total_records
"""

EXACT_DISTINCT_BREWERIES = f"""
SELECT CASE WHEN grouping(country) = 1 THEN 'world' WHEN grouping(state) = 1 THEN 'country'
            ELSE 'state' END AS level,
       country, state, count(*) AS records, count(DISTINCT id) AS breweries
FROM ({_NORMALIZED_PLACES}) WHERE id IS NOT NULL GROUP BY ROLLUP (country, state)
"""
