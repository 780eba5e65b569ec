"""DuckDB batch queries that define the expected final results of the streaming queries."""

from lauter.functions.sql import IS_CLOSED, IS_COMPLETE, SILVER_COLUMNS, place_key
from lauter.plans.sql import ELEMENT_FIELDS, RESPONSES_CTE
from lauter.sources.sql import (
    ALL_SNAPSHOTS_CTE,
    NON_EMPTY_SNAPSHOTS_CTE,
    IS_LATEST_SNAPSHOT,
)

STREAM_BRONZE_LANDING = f"""
WITH {RESPONSES_CTE}
SELECT response_id, position, crawl_id, page, {ELEMENT_FIELDS}
FROM (
    SELECT response_id, crawl_id, page, unnest(verbatim) AS element,
           generate_subscripts(verbatim, 1)::INTEGER AS position
    FROM responses WHERE size > 0
)
"""

STREAM_API_HEALTH = """
SELECT crawl_id, to_timestamp(floor(epoch(fetched_at) / 300) * 300) AS window_start,
       count(*) AS responses, count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status <> 200) AS errors, avg(elapsed_ms) AS mean_ms,
       max(elapsed_ms) AS max_ms, 10 * (timeouts + errors) > responses AS alert
FROM (SELECT DISTINCT * FROM api_pages) GROUP BY 1, 2
"""

STREAM_SILVER_UPSERT = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT {SILVER_COLUMNS}, object_key, seq
FROM (SELECT * FROM first_copies QUALIFY step = max(step) OVER (PARTITION BY id))
WHERE {IS_COMPLETE}
"""

STREAM_GOLD_COUNTS = f"""
SELECT brewery_type, country, count(*) AS "count",
       count(*) FILTER (active_status = 'true') AS active
FROM ({STREAM_SILVER_UPSERT}) GROUP BY ALL
"""

STREAM_CLOSURE_ALERTS = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT id, object_key, last_modified AS changed_at, lag(object_key) OVER life AS previous_key,
       if({IS_CLOSED}, 'closed', 'reopened') AS event
FROM first_copies WHERE id IS NOT NULL AND brewery_type IS NOT NULL
WINDOW life AS (PARTITION BY id ORDER BY step)
QUALIFY {IS_CLOSED} <> lag({IS_CLOSED}) OVER life
"""

STREAM_SNAPSHOT_REFRESH = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE}
SELECT state, count(*) AS total_breweries, object_key
FROM (
    SELECT object_key, {place_key("state")} AS state FROM kept WHERE {IS_LATEST_SNAPSHOT} AND NOT {IS_CLOSED}
)
GROUP BY ALL ORDER BY total_breweries DESC, state NULLS LAST LIMIT 10
"""
