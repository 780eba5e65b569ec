"""DuckDB reference SQL defining the expected results of the medallion layer queries."""

from lauter.functions.sql import CLEAN_TYPE, IS_COMPLETE, SILVER_COLUMNS, place_key
from lauter.schemas import RECORD_FIELDS
from lauter.sources.sql import ALL_SNAPSHOTS_CTE, IS_LATEST_SNAPSHOT, STORED_SILVER

# Quote numeric coordinates before parsing so that DuckDB does not reformat them.
RESPONSES_CTE = r"""
responses AS (
    SELECT *, CASE WHEN is_array THEN json_extract(body, '$[*]') END AS elements,
           CASE WHEN is_array THEN json_extract(
               regexp_replace(body, '(itude":\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g'), '$[*]'
           ) END AS verbatim,
           CASE WHEN len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements)
                THEN len(elements) END AS size
    FROM (
        SELECT DISTINCT *,
               CASE WHEN status = 200 AND json_valid(body) THEN json_type(body) = 'ARRAY' END
                   AS is_array
        FROM api_pages
    )
)"""

CRAWLS_CTE = f"""{RESPONSES_CTE},
last_tries AS (
    SELECT * FROM responses
    QUALIFY response_id = max(response_id) OVER (PARTITION BY crawl_id, page)
),
stops AS (
    SELECT crawl_id, page AS stop_page, status AS stop_status,
           CASE WHEN size = 0 THEN 'ended' ELSE 'failed' END AS outcome
    FROM last_tries WHERE coalesce(size, 0) = 0
    QUALIFY page = min(page) OVER (PARTITION BY crawl_id)
),
crawls AS (
    SELECT crawl_id, finished_at, stop_page, stop_status, coalesce(outcome, 'open') AS outcome
    FROM (SELECT crawl_id, max(fetched_at) AS finished_at FROM api_pages GROUP BY ALL)
    LEFT JOIN stops USING (crawl_id)
),
crawled AS (
    SELECT crawl_id, finished_at, outcome, page, unnest(verbatim) AS element,
           CAST(generate_subscripts(verbatim, 1) AS INTEGER) AS position
    FROM last_tries JOIN crawls USING (crawl_id) WHERE stop_page IS NULL OR page < stop_page
)"""

ELEMENT_FIELDS = ", ".join(
    f"element ->> '$.{field}' AS {field}" for field in RECORD_FIELDS
)

_BY_TYPE = 'SELECT brewery_type, country, count(*) AS "count" FROM silver GROUP BY ALL'
_BY_STATE = """
SELECT state, count(id) AS total_breweries FROM silver WHERE active_status = 'true' GROUP BY ALL"""
_TOP_STATES = f"{_BY_STATE} ORDER BY total_breweries DESC, state NULLS LAST LIMIT 10"
_BOTH_MARTS = f"""
SELECT 'breweries_by_type_country' AS mart, brewery_type, country,
       CAST(NULL AS VARCHAR) AS state, "count" AS breweries
FROM ({_BY_TYPE})
UNION ALL
SELECT 'top_states_active', NULL, NULL, state, total_breweries FROM ({_TOP_STATES})
"""

LATEST_SILVER_CTE = f"{ALL_SNAPSHOTS_CTE}, silver AS (SELECT {SILVER_COLUMNS} FROM kept WHERE {IS_LATEST_SNAPSHOT})"

BRONZE_INGEST = f"""
WITH {CRAWLS_CTE}
SELECT crawl_id,
       strftime(make_timestamp(epoch_us(finished_at)), 'breweries_%Y-%m-%d_%H-%M-%S.json')
           AS snapshot_name,
       page, position, {ELEMENT_FIELDS}
FROM crawled WHERE outcome <> 'failed'
"""

SILVER_CLEAN = f"WITH {LATEST_SILVER_CTE} SELECT * FROM silver"

COUNT_BY_TYPE_COUNTRY = f"WITH silver AS ({STORED_SILVER}) {_BY_TYPE}"

COUNT_ACTIVE_BY_STATE = f"WITH silver AS ({STORED_SILVER}) {_BY_STATE}"

TOP_STATES_ACTIVE = f"WITH {LATEST_SILVER_CTE} {_TOP_STATES}"

GOLD_MARTS = f"WITH silver AS ({STORED_SILVER}) {_BOTH_MARTS}"

MEDALLION_REFRESH = f"""
WITH {CRAWLS_CTE},
chosen AS (
    SELECT crawl_id FROM crawls WHERE outcome <> 'failed'
    ORDER BY finished_at DESC, crawl_id DESC LIMIT 1
),
first_copies AS (
    SELECT *
    FROM (SELECT page, position, {ELEMENT_FIELDS} FROM crawled JOIN chosen USING (crawl_id))
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, position) = 1
),
silver AS (SELECT {SILVER_COLUMNS} FROM first_copies WHERE {IS_COMPLETE})
{_BOTH_MARTS}
"""

SILVER_UPSERT = f"""
WITH {LATEST_SILVER_CTE}, stored AS ({STORED_SILVER}),
same AS (SELECT * FROM silver INTERSECT SELECT * FROM stored)
SELECT *, CASE WHEN id IN (SELECT id FROM same) THEN 'unchanged'
               WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS action
FROM silver
UNION ALL
SELECT *, 'retained' FROM stored ANTI JOIN silver USING (id)
"""

SILVER_PARTITION_REFRESH = f"""
WITH {LATEST_SILVER_CTE}, stored AS ({STORED_SILVER}),
sides AS (
    SELECT country, state, 'old' AS side FROM stored
    UNION ALL SELECT country, state, 'new' FROM silver
    UNION ALL SELECT country, state, 'both' FROM (FROM silver INTERSECT FROM stored)
)
SELECT country, state,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'dropped'
            WHEN old_rows + new_rows = 2 * count(*) FILTER (side = 'both') THEN 'untouched'
            ELSE 'rewritten' END AS action
FROM sides GROUP BY country, state
"""

GOLD_INCREMENTAL_UPDATE = f"""
WITH {LATEST_SILVER_CTE},
earlier AS (SELECT id, brewery_type, country FROM ({STORED_SILVER})),
later AS (SELECT id, brewery_type, country FROM silver),
entries AS (
    SELECT *, 'old' AS kind FROM earlier
    UNION ALL SELECT *, 'new' FROM later
    UNION ALL SELECT *, 'entered' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'departed' FROM (FROM earlier EXCEPT FROM later)
)
SELECT brewery_type, country,
       count(*) FILTER (kind = 'old') AS old_count, count(*) FILTER (kind = 'entered') AS entered,
       count(*) FILTER (kind = 'departed') AS departed, count(*) FILTER (kind = 'new') AS new_count
FROM entries GROUP BY ALL
"""

MEDALLION_BACKFILL = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT *, count(*) AS "count" FROM (
    SELECT object_key, last_modified, {CLEAN_TYPE} AS brewery_type,
           {place_key("country")} AS country
    FROM kept
) GROUP BY ALL
"""

QUALITY_GATED_PUBLISH = f"""
WITH RECURSIVE {ALL_SNAPSHOTS_CTE},
sizes AS (
    SELECT step, object_key,
           (SELECT count(*) FROM records WHERE records.step = snapshots.step) AS bronze_rows,
           (SELECT count(*) FROM kept WHERE kept.step = snapshots.step) AS silver_rows
    FROM snapshots
),
judged(step, verdict, serving_key, served_rows) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::VARCHAR, 0::BIGINT
    UNION ALL
    SELECT sizes.step,
           CASE WHEN bronze_rows = 0 THEN 'empty'
                WHEN silver_rows < 0.85 * bronze_rows THEN 'too_many_rejects'
                WHEN silver_rows < 0.80 * served_rows THEN 'shrunk' ELSE 'published' END AS ruling,
           if(ruling = 'published', object_key, serving_key),
           if(ruling = 'published', silver_rows, served_rows)
    FROM judged JOIN sizes ON sizes.step = judged.step + 1
)
SELECT object_key, bronze_rows, silver_rows, verdict, serving_key
FROM sizes JOIN judged USING (step)
"""

SILVER_PLAIN_PUBLISH = f"""
WITH {LATEST_SILVER_CTE}, stored AS ({STORED_SILVER})
SELECT 1 AS run, * FROM stored
UNION ALL SELECT 2, * FROM (FROM silver UNION ALL FROM stored ANTI JOIN silver USING (id))
UNION ALL SELECT 3, * FROM silver
UNION ALL SELECT 3, * FROM stored WHERE NOT EXISTS (FROM records WHERE {IS_LATEST_SNAPSHOT})
"""

_FIELDS = ", ".join(RECORD_FIELDS)

BRONZE_ARCHIVE = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT seq, object_key, last_modified, {_FIELDS},
       first_value(seq) OVER (PARTITION BY {_FIELDS} ORDER BY step, seq) AS first_seq
FROM records WHERE NOT ({IS_LATEST_SNAPSHOT})
"""

SOURCE_SCHEMA_EVOLUTION = f"""
WITH {RESPONSES_CTE},
sent AS (
    SELECT response_id, CAST(generate_subscripts(elements, 1) AS INTEGER) AS position, crawl_id,
           unnest(elements) AS e
    FROM responses WHERE size > 0
)
SELECT response_id, position, crawl_id, e ->> '$.id' AS id,
       if(json_type(e, '$.verified') = 'BOOLEAN', (e ->> '$.verified') = 'true', NULL) AS verified,
       CASE WHEN json_type(e, '$.tags') = 'ARRAY' THEN coalesce(array_to_string(
           [(t ->> '$') FOR t IN json_extract(e, '$.tags[*]') IF json_type(t) = 'VARCHAR'], '|'
       ), '') END AS tags,
       CASE WHEN json_type(e, '$.owner.id') LIKE '%BIGINT'
            THEN TRY_CAST(e ->> '$.owner.id' AS BIGINT) END AS owner_id,
       if(json_type(e, '$.owner.name') = 'VARCHAR', e ->> '$.owner.name', NULL) AS owner_name
FROM sent
"""
