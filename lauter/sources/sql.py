"""DuckDB reference SQL for the storage queries, plus snapshot CTEs shared with other modules."""

from lauter.functions.sql import IS_COMPLETE


def build_snapshots_cte(condition: str = "true") -> str:
    """Build the CTEs for snapshots matching ``condition``, numbered by ``step`` from 1."""
    return f"""
snapshots AS (
    SELECT *, row_number() OVER (ORDER BY last_modified, object_key) AS step
    FROM bronze_objects WHERE starts_with(object_key, 'breweries_') AND {condition}
),
records AS (SELECT * FROM bronze_records JOIN snapshots USING (object_key)),
first_copies AS (SELECT * FROM records QUALIFY seq = min(seq) OVER (PARTITION BY step, id)),
kept AS (SELECT * FROM first_copies WHERE {IS_COMPLETE})"""


ALL_SNAPSHOTS_CTE = build_snapshots_cte()
NON_EMPTY_SNAPSHOTS_CTE = build_snapshots_cte(
    "object_key IN (SELECT object_key FROM bronze_records)"
)
IS_LATEST_SNAPSHOT = "step = (SELECT max(step) FROM snapshots)"

SNAPSHOT_WRITE = (
    "SELECT * FROM bronze_records SEMI JOIN bronze_objects USING (object_key)"
)

LATEST_SNAPSHOT_SCAN = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT seq, object_key, last_modified, * EXCLUDE (seq, object_key, last_modified, step)
FROM records WHERE {IS_LATEST_SNAPSHOT}
"""

JSON_SCAN = "SELECT * FROM bronze_records"

STORED_SILVER = """
SELECT * REPLACE (nullif(state, '') AS state, nullif(country, '') AS country) FROM silver_breweries
"""

PARTITIONED_WRITE = f"""
SELECT country, state, count(*) AS row_count FROM ({STORED_SILVER}) GROUP BY ALL
"""

PARTITIONED_SCAN = f"""
{STORED_SILVER} WHERE country = 'nova dravenia' OR state IN ('calverra', 'alder/overwick')
"""
