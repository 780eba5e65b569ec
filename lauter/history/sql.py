"""DuckDB reference SQL defining the expected results of the history queries."""

from lauter.functions.sql import CLEAN_TYPE, IS_CLOSED, SILVER_COLUMNS, place_key
from lauter.history.versions import FILLABLE_FIELDS
from lauter.schemas import VALUE_FIELDS
from lauter.sources.sql import ALL_SNAPSHOTS_CTE, NON_EMPTY_SNAPSHOTS_CTE

_CHANGED_FIELDS_SQL = ", ".join(
    f"CASE WHEN a.{field} IS DISTINCT FROM b.{field} THEN '{field}' END"
    for field in VALUE_FIELDS
)

SNAPSHOT_CHANGE_FEED = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
listed AS (SELECT * FROM first_copies WHERE id IS NOT NULL),
pairs AS (
    SELECT coalesce(b.step, a.step + 1) AS step, coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           concat_ws(',', {_CHANGED_FIELDS_SQL}) AS fields
    FROM listed a FULL JOIN listed b ON a.id = b.id AND a.step + 1 = b.step
)
SELECT later.object_key, earlier.object_key AS previous_key, id, change,
       CASE WHEN change = 'changed' THEN fields END AS changed_fields
FROM pairs JOIN snapshots later ON later.step = pairs.step
JOIN snapshots earlier ON earlier.step = pairs.step - 1
WHERE change <> 'changed' OR fields <> ''
"""

_TRACKED_COLUMNS_SQL = "name, brewery_type, address, city, state, country"

BREWERY_VERSION_HISTORY = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
islands AS (
    SELECT *, step - row_number() OVER (PARTITION BY id, {_TRACKED_COLUMNS_SQL} ORDER BY step) AS island
    FROM (SELECT step, {SILVER_COLUMNS} FROM kept)
),
runs AS (
    SELECT id, {_TRACKED_COLUMNS_SQL}, island, min(step) AS first_step, max(step) AS last_step
    FROM islands GROUP BY ALL
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY first_step) AS INTEGER) AS version,
       {_TRACKED_COLUMNS_SQL}, opening.last_modified AS valid_from, closing.last_modified AS valid_to
FROM runs JOIN snapshots opening ON opening.step = first_step
LEFT JOIN snapshots closing ON closing.step = last_step + 1
"""

_LATEST_NON_BLANK_SQL = ", ".join(
    f"first({field} ORDER BY step DESC, seq) FILTER (trim({field}, ' ') <> '') AS {field}"
    for field in FILLABLE_FIELDS
)
_HAS_COORDINATES = "trim(latitude, ' ') <> '' AND trim(longitude, ' ') <> ''"

LAST_KNOWN_VALUES = f"""
WITH {ALL_SNAPSHOTS_CTE}
SELECT id, {_LATEST_NON_BLANK_SQL},
       first(latitude ORDER BY step DESC, seq) FILTER ({_HAS_COORDINATES}) AS latitude,
       first(longitude ORDER BY step DESC, seq) FILTER ({_HAS_COORDINATES}) AS longitude,
       min(last_modified) AS first_seen, max(last_modified) AS last_seen,
       count(DISTINCT step) AS snapshots
FROM records WHERE id IS NOT NULL GROUP BY id
"""

TOP_STATES_HISTORY = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
totals AS (
    SELECT *, count(*) AS total
    FROM (SELECT step, object_key, {place_key("state")} AS state FROM kept WHERE NOT {IS_CLOSED})
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY step ORDER BY total DESC, state NULLS LAST) AS place
    FROM totals
)
SELECT b.object_key, b.place::INTEGER AS state_rank, b.state, b.total AS total_breweries,
       a.place::INTEGER AS previous_rank, a.total AS previous_total
FROM ranked b LEFT JOIN ranked a ON a.step + 1 = b.step AND a.state IS NOT DISTINCT FROM b.state
WHERE b.place <= 10
"""

DAILY_COUNTRY_COUNTS = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
dated AS (SELECT step, make_timestamp(epoch_us(last_modified))::DATE AS taken FROM snapshots),
calendar AS (
    SELECT unnest(generate_series(min(taken), max(taken), INTERVAL 1 DAY))::DATE AS day FROM dated
),
in_force AS (
    SELECT day, max(step) AS step, max(taken) AS taken
    FROM calendar JOIN dated ON taken <= day GROUP BY day
)
SELECT day, country, object_key, (day - taken)::INTEGER AS age_days,
       count(*) AS breweries, count(*) FILTER (NOT {IS_CLOSED}) AS active
FROM (SELECT step, object_key, brewery_type, {place_key("country")} AS country FROM kept)
JOIN in_force USING (step) GROUP BY ALL
"""

TYPE_TRANSITIONS = f"""
WITH {ALL_SNAPSHOTS_CTE},
moves AS (
    SELECT id, {CLEAN_TYPE} AS to_type,
           lag({CLEAN_TYPE}) OVER (PARTITION BY id ORDER BY step) AS from_type
    FROM first_copies WHERE id IS NOT NULL AND brewery_type IS NOT NULL
)
SELECT from_type, to_type, count(*) AS transitions, count(DISTINCT id) AS breweries,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM moves WHERE from_type IS NOT NULL GROUP BY from_type, to_type
"""

OPENINGS_AND_CLOSURES = f"""
WITH {NON_EMPTY_SNAPSHOTS_CTE},
sightings AS (
    SELECT step, object_key, {place_key("country")} AS country, {place_key("state")} AS state,
           {IS_CLOSED} AS closed,
           lag({IS_CLOSED}) OVER (PARTITION BY id ORDER BY step) AS was_closed
    FROM kept
)
SELECT object_key, country, state,
       count(*) FILTER (was_closed IS NULL AND step > 1) AS new_listings,
       count(*) FILTER (closed AND NOT was_closed) AS closures,
       count(*) FILTER (was_closed AND NOT closed) AS reopenings
FROM sightings GROUP BY ALL HAVING new_listings + closures + reopenings > 0
"""

REVERTED_CHANGES = f"""
WITH {ALL_SNAPSHOTS_CTE},
cells AS (
    SELECT id, step, object_key, unnest({list(VALUE_FIELDS)}) AS field,
           [unnest([{", ".join(VALUE_FIELDS)}])] AS value
    FROM first_copies WHERE id IS NOT NULL
),
changed AS (
    SELECT *, lag(value) OVER in_order AS before, lead(value) OVER in_order AS after FROM cells
    WINDOW in_order AS (PARTITION BY id, field ORDER BY step)
    QUALIFY before IS NOT NULL AND value IS DISTINCT FROM before
)
SELECT object_key, field, count(*) AS changes,
       count(*) FILTER (after IS NOT DISTINCT FROM before) AS reverted,
       reverted / changes AS reverted_share
FROM changed GROUP BY object_key, field
"""

LISTING_COHORTS = f"""
WITH {ALL_SNAPSHOTS_CTE},
firsts AS (
    SELECT id, arg_min(object_key, step) AS cohort, min(step) AS first_step,
           count(*) OVER (PARTITION BY min(step)) AS size
    FROM kept GROUP BY id
)
SELECT cohort, object_key, (step - first_step)::INTEGER AS age, count(brewery_type) AS listed,
       count(*) FILTER (NOT {IS_CLOSED}) AS active, listed / size AS retention
FROM firsts JOIN snapshots ON step >= first_step
LEFT JOIN (SELECT id, step, brewery_type FROM kept) USING (id, step)
GROUP BY cohort, object_key, age, size
"""
