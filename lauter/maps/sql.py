"""Brute-force DuckDB SQL reference implementations of the geospatial queries."""

from lauter.functions.sql import HAS_VALID_COORDINATES, distance_km

# 0.1 degrees of latitude is more than 11 km, so the range join covers the 10 km search radius.
_DISTANCES_CTE = f"""
spots AS (
    SELECT id, latitude, longitude FROM silver_breweries
    WHERE active_status = 'true' AND {HAS_VALID_COORDINATES}
),
distances AS (
    SELECT a.id, b.id AS other,
           {distance_km("a.latitude", "a.longitude", "b.latitude", "b.longitude")} AS km
    FROM spots a JOIN spots b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
)"""

NEAREST_ACTIVE_BREWERY = f"""
WITH {_DISTANCES_CTE},
rivals AS (
    SELECT *, km <= min(km) OVER (PARTITION BY id) + 1e-6 AS ties
    FROM distances WHERE id <> other AND km <= 10
)
SELECT id, min(other) FILTER (ties) AS nearest_id, arg_min(km, other) FILTER (ties) AS distance_km,
       count(*) FILTER (km <= 1) AS within_1km
FROM spots LEFT JOIN rivals USING (id) GROUP BY id
"""

BREWERY_DISTRICTS = f"""
WITH RECURSIVE {_DISTANCES_CTE},
near AS (SELECT id, other FROM distances WHERE km <= 1),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 4),
core_links AS (SELECT * FROM near WHERE id IN (FROM cores) AND other IN (FROM cores)),
reached(origin, id) AS (
    SELECT id, id FROM core_links GROUP BY id HAVING id = min(other)
    UNION SELECT origin, other FROM reached JOIN core_links USING (id)
),
members AS (
    SELECT other AS id, min(origin) AS district_id FROM reached JOIN near USING (id) GROUP BY other
)
SELECT id, id IN (FROM cores) AS is_core, district_id,
       nullif(count(district_id) OVER (PARTITION BY district_id), 0) AS district_size
FROM spots LEFT JOIN members USING (id)
"""

MAP_GRID_DENSITY = f"""
WITH typed AS (
    SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
           floor(longitude * cells_per_degree)::INTEGER AS cell_x, brewery_type,
           count(*) AS n, count(*) FILTER (active_status = 'true') AS trading
    FROM (SELECT *, unnest([1, 4, 16]) AS cells_per_degree FROM silver_breweries WHERE {HAS_VALID_COORDINATES})
    GROUP BY ALL
)
SELECT cells_per_degree, cell_y, cell_x, sum(n)::BIGINT AS breweries,
       sum(trading)::BIGINT AS active, first(brewery_type ORDER BY n DESC, brewery_type) AS top_type
FROM typed GROUP BY ALL
"""

COORDINATE_OUTLIERS = f"""
WITH centred AS (
    SELECT *, quantile_disc(latitude, 0.5) OVER town AS centre_latitude,
           quantile_disc(longitude, 0.5) OVER town AS centre_longitude, count(*) OVER town AS n
    FROM silver_breweries WHERE country <> '' AND state <> '' AND city <> '' AND {HAS_VALID_COORDINATES}
    WINDOW town AS (PARTITION BY country, state, city)
)
SELECT id, country, state, city, centre_latitude, centre_longitude,
       {distance_km("latitude", "longitude", "centre_latitude", "centre_longitude")} AS distance_km
FROM centred WHERE n >= 3 AND distance_km > 100
"""

STATE_FROM_COORDINATES = """
WITH unplaced AS (
    SELECT seq, id, TRY_CAST(latitude AS DOUBLE) AS y, TRY_CAST(longitude AS DOUBLE) AS x
    FROM bronze_records
    WHERE coalesce(trim(state, ' '), '') = '' OR coalesce(trim(country, ' '), '') = ''
)
SELECT seq, id, count(place_id) OVER (PARTITION BY seq) AS candidates, place_id, country, state
FROM unplaced LEFT JOIN known_places
  ON y BETWEEN min_latitude AND max_latitude AND x BETWEEN min_longitude AND max_longitude
 AND (y <> 0 OR x <> 0)
QUALIFY row_number() OVER (
    PARTITION BY seq
    ORDER BY (max_latitude - min_latitude) * (max_longitude - min_longitude), place_id
) = 1
"""
