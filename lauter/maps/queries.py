"""Geospatial queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.maps import placement, views
from lauter.maps.districts import find_districts
from lauter.maps.neighbours import nearest_neighbours
from lauter.maps.territories import divide_into_territories
from lauter.sources.catalog import load_table
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import write_and_read_table


def _load_active_located_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.filter_active_located(load_table(spark, data_dir, "silver_breweries"))


def nearest_active_brewery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each active brewery's nearest competitor within 10 km and count those within 1 km."""
    neighbours_df = nearest_neighbours(
        _load_active_located_breweries(spark, data_dir), search_km=10, walk_km=1
    )
    return neighbours_df.withColumnRenamed("within_walk", "within_1km")


def brewery_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active brewery to its DBSCAN district, if any."""
    return find_districts(_load_active_located_breweries(spark, data_dir))


def market_territories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active breweries into 20 compact territories."""
    return divide_into_territories(_load_active_located_breweries(spark, data_dir))


def map_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the heat map cells for three zoom levels."""
    cells_df = views.grid_density(load_table(spark, data_dir, "silver_breweries"))
    return write_and_read_table(cells_df, scratch_path(spark, "map_grid_density"))


def approx_map_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant map centre and bounding box for each state."""
    return views.state_extents(load_table(spark, data_dir, "silver_breweries"))


def coordinate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breweries far from their city's median, e.g. with swapped or negated coordinates."""
    return placement.far_from_their_city(
        load_table(spark, data_dir, "silver_breweries")
    )


def state_from_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country and state from coordinates for raw records missing either."""
    return placement.locate_unplaced(
        load_table(spark, data_dir, "bronze_records"),
        load_table(spark, data_dir, "known_places"),
    )
