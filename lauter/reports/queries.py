"""Report and export queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.reports import marts
from lauter.reports.census import IdSketches, frequent_cities
from lauter.reports.warehouse import WarehouseExport
from lauter.sources.catalog import load_table
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import write_and_read_table


def location_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rollup by location and type, from world level down to city."""
    rollup_df = marts.rollup_by_place_and_type(
        load_table(spark, data_dir, "silver_breweries")
    )
    return write_and_read_table(rollup_df, scratch_path(spark, "location_type_rollup"))


def type_pivot_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the pivot table with one row per state and one column per type."""
    pivot_df = marts.pivot_types(load_table(spark, data_dir, "silver_breweries"))
    return write_and_read_table(pivot_df, scratch_path(spark, "type_pivot_by_state"))


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each state's top ten cities by active breweries."""
    top_cities_df = marts.top_cities(load_table(spark, data_dir, "silver_breweries"))
    return write_and_read_table(
        top_cities_df, scratch_path(spark, "top_cities_per_state")
    )


def ambiguous_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state names that the top-states table merges across countries."""
    return marts.shared_state_names(load_table(spark, data_dir, "silver_breweries"))


def warehouse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver as a star schema in CSV, then read the tables back and join them."""
    export = WarehouseExport(spark, scratch_path(spark, "warehouse"))
    export.write(load_table(spark, data_dir, "silver_breweries"))
    return export.joined()


def approx_distinct_breweries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct breweries ever listed per state, per country and overall."""
    sketches = IdSketches(spark, scratch_path(spark, "sketches"))
    sketches.add(load_table(spark, data_dir, "bronze_records"))
    return sketches.estimate()


def approx_frequent_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with at least 0.25% of the raw records that have a complete location."""
    return frequent_cities(load_table(spark, data_dir, "bronze_records"))
