"""Queries that round-trip the tables of a data directory through the lake's storage formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lauter.operators.summaries import count_by
from lauter.schemas import RECORD_FIELDS, RECORD_SCHEMA, SILVER_SCHEMA, STATE_KEY
from lauter.sources.bronze import BronzeStore, BronzeTables
from lauter.sources.catalog import load_table
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import read_json, read_table, write_table


def _create_bronze_store(spark: SparkSession, data_dir: str) -> BronzeStore:
    store = BronzeStore(spark, scratch_path(spark, "bronze"))
    store.import_tables(BronzeTables.load(spark, data_dir))
    return store


def snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each completed object as a JSON snapshot and read all records back."""
    store = _create_bronze_store(spark, data_dir)
    records_df = store.records(store.objects())
    return records_df.select(col("position").alias("seq"), "object_key", *RECORD_FIELDS)


def latest_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records of the most recently completed JSON snapshot."""
    store = _create_bronze_store(spark, data_dir)
    latest_snapshot = store.latest()
    return store.records([latest_snapshot]).select(
        col("position").alias("seq"),
        "object_key",
        lit(latest_snapshot.last_modified).alias("last_modified"),
        *RECORD_FIELDS,
    )


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all raw records as JSON Lines and read them back in FAILFAST mode."""
    path = scratch_path(spark, "json")
    load_table(spark, data_dir, "bronze_records").write.json(
        path, ignoreNullFields=False
    )
    return read_json(spark, path, RECORD_SCHEMA)


def _write_partitioned_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "partitioned")
    write_table(load_table(spark, data_dir, "silver_breweries"), path, STATE_KEY)
    return read_table(spark, path, SILVER_SCHEMA)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by country and state, and return the row count per partition."""
    return count_by(
        _write_partitioned_silver(spark, data_dir), STATE_KEY, into="row_count"
    )


def partitioned_scan(
    spark: SparkSession,
    data_dir: str,
    countries: tuple[str, ...] = ("nova dravenia",),
    states: tuple[str, ...] = ("calverra", "alder/overwick"),
) -> DataFrame:
    """Return the breweries in any of the given countries or states, using partition pruning."""
    partition_filter = col("country").isin(*countries) | col("state").isin(*states)
    return _write_partitioned_silver(spark, data_dir).filter(partition_filter)
