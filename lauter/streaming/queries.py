"""Queries that run the streaming jobs on the tables of a data directory.

Each query streams all available input into new tables in the session's shared scratch directory,
then returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lauter.plans.gold import MART_SCHEMAS
from lauter.plans.refresh import Lake
from lauter.sources.bronze import BronzeTables
from lauter.sources.catalog import stream_table
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import empty_table
from lauter.streaming.records import ClosureAlerts, CurrentCounts, CurrentSilver
from lauter.streaming.responses import ContinuousLanding, SourceHealth
from lauter.streaming.running import process_available_input
from lauter.streaming.snapshots import SnapshotFollower


def stream_bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the records of every parseable response exactly once and return them."""
    landing = ContinuousLanding(spark, scratch_path(spark, "landing"))
    process_available_input(
        spark, landing.job(stream_table(spark, data_dir, "api_pages"))
    )
    return landing.records()


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API errors, timeouts and response times per crawl and five-minute window."""
    health = SourceHealth(spark, scratch_path(spark, "health"))
    process_available_input(
        spark, health.job(stream_table(spark, data_dir, "api_pages"))
    )
    return health.table.read()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into silver and return the current row for every brewery seen in any snapshot."""
    silver = CurrentSilver(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "current")
    )
    process_available_input(
        spark, silver.job(stream_table(spark, data_dir, "bronze_records"))
    )
    return silver.read()


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current brewery counts by type and country."""
    counts = CurrentCounts(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "counts")
    )
    process_available_input(
        spark, counts.job(stream_table(spark, data_dir, "bronze_records"))
    )
    return counts.read()


def stream_closure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all closure and reopening events detected in the records."""
    alerts = ClosureAlerts(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "alerts")
    )
    process_available_input(
        spark, alerts.job(stream_table(spark, data_dir, "bronze_records"))
    )
    return alerts.read()


def stream_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-states mart for the final served snapshot, with that snapshot's object key."""
    path = scratch_path(spark, "lake")
    lake = Lake.under(spark, path)
    follower = SnapshotFollower(
        BronzeTables.load(spark, data_dir), lake.silver, lake.gold, path
    )
    process_available_input(
        spark, follower.job(stream_table(spark, data_dir, "bronze_objects"))
    )
    served_key = follower.served_key()
    mart = "top_states_active"
    top_states_df = (
        lake.gold.read(mart) if served_key else empty_table(spark, MART_SCHEMAS[mart])
    )
    return top_states_df.withColumn("object_key", lit(served_key).cast("string"))
