"""Entry points for the history jobs, which read tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.history import trends
from lauter.history.changes import count_reverted_changes, update_change_feed
from lauter.history.versions import VersionHistory, fullest_records
from lauter.sources.bronze import BronzeTables
from lauter.sources.scratch import scratch_path
from lauter.sources.timeline import Timeline


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed of records added, removed or changed in each snapshot."""
    return update_change_feed(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "feed")
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes that the source immediately reverted, per snapshot and field."""
    return count_reverted_changes(Timeline.load(spark, data_dir))


def brewery_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all brewery versions, backfilling earlier snapshots and then merging the latest."""
    bronze = BronzeTables.load(spark, data_dir)
    snapshots = bronze.snapshots(skip_empty=True)
    history = VersionHistory(spark, scratch_path(spark, "versions"))
    history.merge(bronze, snapshots[:-1])
    history.merge(bronze, snapshots)
    return history.read().drop("is_latest")


def last_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brewery's latest non-blank values, and when it was first and last seen."""
    return fullest_records(Timeline.load(spark, data_dir))


def top_states_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten states per snapshot, with their previous rank and count."""
    return trends.top_states_over_time(Timeline.load(spark, data_dir, skip_empty=True))


def daily_country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count breweries per country for every day from the first snapshot to the last."""
    return trends.daily_counts_by_country(
        Timeline.load(spark, data_dir, skip_empty=True)
    )


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to micro or to closed."""
    return trends.count_type_transitions(Timeline.load(spark, data_dir))


def openings_and_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new listings, closures and reopenings per snapshot and state."""
    return trends.count_openings_and_closures(
        Timeline.load(spark, data_dir, skip_empty=True)
    )


def listing_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the breweries in each snapshot's cohort that remain listed and active."""
    return trends.follow_cohorts(Timeline.load(spark, data_dir))
