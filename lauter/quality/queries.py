"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.quality import audits, drift, profiles, repairs
from lauter.quality.quarantine import quarantine_rejects
from lauter.quality.sampling import sample_for_checking
from lauter.quality.validation import validate_silver
from lauter.sources.bronze import BronzeTables
from lauter.sources.catalog import load_table
from lauter.sources.scratch import scratch_path
from lauter.sources.timeline import Timeline


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze, deduplicated, silver and active rows of each snapshot."""
    return audits.reconcile_layers(Timeline.load(spark, data_dir))


def crawl_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pages, retries and outcome of each crawl of the source."""
    return audits.audit_crawls(load_table(spark, data_dir, "api_pages"))


def json_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source fields and JSON types of each crawl to detect schema drift."""
    return audits.profile_json_fields(load_table(spark, data_dir, "api_pages"))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate ids and their conflicting fields to show what deduplication discards."""
    return audits.find_id_conflicts(load_table(spark, data_dir, "bronze_records"))


def rejected_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every record rejected from silver and return the rejection reasons."""
    rejects = quarantine_rejects(
        BronzeTables.load(spark, data_dir), scratch_path(spark, "rejects")
    )
    return rejects.select(
        "seq", "object_key", "id", "reason", "missing_fields", "recoverable"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw field of each bronze object."""
    return profiles.profile_columns(load_table(spark, data_dir, "bronze_records"))


def place_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw spelling variants of each cleaned country, state and city."""
    return profiles.spelling_variants(load_table(spark, data_dir, "bronze_records"))


def domain_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the silver table, then write and return all rule violations."""
    return validate_silver(
        load_table(spark, data_dir, "silver_breweries"),
        load_table(spark, data_dir, "known_places"),
        scratch_path(spark, "validation"),
    )


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for brewery coordinates that are swapped or have the wrong sign."""
    return repairs.repair_coordinates(
        load_table(spark, data_dir, "silver_breweries"),
        load_table(spark, data_dir, "known_places"),
    )


def type_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for undocumented brewery types, which fragment the gold counts."""
    return repairs.repair_types(load_table(spark, data_dir, "bronze_records"))


def city_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest missing cities based on other breweries with the same postal code."""
    return repairs.repair_cities(load_table(spark, data_dir, "silver_breweries"))


def volume_drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per state and snapshot, flagging deviations from recent snapshots."""
    return drift.volume_drift(Timeline.load(spark, data_dir))


def type_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the brewery type distribution between consecutive non-empty snapshots."""
    return drift.type_mix(Timeline.load(spark, data_dir, skip_empty=True))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 breweries per type and country for manual review, with sampling weights."""
    return sample_for_checking(load_table(spark, data_dir, "silver_breweries"))
