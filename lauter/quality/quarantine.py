"""Quarantine for records that the silver layer would otherwise drop silently."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat_ws, count, isnull, lit, when

from lauter.functions.columns import holds
from lauter.functions.listings import is_complete
from lauter.operators.joins import join_groups
from lauter.schemas import BOOLEAN, RAW_SCHEMA, REQUIRED_FIELDS, STRING, build_schema
from lauter.sources.bronze import Bronze
from lauter.sources.scratch import materialize
from lauter.sources.timeline import DEDUP_KEY, Timeline
from lauter.sources.versioned import VersionedTable


def find_rejected_records(timeline: Timeline) -> DataFrame:
    """Return every record rejected from silver, with its ``reason`` and ``missing_fields``.

    ``recoverable`` flags an incomplete first occurrence that has a complete later duplicate,
    meaning the brewery is dropped even though the snapshot has a complete record for it.
    """
    records = timeline.records()
    duplicate_stats = materialize(
        records.filter(col("id").isNotNull())
        .groupBy(*DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            bool_or(is_complete()).alias("any_complete"),
        )
        .filter(col("copies") > 1)
    )
    reason = (
        when(col("id").isNull(), "null_id")
        .when(col("seq") > col("first_seq"), "duplicate")
        .when(~is_complete(), "incomplete")
    )
    missing_fields = (when(isnull(field), lit(field)) for field in REQUIRED_FIELDS)
    rejects = (
        join_groups(records, duplicate_stats, DEDUP_KEY, "left")
        .filter(reason.isNotNull())
        .select(
            *records.columns,
            reason.alias("reason"),
            concat_ws(",", *missing_fields).alias("missing_fields"),
            holds((reason == "incomplete") & col("any_complete")).alias("recoverable"),
        )
    )
    return timeline.label(rejects, "object_key")


def quarantine_rejects(bronze: Bronze, path: str) -> DataFrame:
    """Append rejects from unprocessed snapshots to the table at ``path`` and return the table."""
    table = _quarantine_table(bronze, path)
    processed_keys = table.note("snapshots", [])
    new_snapshots = [
        snapshot
        for snapshot in bronze.snapshots()
        if snapshot.object_key not in processed_keys
    ]
    if new_snapshots:
        processed_keys += [snapshot.object_key for snapshot in new_snapshots]
        table.append(
            find_rejected_records(Timeline(bronze, new_snapshots)),
            snapshots=processed_keys,
        )
    return table.read()


def _quarantine_table(bronze: Bronze, path: str) -> VersionedTable:
    lineage_schema = build_schema(seq=bronze.seq_type, object_key=STRING)
    rejection_schema = build_schema(
        reason=STRING, missing_fields=STRING, recoverable=BOOLEAN
    )
    schema = build_schema(lineage_schema, RAW_SCHEMA, rejection_schema)
    return VersionedTable(bronze.spark, path, schema, ["object_key"])
