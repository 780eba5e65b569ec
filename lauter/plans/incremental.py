"""Incrementally update stored tables from a new snapshot."""

import logging
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnull,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from lauter.errors import EmptySnapshotError
from lauter.operators.joins import join_groups, union_all
from lauter.plans.gold import MART_SCHEMAS, TYPE_KEY, breweries_by_type_country
from lauter.plans.silver import (
    SilverTable,
    nullify_empty_partition_values,
    clean_snapshot,
    reading_whole,
)
from lauter.schemas import SILVER_SCHEMA, STATE_KEY
from lauter.sources.bronze import Bronze
from lauter.sources.scratch import checkpoint, materialize
from lauter.sources.versioned import VersionedTable, collect_partitions_within_limit

log = logging.getLogger(__name__)


def compare_by_id(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Label each incoming row with its merge ``action`` and previous partition (``old_place``)."""
    new = struct(*SILVER_SCHEMA.names[1:])
    old = col("old")
    action = (
        when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    old_partition = struct(*(old[column].alias(column) for column in STATE_KEY))
    return incoming_df.join(
        existing_df.select("id", new.alias("old")), "id", "left"
    ).select(
        *SILVER_SCHEMA.names, action.alias("action"), old_partition.alias("old_place")
    )


def upsert_silver(bronze: Bronze, silver: SilverTable) -> DataFrame:
    """Upsert the latest snapshot into silver, retaining breweries missing from the source.

    Only partitions affected by an insert or update are rewritten, including those a brewery moves
    out of. Returns the stored table with each row's ``action``.
    """
    snapshot = bronze.latest()
    silver.settle()
    try:
        with reading_whole(bronze, snapshot) as input_counter:
            incoming_df = clean_snapshot(input_counter.rows, silver.transliterate)
            diff_df = materialize(compare_by_id(silver.read(), incoming_df))
    except EmptySnapshotError as error:
        log.warning("silver: nothing to merge, %s", error)
        return silver.read().withColumn("action", lit("retained"))

    changed_df = diff_df.filter(col("action") != "unchanged")
    old_partitions_df = changed_df.filter(col("action") == "updated").select(
        "old_place.*"
    )
    stale_partitions = collect_partitions_within_limit(
        changed_df.select(*STATE_KEY).union(old_partitions_df).distinct()
    )

    def apply_changes(existing_df: DataFrame) -> DataFrame:
        return union_all([existing_df.join(changed_df, "id", "left_anti"), changed_df])

    if stale_partitions is None:
        silver.replace(apply_changes(silver.read()), merged=snapshot.stamp)
    elif stale_partitions:
        merged_df = apply_changes(silver.read_partitions(stale_partitions))
        silver.replace_partitions(merged_df, stale_partitions, merged=snapshot.stamp)
    log.info("silver: merged %s", snapshot.object_key)
    actions_df = diff_df.select("id", "action")
    return silver.read().join(actions_df, "id", "left").fillna({"action": "retained"})


def compare_partitions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two silver tables, returning row counts and the required ``action`` per partition.

    Each side is reduced to a 128-bit checksum per partition to avoid shuffling individual rows.
    """
    checksum_dfs = [
        df.groupBy(*STATE_KEY).agg(
            count("*").alias(f"{side}_rows"),
            _partition_checksum().alias(f"{side}_print"),
        )
        for side, df in (("old", old_df), ("new", new_df))
    ]
    action = (
        when(col("old_rows").isNull(), "added")
        .when(col("new_rows").isNull(), "dropped")
        .when(col("old_print") == col("new_print"), "untouched")
        .otherwise("rewritten")
    )
    return (
        join_groups(*checksum_dfs, STATE_KEY, "full")
        .select(*STATE_KEY, "old_rows", "new_rows", action.alias("action"))
        .fillna(0, ["old_rows", "new_rows"])
    )


def refresh_partitions(bronze: Bronze, silver: SilverTable) -> DataFrame:
    """Sync silver with the latest snapshot, overwriting only the partitions that differ.

    Returns the partition comparison. Changes are committed atomically, so an interrupted run
    leaves the table unchanged and is safe to retry.
    """
    snapshot = bronze.latest()
    silver.settle()
    with reading_whole(bronze, snapshot) as input_counter:
        new_df = materialize(clean_snapshot(input_counter.rows, silver.transliterate))
    diff_df = materialize(compare_partitions(silver.read(), new_df))
    changed_df = diff_df.filter(col("action") != "untouched").select(*STATE_KEY)
    stale_partitions = collect_partitions_within_limit(changed_df)
    if stale_partitions is None:
        silver.replace(new_df, snapshot=snapshot.stamp)
    elif stale_partitions:
        replacement_df = join_groups(new_df, changed_df, STATE_KEY, "left_semi")
        silver.replace_partitions(
            replacement_df, stale_partitions, snapshot=snapshot.stamp
        )
    elif silver.note("snapshot") != snapshot.stamp:
        silver.annotate(snapshot=snapshot.stamp)
    num_replaced = "all" if stale_partitions is None else len(stale_partitions)
    log.info("silver: %s replaced %s partitions", snapshot.object_key, num_replaced)
    return diff_df


class TypeCountsTable(VersionedTable):
    """Brewery counts by type and country, with the last applied snapshot in commit metadata."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, MART_SCHEMAS["breweries_by_type_country"])


def compute_group_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return a row each time a brewery ``entered`` or ``departed`` a (type, country) group."""
    group_key = struct(*TYPE_KEY)
    changes_df = (
        nullify_empty_partition_values(old_df)
        .select("id", group_key.alias("source"))
        .join(
            nullify_empty_partition_values(new_df).select(
                "id", group_key.alias("target")
            ),
            "id",
            "full",
        )
        .filter(~col("source").eqNullSafe(col("target")))
    )
    return (
        changes_df.select(
            posexplode(array("source", "target")).alias("entered", "group")
        )
        .filter(col("group").isNotNull())
        .select("group.*", "entered", (1 - col("entered")).alias("departed"))
    )


def update_type_counts(
    counts: TypeCountsTable,
    old_df: DataFrame,
    new_df: DataFrame,
    stamp: str,
    **metadata: Any,
) -> DataFrame:
    """Apply the diff of two silver tables to the stored counts, and return a per-group summary.

    ``stamp`` identifies the snapshot behind ``new_df``. The update is idempotent: it is skipped if
    the counts are already at or past that snapshot. Groups whose count drops to zero are deleted.
    """
    needs_update = stamp > counts.note("snapshot", "")
    changes_df = compute_group_changes(old_df, new_df)
    combined_df = union_all(
        [counts.read(), changes_df if needs_update else changes_df.limit(0)]
    )
    summary_df = checkpoint(
        combined_df.groupBy(*TYPE_KEY)
        .agg(
            F.sum("count").alias("old_count"),
            F.sum("entered").alias("entered"),
            F.sum("departed").alias("departed"),
        )
        .fillna(0)
        .withColumn("new_count", col("old_count") + col("entered") - col("departed"))
    )
    if needs_update:
        updated_df = summary_df.filter(col("new_count") > 0).withColumnRenamed(
            "new_count", "count"
        )
        counts.replace(updated_df, snapshot=stamp, **metadata)
    return summary_df


def advance_type_counts(
    counts: TypeCountsTable,
    bronze: Bronze,
    initial_df: DataFrame,
    transliterate: bool = False,
) -> DataFrame:
    """Update the stored counts to the latest snapshot, and return a per-group summary.

    If no snapshot has been applied yet, counts are seeded from the silver rows in ``initial_df``.
    If ``transliterate`` differs from the last run, breweries are regrouped by the new country name.
    """
    latest = bronze.latest()
    applied_stamp = counts.note("snapshot")
    old_df = initial_df
    if applied_stamp is None:
        counts.replace(breweries_by_type_country(initial_df))
    else:
        old_df = clean_snapshot(
            bronze.records([bronze.find(applied_stamp)]), counts.note("transliterated")
        )
    new_df = clean_snapshot(bronze.records([latest]), transliterate)
    return update_type_counts(
        counts, old_df, new_df, latest.stamp, transliterated=transliterate
    )


def _partition_checksum() -> Column:
    """Build an order-independent aggregate checksum from two independent sums of row hashes."""
    # xxhash64 skips nulls, so add null flags to distinguish the same value in adjacent columns.
    parts = [part for name in SILVER_SCHEMA.names for part in (col(name), isnull(name))]
    hashes = (xxhash64(lit(seed), *parts).cast("decimal(28)") for seed in (1, 2))
    return array(*map(F.sum, hashes))
