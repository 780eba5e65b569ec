"""SCD Type 2 history and last known values for each brewery."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    bit_or,
    coalesce,
    col,
    expr,
    first,
    floor,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from lauter.functions.columns import all_of, holds, sum_of
from lauter.functions.text import is_filled
from lauter.operators.joins import union_all
from lauter.plans.silver import to_silver
from lauter.schemas import (
    BOOLEAN,
    INT,
    COORDINATE_FIELDS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lauter.sources.bronze import Bronze, Snapshot
from lauter.sources.tables import empty_table
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable

TRACKED_COLUMNS = ("name", "brewery_type", "address", "city", "state", "country")
FILLABLE_FIELDS = (
    "name",
    "brewery_type",
    "city",
    "state",
    "country",
    "postal_code",
    "phone",
    "website_url",
)

HISTORY_SCHEMA = build_schema(
    id=STRING,
    version=INT,
    **dict.fromkeys(TRACKED_COLUMNS, STRING),
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


def extend_versions(latest_df: DataFrame, timeline: Timeline) -> DataFrame:
    """Apply later snapshots to each id's version in ``latest_df``, closing and opening versions.

    A version stays open while its id appears in consecutive cleaned snapshots with the same tracked
    values. An open stored version is treated as an observation at step 0, so the same rule extends
    or closes it. ``is_latest`` flags each id's last version in the result.
    """
    values = struct(*TRACKED_COLUMNS).alias("values")
    is_open = col("valid_to").isNull()
    existing_df = latest_df.select(
        "id",
        values,
        "version",
        "valid_from",
        when(is_open, 0).alias("step"),
        coalesce("valid_to", lit(timeline.snapshots[0].last_modified)).alias(
            "valid_to"
        ),
    )
    spans_df = timeline.lookup("step", "last_modified", "next_modified").toDF(
        "step", "valid_from", "valid_to"
    )
    new_df = (
        to_silver(timeline.kept(), ["step"])
        .select("id", values, "step")
        .join(spans_df, "step")
    )

    window = Window.partitionBy("id").orderBy(asc_nulls_first("step"))

    def is_same_version(offset: int) -> Column:
        is_adjacent = lead("step", offset).over(window) == col("step") + offset
        return holds(
            is_adjacent & (lead("values", offset).over(window) == col("values"))
        )

    valid_to = when(col("ends"), col("valid_to")).otherwise(
        lead("valid_to").over(window)
    )
    version_offset = zeroifnull(first("version").over(window) - 1)
    return (
        union_all([existing_df, new_df])
        .withColumns({"starts": ~is_same_version(-1), "ends": ~is_same_version(1)})
        .filter(col("starts") | col("ends"))
        .withColumn("valid_to", valid_to)
        .filter("starts")
        .select(
            "id",
            (version_offset + row_number().over(window)).alias("version"),
            "values.*",
            "valid_from",
            "valid_to",
            lead("id").over(window).isNull().alias("is_latest"),
        )
    )


class VersionHistory(VersionedTable):
    """A Type 2 slowly changing dimension with one row per version of each brewery.

    The table is partitioned by ``is_latest``. A merge reads and overwrites the latest versions and
    only appends to the superseded ones, so its cost does not grow with the length of the history.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = build_schema(HISTORY_SCHEMA, is_latest=BOOLEAN)
        super().__init__(spark, path, schema, ["is_latest"], rebalance=False)

    def merge(self, bronze: Bronze, snapshots: list[Snapshot] | None = None) -> None:
        """Merge snapshots (by default all non-empty ones), skipping those already merged.

        A late-arriving snapshot, older than one already merged, invalidates the history and
        triggers a full rebuild from all the given snapshots.
        """
        snapshots = (
            bronze.snapshots(skip_empty=True) if snapshots is None else snapshots
        )
        processed = self.note("snapshots", [])
        pending = [
            snapshot for snapshot in snapshots if snapshot.stamp not in processed
        ]
        if not pending:
            return
        if processed and pending[0].stamp > processed[-1]:
            versions_df = extend_versions(
                self.read().filter("is_latest"), Timeline(bronze, pending)
            )
            processed += [snapshot.stamp for snapshot in pending]
            self.replace_partitions(versions_df, [("true",)], snapshots=processed)
        else:
            empty_df = empty_table(self.spark, self.schema)
            versions_df = extend_versions(empty_df, Timeline(bronze, snapshots))
            self.replace(
                versions_df, snapshots=[snapshot.stamp for snapshot in snapshots]
            )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the version of each brewery that was valid at ``timestamp``."""
        is_expired = holds(col("valid_to") <= timestamp)
        return self.read().filter((col("valid_from") <= timestamp) & ~is_expired)


def fullest_records(timeline: Timeline) -> DataFrame:
    """Return the latest non-blank raw value of each field for every id in any snapshot.

    Latitude and longitude are selected as a pair, so they always come from the same record.
    Most records are unchanged across snapshots, so they are deduplicated first.
    """
    bitmask = _build_step_bitmask(len(timeline))
    deduped_df = (
        timeline.records()
        .filter(col("id").isNotNull())
        .join(timeline.lookup("step", "last_modified"), "step")
        .groupBy("id", *FILLABLE_FIELDS, *COORDINATE_FIELDS)
        .agg(
            F.min(struct(-col("step"), "seq")).alias("recency"),
            F.min("last_modified").alias("first_seen"),
            F.max("last_modified").alias("last_seen"),
            *(bit_or(bit).alias(word) for word, bit in bitmask.items()),
        )
    )

    def get_latest(value: Column, condition: Column) -> Column:
        return min_by(value, when(condition, col("recency")))

    point = get_latest(
        struct(*COORDINATE_FIELDS), all_of(map(is_filled, COORDINATE_FIELDS))
    )
    return deduped_df.groupBy("id").agg(
        *(
            get_latest(col(field), is_filled(field)).alias(field)
            for field in FILLABLE_FIELDS
        ),
        *(point[field].alias(field) for field in COORDINATE_FIELDS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        sum_of(bit_count(bit_or(word)) for word in bitmask)
        .cast("bigint")
        .alias("snapshots"),
    )


def _build_step_bitmask(num_steps: int) -> dict[str, Column]:
    """Encode a row's ``step`` as one bit in a mask of named 64-bit words covering ``num_steps``."""
    bit = expr("shiftleft(1L, step % 64)")
    return {
        f"word_{word_index}": when(
            floor(col("step") / 64) == word_index, bit
        ).otherwise(0)
        for word_index in range(num_steps // 64 + 1)
    }
