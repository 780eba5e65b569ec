"""Change data capture over full snapshots of the directory, with metrics on reverted changes."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from lauter.functions.columns import holds
from lauter.schemas import STRING, VALUE_FIELDS, build_schema
from lauter.sources.bronze import Bronze
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable

FEED_SCHEMA = build_schema(
    object_key=STRING,
    previous_key=STRING,
    id=STRING,
    change=STRING,
    changed_fields=STRING,
)


def diff_snapshots(timeline: Timeline) -> DataFrame:
    """Diff consecutive snapshots, returning one row per added, changed or removed id.

    A single window over each id's observations finds all changes for any number of snapshots.
    """
    window = Window.partitionBy("id").orderBy("step")
    step = col("step")
    values = col("values")
    before = col("before")
    observed_df = _get_observations(timeline).withColumns(
        {
            "before": lag(values).over(window),
            "was_there": holds(lag(step).over(window) == step - 1),
            "stays": holds(lead(step).over(window) == step + 1),
        }
    )
    diffs = (
        when(~values[field].eqNullSafe(before[field]), field) for field in VALUE_FIELDS
    )
    changed_fields = concat_ws(",", *diffs)
    events = array(
        when(~col("was_there") & (step > 1), _build_change_event(step, "added")),
        when(
            col("was_there") & (values != before),
            _build_change_event(step, "changed", changed_fields),
        ),
        when(~col("stays"), _build_change_event(step + 1, "removed")),
    )
    return timeline.label(
        observed_df.select("id", inline(events)), "object_key", "previous_key"
    )


def update_change_feed(bronze: Bronze, path: str) -> DataFrame:
    """Incrementally update and return the change feed at ``path``, partitioned by snapshot.

    Only unprocessed snapshots are compared. If a late-arriving snapshot falls between two
    processed ones, the feed is recomputed from that point. Empty snapshots are skipped.
    """
    feed = VersionedTable(bronze.spark, path, FEED_SCHEMA, ["object_key"])
    snapshots = bronze.snapshots(skip_empty=True)
    keys = [snapshot.object_key for snapshot in snapshots]
    processed = feed.note("snapshots", [])
    if processed != keys:
        prefix_len = _common_prefix_length(processed, keys)
        diff_df = diff_snapshots(Timeline(bronze, snapshots[max(prefix_len - 1, 0) :]))
        feed.replace_partitions(
            diff_df, [(key,) for key in processed[prefix_len:]], snapshots=keys
        )
    return feed.read()


def count_reverted_changes(timeline: Timeline) -> DataFrame:
    """Count ``changes`` per snapshot and field, and those ``reverted`` at an id's next observation.

    Real changes persist, so a high ``reverted_share`` indicates a corrupt field in that snapshot.
    """
    window = Window.partitionBy("id").orderBy("step")
    values = col("values")
    before = col("before")
    after = col("after")

    def build_field_change(field: str) -> Column:
        is_reverted = after.isNotNull() & after[field].eqNullSafe(before[field])
        change = struct(lit(field).alias("field"), is_reverted.alias("is_reverted"))
        return when(~values[field].eqNullSafe(before[field]), change)

    counts_df = (
        _get_observations(timeline)
        .withColumns(
            {"before": lag(values).over(window), "after": lead(values).over(window)}
        )
        .filter(values != before)
        .select("step", inline(array(*map(build_field_change, VALUE_FIELDS))))
        .filter(col("field").isNotNull())
        .groupBy("step", "field")
        .agg(count("*").alias("changes"), count_if("is_reverted").alias("reverted"))
        .withColumn("reverted_share", col("reverted") / col("changes"))
    )
    return timeline.label(counts_df, "object_key")


def _get_observations(timeline: Timeline) -> DataFrame:
    values = struct(*VALUE_FIELDS).alias("values")
    return timeline.first_copies(by_id=True).select("id", "step", values)


def _build_change_event(
    step: Column, change_type: str, fields: Column | None = None
) -> Column:
    return struct(
        step.alias("step"),
        lit(change_type).alias("change"),
        lit(fields).cast("string").alias("changed_fields"),
    )


def _common_prefix_length(left: Sequence[str], right: Sequence[str]) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
