"""Volume and distribution drift detection across snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from lauter.functions.listings import clean_place, clean_type
from lauter.operators.joins import join_groups
from lauter.operators.summaries import count_by, reaggregate_counts
from lauter.schemas import STATE_KEY
from lauter.sources.scratch import checkpoint
from lauter.sources.timeline import Timeline


def volume_drift(
    timeline: Timeline,
    lookback: int = 3,
    tolerance_percent: int = 30,
    least_change: int = 5,
) -> DataFrame:
    """Compare each state's raw record count with its median over the prior ``lookback`` snapshots.

    A state missing from a snapshot counts as zero, which is the most important case to detect.
    ``alert`` is set when the change exceeds the tolerance and is at least ``least_change`` records.
    """
    raw_counts = count_by(timeline.records(), ["step", *STATE_KEY])
    counts = reaggregate_counts(
        raw_counts, {field: clean_place(field) for field in STATE_KEY}, ["count"]
    )
    counts_by_step = map_from_entries(collect_list(struct("step", "count")))
    series = transform(
        sequence(lit(1), lit(len(timeline))),
        lambda step: zeroifnull(try_element_at("by_step", step)),
    )
    window_size = least(col("index"), lit(lookback))
    sorted_window = sort_array(
        F.slice("series", col("index") - window_size + 1, window_size)
    )
    middle_sum = get(sorted_window, shiftright(window_size - 1, 1)) + get(
        sorted_window, shiftright(window_size, 1)
    )
    abs_change = F.abs(col("records") - col("baseline"))
    should_alert = (100 * abs_change > tolerance_percent * col("baseline")) & (
        abs_change >= least_change
    )
    drift = (
        counts.groupBy(*STATE_KEY)
        .agg(counts_by_step.alias("by_step"))
        .select(*STATE_KEY, series.alias("series"))
        .select("*", posexplode("series").alias("index", "records"))
        .filter(col("index") > 0)
        .withColumns({"step": col("index") + 1, "baseline": middle_sum / 2})
        .select("step", *STATE_KEY, "records", "baseline", should_alert.alias("alert"))
    )
    return timeline.label(drift, "object_key")


def type_mix(timeline: Timeline) -> DataFrame:
    """Compare each snapshot's brewery type distribution with that of the previous snapshot.

    ``distance`` is the total variation distance: 0 for identical distributions and 1 for disjoint
    ones. The timeline must not contain empty snapshots.
    """
    raw_counts = count_by(timeline.records(), ["step", "brewery_type"])
    is_current = col("later") == 0
    paired_counts = checkpoint(
        raw_counts.withColumn("later", explode(array(lit(0), lit(1))))
        .withColumn("step", col("step") + col("later"))
        .filter(col("step").between(2, len(timeline)))
        .groupBy("step", clean_type().alias("brewery_type"))
        .agg(
            F.sum(when(is_current, col("count")).otherwise(0)).alias("records"),
            F.sum(when(~is_current, col("count")).otherwise(0)).alias(
                "previous_records"
            ),
        )
    )
    totals = paired_counts.groupBy("step").agg(
        F.sum("records").alias("total"),
        F.sum("previous_records").alias("previous_total"),
    )
    shares = join_groups(paired_counts, totals, ["step"]).select(
        *paired_counts.columns,
        (col("records") / col("total")).alias("share"),
        (col("previous_records") / col("previous_total")).alias("previous_share"),
    )
    share_diff = F.abs(col("share") - col("previous_share"))
    distances = shares.groupBy("step").agg(
        least(F.sum(share_diff) / 2, lit(1.0)).alias("distance")
    )
    return timeline.label(join_groups(shares, distances, ["step"]), "object_key")
