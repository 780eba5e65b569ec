"""Counts, rankings and transitions across snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    date_sub,
    explode,
    floor,
    lag,
    lit,
    posexplode,
    sequence,
    unix_seconds,
)

from lauter.functions.listings import clean_place, clean_type, is_closed
from lauter.operators.joins import join_groups
from lauter.operators.ranking import rank_by_count
from lauter.operators.summaries import count_by, reaggregate_counts
from lauter.plans.gold import TOP_STATES
from lauter.schemas import STATE_KEY
from lauter.sources.scratch import checkpoint
from lauter.sources.timeline import Timeline

_SECONDS_PER_DAY = 86_400


def top_states_over_time(timeline: Timeline, k: int = TOP_STATES) -> DataFrame:
    """Return each snapshot's top ``k`` states by active breweries, with previous rank and count."""
    raw_df = count_by(timeline.kept().filter(~is_closed()), ["step", "state"])
    counts_df = checkpoint(
        reaggregate_counts(raw_df, {"state": clean_place("state")}, ["count"])
    )
    ranked_df = rank_by_count(counts_df, ["step"], "count", "state", "state_rank")
    previous_df = ranked_df.select(
        (col("step") + 1).alias("step"),
        "state",
        col("state_rank").alias("previous_rank"),
        col("count").alias("previous_total"),
    )
    top_df = ranked_df.filter(col("state_rank") <= k).select(
        "step", "state_rank", "state", col("count").alias("total_breweries")
    )
    return timeline.label(
        join_groups(top_df, previous_df, ["step", "state"], "left"), "object_key"
    )


def daily_counts_by_country(timeline: Timeline) -> DataFrame:
    """Count breweries per UTC day and country, using the latest snapshot as of the end of the day.

    Days without a snapshot are forward-filled, and ``age_days`` is the age of the snapshot used.
    """
    first_day = _to_utc_date("last_modified")
    last_day = coalesce(date_sub(_to_utc_date("next_modified"), 1), first_day)
    effective_snapshots_df = timeline.steps.filter(first_day <= last_day)
    calendar_df = effective_snapshots_df.select(
        "step",
        "object_key",
        posexplode(sequence(first_day, last_day)).alias("age_days", "day"),
    )
    counts_df = (
        timeline.kept()
        .groupBy("step", "country")
        .agg(count("*").alias("breweries"), count_if(~is_closed()).alias("active"))
    )
    return (
        reaggregate_counts(
            counts_df, {"country": clean_place("country")}, ["breweries", "active"]
        )
        .join(calendar_df, "step")
        .select("day", "country", "object_key", "age_days", "breweries", "active")
    )


def count_type_transitions(timeline: Timeline) -> DataFrame:
    """Count transitions between brewery types, including self-transitions."""
    window = Window.partitionBy("id").orderBy("step")
    transitions_df = checkpoint(
        timeline.first_copies()
        .filter(col("brewery_type").isNotNull())
        .select("id", "step", clean_type().alias("to_type"))
        .withColumn("from_type", lag("to_type").over(window))
        .filter(col("from_type").isNotNull())
        .transform(count_by, ["id", "from_type", "to_type"])
        .groupBy("from_type", "to_type")
        .agg(F.sum("count").alias("transitions"), count("*").alias("breweries"))
    )
    totals_df = transitions_df.groupBy("from_type").agg(
        F.sum("transitions").alias("departures")
    )
    return join_groups(transitions_df, totals_df, ["from_type"]).select(
        *transitions_df.columns, (col("transitions") / col("departures")).alias("share")
    )


def count_openings_and_closures(timeline: Timeline) -> DataFrame:
    """Count new listings, closures and reopenings per snapshot and state.

    A brewery that is missing from a snapshot does not count as a closure.
    """
    closed = col("closed")
    was_closed = col("was_closed")
    is_new = was_closed.isNull() & (col("step") > 1)
    events_df = (
        timeline.kept()
        .select("id", "step", *STATE_KEY, is_closed().alias("closed"))
        .withColumn(
            "was_closed", lag(closed).over(Window.partitionBy("id").orderBy("step"))
        )
        .filter(is_new | (closed != was_closed))
        .groupBy("step", *(clean_place(column).alias(column) for column in STATE_KEY))
        .agg(
            count_if(is_new).alias("new_listings"),
            count_if(closed & ~was_closed).alias("closures"),
            count_if(~closed & was_closed).alias("reopenings"),
        )
    )
    return timeline.label(events_df, "object_key")


def follow_cohorts(timeline: Timeline) -> DataFrame:
    """Compute cohort retention, grouping breweries by the snapshot that first listed them.

    ``cohort`` is the key of that first snapshot, and ``age`` is the number of snapshots since. A
    cohort with no breweries in a snapshot gets a row of zeros.
    """
    first_step = F.min("step").over(Window.partitionBy("id"))
    cohort_size = F.max("listed").over(Window.partitionBy("first_step"))
    counts_df = checkpoint(
        timeline.kept()
        .select("id", "step", is_closed().alias("closed"))
        .withColumn("first_step", first_step)
        .groupBy("first_step", "step")
        .agg(count("*").alias("listed"), count_if(~col("closed")).alias("active"))
    )
    cohort_steps = explode(sequence("first_step", lit(len(timeline))))
    retention_df = (
        counts_df.filter(col("step") == col("first_step"))
        .select("first_step", cohort_steps.alias("step"))
        .join(counts_df, ["first_step", "step"], "left")
        .fillna(0)
        .withColumn("retention", col("listed") / cohort_size)
        .withColumn("age", col("step") - col("first_step"))
    )
    cohorts_df = timeline.lookup("step", "object_key").toDF("first_step", "cohort")
    return (
        timeline.label(retention_df, "object_key")
        .join(cohorts_df, "first_step")
        .select("cohort", "object_key", "age", "listed", "active", "retention")
    )


def _to_utc_date(ts_col: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(ts_col) / _SECONDS_PER_DAY).cast("int")
    )
