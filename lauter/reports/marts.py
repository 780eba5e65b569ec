"""Gold tables for drill-downs, pivots and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, grouping, lit

from lauter.functions.columns import sum_of
from lauter.functions.listings import is_active
from lauter.operators.joins import join_groups
from lauter.operators.ranking import ranking_order, rank_by_count, top_k_per_group
from lauter.operators.summaries import count_by
from lauter.schemas import BREWERY_TYPES, CITY_KEY, STATE_KEY
from lauter.sources.scratch import checkpoint

ROLLUP_LEVELS = ("world", *CITY_KEY)


def rollup_by_place_and_type(silver: DataFrame) -> DataFrame:
    """Count breweries at each level from world to city, per type and across all types.

    ``level`` distinguishes a subtotal from a null location. The eight grouping sets are computed
    from the counts per city and type, so silver itself is aggregated only once.
    """
    city_type_counts = silver.groupBy(*CITY_KEY, "brewery_type").agg(
        count("*").alias("breweries"), count_if(is_active()).alias("active")
    )
    grouping_sets = [
        [*CITY_KEY[:depth], *type_cols]
        for depth in range(len(ROLLUP_LEVELS))
        for type_cols in (["brewery_type"], [])
    ]
    depth = len(CITY_KEY) - sum_of(map(grouping, CITY_KEY))
    return (
        city_type_counts.groupingSets(grouping_sets, *CITY_KEY, "brewery_type")
        .agg(
            get(lit(list(ROLLUP_LEVELS)), depth).alias("level"),
            (grouping("brewery_type") == 1).alias("all_types"),
            F.sum("breweries").alias("breweries"),
            F.sum("active").alias("active"),
        )
        .select("level", "all_types", *CITY_KEY, "brewery_type", "breweries", "active")
        .withColumn("active_share", col("active") / col("breweries"))
    )


def pivot_types(silver: DataFrame) -> DataFrame:
    """Return one row per state with counts for each known type, all other types and the total."""
    type_counts = [
        count_if(col("brewery_type") == name).alias(name) for name in BREWERY_TYPES
    ]
    other_count = col("total") - sum_of(map(col, BREWERY_TYPES))
    return (
        silver.groupBy(*STATE_KEY)
        .agg(*type_counts, count("*").alias("total"))
        .select(*STATE_KEY, *BREWERY_TYPES, other_count.alias("other"), "total")
    )


def top_cities(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return each state's top ``k`` cities by active breweries, with their share of its total."""
    cities = checkpoint(
        count_by(silver.filter(is_active()), CITY_KEY, into="total_breweries")
    )
    state_totals = cities.groupBy(*STATE_KEY).agg(
        F.sum("total_breweries").alias("in_state")
    )
    order = ranking_order("total_breweries", "city")
    top_k_df = top_k_per_group(
        cities.filter(col("city") != ""), STATE_KEY, order, k, "city_rank"
    )
    share = col("total_breweries") / col("in_state")
    return join_groups(top_k_df, state_totals, STATE_KEY).select(
        *STATE_KEY, "city_rank", "city", "total_breweries", share.alias("share")
    )


def shared_state_names(silver: DataFrame) -> DataFrame:
    """Find state names used by multiple countries, which the top-states table counts as one state.

    Returns the active brewery count per state name and country, plus the merged count and rank.
    """
    counts = checkpoint(
        count_by(silver.filter(is_active()), ["state", "country"], into="active")
    )
    merged_counts = counts.groupBy("state").agg(
        F.sum("active").alias("merged_active"), count("country").alias("countries")
    )
    ranked_df = rank_by_count(
        merged_counts, [], "merged_active", "state", "merged_rank"
    )
    return counts.join(ranked_df.filter(col("countries") > 1), "state").drop(
        "countries"
    )
