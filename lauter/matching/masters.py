"""Entity resolution: select one master listing per brewery so that duplicates count once.

Two listings match if they share a city and postal code, and have either the same street address or
names within a small edit distance. Matches are transitive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, length, lower, struct

from lauter.functions.columns import all_of
from lauter.functions.geo import has_valid_coordinates
from lauter.functions.text import is_filled
from lauter.matching.names import MAX_EDIT_DISTANCE, MIN_NAME_LENGTH
from lauter.operators.components import connected_components, build_edges_by_key
from lauter.operators.joins import join_groups, union_all
from lauter.operators.similarity import edit_distance_pairs
from lauter.plans.gold import TYPE_KEY
from lauter.plans.silver import nullify_empty_partition_values
from lauter.schemas import CITY_KEY
from lauter.sources.scratch import materialize

_AREA_COLUMNS = ("postal_code", *CITY_KEY)


def with_masters(silver: DataFrame) -> DataFrame:
    """Add each listing's ``master_id`` and the number of ``listings`` for its brewery.

    Master selection prefers listings with valid coordinates, then those with an address, and
    breaks ties by lowest id.
    """
    components = connected_components(_build_duplicate_edges(silver)).toDF(
        "id", "component"
    )
    preference = struct(~has_valid_coordinates(), ~is_filled("address"), "id").alias(
        "preference"
    )
    members = silver.select("id", preference).join(materialize(components), "id")
    masters = members.groupBy("component").agg(
        F.min("preference")["id"].alias("master_id"), count("*").alias("listings")
    )
    duplicates = join_groups(members, masters, ["component"]).select(
        "id", "master_id", "listings"
    )
    return (
        silver.join(duplicates, "id", "left")
        .withColumn("master_id", coalesce("master_id", "id"))
        .fillna(1, "listings")
    )


def count_masters(silver: DataFrame) -> DataFrame:
    """Count ``listings`` (as in the gold layer) and distinct ``breweries`` by type and country.

    A brewery whose listings have conflicting types is counted under its master's type.
    """
    is_master = col("id") == col("master_id")
    return (
        nullify_empty_partition_values(with_masters(silver))
        .groupBy(*TYPE_KEY)
        .agg(count("*").alias("listings"), count_if(is_master).alias("breweries"))
    )


def _build_duplicate_edges(silver: DataFrame) -> DataFrame:
    """Build edges between duplicate listings. Names are deduplicated before fuzzy matching."""
    listings = silver.filter(all_of(map(is_filled, _AREA_COLUMNS))).select(
        "id",
        *_AREA_COLUMNS,
        lower("name").alias("name"),
        lower("address").alias("address")
    )
    name_candidates = listings.filter(length("name") >= MIN_NAME_LENGTH)
    distinct_names = name_candidates.groupBy("name", *_AREA_COLUMNS).agg(
        F.min("id").alias("id")
    )
    fuzzy_matches = edit_distance_pairs(
        materialize(distinct_names), "id", _AREA_COLUMNS, col("name"), MAX_EDIT_DISTANCE
    )
    return union_all(
        [
            build_edges_by_key(
                listings.filter(is_filled("address")), "id", ["address", *_AREA_COLUMNS]
            ),
            build_edges_by_key(name_candidates, "id", ["name", *_AREA_COLUMNS]),
            fuzzy_matches.select("a.id", "b.id").toDF("a", "b"),
        ]
    )
