"""Find each brewery's nearest competitor and count competitors within walking distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, least, nullif, struct, when

from lauter.functions.geo import great_circle_km
from lauter.operators.joins import join_groups
from lauter.operators.proximity import (
    PAIR_BUDGET,
    distinct_points,
    find_nearest_neighbors,
    sum_weights_within_radius,
)
from lauter.operators.ranking import top_k_per_group
from lauter.schemas import COORDINATE_FIELDS

_MILLIMETRE_KM = 1e-6


def nearest_neighbours(
    located: DataFrame,
    search_km: float = 10.0,
    walk_km: float = 1.0,
    budget: int = PAIR_BUDGET,
) -> DataFrame:
    """Find each row's nearest neighbour within ``search_km`` and count those within ``walk_km``.

    Distances that differ by at most a millimetre are treated as ties, broken by lowest id.
    """
    coords_df = located.select("id", *COORDINATE_FIELDS)
    points_df = distinct_points(coords_df)
    second_ids_df = (
        top_k_per_group(coords_df, COORDINATE_FIELDS, ["id"], 2, "place")
        .filter(col("place") == 2)
        .select(*COORDINATE_FIELDS, col("id").alias("second_id"))
    )
    neighbours_df = (
        points_df.join(sum_weights_within_radius(points_df, walk_km, budget), "point")
        .join(
            find_nearest_neighbors(points_df, search_km, _MILLIMETRE_KM, budget),
            "point",
            "left",
        )
        .join(second_ids_df, list(COORDINATE_FIELDS), "left")
    )

    colocated_id = coalesce(nullif("first_id", "id"), "second_id")
    colocated = when(
        colocated_id.isNotNull(),
        struct(colocated_id.alias("first_id"), *COORDINATE_FIELDS),
    )
    distance = great_circle_km(
        *COORDINATE_FIELDS, "nearest.latitude", "nearest.longitude"
    )
    return (
        join_groups(coords_df, neighbours_df, COORDINATE_FIELDS)
        .withColumn("nearest", least(colocated, "nearest"))
        .select(
            "id",
            col("nearest.first_id").alias("nearest_id"),
            distance.alias("distance_km"),
            (col("within") - 1).alias("within_walk"),
        )
    )
