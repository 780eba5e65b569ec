"""Territory clustering with k-means on the unit sphere.

MLlib's k-means initialization depends on input partitioning, and it can leave clusters empty.
Territories must be deterministic and non-empty, so initial centroids are sampled from all points by
hash, and each iteration uses fixed-point sums that do not depend on aggregation order.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    element_at,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from lauter.functions.geo import AXES, to_unit_vector
from lauter.operators.ranking import top_k
from lauter.schemas import COORDINATE_FIELDS
from lauter.sources.scratch import checkpoint

_FIXED_POINT = 2.0**52


def divide_into_territories(
    located: DataFrame, k: int = 20, tolerance: float = 0.001, seed: int = 0
) -> DataFrame:
    """Return the 1-based ``territory`` and its centroid for each ``id``.

    Each row is assigned to its nearest centroid. Iteration stops when the relative reduction in the
    sum of squared distances falls below ``tolerance``. With ``k`` or fewer distinct points, each
    point is its own territory.
    """
    at_pole = F.abs("latitude") == 90
    on_date_line = col("longitude") == -180
    longitude = when(at_pole, 0.0).when(on_date_line, 180.0).otherwise(col("longitude"))
    coords_df = located.select("id", "latitude", longitude.alias("longitude"))
    points_df = checkpoint(
        coords_df.groupBy(*COORDINATE_FIELDS).count().withColumns(to_unit_vector())
    )

    first_points = np.array(
        top_k(
            points_df.select(*COORDINATE_FIELDS, *AXES), COORDINATE_FIELDS, k + 1
        ).collect(),
        float,
    )
    positions, vectors = np.hsplit(
        first_points.reshape(-1, len(COORDINATE_FIELDS) + len(AXES)),
        [len(COORDINATE_FIELDS)],
    )
    if len(vectors) > k:
        vectors = _run_lloyd_iterations(
            points_df, _first_centres(points_df, k, seed), tolerance
        )
        x, y, z = vectors.T
        positions = np.degrees([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]).T
    centroid_cols = (
        element_at(lit(values.tolist()).cast("array<double>"), col("territory")).alias(
            name
        )
        for name, values in zip(("centre_latitude", "centre_longitude"), positions.T)
    )
    return _assign_territories(coords_df.withColumns(to_unit_vector()), vectors).select(
        "id", "territory", *centroid_cols
    )


def _first_centres(points_df: DataFrame, k: int, seed: int) -> np.ndarray:
    """Initialize centroids with k-means++ over all points, growing the set by a third per round.

    A point's sampling weight is its row count times its squared distance to the nearest centroid.
    Dividing by a hash-derived exponential variate and taking the largest values makes the sampling
    deterministic.
    """
    centroids = np.empty((0, len(AXES)))
    while len(centroids) < k:
        point_hash = xxhash64(lit(seed), lit(len(centroids)), *COORDINATE_FIELDS)
        uniform = (pmod(point_hash, 2**40) + 0.5) / 2**40
        priority = col("count") * coalesce("gap", lit(1.0)) / -log(uniform)
        sample_size = min(max(len(centroids) // 3, 1), k - len(centroids))
        new_centroids = _select_new_centres(
            _assign_territories(points_df, centroids), priority, sample_size
        )
        if not len(new_centroids):
            break
        centroids = np.vstack([centroids, new_centroids])
    return centroids


def _select_new_centres(
    assigned_df: DataFrame, priority: Column, limit: int
) -> np.ndarray:
    """Return the vectors of the highest-priority points that are not already centroids."""
    candidates_df = assigned_df.filter(~col("gap").eqNullSafe(0.0))
    rows = (
        top_k(candidates_df, [priority.desc(), *COORDINATE_FIELDS], limit)
        .select(*AXES)
        .collect()
    )
    return np.array(rows, float).reshape(-1, len(AXES))


def _run_lloyd_iterations(
    points_df: DataFrame, centroids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm over all points, with one aggregation by territory per iteration.

    Stops when no cluster is empty and the relative cost reduction is within ``tolerance``. Until
    then, each iteration lowers the cost by at least that fraction, unless only rounding error
    remains.
    """
    fixed_point_cols = [
        (col(axis) * _FIXED_POINT).cast("bigint").cast("decimal(17)") for axis in AXES
    ]
    seen = set()
    while centroids.tobytes() not in seen:
        seen.add(centroids.tobytes())
        assigned_df = _assign_territories(points_df, centroids)
        totals_df = assigned_df.groupBy("territory").agg(
            *(F.sum(value * col("count")) for value in (col("gap"), *fixed_point_cols))
        )
        sums = np.zeros_like(centroids)
        cost = 0.0
        non_empty = np.zeros(len(centroids), bool)
        for territory, cluster_cost, *vector in sorted(totals_df.collect()):
            sums[territory - 1] = np.array(vector, dtype=float) / _FIXED_POINT
            cost += cluster_cost
            non_empty[territory - 1] = True
        new_centroids = _normalize_vectors(sums, centroids)
        cost_reduction = np.linalg.norm(sums, axis=1) @ np.square(
            new_centroids - centroids
        ).sum(axis=1)
        if not non_empty.all():
            farthest = _select_new_centres(
                assigned_df, col("gap"), int((~non_empty).sum())
            )
            new_centroids = np.vstack([new_centroids[non_empty], farthest])
        elif cost_reduction <= tolerance * cost:
            break
        centroids = new_centroids
    return centroids


def _normalize_vectors(vectors: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=fallback.copy(), where=norms > 0)


def _assign_territories(rows: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add each row's nearest centroid (``territory``) and squared distance to it (``gap``)."""
    squared_distances = array(*map(_squared_distance, centroids.tolist())).cast(
        "array<double>"
    )
    return (
        rows.withColumn("gaps", squared_distances)
        .withColumn("gap", array_min("gaps"))
        .withColumn("territory", array_position("gaps", col("gap")).cast("int"))
    )


def _squared_distance(centre: list[float]) -> Column:
    deltas = (f"({axis} - ({value!r}D))" for axis, value in zip(AXES, centre))
    return expr(" + ".join(f"{delta} * {delta}" for delta in deltas))
