"""Exact radius and nearest-neighbor queries on the sphere without enumerating all neighbor pairs.

Points are bucketed into a 3D grid, and cell pairs are classified by their bounding boxes. Pairs
entirely outside the radius are pruned, and pairs entirely within it are accepted without checking
their points. The rest are compared point by point if small, or otherwise subdivided and classified
again. Dense areas therefore only need work along the search boundary, and sparse areas take a
single pass.

Distances are squared chord lengths on the unit sphere, which preserve great-circle ordering.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sqrt,
    struct,
    when,
)

from lauter.functions.columns import sum_of
from lauter.functions.geo import AXES, km_to_chord_length, to_unit_vector
from lauter.operators.joins import join_groups, union_all
from lauter.schemas import COORDINATE_FIELDS
from lauter.session import get_shuffle_partitions
from lauter.sources.scratch import materialize

PAIR_BUDGET = 128 * 128

_SPLITS_PER_LEVEL = 4
_MAX_LEVEL = 14
_ROUNDING_TOLERANCE = 1e-14


def distinct_points(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by coordinates, so that searches process each location once.

    Each location gets a ``point`` id, its row count as ``weight``, its minimum id as ``first_id``,
    and the unit vector components x, y and z.
    """
    return materialize(
        rows.groupBy(*COORDINATE_FIELDS)
        .agg(F.count("*").alias("weight"), F.min("id").alias("first_id"))
        .withColumns({"point": monotonically_increasing_id(), **to_unit_vector()})
    )


def grid_cell(radius_km: float, level: int = 0) -> Column:
    """Return a point's grid cell. Points sharing a cell are within the radius, even at level 0."""
    cell_width = km_to_chord_length(radius_km) / 2 / _SPLITS_PER_LEVEL**level
    cell_indices = (floor(col(axis) / cell_width).alias(axis) for axis in AXES)
    return struct(lit(level).alias("level"), *cell_indices)


class CellPairs:
    """Cell pairs that together cover every ordered point pair within the radius exactly once.

    ``prune`` may drop pairs that a search does not need. Its input has the two cells as structs
    ``a`` and ``b``, with their ``size`` and the minimum of each column in ``min_columns``. It also
    has the distance bounds ``least`` and ``most``, and the flag ``whole``, which is true if the
    pair lies entirely within the radius.
    """

    def __init__(
        self,
        points: DataFrame,
        radius_km: float,
        prune: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
        min_columns: Sequence[str] = (),
        budget: int = PAIR_BUDGET,
    ) -> None:
        self.radius_km = radius_km
        self.reach = km_to_chord_length(radius_km) ** 2
        members = [points.withColumn("cell", grid_cell(radius_km))]
        finalized = []
        candidates = _join_neighbor_cells(
            _summarize_cells(members[0], min_columns), km_to_chord_length(radius_km)
        )
        for level in count(1):
            exceeds_budget = ~col("whole") & (col("a.size") > budget / col("b.size"))
            pairs = materialize(
                prune(_filter_pairs_by_distance(candidates, self.reach)).select(
                    col("a.cell").alias("cell"),
                    col("b.cell").alias("other_cell"),
                    col("b.weight").alias("other_weight"),
                    "whole",
                    (exceeds_budget & lit(level <= _MAX_LEVEL)).alias("crowded"),
                )
            )
            finalized.append(pairs.filter(~col("crowded")))
            oversized_pairs = pairs.filter("crowded").select("cell", "other_cell")
            if oversized_pairs.isEmpty():
                break
            parents = oversized_pairs.select(
                explode(array("cell", "other_cell")).alias("cell")
            )
            parent_members = members[-1].join(parents.distinct(), "cell", "left_semi")
            child_columns = {"parent": col("cell"), "cell": grid_cell(radius_km, level)}
            members.append(materialize(parent_members.withColumns(child_columns)))
            children = _summarize_cells(members[-1], min_columns, "parent")
            candidates = (
                _repartition_pairs(oversized_pairs)
                .join(children.toDF("cell", "a"), "cell")
                .join(children.toDF("other_cell", "b"), "other_cell")
            )
        self.members = union_all(members).drop("parent")
        self.whole = union_all(finalized).filter("whole")
        self._mixed = (
            union_all(finalized).filter(~col("whole")).select("cell", "other_cell")
        )

    def near_points(self, limits: DataFrame | None = None) -> DataFrame:
        """Return the point pairs within the radius that are not covered by ``whole``.

        Each row holds a member, its neighbor ``other`` and their distance ``gap``. ``limits``
        restricts the search to given ``point`` values, each with a maximum distance ``limit``.
        The result is large and should be aggregated in the same stage that produces it.
        """
        origins = _repartition_pairs(self._mixed)
        max_distance = lit(self.reach)
        if limits is None:
            origins = origins.join(self.members, "cell")
        else:
            origins = origins.join(self.members.join(limits, "point"), "cell")
            max_distance = least(max_distance, "limit")
        targets = self.members.select("cell", struct("*")).toDF("other_cell", "other")
        return (
            origins.filter(
                _min_distance_to_cell(col("other_cell"), self.radius_km) <= max_distance
            )
            .join(targets, "other_cell")
            .withColumn(
                "gap",
                _sum_of_squares(col(axis) - col(f"other.{axis}") for axis in AXES),
            )
            .filter(col("gap") <= max_distance)
        )


def sum_weights_within_radius(
    points: DataFrame, radius_km: float, budget: int = PAIR_BUDGET
) -> DataFrame:
    """Return the total weight ``within`` the radius of each ``point``, including its own."""
    pairs = CellPairs(points, radius_km, budget=budget)
    cell_weights = pairs.whole.groupBy("cell").agg(F.sum("other_weight").alias("found"))
    contributions = [
        join_groups(pairs.members, cell_weights, ["cell"]).select("point", "found"),
        pairs.near_points().select("point", col("other.weight").alias("found")),
    ]
    return union_all(contributions).groupBy("point").agg(F.sum("found").alias("within"))


def find_nearest_neighbors(
    points: DataFrame,
    radius_km: float,
    tie_tolerance_km: float,
    budget: int = PAIR_BUDGET,
) -> DataFrame:
    """Find the ``nearest`` neighbor within the radius for each ``point`` that has one.

    ``nearest`` holds the neighbor's ``first_id`` and coordinates. Points within
    ``tie_tolerance_km`` of the minimum distance tie, and the lowest ``first_id`` wins. A point with
    multiple rows has a minimum distance of zero, so it is returned only if another point ties.
    """
    tie_tolerance = km_to_chord_length(tie_tolerance_km)

    def prune_dominated_pairs(pairs: DataFrame) -> DataFrame:
        has_other_point = (col("a.cell") != col("b.cell")) | (col("a.size") > 1)
        upper_bound = F.min("most").over(Window.partitionBy("a.cell"))
        return (
            pairs.filter(has_other_point)
            .withColumns({"assured": upper_bound, "whole": lit(False)})
            .filter(sqrt("least") <= sqrt("assured") + tie_tolerance)
        )

    pairs = CellPairs(points, radius_km, prune_dominated_pairs, budget=budget)
    is_other_point = col("point") != col("other.point")
    min_distance = F.min(when(col("weight") > 1, 0.0).otherwise(col("gap")))
    limits = (
        pairs.near_points()
        .filter(is_other_point)
        .groupBy("point")
        .agg(_sum_of_squares([sqrt(min_distance) + tie_tolerance]).alias("limit"))
    )
    neighbor = struct("other.first_id", "other.latitude", "other.longitude")
    return (
        pairs.near_points(materialize(limits))
        .filter(is_other_point)
        .groupBy("point")
        .agg(F.min(neighbor).alias("nearest"))
    )


def _summarize_cells(
    members: DataFrame, min_columns: Sequence[str], *keys: str
) -> DataFrame:
    """Return each cell's ``keys`` and a ``summary`` struct of its size, weight and bounding box."""
    summary = struct(
        "cell",
        F.count("*").alias("size"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(F.min(column).alias(column) for column in min_columns),
    )
    return members.groupBy(*keys, "cell").agg(summary.alias("summary")).drop("cell")


def _join_neighbor_cells(cells: DataFrame, radius: float) -> DataFrame:
    """Pair each cell ``a`` with every cell ``b`` whose lower corner is in a block near ``a``.

    Blocks are several radii wide, so each cell is replicated to about three blocks rather than to
    all 125 surrounding cells.
    """
    block_width = 4 * radius
    origins = cells.toDF("a")
    targets = cells.toDF("b")
    for axis in AXES:
        first_block = floor((col(f"a.low_{axis}") - 1.6 * radius) / block_width)
        last_block = floor((col(f"a.high_{axis}") + 1.1 * radius) / block_width)
        origins = origins.withColumn(axis, explode(sequence(first_block, last_block)))
        targets = targets.withColumn(axis, floor(col(f"b.low_{axis}") / block_width))
    return origins.join(targets, list(AXES))


def _filter_pairs_by_distance(pairs: DataFrame, radius_sq: float) -> DataFrame:
    """Keep cell pairs that may be within the radius, adding ``least``, ``most`` and ``whole``."""
    axis_gaps = [
        (
            col(f"a.low_{axis}") - col(f"b.high_{axis}"),
            col(f"b.low_{axis}") - col(f"a.high_{axis}"),
        )
        for axis in AXES
    ]
    min_distance = _sum_of_squares(greatest(*gaps, lit(0.0)) for gaps in axis_gaps)
    max_distance = _sum_of_squares(least(*gaps) for gaps in axis_gaps)
    return pairs.filter(min_distance <= radius_sq).select(
        "a",
        "b",
        min_distance.alias("least"),
        max_distance.alias("most"),
        (max_distance <= radius_sq).alias("whole"),
    )


def _min_distance_to_cell(cell: Column, radius_km: float) -> Column:
    """Return a lower bound on the squared distance from a point to any point in a grid cell."""
    cell_width = (
        km_to_chord_length(radius_km) / 2 / F.pow(lit(_SPLITS_PER_LEVEL), cell["level"])
    )
    center_offsets = (
        F.abs(col(axis) - (cell[axis] + 0.5) * cell_width) for axis in AXES
    )
    return _sum_of_squares(
        greatest(offset - cell_width / 2 - _ROUNDING_TOLERANCE, lit(0.0))
        for offset in center_offsets
    )


def _sum_of_squares(offsets: Iterable[Column]) -> Column:
    return sum_of(offset * offset for offset in offsets)


def _repartition_pairs(pairs: DataFrame) -> DataFrame:
    """Spread cell pairs across all shuffle partitions, as they are small but compute-heavy."""
    return pairs.repartition(get_shuffle_partitions(pairs.sparkSession), "cell")
