"""District clustering with exact grid-based DBSCAN (based on Gan and Tao, SIGMOD 2015).

All points in a grid cell are within the radius of each other. A cell with enough rows therefore
holds only core rows of one district and is collapsed into a single graph node, called a ``unit``.
Every other point is its own unit. Node degree is low at any density, so the graph stays small.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from lauter.operators.components import connected_components
from lauter.operators.joins import join_groups, union_all
from lauter.operators.proximity import (
    PAIR_BUDGET,
    CellPairs,
    grid_cell,
    distinct_points,
)
from lauter.schemas import COORDINATE_FIELDS
from lauter.sources.scratch import checkpoint, materialize


def find_districts(
    located: DataFrame,
    radius_km: float = 1.0,
    least_rows: int = 4,
    budget: int = PAIR_BUDGET,
) -> DataFrame:
    """Return ``is_core``, ``district_id`` and ``district_size`` for each ``id``.

    A row is core if at least ``least_rows`` rows, including itself, are within the radius.
    Connected core rows form a district, identified by their lowest id. A border row is assigned the
    lowest district id among the core rows within the radius. Noise rows have no district.
    """
    coords_df = located.select("id", *COORDINATE_FIELDS)
    points_df = _assign_units(distinct_points(coords_df), radius_km, least_rows)
    edges_df = _link_units(points_df, radius_km, budget)
    units_df = checkpoint(
        points_df.groupBy("unit")
        .agg(F.sum("weight").alias("rows"), F.min("first_id").alias("first_id"))
        .join(
            edges_df.groupBy("unit").agg(
                (F.sum("found") >= least_rows).alias("is_core")
            ),
            "unit",
        )
    )
    core_labels_df = _label_districts(units_df.filter("is_core"), edges_df)
    labels_df = (
        edges_df.join(core_labels_df, "other_unit")
        .groupBy("unit")
        .agg(F.min("name").alias("district_id"))
    )
    assigned_df = checkpoint(units_df.join(labels_df, "unit"))
    sizes_df = assigned_df.groupBy("district_id").agg(
        F.sum("rows").alias("district_size")
    )
    point_districts_df = points_df.join(
        join_groups(assigned_df, sizes_df, ["district_id"]), "unit"
    )
    return (
        join_groups(coords_df, point_districts_df, COORDINATE_FIELDS, "left")
        .select("id", "is_core", "district_id", "district_size")
        .fillna(False, "is_core")
    )


def _assign_units(points_df: DataFrame, radius_km: float, least_rows: int) -> DataFrame:
    """Add each point's ``unit`` and a ``dense`` flag marking units that are dense cells."""
    gridded_df = points_df.withColumn("cell", grid_cell(radius_km))
    dense_cells_df = (
        gridded_df.groupBy("cell")
        .agg(F.min("point").alias("unit"), F.sum("weight").alias("rows"))
        .filter(col("rows") >= least_rows)
    )
    return materialize(
        join_groups(gridded_df, dense_cells_df, ["cell"], "left").select(
            *points_df.columns,
            coalesce("unit", "point").alias("unit"),
            col("unit").isNotNull().alias("dense"),
        )
    )


def _link_units(points_df: DataFrame, radius_km: float, budget: int) -> DataFrame:
    """Build an edge from each ``unit`` to every ``other_unit`` with a point within the radius.

    Self-loops are included. For a single-point unit, ``found`` counts the other unit's rows within
    the radius.
    """

    def prune_pairs(pairs_df: DataFrame) -> DataFrame:
        """Drop redundant pairs: one pair of points in range is enough to link two dense cells."""
        is_connected = F.max("whole").over(Window.partitionBy("a.unit", "b.unit"))
        is_redundant = col("proven") & col("a.dense") & col("b.dense") & ~col("whole")
        return pairs_df.withColumn("proven", is_connected).filter(~is_redundant)

    cell_pairs = CellPairs(points_df, radius_km, prune_pairs, ("unit", "dense"), budget)
    weights_df = cell_pairs.members.groupBy("cell", "unit").agg(F.sum("weight"))
    cell_edges_df = cell_pairs.whole.join(
        weights_df.toDF("cell", "unit", "own"), "cell"
    ).join(weights_df.toDF("other_cell", "other_unit", "found"), "other_cell")
    point_edges_df = cell_pairs.near_points().select(
        "unit", "other.unit", "other.weight"
    )
    columns = ("unit", "other_unit", "found")
    return materialize(
        union_all([cell_edges_df.select(*columns), point_edges_df.toDF(*columns)])
        .groupBy("unit", "other_unit")
        .agg(F.sum("found").alias("found"))
    )


def _label_districts(core_units_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return each core unit as ``other_unit``, with its district id as ``name``."""
    core_edges_df = edges_df.join(core_units_df, "unit", "left_semi").join(
        core_units_df.withColumnRenamed("unit", "other_unit"), "other_unit", "left_semi"
    )
    components_df = connected_components(
        core_edges_df.select("unit", "other_unit")
    ).toDF("unit", "component")
    members_df = checkpoint(
        core_units_df.join(components_df, "unit", "left").withColumn(
            "component", coalesce("component", "unit")
        )
    )
    labels_df = members_df.groupBy("component").agg(F.min("first_id").alias("name"))
    labelled_df = join_groups(members_df, labels_df, ["component"])
    return labelled_df.select(col("unit").alias("other_unit"), "name")
