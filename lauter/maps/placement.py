"""Coordinate outlier detection and reverse geocoding."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from lauter.functions.columns import all_of
from lauter.functions.geo import box_contains, great_circle_km, has_valid_coordinates
from lauter.functions.text import is_filled
from lauter.operators.cleaning import parse_numbers
from lauter.operators.joins import join_groups
from lauter.operators.ranking import compute_lower_median
from lauter.schemas import CITY_KEY, COORDINATE_FIELDS, STATE_KEY

# Buckets per degree (each about 25 m wide) used to narrow the search for the median.
_STRIPS_PER_DEGREE = 4096
_LOOKUP_CELL_DEGREES = 5


def far_from_their_city(
    silver: DataFrame, limit_km: float = 100.0, least_rows: int = 3
) -> DataFrame:
    """Return breweries more than ``limit_km`` from their city's exact median position.

    Cities with fewer than ``least_rows`` geocoded breweries are skipped because their median is
    unreliable.
    """
    has_city = all_of(col(column) != "" for column in CITY_KEY)
    coords_df = silver.filter(has_city & has_valid_coordinates()).select(
        "id", *CITY_KEY, *COORDINATE_FIELDS
    )
    unpivoted_df = coords_df.unpivot(
        list(CITY_KEY), list(COORDINATE_FIELDS), "axis", "degrees"
    )
    bucket = floor(col("degrees") * _STRIPS_PER_DEGREE)
    centre_cols = [f"centre_{axis}" for axis in COORDINATE_FIELDS]
    medians = (
        F.max(when(col("axis") == axis, col("median"))) for axis in COORDINATE_FIELDS
    )
    centres_df = (
        compute_lower_median(unpivoted_df, [*CITY_KEY, "axis"], "degrees", bucket)
        .filter(col("size") >= least_rows)
        .groupBy(*CITY_KEY)
        .agg(*(median.alias(name) for median, name in zip(medians, centre_cols)))
    )
    return (
        join_groups(coords_df, centres_df, CITY_KEY)
        .select(
            "id",
            *CITY_KEY,
            *centre_cols,
            great_circle_km(*COORDINATE_FIELDS, *centre_cols).alias("distance_km"),
        )
        .filter(col("distance_km") > limit_km)
    )


def locate_unplaced(records: DataFrame, places: DataFrame) -> DataFrame:
    """Reverse geocode raw records missing a state or country to the smallest enclosing place.

    ``candidates`` counts all enclosing places. Bounding boxes are exploded into the grid cells they
    overlap and joined on cell, so each point is compared only with the boxes in its own cell.
    """
    incomplete_df = records.filter(~is_filled("state") | ~is_filled("country"))
    points_df = parse_numbers(
        incomplete_df.select("seq", "id", *COORDINATE_FIELDS), COORDINATE_FIELDS
    )
    height, width = (
        col(f"max_{axis}") - col(f"min_{axis}") for axis in COORDINATE_FIELDS
    )
    boxes_df = places.filter((height >= 0) & (width >= 0)).select(
        struct((height * width).alias("area"), "place_id", *STATE_KEY).alias("place"),
        struct(
            *(
                f"{bound}_{axis}"
                for axis in COORDINATE_FIELDS
                for bound in ("min", "max")
            )
        ).alias("box"),
    )
    for axis in COORDINATE_FIELDS:
        cell_range = sequence(
            _lookup_cell(f"box.min_{axis}"), _lookup_cell(f"box.max_{axis}")
        )
        boxes_df = boxes_df.withColumn(f"{axis}_cell", explode(cell_range))
    join_conditions = [
        *(_lookup_cell(axis) == col(f"{axis}_cell") for axis in COORDINATE_FIELDS),
        (col("latitude") != 0) | (col("longitude") != 0),
        box_contains(col("box"), *COORDINATE_FIELDS),
    ]
    return (
        points_df.join(boxes_df, join_conditions, "left")
        .groupBy("seq", "id")
        .agg(count("place").alias("candidates"), F.min("place").alias("best"))
        .select(
            "seq", "id", "candidates", "best.place_id", "best.country", "best.state"
        )
    )


def _lookup_cell(coordinate_col: str) -> Column:
    """Return a coordinate's grid cell index, clamping extreme values to the outermost cells."""
    clamped = least(greatest(coordinate_col, lit(-200.0)), lit(200.0))
    return floor(clamped / _LOOKUP_CELL_DEGREES)
