"""Aggregations for map views: heat map cells and bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    percentile_approx,
)

from lauter.functions.geo import has_valid_coordinates
from lauter.functions.listings import is_active
from lauter.operators.summaries import most_frequent_value
from lauter.schemas import STATE_KEY

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def filter_active_located(silver: DataFrame) -> DataFrame:
    """Return active breweries with valid coordinates."""
    return silver.filter(is_active() & has_valid_coordinates())


def grid_density(silver: DataFrame, zooms: Sequence[int] = (1, 4, 16)) -> DataFrame:
    """Return brewery counts and the most frequent type per non-empty cell at each zoom level.

    Zoom levels are given in cells per degree.
    """
    cell_key = ["cells_per_degree", "cell_y", "cell_x"]
    zoom = col("cells_per_degree")
    return (
        silver.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(zooms))))
        .withColumn("cell_y", floor(col("latitude") * zoom).cast("int"))
        .withColumn("cell_x", floor(col("longitude") * zoom).cast("int"))
        .groupBy(*cell_key, "brewery_type")
        .agg(count("*").alias("breweries"), count_if(is_active()).alias("active"))
        .groupBy(*cell_key)
        .agg(
            F.sum("breweries").alias("breweries"),
            F.sum("active").alias("active"),
            most_frequent_value("brewery_type", "breweries").alias("top_type"),
        )
    )


def state_extents(silver: DataFrame, margin: float = 0.05) -> DataFrame:
    """Return each state's approximate median position and bounding box.

    The box excludes a ``margin`` fraction of the points on each side.
    """
    probabilities = [margin, 0.5, 1 - margin]
    output_cols = {
        "latitude": ("south", "centre_latitude", "north"),
        "longitude": ("west", "centre_longitude", "east"),
    }
    quantiles = (
        percentile_approx(coordinate, probabilities, _QUANTILE_ACCURACY)[index].alias(
            name
        )
        for coordinate, names in output_cols.items()
        for index, name in enumerate(names)
    )
    valid_df = silver.filter(has_valid_coordinates())
    return valid_df.groupBy(*STATE_KEY).agg(count("*").alias("located"), *quantiles)
