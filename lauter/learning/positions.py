"""Estimate a brewery's coordinates from breweries with the same place names or postal code.

The model is a gazetteer. For each location key, such as a city or postal code prefix, it stores the
two map regions with the most breweries and the sum of their position vectors. Choosing the region
with more rows excludes mislocated examples. The sums are integers, so subtracting a row's own
position gives an exact leave-one-out estimate.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    desc,
    floor,
    left,
    length,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    regexp_replace,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from lauter.functions.columns import all_of, holds
from lauter.functions.geo import (
    AXES,
    km_to_chord_length,
    vector_to_lat_lon,
    great_circle_km,
    has_valid_coordinates,
    to_unit_vector,
)
from lauter.operators.joins import join_groups
from lauter.operators.ranking import top_k_per_group
from lauter.schemas import CITY_KEY, COORDINATE_FIELDS
from lauter.sources.scratch import checkpoint, materialize

log = logging.getLogger(__name__)

_REGION_KM = 200
_STEPS_PER_RADIUS = 2**22
_POSTAL_PREFIX_LENGTH = 5
_SUM_COLUMNS = ("rows", *AXES)

# Location keys, most informative first. The area is a postal code prefix.
_LOCATION_KEYS = (
    ("country", "state", "city"),
    ("country", "state", "area"),
    ("state", "city"),
    ("city", "area"),
    ("state", "area"),
    ("country", "city"),
    ("country", "state"),
    ("country", "area"),
    ("state",),
    ("city",),
    ("country",),
)


def estimate_positions(silver: DataFrame) -> DataFrame:
    """Return a leave-one-out position per ``id``, with ``error_km`` for ``located`` rows."""
    features_df = _extract_location_features(silver)
    places_df = materialize(
        features_df.groupBy("place", "own.region").agg(
            *(F.sum(f"own.{n}").alias(n) for n in _SUM_COLUMNS)
        )
    )
    # A located row counts as an example for its own keys, so it needs a key with at least two.
    regions = when(col("own").isNull(), col("with_one")).otherwise(col("with_two"))
    latitude, longitude = vector_to_lat_lon(*(col(f"guess.{axis}") for axis in AXES))
    return (
        join_groups(features_df, _find_best_regions(places_df), ["place"], "left")
        .withColumn("guess", array_max(transform(regions, _leave_one_out)))
        .select(
            "id",
            has_valid_coordinates().alias("located"),
            latitude.alias("estimated_latitude"),
            longitude.alias("estimated_longitude"),
            when(
                has_valid_coordinates(),
                great_circle_km(*COORDINATE_FIELDS, latitude, longitude),
            ).alias("error_km"),
        )
    )


def estimate_and_report(silver: DataFrame) -> DataFrame:
    """Estimate all positions and log the median error for rows with valid coordinates."""
    estimates_df = checkpoint(estimate_positions(silver))
    error_stats = estimates_df.agg(
        percentile_approx("error_km", 0.5), count("error_km")
    ).first()
    log.info("positions: held-out median error of %s km over %d examples", *error_stats)
    return estimates_df


def _extract_location_features(silver: DataFrame) -> DataFrame:
    """Extract each row's ``place`` fields and its ``own`` contribution to the region sums."""
    code, district = col("code"), col("district")
    region = xxhash64(
        *(floor(col(axis) / km_to_chord_length(_REGION_KM)) for axis in AXES)
    )
    quantized = (
        (col(axis) * _STEPS_PER_RADIUS).cast("bigint").alias(axis) for axis in AXES
    )
    contribution = when(
        has_valid_coordinates(),
        struct(region.alias("region"), lit(1).alias("rows"), *quantized),
    )
    place = struct(*CITY_KEY, left(district, length(district) - 1).alias("area"))
    return (
        silver.withColumns(to_unit_vector())
        .withColumn("code", upper(regexp_replace("postal_code", "[^0-9A-Za-z]", "")))
        .withColumn(
            "district",
            when(code.rlike("[0-9]"), left(code, lit(_POSTAL_PREFIX_LENGTH))),
        )
        .select(
            "id", *COORDINATE_FIELDS, place.alias("place"), contribution.alias("own")
        )
    )


def _find_best_regions(places_df: DataFrame) -> DataFrame:
    """Return the regions of the most informative location key for each ``place``.

    ``with_one`` uses keys with at least one example, and ``with_two`` keys with at least two.
    """
    key_cols = ["clue", "vagueness"]
    keys_df = places_df.select(
        "*", posexplode(_hash_location_keys(col("place"))).alias("vagueness", "clue")
    )
    keys_df = keys_df.filter(col("clue").isNotNull())
    gazetteer_df = (
        keys_df.filter(col("region").isNotNull())
        .groupBy(*key_cols, "region")
        .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        .transform(top_k_per_group, key_cols, [desc("rows"), desc("region")], 2, "rank")
        .groupBy(*key_cols)
        .agg(
            collect_list(struct("region", *_SUM_COLUMNS)).alias("regions"),
            F.sum("rows").alias("examples"),
        )
    )
    has_multiple = col("examples") > 1
    return (
        join_groups(keys_df.select("place", *key_cols), gazetteer_df, key_cols)
        .groupBy("place")
        .agg(
            min_by("regions", "vagueness").alias("with_one"),
            min_by("regions", when(has_multiple, col("vagueness"))).alias("with_two"),
        )
    )


def _leave_one_out(region: Column) -> Column:
    """Subtract the row's contribution from a region's sums. The result sorts by row count."""
    is_own_region = holds(region["region"] == col("own.region"))
    row_count, *vector = (
        (region[name] - when(is_own_region, col(f"own.{name}")).otherwise(0)).alias(
            name
        )
        for name in _SUM_COLUMNS
    )
    return struct(row_count, region["region"].alias("region"), *vector)


def _hash_location_keys(place: Column) -> Column:
    """Hash each location key of a place, returning null for keys with a missing field."""
    keys = ([place[field] for field in fields] for fields in _LOCATION_KEYS)
    hashes = (when(all_of(part != "" for part in key), xxhash64(*key)) for key in keys)
    global_fallback = lit(0)
    return array(*hashes, global_fallback)
