"""Suggested corrections for common data errors. Stored data is never modified."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, levenshtein, lit, struct, when

from lauter.functions.listings import clean_type
from lauter.functions.text import is_filled
from lauter.operators.joins import join_groups
from lauter.operators.summaries import most_frequent_value, count_by, reaggregate_counts
from lauter.quality.validation import is_in_state, with_known_areas
from lauter.schemas import BREWERY_TYPES, COORDINATE_FIELDS

_POSTAL_KEY = ("country", "postal_code")


def repair_coordinates(silver: DataFrame, places: DataFrame) -> DataFrame:
    """Suggest coordinate swaps or sign flips that move out-of-state breweries into their state.

    ``slip`` holds the error type. If several corrections match, the simplest one takes
    precedence.
    """
    lat, lon = map(col, COORDINATE_FIELDS)
    corrections = {
        "swapped": (lon, lat),
        "latitude_sign": (-lat, lon),
        "longitude_sign": (lat, -lon),
        "both_signs": (-lat, -lon),
    }
    candidates = (
        when(is_in_state(*coordinates), _repair_candidate(error_type, *coordinates))
        for error_type, coordinates in corrections.items()
    )
    return (
        with_known_areas(silver.filter(lat.isNotNull() & lon.isNotNull()), places)
        .filter(~is_in_state(lat, lon))
        .withColumn("repair", coalesce(*candidates))
        .filter(col("repair").isNotNull())
        .select("id", *COORDINATE_FIELDS, "repair.*")
    )


def repair_types(records: DataFrame, max_edits: int = 2) -> DataFrame:
    """Count ``records`` per undocumented brewery type and suggest the closest known type, if any.

    The edit distance must be under half the known type's length, to avoid false short-word matches.
    """
    raw_counts = count_by(records, ["brewery_type"], into="records")
    candidates = []
    for known_type in BREWERY_TYPES:
        edit_distance = levenshtein(
            "brewery_type", lit(known_type), min(max_edits, (len(known_type) - 1) // 2)
        )
        candidate = struct(
            edit_distance.alias("edits"), lit(known_type).alias("suggested_type")
        )
        candidates.append(when(edit_distance >= 0, candidate))
    return (
        reaggregate_counts(raw_counts, {"brewery_type": clean_type()}, ["records"])
        .filter(~col("brewery_type").isin(*BREWERY_TYPES))
        .withColumn("closest", least(*candidates))
        .select("brewery_type", "records", "closest.suggested_type", "closest.edits")
    )


def repair_cities(silver: DataFrame) -> DataFrame:
    """Suggest missing cities by majority vote among breweries sharing a country and postal code.

    ``votes`` counts the breweries with the suggested city, and ``share`` is their fraction of those
    with any city. No suggestion is made without a strict majority.
    """
    with_postal_key = silver.filter(is_filled("country") & is_filled("postal_code"))
    majority_cities = (
        count_by(with_postal_key.filter(is_filled("city")), [*_POSTAL_KEY, "city"])
        .groupBy(*_POSTAL_KEY)
        .agg(
            most_frequent_value("city", "count").alias("suggested_city"),
            F.max("count").alias("votes"),
            (F.max("count") / F.sum("count")).alias("share"),
        )
        .filter(col("share") > 0.5)
    )
    without_city = with_postal_key.filter(~is_filled("city")).select("id", *_POSTAL_KEY)
    return join_groups(without_city, majority_cities, _POSTAL_KEY)


def _repair_candidate(error_type: str, latitude: Column, longitude: Column) -> Column:
    return struct(
        lit(error_type).alias("slip"),
        latitude.alias("repaired_latitude"),
        longitude.alias("repaired_longitude"),
    )
