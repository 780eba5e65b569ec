"""Fuzzy matching of listing names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lower

from lauter.functions.columns import all_of, holds
from lauter.operators.similarity import edit_distance_pairs, trigram_similarity_pairs
from lauter.schemas import CITY_KEY, STATE_KEY

MAX_EDIT_DISTANCE = 2

# Shorter names are not compared, as any two of them are only a few edits apart.
MIN_NAME_LENGTH = 5


def misspelt_twins(silver: DataFrame, max_edits: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Return same-city listing pairs with names at most ``max_edits`` apart, ignoring case."""
    has_city = all_of(col(column) != "" for column in CITY_KEY)
    name = lower("name")
    listings = silver.filter(has_city & (length(name) >= MIN_NAME_LENGTH))
    pairs = edit_distance_pairs(
        listings.select("id", "name", "postal_code", *CITY_KEY),
        "id",
        CITY_KEY,
        name,
        max_edits,
    )
    return pairs.select(
        col("a.id").alias("id_a"),
        col("b.id").alias("id_b"),
        col("score").alias("edits"),
        holds(col("a.postal_code") == col("b.postal_code")).alias("same_postal_code"),
    )


def similar_names(silver: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return same-state listing pairs whose names meet the trigram similarity ``threshold``."""
    listings = silver.select("id", "name", *STATE_KEY)
    return trigram_similarity_pairs(
        listings, "id", STATE_KEY, lower("name"), threshold
    ).select(
        col("a.id").alias("id_a"),
        col("b.id").alias("id_b"),
        col("score").alias("similarity"),
    )
