"""Duplicate listing classifier trained on manually reviewed pairs."""

from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    exp,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_substr,
    struct,
    when,
    zeroifnull,
)

from lauter.functions.geo import great_circle_km, has_valid_coordinates
from lauter.functions.text import empty_to_null, jaccard, trigrams_of, split_words
from lauter.learning.crossfit import (
    CrossFitModel,
    ModelSpec,
    assign_fold,
    ranking_quality,
)
from lauter.schemas import COORDINATE_FIELDS
from lauter.sources.scratch import checkpoint

_PAIR_KEY = ("id_a", "id_b")
_TEXT_COLUMNS = ("name", "brewery_type", "postal_code", "city", "state")
_DISTANCE_SCALES_KM = (0.1, 1.0, 10.0)


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return each unordered pair of distinct ids with its latest non-null ``verdict``, if any."""
    review_order = when(
        col("same_brewery").isNotNull(), struct("reviewed_at", "review_id")
    )
    return (
        verdicts_df.filter(col("id_a") != col("id_b"))
        .groupBy(
            least("id_a", "id_b").alias("id_a"), greatest("id_a", "id_b").alias("id_b")
        )
        .agg(max_by("same_brewery", review_order).alias("verdict"))
    )


def score_matches(
    pairs: DataFrame, silver: DataFrame, model: CrossFitModel
) -> DataFrame:
    """Predict a ``match_probability`` for each pair whose listings are both in silver.

    An untrained ``model`` is fitted on the pairs that have a ``verdict``. Unlabelled pairs are also
    scored, so new candidates can be passed with the training examples or separately later.
    """
    for side in "ab":
        listings_df = silver.select(
            col("id").alias(f"id_{side}"), struct("*").alias(side)
        )
        pairs = pairs.join(listings_df, f"id_{side}")
    pairs = pairs.withColumns({side: _normalize_listing(col(side)) for side in "ab"})
    # Impute null similarities as 0, with a missing-value indicator to distinguish a real 0.
    features = [
        feature.cast("double")
        for similarity in _build_similarity_features(col("a"), col("b"))
        for feature in (zeroifnull(similarity.cast("double")), similarity.isNull())
    ]
    features_df = checkpoint(
        pairs.select(
            *_PAIR_KEY,
            "verdict",
            assign_fold(*_PAIR_KEY),
            col("verdict").cast("double").alias("label"),
            array_to_vector(array(*features)).alias("features"),
        )
    )
    spec = ModelSpec(
        width=len(features),
        classes=2,
        settings={"regParam": 0.01, "maxIter": 12},
        present=_select_match_probabilities,
        assess=partial(ranking_quality, outcome="verdict", score="match_probability"),
    )
    return model.apply(features_df, spec)


def _select_match_probabilities(scored: DataFrame) -> DataFrame:
    return scored.select(
        *_PAIR_KEY, "verdict", col("chances")[1].alias("match_probability")
    )


def _normalize_listing(listing: Column) -> Column:
    """Build a silver row's comparison fields, with text lowercased and empty strings as null."""
    texts = {
        name: empty_to_null(lower(listing[name]))
        for name in (*_TEXT_COLUMNS, "address")
    }
    fields = {
        "name_grams": trigrams_of(texts["name"]),
        "name_words": array_distinct(split_words(texts["name"])),
        "address_grams": trigrams_of(texts["address"]),
        "house_number": regexp_substr(texts["address"], lit(r"\d+")),
        "located": has_valid_coordinates(
            *(listing[field] for field in COORDINATE_FIELDS)
        ),
        **{field: listing[field] for field in COORDINATE_FIELDS},
        **texts,
    }
    return struct(*(column.alias(name) for name, column in fields.items()))


def _build_similarity_features(a: Column, b: Column) -> list[Column]:
    """Build symmetric similarity features for two normalised listings."""
    coordinates = [listing[field] for listing in (a, b) for field in COORDINATE_FIELDS]
    distance_km = when(a["located"] & b["located"], great_circle_km(*coordinates))
    return [
        *(
            jaccard(a[field], b[field])
            for field in ("name_grams", "name_words", "address_grams")
        ),
        *(a[field] == b[field] for field in (*_TEXT_COLUMNS, "house_number")),
        *(exp(-distance_km / scale) for scale in _DISTANCE_SCALES_KM),
    ]
