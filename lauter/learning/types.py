"""Predict brewery types to impute missing values and flag suspect labels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    count,
    count_if,
    element_at,
    lit,
    when,
)

from lauter.functions.listings import clean_place, clean_type
from lauter.functions.text import fold_accents, is_filled, split_words
from lauter.learning.crossfit import CrossFitModel, ModelSpec, assign_fold
from lauter.learning.features import facts, hash_terms
from lauter.schemas import OPERATING_TYPES

_NUM_FEATURES = 2**12
_OPTIONAL_FIELDS = ("address_1", "latitude", "phone", "website_url")


def predict_types(records: DataFrame, model: CrossFitModel) -> DataFrame:
    """Return a ``predicted_type`` for raw records (one per id), training ``model`` if needed.

    Records with a known operating type are the training examples. Name tokens carry most of the
    signal; the presence of optional fields adds a little more.
    """
    types = lit(list(OPERATING_TYPES))
    known_type = when(clean_type().isin(*OPERATING_TYPES), clean_type())
    presence_flags = {field: is_filled(field) for field in _OPTIONAL_FIELDS}
    categorical_terms = facts(country=clean_place("country"), **presence_flags)
    features_df = records.select(
        "id",
        assign_fold("id"),
        known_type.alias("known_type"),
        (array_position(types, known_type) - 1).cast("double").alias("label"),
        concat(split_words(fold_accents("name")), categorical_terms).alias("terms"),
    ).transform(hash_terms, _NUM_FEATURES)

    spec = ModelSpec(
        width=_NUM_FEATURES,
        classes=len(OPERATING_TYPES),
        settings={"regParam": 0.002, "standardization": False, "maxIter": 12},
        present=_select_predicted_types,
        assess=_evaluate_accuracy,
    )
    return model.apply(features_df, spec)


def _select_predicted_types(scored: DataFrame) -> DataFrame:
    best_index = array_position("chances", array_max("chances")).cast("int")
    return scored.select(
        "id",
        "known_type",
        element_at(lit(list(OPERATING_TYPES)), best_index).alias("predicted_type"),
        array_max("chances").alias("confidence"),
    )


def _evaluate_accuracy(predictions: DataFrame) -> dict:
    """Compute accuracy and the majority-class baseline on the labelled examples."""
    type_counts = (
        predictions.filter(col("known_type").isNotNull())
        .groupBy("known_type")
        .agg(
            count("*").alias("examples"),
            count_if(col("known_type") == col("predicted_type")).alias("hits"),
        )
        .collect()
    )
    num_examples = sum(row.examples for row in type_counts)
    if not num_examples:
        return {"examples": 0, "accuracy": None, "baseline": None}
    return {
        "examples": num_examples,
        "accuracy": sum(row.hits for row in type_counts) / num_examples,
        "baseline": max(row.examples for row in type_counts) / num_examples,
    }
