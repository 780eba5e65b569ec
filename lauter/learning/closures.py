"""Closure risk prediction for active breweries."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from lauter.functions.geo import has_valid_coordinates
from lauter.functions.listings import is_active, is_closed
from lauter.functions.text import is_filled
from lauter.learning.crossfit import (
    CrossFitModel,
    ModelSpec,
    assign_fold,
    ranking_quality,
)
from lauter.learning.features import facts, hash_terms
from lauter.schemas import STATE_KEY

_NUM_FEATURES = 2**12


def score_closure_risk(
    silver: DataFrame, later: DataFrame, model: CrossFitModel
) -> DataFrame:
    """Predict the closure ``risk`` of each active silver row, training ``model`` if needed.

    ``later`` holds at most one raw record per id from a later snapshot. It supplies only the label,
    ``later_closed``, which avoids leakage: every feature was known when silver was written.
    """
    labels_df = later.select("id", is_closed().alias("later_closed"))
    terms = facts(
        type=col("brewery_type"),
        country=col("country"),
        state=concat_ws("/", *STATE_KEY),
        located=has_valid_coordinates(),
        has_address=is_filled("address"),
        has_city=is_filled("city"),
        has_postal_code=is_filled("postal_code"),
    )
    label = col("later_closed").cast("double")
    features_df = (
        silver.filter(is_active())
        .join(labels_df, "id", "left")
        .select(
            "id",
            "later_closed",
            assign_fold("id"),
            label.alias("label"),
            terms.alias("terms"),
        )
        .transform(hash_terms, _NUM_FEATURES)
    )
    spec = ModelSpec(
        width=_NUM_FEATURES,
        classes=2,
        settings={"regParam": 0.001, "standardization": False, "maxIter": 20},
        present=_select_risk_scores,
        assess=partial(ranking_quality, outcome="later_closed", score="risk"),
    )
    return model.apply(features_df, spec)


def _select_risk_scores(scored: DataFrame) -> DataFrame:
    return scored.select("id", "later_closed", col("chances")[1].alias("risk"))
