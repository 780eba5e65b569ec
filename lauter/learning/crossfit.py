"""Cross-fitted classifiers that produce out-of-fold predictions.

Rows are assigned to folds by a hash of their key. Each fold is scored by a model trained on the
other folds, so every score is held out and metrics can be computed directly from the result.
"""

import json
import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, avg, col, lit, pmod, xxhash64

from lauter.operators.joins import union_all
from lauter.operators.summaries import count_by
from lauter.sources.files import Location
from lauter.sources.scratch import checkpoint

log = logging.getLogger(__name__)

NUM_FOLDS = 4
_NO_FOLD = -1

T = TypeVar("T")


def assign_fold(*keys: str) -> Column:
    """Assign each row to a fold by hashing its key columns."""
    return pmod(xxhash64(*keys), NUM_FOLDS).alias("fold")


@dataclass(frozen=True)
class ModelSpec:
    """Training, post-processing and evaluation configuration for a model.

    ``settings`` are passed to ``LogisticRegression``. ``present`` converts rows with the class
    probability array ``chances`` into the job's output. ``assess`` computes metrics on that output.
    """

    width: int
    classes: int
    settings: Mapping[str, object]
    present: Callable[[DataFrame], DataFrame]
    assess: Callable[[DataFrame], dict]


class CrossFitModel:
    """One logistic regression per fold, stored with evaluation metrics at ``path``.

    The first use trains the model; later uses only score. To retrain, use a new path. Writing
    ``model.json`` commits the model, so an interrupted training run never exposes a partial one.

    Input rows need a ``fold``, a ``features`` vector and a zero-based ``label`` (null if unknown).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self._card = self.root / "model.json"

    def apply(self, df: DataFrame, spec: ModelSpec) -> DataFrame:
        """Score ``df`` with the stored model, first training it on ``df`` if none exists."""
        if self._card.exists():
            return spec.present(self._score(df, self._read_card()["folder"]))
        model_dir = f"folds-{uuid4().hex[:8]}"
        self._train(df, spec, model_dir)
        result_df = checkpoint(spec.present(self._score(df, model_dir)))
        metrics = spec.assess(result_df)
        log.info("held-out quality of %s: %s", self.root.path, metrics)
        self._card.publish_text(
            json.dumps({"folder": model_dir, "held_out": metrics}, indent=1)
        )
        return result_df

    def report(self) -> dict:
        """Return the held-out metrics recorded at training time."""
        return self._read_card()["held_out"]

    def _train(self, df: DataFrame, spec: ModelSpec, model_dir: str) -> None:
        """Fit and save one model per fold.

        Examples are deduplicated and weighted by their count, so the cost of each optimiser
        iteration scales with the number of distinct examples. One all-zero example per class is
        added so that training yields a usable model even if some or all classes have no examples.
        """
        prior_df = self.spark.range(spec.classes, numPartitions=1).select(
            lit(_NO_FOLD).alias("fold"),
            array_to_vector(array_repeat(lit(0.0), spec.width)).alias("features"),
            col("id").cast("double").alias("label"),
        )
        labelled_df = df.filter(col("label").isNotNull()).select(*prior_df.columns)
        train_df = checkpoint(count_by(labelled_df.union(prior_df), prior_df.columns))

        def fit_fold(fold: int) -> None:
            estimator = LogisticRegression(weightCol="count", **spec.settings)
            estimator.fit(train_df.filter(col("fold") != fold)).save(
                self._path(model_dir, fold)
            )

        self._for_each_fold(fit_fold)

    def _score(self, df: DataFrame, model_dir: str) -> DataFrame:
        def score_fold(fold: int) -> DataFrame:
            model = LogisticRegressionModel.load(self._path(model_dir, fold))
            scored_df = model.transform(df.filter(col("fold") == fold))
            return scored_df.select(
                *df.columns, vector_to_array("probability").alias("chances")
            )

        return union_all(self._for_each_fold(score_fold))

    def _read_card(self) -> dict:
        return json.loads(self._card.read_bytes())

    def _path(self, model_dir: str, fold: int) -> str:
        return (self.root / model_dir / f"without-fold-{fold}").path

    def _for_each_fold(self, func: Callable[[int], T]) -> list[T]:
        with ThreadPoolExecutor(NUM_FOLDS) as pool:
            return list(
                pool.map(inheritable_thread_target(self.spark)(func), range(NUM_FOLDS))
            )


def ranking_quality(scored: DataFrame, outcome: str, score: str) -> dict:
    """Compute ROC AUC and calibration of ``score`` on rows with a non-null boolean ``outcome``."""
    eval_df = scored.filter(col(outcome).isNotNull()).select(
        col(outcome).cast("double").alias("label"), col(score).alias("rawPrediction")
    )
    count, pos_rate, mean = eval_df.agg(
        F.count("*"), avg("label"), avg("rawPrediction")
    ).first()
    auc = (
        BinaryClassificationEvaluator().evaluate(eval_df)
        if count and 0 < pos_rate < 1
        else None
    )
    return {
        "examples": count,
        "positive_share": pos_rate,
        "mean_score": mean,
        "area_under_roc": auc,
    }
