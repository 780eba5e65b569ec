"""Machine learning jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lauter.learning.closures import score_closure_risk
from lauter.learning.crossfit import CrossFitModel
from lauter.learning.duplicates import get_latest_verdicts, score_matches
from lauter.learning.positions import estimate_and_report
from lauter.learning.surprise import surprise_scores
from lauter.learning.types import predict_types
from lauter.sources.bronze import BronzeTables
from lauter.sources.catalog import load_table
from lauter.sources.scratch import scratch_path
from lauter.sources.timeline import get_latest_snapshot_records


def predict_brewery_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and listed type of each brewery in the latest snapshot."""
    model = CrossFitModel(spark, scratch_path(spark, "type-model"))
    return predict_types(
        get_latest_snapshot_records(BronzeTables.load(spark, data_dir)), model
    )


def closure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active silver brewery's closure probability, training on the latest snapshot."""
    model = CrossFitModel(spark, scratch_path(spark, "closure-model"))
    silver_df = load_table(spark, data_dir, "silver_breweries")
    return score_closure_risk(
        silver_df,
        get_latest_snapshot_records(BronzeTables.load(spark, data_dir)),
        model,
    )


def duplicate_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each manually reviewed pair of listings is a duplicate."""
    model = CrossFitModel(spark, scratch_path(spark, "match-model"))
    pairs_df = get_latest_verdicts(load_table(spark, data_dir, "match_reviews"))
    return score_matches(
        pairs_df, load_table(spark, data_dir, "silver_breweries"), model
    )


def estimate_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brewery's coordinates from the other breweries."""
    return estimate_and_report(load_table(spark, data_dir, "silver_breweries"))


def unusual_record_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and most anomalous feature of each raw record."""
    return surprise_scores(load_table(spark, data_dir, "bronze_records"))
