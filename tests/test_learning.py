"""Tests for held-out model quality and the absence of target leakage."""

import statistics
from collections import Counter

import numpy as np
import pytest

from lauter.learning import queries
from lauter.learning.closures import score_closure_risk
from lauter.learning.crossfit import CrossFitModel
from lauter.learning.duplicates import get_latest_verdicts, score_matches
from lauter.learning.positions import estimate_positions
from lauter.learning.surprise import surprise_scores
from lauter.learning.types import predict_types
from lauter.schemas import OPERATING_TYPES, VERDICT_SCHEMA
from lauter.sources.tables import local_table
from tests.support import (
    START_TIME,
    brewery,
    create_bronze_tables,
    record,
    create_silver_df,
    values,
)


@pytest.fixture
def new_model(spark, tmp_path_factory):
    return lambda: CrossFitModel(spark, str(tmp_path_factory.mktemp("model")))


def area_under_roc(rows: list[tuple]) -> float:
    positives = np.array([score for label, score in rows if label is True])
    negatives = np.array([score for label, score in rows if label is False])
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def test_type_prediction_beats_majority_class_baseline(spark, data_root):
    rows = queries.predict_brewery_type(spark, f"{data_root}/sf0.01").collect()
    assert len({row.id for row in rows}) == len(rows)
    assert all(
        row.predicted_type in OPERATING_TYPES and 0 <= row.confidence <= 1
        for row in rows
    )
    labeled_rows = [row for row in rows if row.known_type]
    correct_count = sum(row.known_type == row.predicted_type for row in labeled_rows)
    majority_count = max(Counter(row.known_type for row in labeled_rows).values())
    assert (correct_count - majority_count) / len(labeled_rows) >= 0.08


def test_type_prediction_has_no_target_leakage(spark, new_model):
    other_records = [
        record(str(n), name=f"Kiln {n % 2}", brewery_type=("bar", "nano")[n % 2])
        for n in range(40)
    ]
    results = []
    for brewery_type in (" BAR ", "large"):
        model = new_model()
        records_df = create_bronze_tables(
            spark,
            {1: [record("x", name=None, brewery_type=brewery_type), *other_records]},
        ).rows
        results.append(predict_types(records_df, model).filter("id = 'x'").first())
    assert [row.known_type for row in results] == ["bar", "large"]
    assert results[0].predicted_type == results[1].predicted_type
    assert results[0].confidence == pytest.approx(results[1].confidence)
    assert model.report() == {"examples": 41, "accuracy": 40 / 41, "baseline": 20 / 41}


def test_closure_risk_meets_auc_threshold_and_is_calibrated(spark, data_root):
    risks = values(
        queries.closure_risk(spark, f"{data_root}/sf0.1"), "later_closed", "risk"
    )
    assert all(0 <= risk <= 1 for _, risk in risks)
    assert area_under_roc(risks) >= 0.65
    errors = [risk - closed for closed, risk in risks if closed is not None]
    assert abs(statistics.mean(errors)) <= 0.02


def test_closure_risk_has_no_target_leakage(spark, new_model):
    silver_df = create_silver_df(
        spark, [*map(brewery, "abcdefgh"), brewery("shut", active_status="false")]
    )
    risks = []
    for brewery_type in ("micro", "Temporarily CLOSED"):
        later_records = [
            record("a", brewery_type=brewery_type),
            record("b", brewery_type=None),
            *map(record, "def"),
        ]
        risks.append(
            values(
                score_closure_risk(
                    silver_df,
                    create_bronze_tables(spark, {1: later_records}).rows,
                    new_model(),
                )
            )
        )
    assert [row[1] for row in risks[1]] == [
        True,
        None,
        None,
        False,
        False,
        False,
        None,
        None,
    ]
    assert risks[0][0][2] == pytest.approx(risks[1][0][2])


def test_duplicate_match_model_meets_auc_threshold(spark, data_root):
    scores_df = queries.duplicate_match_model(spark, f"{data_root}/sf0.01")
    assert area_under_roc(values(scores_df, "verdict", "match_probability")) >= 0.88


def test_keeps_latest_non_null_verdict_per_pair(spark):
    reviews = [
        ("a", "b", True),
        ("b", "a", False),
        ("a", "b", None),
        ("c", "a", None),
        ("a", "a", True),
    ]
    rows = (
        dict(zip(VERDICT_SCHEMA.names, (n, *row, START_TIME)))
        for n, row in enumerate(reviews)
    )
    verdicts_df = get_latest_verdicts(local_table(spark, rows, VERDICT_SCHEMA))
    assert values(verdicts_df) == [("a", "b", False), ("a", "c", None)]


def test_match_probability_is_symmetric(spark, new_model):
    location = {"address": "1 Lane", "latitude": 1.0, "longitude": 1.0}
    left = [{"name": f"Kiln {n}", **location} for n in range(20)]
    right = [{"name": f"Kiln {n}s" if n % 2 else "", "city": None} for n in range(20)]
    verdicts = [(f"a{n}", f"b{n}", n % 2 == 1) for n in range(20)] + [
        ("a0", "unlisted", True)
    ]
    pairs_df = spark.createDataFrame(
        verdicts, "id_a string, id_b string, verdict boolean"
    )
    scores = []
    for a, b in ((left, right), (right, left)):
        rows = [
            brewery(f"{prefix}{n}", **side[n])
            for prefix, side in (("a", a), ("b", b))
            for n in range(20)
        ]
        scored_df = score_matches(pairs_df, create_silver_df(spark, rows), new_model())
        scores.append(dict(values(scored_df, "id_a", "match_probability")))
    assert len(scores[0]) == 20
    assert scores[0] == pytest.approx(scores[1])


def test_coordinate_estimates_meet_error_thresholds(spark, data_root):
    rows = queries.estimate_coordinates(spark, f"{data_root}/sf0.01").collect()
    assert all(abs(row.estimated_latitude) <= 90 for row in rows)
    assert all(row.located == (row.error_km is not None) for row in rows)
    errors_km = np.array([row.error_km for row in rows if row.located])
    assert np.median(errors_km) < 10
    assert (errors_km < 50).mean() >= 0.8


def test_coordinate_estimates_exclude_own_row_and_ignore_outliers(spark):
    def collect_estimates(*rows: dict) -> dict:
        return {
            row[0]: row[2:4]
            for row in estimate_positions(create_silver_df(spark, rows)).collect()
        }

    def brewery_at(brewery_id: str, latitude: float, longitude: float) -> dict:
        return brewery(brewery_id, latitude=latitude, longitude=longitude)

    no_location = brewery("nowhere", city=None, state=None, country=None)
    estimates = collect_estimates(
        brewery_at("east", 5, 179.99),
        brewery_at("west", 5, -179.99),
        brewery_at("stray", -60, 3),
        no_location,
    )
    assert np.abs(estimates["stray"]) == pytest.approx((5, 180), abs=0.02)
    single_point_estimates = collect_estimates(brewery_at("only", 5, 6), no_location)
    assert single_point_estimates == {
        "only": (None, None),
        "nowhere": pytest.approx((5, 6), abs=0.001),
    }
    neighbors = [brewery_at(str(n), 50 + n / 1000, 10) for n in range(5)]
    assert (
        collect_estimates(*neighbors, brewery_at("x", 50, 10))["x"]
        == collect_estimates(*neighbors, brewery_at("x", -50, 10))["x"]
    )
    assert collect_estimates(*neighbors, brewery_at("x", -50, 10))[
        "2"
    ] == pytest.approx((50.002, 10), abs=0.001)


def test_injected_anomalies_score_highest(spark):
    # The phone numbers are synthetic test data.
    normal_fields = {
        "latitude": "50.1",
        "longitude": "10.2",
        "phone": "555-0100",
        "postal_code": "12345",
    }
    anomalies = {
        "position_in_state": {"latitude": "10.2", "longitude": "50.1"},
        "phone_format": {"phone": "call us"},
        "type_spelling": {"brewery_type": "mirco"},
        "name_symbols": {"name": "Kil�"},
    }
    records = [record(f"{n:x}", **normal_fields) for n in range(100)]
    records += [
        record(f"f{n:02x}", **normal_fields | anomaly)
        for n, anomaly in enumerate(anomalies.values())
    ]
    scores_df = surprise_scores(create_bronze_tables(spark, {1: records}).rows)
    assert scores_df.count() == len(records)
    flagged_rows = values(scores_df.filter("score > 0"), "id", "oddest_trait")
    assert [feature for _, feature in flagged_rows] == list(anomalies)
