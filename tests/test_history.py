"""Tests for the incremental change feed, version history and quarantine tables."""

from datetime import timedelta
from unittest import mock

import pytest

from lauter.history.changes import (
    count_reverted_changes,
    diff_snapshots,
    update_change_feed,
)
from lauter.history.trends import follow_cohorts
from lauter.history.versions import VersionHistory
from lauter.quality.quarantine import quarantine_rejects
from lauter.sources.bronze import BronzeStore
from lauter.sources.timeline import Timeline
from tests.support import (
    START_TIME,
    create_bronze_tables,
    list_parquet_files,
    get_executed_plan,
    record,
    measure_shuffle_bytes,
    values,
)

RECORDS_BY_DAY = {
    1: [record("a"), record("b"), record("b", name="Second copy")],
    2: [record("a", state=" NORTH", phone="")],
    3: [],
    4: [record("a", name="Oast"), record("b")],
    5: [record("a", name="Oast"), record("b")],
}
ARRIVAL_SCENARIOS = [
    [(1, 2, 3, 4, 5)],
    [(1,), (1, 2), (1, 2, 3, 4), (1, 2, 3, 4, 5)],
    [(1, 4), (1, 2, 4, 5)],
]


def day(day_num: int):
    return START_TIME + timedelta(days=day_num)


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
def test_change_feed_is_independent_of_arrival_order(spark, tmp_path, arrivals):
    for available_days in arrivals:
        bronze = create_bronze_tables(
            spark, {day_num: RECORDS_BY_DAY[day_num] for day_num in available_days}
        )
        update_change_feed(bronze, str(tmp_path))
    files_before = list_parquet_files(tmp_path)
    assert values(update_change_feed(bronze, str(tmp_path))) == [
        ("breweries_2", "breweries_1", "a", "changed", "phone,state"),
        ("breweries_2", "breweries_1", "b", "removed", None),
        ("breweries_4", "breweries_2", "a", "changed", "name,phone,state"),
        ("breweries_4", "breweries_2", "b", "added", None),
    ]
    assert list_parquet_files(tmp_path) == files_before


def compute_snapshot_changes(spark, records_by_day):
    bronze = create_bronze_tables(spark, records_by_day)
    return diff_snapshots(Timeline(bronze, bronze.snapshots()))


def test_snapshot_diff_uses_one_shuffle_and_one_sort(spark):
    plan = get_executed_plan(
        compute_snapshot_changes(
            spark, {1: [record("a"), record("b")], 2: [record("a")]}
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_skips_id_prescan_for_json_snapshots(spark, tmp_path):
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    with mock.patch(
        "lauter.sources.timeline.gather_copies", side_effect=AssertionError
    ):
        feed_df = update_change_feed(store, f"{tmp_path}/feed")
    assert values(feed_df, "change") == [
        ("added",),
        ("changed",),
        ("changed",),
        ("removed",),
    ]


def test_skewed_id_is_deduplicated_before_shuffle(spark):
    base_records = [record(str(n)) for n in range(200)]
    duplicates = [record("0", phone=str(n)) for n in range(5000)]
    baseline_df = compute_snapshot_changes(spark, {1: base_records, 2: base_records})
    skewed_df = compute_snapshot_changes(
        spark, {1: base_records, 2: base_records + duplicates}
    )
    assert measure_shuffle_bytes(skewed_df) < 1.5 * measure_shuffle_bytes(baseline_df)
    assert skewed_df.collect() == []


@pytest.mark.parametrize("copies", [1, 200])
def test_snapshot_diff_compares_only_first_record_per_non_null_id(spark, copies):
    unchanged_records = [record(str(n)) for n in range(200)]
    ignored_records = [
        record("a", name="Later copy"),
        record(None, name="No id"),
    ] * copies
    records_by_day = {
        1: [*unchanged_records, record("a"), record(""), {"id": "bare"}, {}],
        2: [
            *unchanged_records,
            record("a", city=""),
            record("A"),
            record("A"),
            {"id": "bare"},
            *ignored_records,
        ],
    }
    assert values(
        compute_snapshot_changes(spark, records_by_day),
        "id",
        "change",
        "changed_fields",
    ) == [
        ("", "removed", None),
        ("A", "added", None),
        ("a", "changed", "city"),
    ]


@pytest.mark.parametrize("arrivals", ARRIVAL_SCENARIOS)
def test_version_history_is_independent_of_arrival_order(spark, tmp_path, arrivals):
    history = VersionHistory(spark, str(tmp_path))
    for available_days in arrivals:
        bronze = create_bronze_tables(
            spark, {day_num: RECORDS_BY_DAY[day_num] for day_num in available_days}
        )
        history.merge(bronze)
    version = history.current()
    history.merge(bronze)
    assert history.current() == version
    assert values(
        history.read(), "id", "version", "name", "valid_from", "valid_to"
    ) == [
        ("a", 1, "Kiln", day(1), day(4)),
        ("a", 2, "Oast", day(4), None),
        ("b", 1, "Kiln", day(1), day(2)),
        ("b", 2, "Kiln", day(4), None),
    ]
    assert values(history.as_of(day(2)), "id", "version") == [("a", 1)]
    assert values(history.as_of(day(4)), "id", "version") == [("a", 2), ("b", 2)]


def test_merge_does_not_rewrite_superseded_versions(spark, tmp_path):
    records_by_day = {
        day_num: [record("a", name=f"Name {day_num}")] for day_num in range(1, 5)
    }
    history = VersionHistory(spark, str(tmp_path))
    bronze = create_bronze_tables(spark, records_by_day)
    history.merge(bronze, bronze.snapshots()[:3])
    superseded_files = {
        file for file in history.read().inputFiles() if "is_latest=false" in file
    }
    history.merge(bronze)
    assert superseded_files and superseded_files < set(history.read().inputFiles())
    assert values(history.read(), "version", "name", "is_latest") == [
        (day_num, f"Name {day_num}", day_num == 4) for day_num in records_by_day
    ]


def test_change_counts_as_reverted_when_next_observation_restores_value(spark):
    records_by_day = {
        1: [record("glitch"), record("real")],
        2: [record("glitch", phone="1"), record("real", phone="1")],
        3: [record("real", phone="1")],
        4: [record("glitch")],
    }
    bronze = create_bronze_tables(spark, records_by_day)
    assert values(count_reverted_changes(Timeline(bronze, bronze.snapshots()))) == [
        ("breweries_2", "phone", 2, 1, 0.5),
        ("breweries_4", "phone", 1, 0, 0.0),
    ]


def test_relisted_brewery_stays_in_original_cohort(spark):
    bronze = create_bronze_tables(spark, RECORDS_BY_DAY)
    cohorts_df = follow_cohorts(Timeline(bronze, bronze.snapshots()))
    assert values(cohorts_df, "cohort", "age", "retention") == [
        ("breweries_1", age, retention)
        for age, retention in enumerate([1, 0.5, 0, 1, 1])
    ]
    assert values(cohorts_df.filter("age = 2"), "listed", "active") == [(0, 0)]


def test_no_record_is_quarantined_twice(spark, tmp_path):
    records_by_day = {
        1: [record("a", name=None, phone="1"), record("a")],
        2: [record(None, state=None)],
    }
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    for available_days in ((1,), (1, 2), (1, 2)):
        store.import_tables(
            create_bronze_tables(
                spark, {day_num: records_by_day[day_num] for day_num in available_days}
            )
        )
        rejects_df = quarantine_rejects(store, f"{tmp_path}/rejects")
    assert values(rejects_df, "reason", "missing_fields", "recoverable", "phone") == [
        ("duplicate", "", False, None),
        ("incomplete", "name", True, "1"),
        ("null_id", "id,state", False, None),
    ]
