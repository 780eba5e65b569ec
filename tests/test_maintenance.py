"""Upserts, partition refreshes, incremental counts, compaction, backfills and the quality gate."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lauter.errors import EmptySnapshotError, VerificationError
from lauter.plans import compaction
from lauter.plans.backfill import Backfill
from lauter.plans.gate import QualityGate, Thresholds
from lauter.plans.gold import breweries_by_type_country
from lauter.plans.incremental import (
    TypeCountsTable,
    advance_type_counts,
    compare_partitions,
    refresh_partitions,
    update_type_counts,
    upsert_silver,
)
from lauter.plans.silver import SilverTable
from lauter.sources import versioned
from lauter.sources.bronze import BronzeStore
from lauter.sources.versioned import VersionedTable
from tests.support import (
    assert_tables_equal,
    brewery,
    create_bronze_tables,
    list_parquet_files,
    record,
    create_silver_df,
    stopping,
    values,
)


@pytest.fixture
def silver(spark, tmp_path):
    return SilverTable(spark, f"{tmp_path}/silver")


def test_upsert_reports_actions_and_is_idempotent(spark, silver):
    stored = [brewery("same", latitude=math.nan), brewery("moved"), brewery("spoilt")]
    silver.replace(create_silver_df(spark, stored))
    incoming = [
        record("same", city="Ford", latitude="NaN"),
        record("moved", state="South"),
        record("spoilt", name=None),
        record("new"),
    ]
    bronze = create_bronze_tables(spark, {1: incoming})
    with stopping(SilverTable, "commit"):
        upsert_silver(bronze, silver)
    assert_tables_equal(silver.read(), create_silver_df(spark, stored))

    assert values(upsert_silver(bronze, silver), "id", "state", "city", "action") == [
        ("moved", "south", None, "updated"),
        ("new", "north", None, "inserted"),
        ("same", "north", "ford", "unchanged"),
        ("spoilt", "north", "ford", "retained"),
    ]
    first_upsert_df = silver.read()
    assert set(values(upsert_silver(bronze, silver), "action")) == {
        ("unchanged",),
        ("retained",),
    }
    empty_upsert_df = upsert_silver(create_bronze_tables(spark, {2: []}), silver)
    assert set(values(empty_upsert_df, "action")) == {("retained",)}
    assert_tables_equal(silver.read(), first_upsert_df)


def test_refresh_writes_only_changed_partitions(spark, silver):
    silver.replace(
        create_silver_df(
            spark, [brewery(s, state=s) for s in ("same", "edited", "gone")]
        )
    )
    (unchanged_file,) = [
        file for file in silver.read().inputFiles() if "state=same" in file
    ]
    incoming = [
        record("same", state="same", city="Ford"),
        record("edited", state="edited"),
    ]
    bronze = create_bronze_tables(spark, {1: [*incoming, record("new", state=" ")]})
    with pytest.raises(EmptySnapshotError):
        refresh_partitions(create_bronze_tables(spark, {1: []}), silver)
    with stopping(SilverTable, "commit"):
        refresh_partitions(bronze, silver)

    comparison = refresh_partitions(bronze, silver)
    assert values(comparison, "state", "old_rows", "new_rows", "action") == [
        (None, 0, 1, "added"),
        ("edited", 1, 1, "rewritten"),
        ("gone", 1, 0, "dropped"),
        ("same", 1, 1, "untouched"),
    ]
    assert values(silver.read(), "id", "city") == [
        ("edited", None),
        ("new", None),
        ("same", "ford"),
    ]
    assert unchanged_file in silver.read().inputFiles()
    version = silver.current()
    assert set(values(refresh_partitions(bronze, silver), "action")) == {("untouched",)}
    assert silver.current() == version


@pytest.mark.parametrize(
    ("old", "new", "action"),
    [
        ({"latitude": 1.0}, {"longitude": 1.0}, "rewritten"),
        ({"postal_code": None}, {"postal_code": ""}, "rewritten"),
        ({"address": "ab", "city": "c"}, {"address": "a", "city": "bc"}, "rewritten"),
        (
            {"latitude": 0.0, "longitude": math.nan},
            {"latitude": -0.0, "longitude": math.nan},
            "untouched",
        ),
    ],
)
def test_partitions_are_compared_value_by_value(spark, old, new, action):
    dfs = (create_silver_df(spark, [brewery("a", **columns)]) for columns in (old, new))
    assert values(compare_partitions(*dfs), "action") == [(action,)]


def test_incremental_count_update_is_idempotent(spark, tmp_path):
    old_df = create_silver_df(
        spark,
        [brewery("stays"), brewery("moves", brewery_type="nano"), brewery("goes")],
    )
    new_df = create_silver_df(
        spark,
        [brewery("stays", name="New"), brewery("moves"), brewery("x", country="")],
    )
    counts = TypeCountsTable(spark, str(tmp_path))
    counts.replace(breweries_by_type_country(old_df))
    assert values(update_type_counts(counts, old_df, new_df, "day 1")) == [
        ("micro", None, 0, 1, 0, 1),
        ("micro", "vale", 2, 1, 1, 2),
        ("nano", "vale", 1, 0, 1, 0),
    ]
    update_type_counts(counts, old_df, new_df, "day 1")
    assert_tables_equal(counts.read(), breweries_by_type_country(new_df))


@pytest.fixture
def fragmented(spark, silver):
    sizes = {"huge": 95, "full": 20, "small": 3, None: 11}
    rows = [
        brewery(f"{state}{n}", state=state)
        for state in sizes
        for n in range(sizes[state])
    ]
    for batch in range(3):
        silver.append(create_silver_df(spark, rows[batch::3]), snapshot="kept")
    yield silver
    assert_tables_equal(silver.read(), create_silver_df(spark, rows))


def test_compaction_minimizes_file_count(fragmented):
    report = compaction.compact(fragmented, rows_per_file=10)
    assert values(report, "state", "row_count", "files_before", "files_after") == [
        (None, 11, 3, 2),
        ("full", 20, 3, 2),
        ("huge", 95, 3, 10),
        ("small", 3, 3, 1),
    ]
    (data_path,) = fragmented.data_paths()
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(Path(data_path))
        )
        == 10
    )
    assert len(list_parquet_files(fragmented.plain.path)) == 15
    assert fragmented.note("snapshot") == "kept"


def test_compaction_that_loses_rows_is_not_published(fragmented, monkeypatch):
    assign_files = compaction._assign_files
    monkeypatch.setattr(
        compaction,
        "_assign_files",
        lambda *args: assign_files(*args).filter("id <> 'full0'"),
    )
    with pytest.raises(VerificationError):
        compaction.compact(fragmented, rows_per_file=10)


def test_restarted_backfill_processes_only_missing_snapshots(spark, tmp_path, caplog):
    bronze = create_bronze_tables(
        spark, {1: [record("a")], 2: [], 3: [record("a"), record("b")]}
    )
    backfill = Backfill(bronze, str(tmp_path), snapshots_per_job=1)
    with stopping(VersionedTable, "append", after_calls=1):
        backfill.run()
    assert len(list_parquet_files(tmp_path)) == 1
    for _ in range(2):
        assert values(backfill.run(), "object_key", "count") == [
            ("breweries_1", 1),
            ("breweries_3", 2),
        ]
    assert len(list_parquet_files(tmp_path)) == 4
    assert "skipping breweries_2" in caplog.text


def test_quality_gate_thresholds_are_inclusive():
    evaluate = Thresholds().judge
    assert [evaluate(100, 85, 0), evaluate(100, 84, 0)] == [
        "published",
        "too_many_rejects",
    ]
    assert [evaluate(80, 80, 100), evaluate(79, 79, 100)] == ["published", "shrunk"]


def test_rejected_snapshots_leave_silver_unchanged(spark, silver, tmp_path):
    records = [record(str(n)) for n in range(10)]
    QualityGate(create_bronze_tables(spark, {1: records}), str(tmp_path)).publish(
        silver
    )
    version = silver.current()

    snapshots = {
        1: records,
        2: [],
        3: records[:7],
        4: records[:7],
        5: records + [record(None)] * 5,
    }
    gate = QualityGate(create_bronze_tables(spark, snapshots), str(tmp_path))
    assert set(values(gate.publish(silver), "serving_key")) == {("breweries_1",)}
    assert silver.current() == version
    alerts = values(gate.alerts.read(), "object_key", "verdict")
    assert [verdict for _, verdict in alerts] == [
        "empty",
        "shrunk",
        "shrunk",
        "too_many_rejects",
    ]

    QualityGate(
        create_bronze_tables(spark, snapshots | {6: records[:8]}), str(tmp_path)
    ).publish(silver)
    assert silver.read().count() == 8


def test_quality_gate_skips_corrupt_snapshots(spark, silver, tmp_path):
    store = BronzeStore(spark, f"{tmp_path}/bronze")
    store.import_tables(
        create_bronze_tables(spark, {day: [record(f"day {day}")] for day in (1, 2)})
    )
    # Simulate corruption with an empty part file and truncated JSON.
    next(tmp_path.glob("bronze/data/*/*breweries_1/part-*")).write_text("")
    (tmp_path / "bronze/breweries_3").write_text('[{"id": "cut off"')
    verdicts = QualityGate(store, f"{tmp_path}/gate").publish(silver)
    assert values(verdicts, "object_key", "verdict", "serving_key") == [
        ("breweries_1", "damaged", None),
        ("breweries_2", "published", "breweries_2"),
        ("breweries_3", "damaged", "breweries_2"),
    ]
    assert values(silver.read(), "id") == [("day 2",)]


@pytest.mark.parametrize("update", [upsert_silver, refresh_partitions])
def test_updates_keep_transliterated_table_in_ascii(spark, tmp_path, update):
    silver = SilverTable(spark, str(tmp_path), transliterate=True)
    update(create_bronze_tables(spark, {1: [record("a", name="Пиво")]}), silver)
    assert values(silver.read(), "name") == [("Pivo",)]


def test_later_jobs_use_stored_transliteration_setting(spark, silver, tmp_path):
    silver.replace(
        create_silver_df(spark, [brewery("old", state="αττική", country="ελλάς")])
    )
    snapshots = {n: [record(str(n), state="Αττική", country="Ελλάς")] for n in (1, 2)}
    upsert_silver(
        create_bronze_tables(spark, {1: snapshots[1]}),
        SilverTable(spark, silver.plain.path, True),
    )
    upsert_silver(create_bronze_tables(spark, snapshots), silver)
    assert values(silver.read(), "state", "country") == [("attike", "ellas")] * 3

    counts = TypeCountsTable(spark, f"{tmp_path}/counts")
    advance_type_counts(
        counts,
        create_bronze_tables(spark, snapshots),
        silver.read(),
        silver.transliterate,
    )
    assert values(counts.read()) == [("micro", "ellas", 1)]


def test_upsert_writes_only_changed_partitions(spark, silver, tmp_path):
    stored = {"same": "calm", "moves": "left", "stays": "left", "there": "entered"}
    silver.replace(
        create_silver_df(
            spark, [brewery(key, state=state) for key, state in stored.items()]
        )
    )
    incoming = [
        record("same", state="calm", city="Ford"),
        record("moves", state="entered"),
    ]
    bronze = create_bronze_tables(spark, {1: incoming})
    files_before = list_parquet_files(tmp_path)
    upsert_silver(bronze, silver)
    files_after = list_parquet_files(tmp_path)
    assert {file.parent.name for file in files_after - files_before} == {
        "state=left",
        "state=entered",
    }
    assert dict(values(silver.read(), "id", "state")) == stored | {"moves": "entered"}
    upsert_silver(bronze, silver)
    assert list_parquet_files(tmp_path) == files_after


def test_compaction_skips_already_compact_partitions(spark, silver, tmp_path):
    silver.append(create_silver_df(spark, [brewery("a"), brewery("b", state="calm")]))
    silver.append(create_silver_df(spark, [brewery("c")]))
    files_before = list_parquet_files(tmp_path)
    compaction.compact(silver)
    files_after = list_parquet_files(tmp_path)
    assert {file.parent.name for file in files_after - files_before} == {"state=north"}
    assert len(list_parquet_files(silver.plain.path)) == 2
    compaction.compact(silver)
    assert list_parquet_files(tmp_path) == files_after


def test_changed_partitions_are_replaced_in_bulk_above_limit(
    spark, silver, monkeypatch
):
    monkeypatch.setattr(versioned, "_MOST_SINGLE_PARTITIONS", 0)
    for key in "ab":
        silver.append(create_silver_df(spark, [brewery(key)]))
    compaction.compact(silver)
    assert len(silver.read().inputFiles()) == 1
    bronze = create_bronze_tables(spark, {1: [record("c")]})
    assert values(upsert_silver(bronze, silver), "id") == list(zip("abc"))
    refresh_partitions(bronze, silver)
    assert values(silver.read(), "id") == [("c",)]
