"""Tests for the silver and gold jobs. The corrupt snapshots used here are synthetic."""

import pytest

from lauter.errors import (
    CorruptSnapshotError,
    EmptySnapshotError,
    SnapshotNotFoundError,
    TableNotFoundError,
    PartitionValueTooLongError,
)
from lauter.operators.queries import conform_schema
from lauter.plans.gold import run_gold
from lauter.plans.refresh import Lake
from lauter.plans.silver import SilverTable, run_silver
from tests.support import (
    append_rows,
    brewery,
    create_bronze_tables,
    record,
    create_silver_df,
    values,
)

RECORDS = [
    record(
        "a",
        name=" Café Süd ",
        brewery_type=" Micro ",
        state=" São Paulo ",
        latitude="-23.5",
    )
    | {"address_1": "Rua São João", "address_3": "Rear"},
    record("a", name="Later copy"),
    record("b", name=None),
    record("b", name="Complete but late"),
    record(None),
    record(
        "c", name="Weißbräu", brewery_type="CLOSED", state="Kärnten", latitude="n/a"
    ),
    record(
        "d", brewery_type="Enclosed", address_1="Hof 1", address_2="", address_3="Top"
    ),
    record("e", brewery_type="planning", state="Limburg", country="Belgium"),
    record("f", brewery_type="Café", state="LIMBURG", country="Netherlands"),
    record("g", state="  "),
]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def served(spark, lake):
    """Yield a lake with a populated silver table and assert on teardown that the table is unchanged."""
    lake.silver.replace(create_silver_df(spark, [brewery("old")]))
    yield lake
    assert values(lake.silver.read(), "id") == [("old",)]


def test_builds_silver_and_both_gold_marts_from_latest_snapshot(spark, lake):
    lake.silver.replace(create_silver_df(spark, [brewery("old", country="gone")]))
    lake.bronze.import_tables(
        create_bronze_tables(spark, {1: [record("older")], 2: RECORDS})
    )
    report = run_silver(lake.bronze, lake.silver)
    assert (report.rows_read, report.rows_kept) == (10, 6)
    columns = (
        "id",
        "name",
        "brewery_type",
        "active_status",
        "address",
        "state",
        "latitude",
    )
    assert values(lake.silver.read(), *columns) == [
        ("a", "Cafe Sud", "micro", "true", "Rua São João, Rear", "sao paulo", -23.5),
        ("c", "Weissbrau", "closed", "false", "", "karnten", None),
        ("d", "Kiln", "enclosed", "false", "Hof 1, , Top", "north", None),
        ("e", "Kiln", "planning", "true", "", "limburg", None),
        ("f", "Kiln", "café", "true", "", "limburg", None),
        ("g", "Kiln", "micro", "true", "", None, None),
    ]

    row_counts = run_gold(lake.silver, lake.gold)
    assert row_counts == {"breweries_by_type_country": 5, "top_states_active": 3}
    assert lake.gold.read("top_states_active").collect() == [
        ("limburg", 2),
        ("sao paulo", 1),
        (None, 1),
    ]
    assert ("micro", "vale", 2) in values(lake.gold.read("breweries_by_type_country"))


def test_silver_transliterates_to_ascii_when_enabled(spark, lake):
    bronze = create_bronze_tables(
        spark, {1: [record("a", name="Пиво 🍺", state="Αττική")]}
    )
    run_silver(bronze, SilverTable(spark, lake.silver.plain.path, transliterate=True))
    assert values(lake.silver.read(), "name", "state") == [("Pivo", "attike")]


@pytest.mark.parametrize("incomplete", [record(None), record("a", name=None)])
def test_silver_reports_row_counts_when_all_rows_are_dropped(spark, lake, incomplete):
    lake.bronze.import_tables(create_bronze_tables(spark, {1: [incomplete] * 2}))
    report = run_silver(lake.bronze, lake.silver)
    assert (report.rows_read, report.rows_kept) == (2, 0)
    assert set(run_gold(lake.silver, lake.gold).values()) == {0}


def test_silver_raises_when_snapshot_is_missing(served):
    with pytest.raises(SnapshotNotFoundError):
        run_silver(served.bronze, served.silver)


@pytest.mark.parametrize(
    ("text", "error"),
    [
        ("[]", EmptySnapshotError),
        ("", EmptySnapshotError),
        ('[{"id":"a"},{"id"', CorruptSnapshotError),
        ('[{"id":"a"}', CorruptSnapshotError),
        ('{"id":"a"}\n{"id"', CorruptSnapshotError),
        ('[{"id":"a"}]\n[{"id"', CorruptSnapshotError),
        ('[{"id":"a"}] [{"id":"b"}]', CorruptSnapshotError),
        ('[\n{"id":"a"}]\n[{"id":"b"}]', CorruptSnapshotError),
        ('{"id":"a"}{"id":"b"}', CorruptSnapshotError),
        ('{"id":"a"},{"id":"b"}', CorruptSnapshotError),
        ("<html>", CorruptSnapshotError),
    ],
)
def test_silver_rejects_empty_or_corrupt_file(served, tmp_path, text, error):
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze/breweries_1.json").write_text(text)
    with pytest.raises(error):
        run_silver(served.bronze, served.silver)


def test_silver_does_not_fall_back_when_latest_snapshot_is_empty(spark, served):
    served.bronze.import_tables(create_bronze_tables(spark, {1: RECORDS, 2: []}))
    with pytest.raises(EmptySnapshotError):
        run_silver(served.bronze, served.silver)


def test_silver_rejects_snapshot_with_missing_records(spark, served, tmp_path):
    served.bronze.import_tables(create_bronze_tables(spark, {1: RECORDS}))
    next((tmp_path / "bronze").rglob("part-*")).write_text("")
    with pytest.raises(CorruptSnapshotError, match="of its 10 records"):
        run_silver(served.bronze, served.silver)


def test_gold_raises_when_silver_table_is_missing(lake):
    with pytest.raises(TableNotFoundError):
        run_gold(lake.silver, lake.gold)


def test_partition_value_too_long_error_includes_record_id(spark, served):
    bronze = create_bronze_tables(
        spark, {1: [record("fine"), record("culprit", state="x" * 300)]}
    )
    with pytest.raises(PartitionValueTooLongError, match="culprit"):
        run_silver(bronze, served.silver)


def test_conform_schema_derives_status_and_parses_numbers_like_silver(spark, tmp_path):
    raw_values = [("CLOSED", "12d"), (" Micro", " 1.5 ")]
    rows = (
        record("a", brewery_type=brewery_type, latitude=latitude)
        for brewery_type, latitude in raw_values
    )
    append_rows(tmp_path, "bronze_records", rows)
    conformed_df = conform_schema(spark, str(tmp_path))
    assert values(conformed_df, "brewery_type", "active_status", "latitude") == [
        (" Micro", "true", 1.5),
        ("CLOSED", "false", None),
    ]
