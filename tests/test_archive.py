"""Tests for archiving superseded snapshots."""

import pytest
from pyspark.sql.functions import col, lit, nullif, udf

from lauter.errors import CorruptSnapshotError, SnapshotNotFoundError, VerificationError
from lauter.plans.archive import BronzeArchive
from lauter.sources.bronze import BronzeStore
from tests.support import create_bronze_tables, record, stopping, values

RECORDS_BY_DAY = {
    1: [record("b", city=""), record("a"), record("b"), record("a")],
    2: [],
    3: [record(None), record("a")],
    4: [record("newest")],
}


@pytest.fixture
def archive(spark, tmp_path):
    return BronzeArchive(
        BronzeStore(spark, f"{tmp_path}/bronze"), f"{tmp_path}/archive"
    )


def test_archiving_resumes_after_interruption_and_restores_exactly(spark, archive):
    store = archive.store
    store.import_tables(
        create_bronze_tables(spark, {day: RECORDS_BY_DAY[day] for day in (1, 2)})
    )
    with stopping(BronzeStore, "retire"):
        archive.take_superseded()
    store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    assert len(archive.take_superseded()) == 3 and archive.take_superseded() == []

    assert [snapshot.object_key for snapshot in store.objects()] == ["breweries_4"]
    assert (
        len(store.retired_paths()) == 2
        and store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY)) == []
    )
    assert archive.contents.read().count() == 4
    restored = [(row.id, row.city) for row in archive.restore("breweries_1").collect()]
    assert restored == [("b", ""), ("a", None), ("b", None), ("a", None)]
    assert archive.restore("breweries_2").collect() == []
    assert (
        values(archive.restore_all().filter("id = 'a'"), "first_seq.position")
        == [(100_001,)] * 3
    )
    with pytest.raises(SnapshotNotFoundError):
        archive.restore("breweries_4")


def test_snapshot_stays_in_bronze_when_verification_fails(spark, archive, monkeypatch):
    archive.store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    original_append = archive.contents.append
    monkeypatch.setattr(
        archive.contents, "append", lambda df: original_append(df.filter("id = 'a'"))
    )
    with pytest.raises(VerificationError):
        archive.take_superseded()
    assert len(archive.store.objects()) == 4 and archive.keys() == []


def test_each_record_is_read_from_bronze_once(spark, archive, monkeypatch):
    archive.store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    read_records = archive.store.records
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(name):
        read_count.add(1)
        return name

    name_col = count_reads.asNondeterministic()("name")
    monkeypatch.setattr(
        archive.store,
        "records",
        lambda snapshots: read_records(snapshots).withColumn("name", name_col),
    )
    archive.take_superseded()
    assert read_count.value == 6


@pytest.mark.parametrize(
    "table, damage",
    [
        ("contents", lambda df: df.withColumn("city", nullif("city", lit("")))),
        ("contents", lambda df: df.union(df)),
        ("entries", lambda df: df.filter("id IS NOT NULL")),
        ("entries", lambda df: df.union(df)),
    ],
    ids=["altered content", "repeated content", "lost entry", "repeated entry"],
)
def test_corrupt_write_fails_verification_and_releases_cache(
    spark, archive, monkeypatch, table, damage
):
    archive.store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    original_stage = getattr(archive, table).stage
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    monkeypatch.setattr(
        getattr(archive, table), "stage", lambda df: original_stage(damage(df))
    )
    cached_before = set(get_cached_rdds())
    with pytest.raises(VerificationError):
        archive.take_superseded()
    assert len(archive.store.objects()) == 4 and set(get_cached_rdds()) <= cached_before


def test_corrupt_snapshot_is_named_in_error_and_stays_in_bronze(
    spark, archive, tmp_path
):
    archive.store.import_tables(create_bronze_tables(spark, RECORDS_BY_DAY))
    (snapshot_dir,) = tmp_path.glob("bronze/data/*/*breweries_3")
    # Add a synthetic truncated JSON line.
    (snapshot_dir / "part-cut.txt").write_text('{"page": 1, "record": {"id": ')
    with pytest.raises(CorruptSnapshotError, match="breweries_3"):
        archive.take_superseded()
    assert len(archive.store.objects()) == 4 and archive.keys() == []


def test_restores_empty_records_and_duplicate_rows(spark, archive):
    bronze = create_bronze_tables(
        spark, {1: [{}, record(""), {}], 2: [record(None), {}], 3: []}
    )
    bronze.rows = bronze.rows.union(bronze.rows)
    archive.store.import_tables(bronze)
    archive.take_superseded()
    distinct_rows = [
        (100_000, None, None, 100_000),
        (100_001, "", "Kiln", 100_001),
        (100_002, None, None, 100_000),
        (200_000, None, "Kiln", 200_000),
        (200_001, None, None, 100_000),
    ]
    restored_df = archive.restore_all().withColumn("first", col("first_seq.position"))
    assert values(restored_df, "seq.position", "id", "name", "first") == sorted(
        distinct_rows * 2
    )
    assert archive.contents.read().count() == 3
