"""Streaming jobs under late input, small batches and stops."""

import itertools
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from lauter.operators.dedup import deduplicate_stream
from lauter.plans.gold import GoldMarts
from lauter.plans.refresh import Lake
from lauter.schemas import BIGINT, build_schema
from lauter.sources.bronze import BronzeTables
from lauter.sources.catalog import load_table, stream_table
from lauter.sources.versioned import VersionedTable
from lauter.streaming import sql
from lauter.streaming.buckets import BucketedTable
from lauter.streaming.records import ClosureAlerts, CurrentCounts, CurrentSilver
from lauter.streaming.responses import ContinuousLanding, SourceHealth
from lauter.streaming.running import process_available_input, follow
from lauter.streaming.snapshots import SnapshotFollower
from tests.awkward import write_edge_case_tables
from tests.support import (
    append_rows,
    assert_tables_equal,
    create_bronze_tables,
    list_parquet_files,
    record,
    response,
    run_sql,
    make_snapshot_rows,
    values,
)


def run_with_injected_failure(
    owner: type, method: str, after_calls: int, start
) -> None:
    """Run a streaming job that is made to fail at one call of a method."""
    original = getattr(owner, method)
    calls = itertools.count()

    def fail_or_call(*args, **kwargs):
        if next(calls) == after_calls:
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_or_call):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start()


def uncommit_last_batch(path) -> None:
    """Leave a checkpoint as if the job had stopped just after its sink took the last batch."""
    commits = (path / "checkpoint/commits").iterdir()
    last = max(int(file.name) for file in commits if file.name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        (path / "checkpoint/commits" / name).unlink()


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder, seed=1)
    return str(folder)


@pytest.mark.parametrize(
    ("kind", "statement"),
    [
        (CurrentSilver, sql.STREAM_SILVER_UPSERT),
        (CurrentCounts, sql.STREAM_GOLD_COUNTS),
        (ClosureAlerts, sql.STREAM_CLOSURE_ALERTS),
    ],
    ids=["silver", "counts", "alerts"],
)
def test_record_jobs_survive_stops_between_and_after_commits(
    spark, awkward_dir, tmp_path, kind, statement
):
    tables = kind(BronzeTables.load(spark, awkward_dir), str(tmp_path))

    def start():
        process_available_input(
            spark, tables.job(stream_table(spark, awkward_dir, "bronze_records", 1))
        )

    run_with_injected_failure(VersionedTable, "commit", 1, start)
    start()
    uncommit_last_batch(tmp_path)
    start()
    assert_tables_equal(tables.read(), run_sql(awkward_dir, statement))


def test_health_survives_stops(spark, awkward_dir, tmp_path):
    health = SourceHealth(spark, str(tmp_path))

    def start():
        process_available_input(
            spark, health.job(stream_table(spark, awkward_dir, "api_pages", 1))
        )

    run_with_injected_failure(VersionedTable, "commit", 1, start)
    start()
    uncommit_last_batch(tmp_path)
    start()
    assert_tables_equal(
        health.table.read(), run_sql(awkward_dir, sql.STREAM_API_HEALTH)
    )


def test_a_response_lands_or_is_quarantined_once(spark, tmp_path):
    good = response(1, 1, 1, '[{"latitude": 1.50}, {}]')
    bad = response(2, 1, 2, "[]", status=500)
    landing = ContinuousLanding(spark, f"{tmp_path}/job")
    for arrivals in (
        [good, good, bad],
        [bad, good, response(3, 1, 2, [{"id": "a"}])],
        [],
    ):
        append_rows(tmp_path, "api_pages", arrivals)
        process_available_input(
            spark, landing.job(stream_table(spark, str(tmp_path), "api_pages"))
        )
        uncommit_last_batch(tmp_path / "job")
    landed = values(landing.records(), "response_id", "position", "id", "latitude")
    assert landed == [(1, 1, None, "1.50"), (1, 2, None, None), (3, 1, "a", None)]
    failures = (
        load_table(spark, str(tmp_path), "api_pages").filter("status = 500").distinct()
    )
    assert_tables_equal(landing.quarantine(), failures)


def test_a_late_record_corrects_what_was_stored(spark, tmp_path):
    days = {
        1: [record("a"), record("b")],
        2: [record("a", brewery_type="closed")],
        3: [
            record("b", name=None),
            record("a", brewery_type="closed"),
            record("b", brewery_type="Closed 2"),
        ],
    }
    _, records = make_snapshot_rows(days)
    late = records[2:4]
    silver, counts, alerts = jobs = [
        kind(create_bronze_tables(spark, days), f"{tmp_path}/{kind.__name__}")
        for kind in (CurrentSilver, CurrentCounts, ClosureAlerts)
    ]

    def deliver(rows: list[dict]) -> None:
        append_rows(tmp_path, "bronze_records", rows)
        for tables in jobs:
            process_available_input(
                spark, tables.job(stream_table(spark, str(tmp_path), "bronze_records"))
            )

    deliver([row for row in records if row not in late])
    assert values(alerts.read(), "id", "object_key") == [
        ("a", "breweries_3"),
        ("b", "breweries_3"),
    ]
    assert values(counts.read(), "brewery_type", "count") == [
        ("closed", 1),
        ("closed 2", 1),
    ]
    deliver(late)
    assert values(alerts.read(), "id", "object_key") == [("a", "breweries_2")]
    assert values(counts.read(), "brewery_type", "count") == [("closed", 1)]
    assert values(silver.read(), "id", "object_key") == [("a", "breweries_3")]


def test_only_a_newer_snapshot_with_records_is_served(spark, tmp_path):
    lake = Lake.under(spark, str(tmp_path))

    def publish(days: dict) -> str:
        lake.bronze.import_tables(create_bronze_tables(spark, days))
        follower = SnapshotFollower(
            lake.bronze, lake.silver, lake.gold, f"{tmp_path}/job"
        )
        process_available_input(spark, follower.job(lake.bronze.notices()))
        return follower.served_key()

    assert publish({}) is None
    assert publish({2: [record("a")]}) == "breweries_2"
    version = lake.silver.current()
    assert publish({1: [record("old")], 3: []}) == "breweries_2"
    assert lake.silver.current() == version

    run_with_injected_failure(
        GoldMarts, "write", 1, lambda: publish({4: [record("a", state="South")]})
    )
    assert publish({}) == "breweries_4"
    assert values(lake.gold.read("top_states_active")) == [("south", 1)]


def test_a_following_job_picks_up_new_files(spark, tmp_path):
    append_rows(tmp_path, "api_pages", [response(1, 1, 1, [])])
    health = SourceHealth(spark, f"{tmp_path}/job")
    query = follow(
        spark, health.job(stream_table(spark, str(tmp_path), "api_pages")), "0 seconds"
    )
    try:
        query.processAllAvailable()
        append_rows(tmp_path, "api_pages", [response(2, 1, 2, None, status=None)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(health.table.read(), "responses", "timeouts", "alert") == [
        (2, 1, True)
    ]


def test_a_batch_reads_and_rewrites_only_the_buckets_of_its_keys(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), build_schema(id=BIGINT), "id", buckets=16
    )
    table.append(spark.range(1000), batch_id=0)
    before = list_parquet_files(tmp_path)
    one = spark.range(5, 6)
    reopened = BucketedTable(
        spark, str(tmp_path), build_schema(id=BIGINT), "id", buckets=3
    )
    assert (
        values(reopened.read(one)) == [(5,)]
        and len(reopened.read(one).inputFiles()) == 1
    )
    for _ in range(2):
        reopened.rewrite(one, one.union, batch_id=1)
    assert (len(before), len(list_parquet_files(tmp_path)), table.read().count()) == (
        16,
        17,
        1001,
    )


@pytest.mark.parametrize("kind", [CurrentSilver, CurrentCounts, ClosureAlerts])
def test_one_new_record_touches_one_bucket_and_no_history(spark, tmp_path, kind):
    days = {
        1: [record(str(n)) for n in range(500)],
        2: [record("7", brewery_type="closed")],
    }
    _, records = make_snapshot_rows(days)
    tables = kind(create_bronze_tables(spark, days), f"{tmp_path}/job")

    def deliver(rows: list[dict]) -> set:
        append_rows(tmp_path, "bronze_records", rows)
        process_available_input(
            spark, tables.job(stream_table(spark, str(tmp_path), "bronze_records"))
        )
        return set(tmp_path.glob("job/*/*/bucket=*/*.parquet"))

    before = deliver(records[:-1])
    own = f"bucket={spark.sql("SELECT pmod(xxhash64('7'), 8)").first()[0]}"
    # The files that must not be read are spoilt for the test, and restored afterwards.
    hidden = {
        f: f.read_bytes()
        for f in before
        if f.parent.name != own or "history" in f.parts
    }
    for file in hidden:
        file.write_bytes(b"?")
    assert {file.parent.name for file in deliver(records[-1:]) - before} == {own}
    for file, content in hidden.items():
        file.write_bytes(content)
    assert sum("closed" in row for row in values(tables.read())) == 1


def test_deep_records_and_clashing_names_land_unchanged(spark, tmp_path):
    deep = "[" * 500 + "{},{}" + "]" * 500
    body = f'[{{"name":{deep}}}, {{"id":"a","_page":"home","position":{{}}}}]'
    append_rows(tmp_path, "api_pages", [response(1, 1, 3, body)])
    landing = ContinuousLanding(spark, f"{tmp_path}/job")
    process_available_input(
        spark, landing.job(stream_table(spark, str(tmp_path), "api_pages"))
    )
    landed = values(landing.records(), "page", "position", "id", "name")
    assert landed == [(3, 1, None, deep), (3, 2, "a", None)]


def test_a_damaged_snapshot_is_passed_over(spark, tmp_path, caplog):
    lake = Lake.under(spark, str(tmp_path))
    follower = SnapshotFollower(lake.bronze, lake.silver, lake.gold, f"{tmp_path}/job")
    lake.bronze.import_tables(
        create_bronze_tables(spark, {1: [record("a")], 2: [record("b")]})
    )
    # The damage is made up for the test.
    next(tmp_path.glob("bronze/data/*/*breweries_2/part-*")).write_text("")
    process_available_input(spark, follower.job(lake.bronze.notices()))
    assert (
        follower.served_key() == "breweries_1"
        and "passing over breweries_2" in caplog.text
    )
    lake.bronze.import_tables(create_bronze_tables(spark, {3: [record("c")]}))
    process_available_input(spark, follower.job(lake.bronze.notices()))
    assert follower.served_key() == "breweries_3"


def test_copies_of_a_response_are_thinned_out_before_they_reach_its_state(
    spark, tmp_path
):
    append_rows(tmp_path, "api_pages", [response(n % 3, 1, 1, []) for n in range(9000)])
    responses = deduplicate_stream(
        stream_table(spark, str(tmp_path), "api_pages"), "response_id"
    )
    writer = responses.writeStream.option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.format("noop").trigger(availableNow=True).start()
    query.awaitTermination()
    state = query.recentProgress[0].stateOperators[0]
    assert (state.numRowsTotal, state.customMetrics["numDroppedDuplicateRows"]) == (
        3,
        0,
    )
