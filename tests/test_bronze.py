"""Tests for the snapshot store and the bronze ingestion job."""

import json
import os
from datetime import timedelta

import pytest

from lauter.errors import SnapshotNotFoundError
from lauter.plans.bronze import CrawlFailure, run_bronze
from lauter.plans.crawls import (
    select_pages_before_stop,
    summarize_crawls,
    summarize_pages,
)
from lauter.quality.audits import audit_crawls
from lauter.schemas import RESPONSE_SCHEMA
from lauter.sources.bronze import BronzeStore
from lauter.sources.files import Location
from lauter.sources.tables import local_table
from tests.support import (
    START_TIME,
    create_bronze_tables,
    record,
    response,
    measure_shuffle_bytes,
    values,
)


@pytest.fixture
def store(spark, tmp_path):
    return BronzeStore(spark, str(tmp_path))


def land(store, *responses):
    return run_bronze(local_table(store.spark, responses, RESPONSE_SCHEMA), store)


def test_snapshot_preserves_order_nulls_unknown_fields_and_number_formatting(
    store, tmp_path, caplog
):
    caplog.set_level("INFO", "lauter")
    last_fetched_at = START_TIME + timedelta(seconds=59.9)
    report = land(
        store,
        response(1, 1, 5, '[{"id": "c", "latitude": 48.4310, "name": {"a":  [1.0]}}]'),
        response(2, 1, 1, [{"id": "superseded"}]),
        response(3, 1, 1, [{"id": "a", "city": None}, {"id": "b", "tags": ["x"]}]),
        response(4, 1, 6, []),
        response(5, 1, 7, "", status=500, fetched_at=last_fetched_at),
    )
    (file,) = (
        file for file in tmp_path.rglob("part-*") if '"page":1,' in file.read_text()
    )
    assert list(map(json.loads, file.read_text().splitlines()))[:2] == [
        {"page": 1, "position": 1, "record": {"id": "a", "city": None}},
        {"page": 1, "position": 2, "record": {"id": "b", "tags": ["x"]}},
    ]
    stored_df = store.records(report.landed)
    assert values(stored_df, "id", "latitude", "name")[2] == (
        "c",
        "48.4310",
        '{"a":  [1.0]}',
    )
    assert "landed breweries_2025-01-01_03-00-59.json with 3 records" in caplog.text


def test_failed_crawl_is_reported_and_writes_no_snapshot(store):
    report = land(
        store, response(1, 9, 1, [{"id": "a"}]), response(2, 9, 2, [], status=500)
    )
    assert report.failures == [CrawlFailure(crawl_id=9, page=2, status=500)]
    assert store.objects() == []


def test_empty_crawl_writes_empty_snapshot(store):
    land(store, response(1, 1, 1, []))
    assert store.latest().records == 0
    assert store.records([store.latest()]).collect() == []


def test_rerun_ingests_only_new_crawls(store):
    first = response(1, 1, 1, [{"id": "a"}])
    second = response(2, 2, 1, [{"id": "b"}])
    land(store, first)
    report = land(store, first, second)
    assert [snapshot.crawl_id for snapshot in report.landed] == [2]
    assert values(store.records(store.snapshots()), "crawl_id", "id") == [
        (1, "a"),
        (2, "b"),
    ]


def test_interrupted_write_is_not_visible_to_readers(store, monkeypatch):
    def fail_publish(*_):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Location, "publish_text", fail_publish)
        land(store, response(1, 1, 1, [{"id": "a"}]))
    with pytest.raises(SnapshotNotFoundError):
        store.latest()
    land(store, response(1, 1, 1, [{"id": "a"}]))
    assert values(store.records(store.snapshots()), "id") == [("a",)]


def test_latest_file_is_selected_by_mtime_and_prefix(store, tmp_path):
    for name, mtime in (
        ("breweries_b.json", 1),
        ("breweries_a.json", 2),
        ("other.json", 3),
    ):
        (tmp_path / name).write_text("[]")
        os.utime(tmp_path / name, (mtime, mtime))
    assert store.latest().object_key == "breweries_a.json"


@pytest.mark.parametrize(
    "text",
    [
        '[{"id": "z"}, {"id": "a"}]',
        '\n[\n {"id": "z"},\n {"id": "a"}\n]',
        '{"id": "z"}\n{"id": "a"}',
        '[{"id": "z"}]\r\n[{"id": "a"}]\r\n',
        '\ufeff[{"id": "z"},\n{"id": "a"}]',
        pytest.param("\n" * 1100 + '{"id": "z"}\n{"id": "a"}', id="after-blank-lines"),
    ],
)
def test_single_file_snapshots_preserve_record_order(store, tmp_path, text):
    (tmp_path / "breweries_1.json").write_text(text)
    records_df = store.records([store.latest()])
    assert [row.id for row in records_df.orderBy("seq").collect()] == ["z", "a"]
    assert values(records_df, "address_3") == [(None,), (None,)]


def test_import_tables_is_idempotent(spark, store):
    tables = create_bronze_tables(spark, {1: [record("a")], 2: []})
    assert sorted(snapshot.records for snapshot in store.import_tables(tables)) == [
        0,
        1,
    ]
    assert store.import_tables(tables) == []
    assert [snapshot.object_key for snapshot in store.snapshots(skip_empty=True)] == [
        "breweries_1"
    ]


def test_preserves_deeply_nested_records_and_colliding_field_names(store, tmp_path):
    nested_json = "[" * 500 + '{"p":1},{"q":2}' + "]" * 500
    raw_records = [
        f'{{"id":"a","name":{nested_json}}}',
        '{"id":"b","_page":"home","page":[],"record":0}',
    ]
    page = f"[{','.join(raw_records)}]"
    report = land(store, response(1, 1, 1, [{"id": "h"}]), response(2, 2, 7, page))
    assert values(store.records(report.landed), "id", "page", "position", "name") == [
        ("a", 7, 1, nested_json),
        ("b", 7, 2, None),
        ("h", 1, 1, None),
    ]
    stored_text = "".join(file.read_text() for file in tmp_path.rglob("part-*"))
    assert all(raw_record in stored_text for raw_record in raw_records)


def test_differently_formatted_numeric_ids_are_not_duplicates(spark):
    responses = [
        response(1, 1, 1, '[{"id": 1.0}, {"id": 1.00}, {"id": 7}, {"id": "7"}]')
    ]
    assert values(
        audit_crawls(local_table(spark, responses, RESPONSE_SCHEMA)), "repeated_ids"
    ) == [(1,)]


def test_shuffles_bodies_only_for_retried_and_duplicate_pages(spark):
    responses = [
        response(page, 1, page, [{"id": "x" * 10_000}]) for page in range(1, 201)
    ]
    responses_df = local_table(
        spark, [*responses, responses[0], response(999, 1, 2, [{}])], RESPONSE_SCHEMA
    )
    pages_df = summarize_pages(responses_df)
    selected_df = select_pages_before_stop(
        responses_df, pages_df, summarize_crawls(pages_df).hint("broadcast")
    )
    assert values(selected_df, "page", "body") == [
        (row["page"], "[{}]" if row["page"] == 2 else row["body"]) for row in responses
    ]
    assert 10_000 < measure_shuffle_bytes(selected_df) < 100_000


def test_reads_legacy_snapshots_without_record_envelope(store, tmp_path):
    land(store, response(1, 1, 1, [{"id": "new"}]))
    folder = "landing=a/folder=0"
    entry = {
        "object_key": "breweries_0",
        "last_modified": START_TIME.isoformat(),
        "folder": folder,
    }
    (tmp_path / "data" / folder).mkdir(parents=True)
    (tmp_path / "data" / folder / "part-0").write_text(
        '{"id":"old","_page":2,"_position":3}'
    )
    (tmp_path / "catalog/a.json").write_text(
        json.dumps(entry | {"records": 1, "bytes": 1})
    )
    stored_df = store.records(store.snapshots())
    assert values(stored_df, "id", "page", "position") == [("new", 1, 1), ("old", 2, 3)]
