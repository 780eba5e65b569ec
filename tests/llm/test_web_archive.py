"""Tests for WARC files using round trips and an independent parser. All pages are synthetic."""

import gzip
import hashlib
import re
import shutil
from base64 import b32encode
from datetime import UTC, datetime

import pytest

from lauter.llm import sql
from lauter.llm.capture_index import url_key
from lauter.llm.queries import archived_pages
from lauter.llm.task_files import AtomicFileWriter
from lauter.llm.web_archive import WebArchive
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import (
    apply_column_function,
    assert_tables_equal,
    run_sql,
    settings,
    values,
)

CAPTURED_AT = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
EMBEDDED_WARC_HEADER = "é\r\n\r\nWARC/1.0\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    (None, "x://odd.test/", "same", "revisit", 3),
    (1, None, None, "revisit", 2),
    (2, "", "", "response", None),
    (3, "x://odd.test/a b\r\nInjected: é", "same", "response", None),
    (4, "no url", EMBEDDED_WARC_HEADER, "response", None),
    (4, "no url", EMBEDDED_WARC_HEADER, "response", None),
    (5, "x://odd.test/large", "z" * 6_000_000, "response", None),
]
PAGES = [
    *EDGE_CASE_PAGES,
    *((n, "x://hot.test/", "crowd", "revisit", 199) for n in range(100, 199)),
    (199, "x://hot.test/", "crowd", "response", None),
    *(
        (n, f"x://s{n % 7}.site.test/{n}", f"page {n}", "response", None)
        for n in range(200, 300)
    ),
    (300, "x://www.site.test:8080/", "port", "response", None),
    (301, "x://site-b.test/", "other", "response", None),
]


def make_pages_df(spark, rows):
    return table(
        spark, (row[:3] for row in rows), "page_id long, url string, html string"
    )


def lookup_page_ids(archive, spark, *urls):
    result_df = archive.read_urls(table(spark, zip(urls), "url string"))
    return [page_id for page_id, in values(result_df, "page_id")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web") / "50% archive"
    pages_df = add_conflicting_columns(
        make_pages_df(spark, PAGES), "payload", "sha1", "page"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        WebArchive(spark, str(archive_dir)).write(
            pages_df, CAPTURED_AT, file_bytes=4000, block_lines=4
        )
    return archive_dir


@pytest.fixture
def archive(spark, folder):
    return WebArchive(spark, str(folder))


def test_all_page_payloads_round_trip(spark, archive):
    result_df = archive.read_urls(make_pages_df(spark, PAGES))
    payloads = [(row[2] or "").encode() for row in PAGES]
    assert values(
        result_df, "page_id", "record_type", "refers_to", "payload", "payload_digest"
    ) == [
        (row[0], *row[3:], payload, b32encode(hashlib.sha1(payload).digest()).decode())
        for row, payload in zip(PAGES, payloads)
    ]


def test_writes_valid_warc_with_deduplicated_payloads(folder):
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("warc/*.warc.gz")
    )
    records = []
    assert data.count(b"crowd") == 1
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode("ascii")))
        size = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n") and data[size : size + 4] == b"\r\n\r\n"
        )
        assert (
            fields["WARC-Date"] == "2025-03-04T05:06:07Z" and "Injected" not in fields
        )
        records.append(fields)
        data = data[size + 4 :]
    response_ids = {
        record["WARC-Record-ID"]
        for record in records
        if record["WARC-Type"] == "response"
    }
    assert len(records) == len(PAGES)
    assert {
        record["WARC-Refers-To"]
        for record in records
        if record["WARC-Type"] == "revisit"
    } < response_ids


def test_looks_up_urls_and_domains_across_index_blocks(spark, archive):
    urls = (
        "y://WWW.hot.test#top",
        "x://hot.test/",
        "x://s4.site.test/200",
        "x://s4.site.test/20",
    )
    assert lookup_page_ids(archive, spark, *urls, "x://zzz.zzz/") == list(
        range(100, 201)
    )
    assert values(archive.read_domain("Site.test"), "page_id") == list(
        zip(range(200, 301))
    )


def test_lookup_reads_only_required_byte_ranges_and_detects_truncation(
    spark, folder, tmp_path
):
    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    # Simulate corruption by truncating the files that page 200 does not need.
    for file in [*copy_dir.glob("warc/*"), *copy_dir.glob("index/blocks/*")]:
        if not re.search(
            rb"s4\)/200 |site.test/200\r", gzip.decompress(file.read_bytes())
        ):
            file.write_bytes(b"")
    assert lookup_page_ids(
        WebArchive(spark, str(copy_dir)), spark, "x://s4.site.test/200"
    ) == [200]
    with pytest.raises(Exception, match="ends before byte"):
        lookup_page_ids(WebArchive(spark, str(copy_dir)), spark, "x://hot.test/")


def test_url_key_reverses_host_labels(spark):
    expected = {
        "https://www.Example.org/A?b#c": "org,example)/A?b",
        "http://me:pw@m.example.org:81": "org,example,m:81)/",
        "http://example.org?to=x://y": "org,example)/?to=x://y",
        "not a url": "notaurl",
        None: "",
    }
    assert apply_column_function(spark, url_key, expected) == list(expected.values())


def test_file_write_is_idempotent_on_task_retry(tmp_path):
    for _ in range(2):
        writer = AtomicFileWriter(tmp_path.as_uri())
        assert [writer.append(b"abc"), writer.append(b"de")] == [(0, 3), (3, 2)]
        filename = writer.publish(".bin")
    assert [path.name for path in tmp_path.iterdir()] == [filename]


def test_empty_input_writes_empty_archive_and_overwrite_fails(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(make_pages_df(spark, []), CAPTURED_AT)
    assert lookup_page_ids(archive, spark, "x://a.test/") == []
    with pytest.raises(FileExistsError):
        archive.write(make_pages_df(spark, []), CAPTURED_AT)


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_tables_equal(
        archived_pages(spark, data_dir), run_sql(data_dir, sql.ARCHIVED_PAGES)
    )
