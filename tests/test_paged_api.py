"""Paginated API crawling. Pages are local files or stubs, and the URLs are placeholders."""

import io
import json
from urllib.error import HTTPError

import pytest

from lauter.plans.crawls import summarize_crawls, summarize_pages
from lauter.sources import paged_api
from lauter.sources.paged_api import PagedSource, HttpPageFetcher, crawl
from tests.support import values


def create_paged_source(directory, page_sizes: list[int], **options) -> PagedSource:
    for page, size in enumerate(page_sizes, start=1):
        (directory / f"{page}.json").write_text(json.dumps([{"id": f"{page}"}] * size))
    return PagedSource(
        HttpPageFetcher(f"{directory.as_uri()}/{{page}}.json"),
        pause_seconds=0,
        **options,
    )


def test_pages_are_fetched_in_batches_until_first_empty_page(spark, tmp_path):
    source = create_paged_source(
        tmp_path, [2] * 13 + [0] * 20, connections=3, pages_per_task=2
    )
    responses = crawl(spark, source, crawl_id=7, log_path=f"{tmp_path}/log")
    assert values(spark.read.parquet(f"{tmp_path}/log")) == values(responses)
    assert values(responses, "page") == [(page,) for page in range(1, 17)]
    assert responses.select("response_id").distinct().count() == 16
    summary = summarize_crawls(summarize_pages(responses))
    assert values(summary, "crawl_id", "outcome", "stop_page", "records") == [
        (7, "ended", 14, 26)
    ]


def test_each_batch_runs_one_spark_job(spark, tmp_path):
    source = create_paged_source(
        tmp_path, [1] * 9 + [0] * 3, connections=2, pages_per_task=2
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "three waves")
    try:
        crawl(spark, source, crawl_id=1)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("three waves")) == 3


def test_crawl_fails_when_page_exhausts_retries(spark, tmp_path):
    source = create_paged_source(
        tmp_path, [2, 2, 2, 2, 0, 0], connections=2, attempts=3
    )
    (tmp_path / "2.json").write_text("<html>")
    responses = crawl(spark, source, crawl_id=1)
    assert responses.filter("page = 2").count() == 3
    summary = summarize_crawls(summarize_pages(responses))
    assert values(summary, "outcome", "stop_page") == [("failed", 2)]


def test_reading_response_log_does_not_refetch(spark, tmp_path):
    responses = crawl(
        spark, create_paged_source(tmp_path, [1, 0], connections=1), crawl_id=1
    )
    (tmp_path / "1.json").write_text("changed")
    assert values(responses, "body") == [("[]",), ('[{"id": "1"}]',)]


def test_page_number_is_added_to_url():
    assert (
        HttpPageFetcher("https://api.example/list").address(2)
        == "https://api.example/list?page=2"
    )
    assert (
        HttpPageFetcher("https://api.example/?n=50").address(2)
        == "https://api.example/?n=50&page=2"
    )


@pytest.mark.parametrize(
    ("error", "expected"),
    [
        (HTTPError("", 429, "", None, io.BytesIO(b"slow down")), (429, "slow down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_errors_and_timeouts_are_returned_as_responses(monkeypatch, error, expected):
    def failing_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("https://api.example?page=3", 10)
        raise error

    monkeypatch.setattr(paged_api, "urlopen", failing_urlopen)
    assert HttpPageFetcher("https://api.example")(3) == expected
