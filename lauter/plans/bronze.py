"""Bronze job: ingest each successful crawl of the source as one raw snapshot."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, posexplode, unix_micros

from lauter.functions.json_text import split_objects, to_json_line
from lauter.operators.joins import prepare_lookup
from lauter.plans.crawls import (
    select_pages_before_stop,
    summarize_crawls,
    summarize_pages,
)
from lauter.schemas import BIGINT, build_schema
from lauter.sources.bronze import BronzeStore, Snapshot, snapshot_name
from lauter.sources.catalog import ensure_min_parallelism
from lauter.sources.files import micros_to_utc_datetime
from lauter.sources.tables import local_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CrawlFailure:
    """The page at which a crawl failed and its HTTP status (None on timeout)."""

    crawl_id: int
    page: int
    status: int | None

    def __str__(self) -> str:
        return f"crawl {self.crawl_id} failed at page {self.page} with status {self.status}"


@dataclass(frozen=True)
class BronzeReport:
    """Ingestion results for the crawls in a response log."""

    landed: list[Snapshot]
    landed_before: list[Snapshot]
    failures: list[CrawlFailure]


def run_bronze(responses: DataFrame, store: BronzeStore) -> BronzeReport:
    """Ingest each crawl in ``responses`` that has not failed or already been ingested.

    Snapshots are named by crawl end time. Records keep the raw source text, including unknown
    fields, along with their page and position. Failed crawls are reported and write no data.
    """
    responses = ensure_min_parallelism(responses)
    pages = summarize_pages(responses)
    summary = summarize_crawls(pages).withColumn(
        "finished_at", unix_micros("finished_at")
    )
    crawls = sorted(summary.collect())
    ingested = {snapshot.crawl_id: snapshot for snapshot in store.ever_landed()}
    new_crawls = [crawl for crawl in crawls if crawl.crawl_id not in ingested]
    successes = [crawl for crawl in new_crawls if crawl.outcome != "failed"]
    report = BronzeReport(
        landed=_land_crawls(responses, pages, successes, store) if successes else [],
        landed_before=[
            ingested[crawl.crawl_id] for crawl in crawls if crawl.crawl_id in ingested
        ],
        failures=[
            CrawlFailure(crawl.crawl_id, crawl.stop_page, crawl.stop_status)
            for crawl in new_crawls
            if crawl.outcome == "failed"
        ],
    )
    for failure in report.failures:
        log.warning("bronze: %s", failure)
    for snapshot in report.landed:
        log.info(
            "bronze: landed %s with %d records", snapshot.object_key, snapshot.records
        )
    return report


def _land_crawls(
    responses: DataFrame, pages: DataFrame, crawls: list[Row], store: BronzeStore
) -> list[Snapshot]:
    stop_pages = local_table(
        store.spark,
        map(Row.asDict, crawls),
        build_schema(crawl_id=BIGINT, stop_page=BIGINT),
    )
    lines = (
        select_pages_before_stop(
            responses, pages, prepare_lookup(stop_pages, len(crawls))
        )
        .select(
            "crawl_id",
            "page",
            posexplode(split_objects("body")).alias("index", "record"),
        )
        .withColumn("position", col("index") + 1)
        .withColumn("line", to_json_line("record", page="page", position="position"))
    )
    end_times = [micros_to_utc_datetime(crawl.finished_at) for crawl in crawls]
    snapshots = [
        Snapshot(
            snapshot_name(end_time, store.prefix),
            end_time,
            crawl.records,
            crawl.crawl_id,
        )
        for crawl, end_time in zip(crawls, end_times)
    ]
    return store.land(lines, snapshots, on="crawl_id")
