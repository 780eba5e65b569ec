"""Crawl a paginated JSON API from the executors.

The page count is unknown until an empty page is returned, so pages are assigned to tasks
round-robin: with eight connections, the first task fetches pages 1, 9, 17 and so on. Each task
stops at its first empty or failed page. This covers every page before the end, with at most one
request per connection past it.
"""

import json
import sys
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or
from pyspark.sql.pandas.types import to_arrow_schema

from lauter import __version__
from lauter.schemas import BOOLEAN, RESPONSE_SCHEMA, build_schema
from lauter.sources.scratch import scratch_path
from lauter.sources.tables import read_table, write_and_read_table

PageFetcher = Callable[[int], tuple[int | None, str | None]]

_WAVE_SCHEMA = build_schema(RESPONSE_SCHEMA, ends_crawl=BOOLEAN)
_WAVE_ARROW_SCHEMA = to_arrow_schema(_WAVE_SCHEMA)
_IDS_PER_CRAWL = 10**9
_HEADERS = {"Accept": "application/json", "User-Agent": f"lauter/{__version__}"}

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class HttpPageFetcher:
    """Fetches a page by number and returns its status and body, both None if there is no response.

    The page number replaces ``{page}`` in the URL, or is appended as the ``page`` query parameter.
    """

    url: str
    timeout_seconds: float = 10.0

    def address(self, page: int) -> str:
        """Return the URL for a page."""
        if "{page}" in self.url:
            return self.url.replace("{page}", str(page))
        return f"{self.url}{'&' if '?' in self.url else '?'}page={page}"

    def __call__(self, page: int) -> tuple[int | None, str | None]:
        request = Request(self.address(page), headers=_HEADERS)
        try:
            with urlopen(request, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode(
                    "utf-8-sig", "replace"
                )
        except HTTPError as error:
            return error.code, error.read().decode("utf-8", "replace")
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class PagedSource:
    """A paginated source with its concurrency and retry settings.

    ``connections`` limits the load on the source. Each page is requested up to ``attempts`` times,
    with exponential backoff. A task reads at most ``pages_per_task`` pages, which limits the work
    repeated after an executor is lost.
    """

    fetch: PageFetcher
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    pages_per_task: int = 250

    def read_from(
        self, starts: Iterable[pa.RecordBatch], crawl_id: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the responses for one task, starting at the page number in the ``id`` column."""
        for start_page in (
            page for batch in starts for page in batch["id"].to_pylist()
        ):
            for index in range(self.pages_per_task):
                responses = self._read_page(
                    crawl_id, start_page + index * self.connections
                )
                yield pa.RecordBatch.from_pylist(responses, _WAVE_ARROW_SCHEMA)
                if responses[-1]["ends_crawl"]:
                    break

    def _read_page(self, crawl_id: int, page: int) -> list[dict]:
        responses = []
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * (2**attempt // 2))
            start_time = time.monotonic()
            status, body = self.fetch(page)
            size = _page_size(status, body)
            responses.append(
                {
                    "response_id": crawl_id * _IDS_PER_CRAWL
                    + page * self.attempts
                    + attempt,
                    "crawl_id": crawl_id,
                    "page": page,
                    "fetched_at": datetime.now(UTC),
                    "status": status,
                    "elapsed_ms": int(1000 * (time.monotonic() - start_time)),
                    "body": body,
                    "ends_crawl": size == 0
                    or (size is None and attempt + 1 == self.attempts),
                }
            )
            if size is not None:
                break
        return responses


def crawl(
    spark: SparkSession, source: PagedSource, crawl_id: int, log_path: str | None = None
) -> DataFrame:
    """Fetch pages from 1 until one is empty or exhausts its retries, and return the responses.

    Pages are fetched in waves of one task per connection. Each wave is written to scratch storage,
    so actions on the result never call the source again. If ``log_path`` is set, each wave is also
    appended to that table so the response streams can consume it during the crawl.
    """
    crawl_dir = scratch_path(spark, "crawl")
    num_tasks = source.connections
    for wave in count():
        start = 1 + wave * num_tasks * source.pages_per_task
        fetched_df = spark.range(
            start, start + num_tasks, numPartitions=num_tasks
        ).mapInArrow(lambda starts: source.read_from(starts, crawl_id), _WAVE_SCHEMA)
        observation = Observation()
        observed_df = fetched_df.observe(
            observation, bool_or("ends_crawl").alias("end")
        )
        responses_df = write_and_read_table(observed_df, f"{crawl_dir}/wave={wave}")
        if log_path:
            responses_df.drop("ends_crawl").write.mode("append").parquet(log_path)
        if observation.get["end"]:
            return read_table(spark, crawl_dir, RESPONSE_SCHEMA)


def _page_size(status: int | None, body: str | None) -> int | None:
    """Return the number of records in a response, or None if the request should be retried."""
    try:
        records = json.loads(body) if status == 200 and body else None
    except (ValueError, RecursionError):
        return None
    return len(records) if isinstance(records, list) else None
