"""Summarize a crawl response log and select the pages to ingest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lauter.functions.columns import holds
from lauter.functions.json_text import count_objects
from lauter.operators.dedup import first_per_key
from lauter.operators.joins import join_groups
from lauter.sources.scratch import checkpoint

HTTP_OK = 200

# Maximum number of rows in the broadcast bitmap. Each row holds one 64-bit word.
_BITMAP_WORDS = 1 << 20


def response_record_count() -> Column:
    """Return a response's record count, or null unless it is a 200 with an array of objects."""
    return when(col("status") == HTTP_OK, count_objects("body"))


def summarize_pages(responses: DataFrame) -> DataFrame:
    """Return row and response counts and the latest response's result for each crawl and page.

    Bodies are parsed once, and only the parsed results are aggregated.
    """
    result = struct("response_id", "status", response_record_count().alias("records"))
    return checkpoint(
        responses.select(
            "crawl_id", "page", "response_id", "fetched_at", result.alias("verdict")
        )
        .groupBy("page", "crawl_id")
        .agg(
            count("*").alias("rows"),
            count_distinct("response_id").alias("responses"),
            F.max("fetched_at").alias("fetched_at"),
            F.max("verdict").alias("last"),
        )
        .select("*", "last.status", "last.records")
        .drop("last")
    )


def summarize_crawls(pages: DataFrame) -> DataFrame:
    """Aggregate the output of ``summarize_pages`` into each crawl's stop page, outcome and totals.

    Only the latest response for each page is used. A crawl stops at its first page without records.
    Its ``outcome`` is ``ended`` if that page is an empty array, ``failed`` if it is anything else,
    and ``open`` if there is no such page.
    """
    has_records = holds(col("records") > 0)
    stop_page = F.min(when(~has_records, struct("page", "status", "records")))
    stop_pages = pages.groupBy("crawl_id").agg(
        stop_page["page"].alias("stop_page"),
        stop_page["status"].alias("stop_status"),
        when(stop_page.isNull(), "open")
        .when(stop_page["records"] == 0, "ended")
        .otherwise("failed")
        .alias("outcome"),
    )
    return (
        join_groups(pages, stop_pages, ["crawl_id"])
        .groupBy(*stop_pages.columns)
        .agg(
            F.sum("responses").alias("responses"),
            count("*").alias("pages"),
            count_if(col("responses") > 1).alias("retried_pages"),
            count_if(has_records & ~_is_before_stop()).alias("unread_pages"),
            F.sum(when(_is_before_stop(), col("records")).otherwise(0)).alias(
                "records"
            ),
            F.max("fetched_at").alias("finished_at"),
        )
    )


def select_pages_before_stop(
    responses: DataFrame, pages: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return ``crawl_id``, ``page`` and the latest ``body`` for each page before ``stop_page``.

    Pages with a single log row need no shuffle. Pages that need deduplication are flagged in a
    bitmap of bounded size. A hash collision shuffles an extra page but does not affect the result.
    """
    page_hash = xxhash64("crawl_id", "page")
    word_index = pmod(shiftright(page_hash, 6), _BITMAP_WORDS)
    bit_index = pmod(page_hash, 64).cast("int")
    bitmap = (
        pages.filter(col("rows") > 1)
        .groupBy(word_index.alias("word"))
        .agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index)).alias(
                "bits"
            )
        )
    )
    candidates = (
        responses.join(crawls.select("crawl_id", "stop_page"), "crawl_id")
        .filter(_is_before_stop())
        .join(broadcast(bitmap), word_index == col("word"), "left")
    )
    needs_dedup = holds(getbit("bits", bit_index) == 1)
    latest_responses = first_per_key(
        candidates.filter(needs_dedup), ["page", "crawl_id"], [desc("response_id")]
    )
    return (
        candidates.filter(~needs_dedup)
        .union(latest_responses)
        .select("crawl_id", "page", "body")
    )


def _is_before_stop() -> Column:
    return col("stop_page").isNull() | (col("page") < col("stop_page"))
