"""Audits that reconcile records between the source and the silver layer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    min_by,
    transform,
    when,
    zeroifnull,
)

from lauter.functions.json_text import (
    extract_field_values,
    extract_member_types,
    outline_of,
    split_objects,
)
from lauter.functions.listings import is_closed, is_complete
from lauter.operators.dedup import first_per_key
from lauter.operators.joins import prepare_lookup, join_groups
from lauter.operators.summaries import count_by
from lauter.plans.crawls import (
    select_pages_before_stop,
    response_record_count,
    summarize_crawls,
    summarize_pages,
)
from lauter.schemas import VALUE_FIELDS
from lauter.sources.catalog import ensure_min_parallelism
from lauter.sources.scratch import checkpoint, materialize
from lauter.sources.timeline import DEDUP_KEY, Timeline

_DROPPED, _CLOSED, _ACTIVE = range(3)


def reconcile_layers(timeline: Timeline) -> DataFrame:
    """Count the bronze, deduplicated, silver and active rows of each snapshot.

    Each record is reduced to a status code first, so only ids and small integers are shuffled.
    """
    record_status = (
        when(~is_complete(), _DROPPED).when(is_closed(), _CLOSED).otherwise(_ACTIVE)
    )
    totals = (
        timeline.records()
        .groupBy(*DEDUP_KEY)
        .agg(count("*").alias("copies"), min_by(record_status, "seq").alias("fate"))
        .groupBy("step")
        .agg(
            F.sum("copies").alias("bronze_rows"),
            count("*").alias("deduplicated_rows"),
            count_if(col("fate") != _DROPPED).alias("silver_rows"),
            count_if(col("fate") == _ACTIVE).alias("active_rows"),
        )
    )
    snapshots = timeline.steps.select("step", "object_key")
    return snapshots.join(totals, "step", "left").drop("step").fillna(0)


def audit_crawls(responses: DataFrame) -> DataFrame:
    """Report each crawl's retries, stop page, outcome, unread pages and duplicate id count.

    Duplicate ids occur when the source directory changes mid-crawl and shifts the pagination.
    """
    responses = ensure_min_parallelism(responses)
    pages = summarize_pages(responses)
    crawls = materialize(summarize_crawls(pages))
    duplicate_counts = (
        select_pages_before_stop(
            responses, pages, prepare_lookup(crawls, crawls.count())
        )
        .select("crawl_id", explode(extract_field_values("body", "id")).alias("id"))
        .transform(count_by, ["crawl_id", "id"], of="id")
        .filter(col("count") > 1)
        .transform(count_by, ["crawl_id"], into="repeated_ids")
    )
    return crawls.join(duplicate_counts, "crawl_id", "left").select(
        "crawl_id",
        "responses",
        "pages",
        "retried_pages",
        "stop_page",
        "stop_status",
        "outcome",
        "unread_pages",
        "records",
        zeroifnull("repeated_ids").alias("repeated_ids"),
    )


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types of each crawl, flagging new combinations.

    Every parseable response counts once, including superseded ones and those from failed crawls.
    Bodies are reduced to structural outlines before the shuffle that deduplicates responses.
    """
    body_outlines = when(
        response_record_count() > 0, transform(split_objects("body"), outline_of)
    )
    outline_counts = checkpoint(
        ensure_min_parallelism(responses)
        .select("response_id", "crawl_id", body_outlines.alias("outlines"))
        .transform(first_per_key, ["response_id"], ["crawl_id"])
        .select("crawl_id", explode("outlines").alias("outline"))
        .transform(count_by, ["crawl_id", "outline"])
    )
    object_counts = outline_counts.groupBy("crawl_id").agg(
        F.sum("count").alias("objects")
    )
    first_crawl = F.min("crawl_id").over(Window.partitionBy("field", "kind"))
    return (
        outline_counts.select(
            "crawl_id", "count", inline(extract_member_types("outline"))
        )
        .groupBy("crawl_id", "field", "kind")
        .agg(F.sum("count").alias("records"))
        .transform(join_groups, object_counts, ["crawl_id"])
        .withColumn("share", col("records") / col("objects"))
        .withColumn("is_new", col("crawl_id") == first_crawl)
        .drop("objects")
    )


def find_id_conflicts(records: DataFrame) -> DataFrame:
    """Find duplicate ids within each bronze object and list their conflicting fields.

    Duplicates are rare, so they are found from the two key columns first and only the matching
    records are compared.
    """
    key_cols = ["id", "object_key"]
    records_with_id = records.filter(col("id").isNotNull())
    duplicate_keys = materialize(
        count_by(records_with_id, key_cols).filter(col("count") > 1).select(*key_cols)
    )
    return (
        join_groups(records_with_id, duplicate_keys, key_cols, "left_semi")
        .groupBy(*key_cols, *VALUE_FIELDS)
        .agg(count("*").alias("copies"), F.min("seq").alias("seq"))
        .groupBy(*key_cols)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            concat_ws(",", *map(_field_name_if_conflicting, VALUE_FIELDS)).alias(
                "conflicting_fields"
            ),
            F.min("seq").alias("kept_seq"),
        )
        .select(
            "object_key", "id", "copies", "variants", "conflicting_fields", "kept_seq"
        )
    )


def _field_name_if_conflicting(field: str) -> Column:
    """Aggregate to the field name if its values differ within the group; null counts as a value."""
    is_partially_null = count(field).between(1, count("*") - 1)
    return when(is_partially_null | (F.min(field) != F.max(field)), lit(field))
