"""Streaming jobs over source API responses, deduplicated by response id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    posexplode,
    shiftright,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lauter.functions.json_text import split_objects, to_json_line
from lauter.operators.dedup import deduplicate_stream, first_per_key
from lauter.plans.crawls import HTTP_OK, response_record_count
from lauter.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    RAW_SCHEMA,
    RESPONSE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lauter.sources.files import Location
from lauter.sources.scratch import checkpoint, materialize
from lauter.sources.tables import empty_table, read_json
from lauter.streaming.buckets import BucketedTable

_ORIGIN_SCHEMA = build_schema(
    response_id=BIGINT, position=INT, crawl_id=BIGINT, page=BIGINT
)

# Ids that differ only in this many low bits share a bucket, so new batches touch few buckets.
_ID_RANGE_BITS = 16

_HEALTH_SCHEMA = build_schema(
    crawl_id=BIGINT,
    window_start=TIMESTAMP,
    responses=BIGINT,
    timeouts=BIGINT,
    errors=BIGINT,
    mean_ms=DOUBLE,
    max_ms=INT,
    alert=BOOLEAN,
)


class ContinuousLanding:
    """Lands the records of valid responses as JSON Lines and quarantines invalid responses.

    Each batch writes the ``kind=record`` and ``kind=quarantine`` partitions of
    ``landed/batch=<id>``. A batch becomes visible once its response ids are committed, and a replay
    before that commit rewrites the same output.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.root = Location(spark, path)
        id_schema = build_schema(response_id=BIGINT, id_range=BIGINT)
        self._seen = BucketedTable(
            spark, (self.root / "seen").path, id_schema, "id_range"
        )

    def job(self, responses: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of responses."""
        writer = responses.writeStream.foreachBatch(self._apply)
        return writer.option("checkpointLocation", (self.root / "checkpoint").path)

    def records(self) -> DataFrame:
        """Return the landed records, each with its source response and its position in it."""
        landed_df = self._read(
            "record", build_schema(_ORIGIN_SCHEMA, record=RAW_SCHEMA)
        )
        return landed_df.select(*_ORIGIN_SCHEMA.names, "record.*")

    def quarantine(self) -> DataFrame:
        """Return the quarantined responses in full."""
        return self._read("quarantine", RESPONSE_SCHEMA)

    def _apply(self, responses: DataFrame, batch_id: int) -> None:
        if batch_id <= self._seen.last_batch():
            return
        id_range = shiftright("response_id", _ID_RANGE_BITS).alias("id_range")
        ids_df = materialize(responses.select("response_id", id_range).distinct())
        deduplicated_df = first_per_key(responses, ["response_id"], ["crawl_id"])
        new_df = deduplicated_df.join(
            self._seen.read(only=ids_df), "response_id", "left_anti"
        )
        writer = _to_json_lines(new_df).write.mode("overwrite").partitionBy("kind")
        writer.text((self.root / f"landed/batch={batch_id}").path)
        self._seen.rewrite(
            ids_df, lambda seen_df: seen_df.union(ids_df).distinct(), batch_id
        )

    def _read(self, kind: str, schema: StructType) -> DataFrame:
        landing_dir = self.root / "landed"
        last_batch_id = self._seen.last_batch()
        if last_batch_id < 0:
            return empty_table(landing_dir.spark, schema)
        df = read_json(
            landing_dir.spark,
            landing_dir.path,
            build_schema(schema, batch=BIGINT, kind=STRING),
        )
        return df.filter(
            (col("kind") == kind) & (col("batch") <= last_batch_id)
        ).select(*schema.names)


def _to_json_lines(responses: DataFrame) -> DataFrame:
    """Return a ``kind`` and JSON ``line`` for each extracted record and each invalid response."""
    is_valid = col("kind") == "record"
    response_json = to_json(
        struct(*RESPONSE_SCHEMA.names),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )
    payloads = when(is_valid, split_objects("body")).otherwise(array(response_json))
    origin_columns = {name: name for name in _ORIGIN_SCHEMA.names}
    line = when(is_valid, to_json_line("text", **origin_columns)).otherwise(col("text"))
    kind = when(response_record_count().isNull(), "quarantine").otherwise("record")
    return (
        responses.withColumn("kind", kind)
        .select("*", posexplode(payloads).alias("index", "text"))
        .withColumn("position", col("index") + 1)
        .select("kind", line.alias("line"))
    )


class SourceHealth:
    """Maintains a table of errors, timeouts and response times per crawl and time window."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window: str = "5 minutes",
        alert_percent: int = 10,
    ) -> None:
        self.path = path
        self.window = window
        self.alert_percent = alert_percent
        self.table = BucketedTable(spark, f"{path}/health", _HEALTH_SCHEMA, "crawl_id")

    def job(self, responses: DataFrame) -> DataStreamWriter:
        """Build the writer for a response stream. A batch only rewrites its crawls' buckets."""
        failures = col("timeouts") + col("errors")
        return (
            deduplicate_stream(responses.drop("body", "page"), "response_id")
            .groupBy(
                "crawl_id",
                F.window("fetched_at", self.window)["start"].alias("window_start"),
            )
            .agg(
                count("*").alias("responses"),
                count_if(col("status").isNull()).alias("timeouts"),
                count_if(col("status") != HTTP_OK).alias("errors"),
                avg("elapsed_ms").alias("mean_ms"),
                F.max("elapsed_ms").alias("max_ms"),
            )
            .withColumn("alert", 100 * failures > self.alert_percent * col("responses"))
            .writeStream.outputMode("update")
            .foreachBatch(self._apply)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )

    def _apply(self, updates_df: DataFrame, batch_id: int) -> None:
        # Streaming state only advances if the batch runs, so force it even if the write is skipped.
        updates_df = checkpoint(updates_df)

        def upsert_windows(existing_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df, ["crawl_id", "window_start"], "left_anti"
            ).union(updates_df)

        self.table.rewrite(updates_df, upsert_windows, batch_id)
