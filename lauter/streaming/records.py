"""Streaming jobs over raw records, with results that do not depend on arrival order.

The current record for an id is determined only by its snapshot and ``seq``. Each job therefore
stores the latest record so far in a table, where a stale or duplicate record cannot supersede it.

Tables suit this better than per-key streaming state. Every snapshot repeats nearly all ids, so
batches are large, and one columnar scan costs far less than a state lookup for each id. A small
batch, such as a few late records, touches only the buckets of its ids.
"""

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, isnotnull, lag, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lauter.functions.listings import clean_place, clean_type, is_closed, is_complete
from lauter.operators.cleaning import drop_nulls
from lauter.operators.dedup import first_per_key
from lauter.operators.joins import union_all
from lauter.plans.gold import TYPE_KEY
from lauter.plans.silver import to_silver
from lauter.schemas import (
    BIGINT,
    BOOLEAN,
    OBJECT_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lauter.sources.bronze import Bronze, collect_snapshots
from lauter.sources.scratch import materialize
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable
from lauter.streaming.buckets import BucketedTable

_GROUP_SCHEMA = build_schema(brewery_type=STRING, country=STRING)
_ALERT_SCHEMA = build_schema(
    id=STRING,
    object_key=STRING,
    changed_at=TIMESTAMP,
    previous_key=STRING,
    event=STRING,
)


def _latest_first_order() -> list[Column]:
    return [desc("last_modified"), desc("object_key"), asc("seq")]


def _get_latest_in_batch(records: DataFrame) -> DataFrame:
    """Return the latest record for each id in a batch, with a ``complete`` flag."""
    return first_per_key(
        records.withColumn("complete", is_complete()), ["id"], _latest_first_order()
    )


def _merge_latest_records(*tables: DataFrame) -> DataFrame:
    return first_per_key(union_all(tables), ["id"], _latest_first_order())


class RecordJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``path``.

    Records are processed only if they have an id and ``bronze`` lists their snapshot on arrival.
    New tables are partitioned into ``buckets`` by id.
    """

    def __init__(self, bronze: Bronze, path: str, buckets: int | None = None) -> None:
        self.bronze = bronze
        self.path = path
        self.buckets = buckets
        self.origin = build_schema(OBJECT_SCHEMA, seq=bronze.seq_type)

    def job(self, records: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw records."""
        writer = records.writeStream.foreachBatch(self._process)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint")

    def job_on_notices(self, notifications: DataFrame) -> DataStreamWriter:
        """Build a writer that loads and processes the records of streamed bronze listing entries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._process(self.bronze.records(collect_snapshots(batch_df)), batch_id)

        writer = notifications.writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint")

    @abstractmethod
    def apply(self, records: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of records with ``last_modified``. Must be idempotent on replay."""

    def _table(self, name: str, schema: StructType) -> BucketedTable:
        return BucketedTable(
            self.bronze.spark, f"{self.path}/{name}", schema, "id", self.buckets
        )

    def _process(self, records: DataFrame, batch_id: int) -> None:
        snapshots_df = Timeline(self.bronze, self.bronze.snapshots()).lookup(
            *OBJECT_SCHEMA.names
        )
        self.apply(
            snapshots_df.join(drop_nulls(records, ["id"]), "object_key"), batch_id
        )


class CurrentSilver(RecordJob):
    """Maintains the latest cleaned record for each brewery.

    An id whose latest record is incomplete is excluded from reads. That record is retained as a
    tombstone, so that an older, complete record arriving late cannot restore the id.
    """

    def __init__(self, bronze: Bronze, path: str, buckets: int | None = None) -> None:
        super().__init__(bronze, path, buckets)
        schema = build_schema(SILVER_SCHEMA, self.origin, complete=BOOLEAN)
        self._current = self._table("silver", schema)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            to_silver(_get_latest_in_batch(records), [*self.origin.names, "complete"])
        )
        self._current.rewrite(
            incoming_df, partial(_merge_latest_records, incoming_df), batch_id
        )

    def read(self) -> DataFrame:
        """Return the silver columns with their source ``object_key`` and ``seq``."""
        complete_df = self._current.read().filter("complete")
        return complete_df.select(*SILVER_SCHEMA.names, "object_key", "seq")


class CurrentCounts(RecordJob):
    """Maintains brewery counts by type and country, updated incrementally with each batch."""

    def __init__(self, bronze: Bronze, path: str, buckets: int | None = None) -> None:
        super().__init__(bronze, path, buckets)
        members_schema = build_schema(
            self.origin, _GROUP_SCHEMA, id=STRING, complete=BOOLEAN
        )
        counts_schema = build_schema(_GROUP_SCHEMA, count=BIGINT, active=BIGINT)
        self._members = self._table("members", members_schema)
        self._counts = VersionedTable(bronze.spark, f"{path}/counts", counts_schema)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            _get_latest_in_batch(records)
            .withColumns(
                {"brewery_type": clean_type(), "country": clean_place("country")}
            )
            .select(*self._members.columns)
        )
        # Write the counts first, because their deltas depend on the pre-batch members table.
        if batch_id > self._counts.note("batch_id", -1):
            previous_df = self._members.read(only=incoming_df)
            merged_df = _merge_latest_records(previous_df, incoming_df)
            counts_df = (
                union_all(
                    [
                        self._counts.read(),
                        _to_count_deltas(merged_df, 1),
                        _to_count_deltas(previous_df, -1),
                    ]
                )
                .groupBy(*TYPE_KEY)
                .agg(F.sum("count").alias("count"), F.sum("active").alias("active"))
            )
            self._counts.replace(counts_df.filter(col("count") > 0), batch_id=batch_id)
        self._members.rewrite(
            incoming_df, partial(_merge_latest_records, incoming_df), batch_id
        )

    def read(self) -> DataFrame:
        """Return the total ``count`` and number of ``active`` breweries per type and country."""
        return self._counts.read()


def _to_count_deltas(members_df: DataFrame, sign: int) -> DataFrame:
    active_delta = when(is_closed(), 0).otherwise(sign)
    complete_df = members_df.filter("complete")
    return complete_df.select(
        *TYPE_KEY, lit(sign).alias("count"), active_delta.alias("active")
    )


class ClosureAlerts(RecordJob):
    """Maintains an alert for every snapshot in which a brewery closed or reopened.

    An in-order record is compared with its id's latest status. Only a late-arriving record makes
    the job read the id's history and add, correct or retract its alerts.
    """

    def __init__(self, bronze: Bronze, path: str, buckets: int | None = None) -> None:
        super().__init__(bronze, path, buckets)
        observation_schema = build_schema(self.origin, id=STRING, closed=BOOLEAN)
        self._history = self._table("history", observation_schema)
        self._latest = self._table("latest", observation_schema)
        self._alerts = self._table("alerts", _ALERT_SCHEMA)

    def apply(self, records: DataFrame, batch_id: int) -> None:
        # Write the latest table last, because late-arrival detection needs its pre-batch state.
        if batch_id <= self._latest.last_batch():
            return
        observations_df = records.withColumn("closed", is_closed()).select(
            *self._latest.columns
        )
        incoming_df = materialize(_deduplicate_observations(observations_df))
        previous_df = self._latest.read(only=incoming_df)
        late_ids_df = materialize(_find_late_arriving_ids(incoming_df, previous_df))
        merged_df = materialize(
            _deduplicate_observations(
                incoming_df, previous_df, self._history.read(only=late_ids_df)
            )
        )
        new_alerts_df = materialize(_detect_status_changes(merged_df))

        def merge_alerts(existing_df: DataFrame) -> DataFrame:
            return union_all(
                [existing_df.join(late_ids_df, "id", "left_anti"), new_alerts_df]
            )

        def upsert_latest(existing_df: DataFrame) -> DataFrame:
            flagged_df = merged_df.withColumn("typed", isnotnull("closed"))
            latest_df = first_per_key(
                flagged_df, ["id", "typed"], _latest_first_order()
            )
            return union_all(
                [existing_df.join(incoming_df, "id", "left_anti"), latest_df]
            )

        self._history.append(incoming_df, batch_id)
        self._alerts.rewrite(
            union_all([late_ids_df, new_alerts_df]), merge_alerts, batch_id
        )
        self._latest.rewrite(incoming_df, upsert_latest, batch_id)

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self._alerts.read()


def _deduplicate_observations(*tables: DataFrame) -> DataFrame:
    return first_per_key(union_all(tables), ["id", "object_key"], ["seq"])


def _find_late_arriving_ids(
    incoming_df: DataFrame, previous_df: DataFrame
) -> DataFrame:
    """Return the ids with an incoming snapshot no newer than one already processed for that id."""
    snapshot = struct("last_modified", "object_key")
    processed_df = previous_df.select("id", snapshot.alias("seen"))
    return (
        incoming_df.join(processed_df, "id")
        .filter(snapshot <= col("seen"))
        .select("id")
        .distinct()
    )


def _detect_status_changes(observations_df: DataFrame) -> DataFrame:
    id_window = Window.partitionBy("id").orderBy("last_modified", "object_key")
    return (
        observations_df.filter(col("closed").isNotNull())
        .select(
            "id",
            "object_key",
            col("last_modified").alias("changed_at"),
            lag("object_key").over(id_window).alias("previous_key"),
            when(col("closed"), "closed").otherwise("reopened").alias("event"),
            (col("closed") != lag("closed").over(id_window)).alias("changed"),
        )
        .filter("changed")
    )
