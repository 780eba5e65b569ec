"""Streaming state stored as Parquet, hash-partitioned by key to limit the I/O per micro-batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from lauter.errors import TableNotFoundError
from lauter.schemas import STRING, build_schema
from lauter.session import get_shuffle_partitions
from lauter.sources.versioned import Partition, VersionedTable


class BucketedTable:
    """A table bucketed by ``key``, so each batch reads and rewrites only the affected buckets.

    The bucket count is fixed by the first write and defaults to the session's shuffle partition
    count. The batch id is committed with the data, which makes replays idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int | None = None,
    ) -> None:
        self.columns = schema.names
        self.key = key
        self._stored = VersionedTable(
            spark, path, build_schema(schema, bucket=STRING), ["bucket"]
        )
        self._buckets = (
            self._stored.note("buckets") or buckets or get_shuffle_partitions(spark)
        )
        if self.last_batch() >= 0 and not self._stored.note("buckets"):
            raise TableNotFoundError(
                f"{path} has no buckets; start the stream in a new folder"
            )

    def last_batch(self) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._stored.note("batch_id", -1)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read all rows, or just those whose key appears in ``only``."""
        if only is None:
            return self._stored.read().select(*self.columns)
        candidates_df = self._stored.read_partitions(self._buckets_of(only))
        return candidates_df.join(only, self.key, "left_semi").select(*self.columns)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Rewrite the buckets for the keys in ``keys_df``, applying ``transform`` to their rows."""
        if batch_id > self.last_batch():
            stale = self._buckets_of(keys_df)
            if stale:
                rows = transform(
                    self._stored.read_partitions(stale).select(*self.columns)
                )
                self._write(rows, stale, batch_id)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append ``rows`` without reading existing data."""
        if batch_id > self.last_batch():
            self._write(rows, [], batch_id)

    def _write(self, rows: DataFrame, stale: list[Partition], batch_id: int) -> None:
        rows = rows.withColumn("bucket", self._bucket())
        self._stored.replace_partitions(
            rows, stale, batch_id=batch_id, buckets=self._buckets
        )

    def _buckets_of(self, rows: DataFrame) -> list[Partition]:
        return list(map(tuple, rows.select(self._bucket()).distinct().collect()))

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.key), self._buckets).cast("string")
