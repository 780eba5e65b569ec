"""Parquet store for token ids, supporting reads by document, by position or of metadata only.

``tokens`` has one row per document, sorted by ``doc_id`` within and across files. Each row records
its file (``part``) and the ``begin`` and ``end`` offsets of its ids within that file. ``parts`` is
written last and records each file's offset in the global token sequence. Because ``doc_id``,
``begin`` and ``end`` are all sorted, row-group statistics and page indexes can prune a read to a
few pages.
"""

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from lauter.llm.documents import small_batches
from lauter.llm.numbering import add_partition_offsets
from lauter.llm.segments import Ragged, chunks
from lauter.llm.tokenizing import SharedTokenizer
from lauter.operators.joins import prepare_lookup
from lauter.sources.files import Location
from lauter.sources.scratch import materialize

_TOKENS_SCHEMA = "doc_id long, part int, begin long, end long, ids array<int>"
_PARTITIONS_SCHEMA = "part int, size long, first long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for the ids. ``dictionary`` suits text; ``delta`` suits ids close in value."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 512 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        """Return Spark's Parquet writer options. Non-dictionary columns use delta encoding."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """A tokenized corpus stored under ``path``."""

    spark: SparkSession
    path: str

    def write(
        self,
        documents: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each text in full, append ``end_id`` and write the ids. ``path`` must be new.

        Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` sort first.
        Rows with the same ``doc_id`` are all kept, ordered by text hash. Other columns are ignored.
        Empty input produces an empty store.
        """
        sort_keys = [col("doc_id"), xxhash64("text")]
        definition = Location(self.spark, tokenizer_path).read_bytes().decode()
        encode = partial(
            _encode_partition, SharedTokenizer(self.spark, definition), end_id
        )
        tokens = (
            documents.select(col("doc_id").cast("long"), "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
            .withColumn("part", spark_partition_id())
            .mapInArrow(encode, _TOKENS_SCHEMA)
        )
        with small_batches(self.spark):
            tokens.write.options(**layout.options()).parquet(f"{self.path}/tokens")
        partition_sizes = self._tokens().groupBy("part").agg(F.max("end").alias("size"))
        add_partition_offsets(partition_sizes).write.parquet(f"{self.path}/parts")

    def read(self) -> DataFrame:
        """Return ``doc_id``, the global offset ``start``, ``n_tokens`` and ``ids`` per document.

        Filters on ``doc_id`` are pushed down to the page indexes. ``ids`` is read only if selected.
        """
        return self._placed(self._tokens())

    def read_span(self, start: int, stop: int) -> DataFrame:
        """Like ``read``, but return only the ids at global positions ``[start, stop)``."""
        offset, size = col("first"), col("size")
        overlapping_parts = self._parts().filter(
            (offset < stop) & (offset + size > start)
        )
        part_info = struct("part", "first")
        first_part, last_part = overlapping_parts.agg(
            F.min(part_info), F.max(part_info)
        ).first()
        if first_part is None or start >= stop:
            return self.read().limit(0)

        part = col("part")
        tokens = self._tokens().filter(
            part.between(first_part.part, last_part.part)
            & ((part > first_part.part) | (col("end") > start - first_part.first))
            & ((part < last_part.part) | (col("begin") < stop - last_part.first))
        )
        slice_start = greatest("start", lit(start))
        count = least(col("start") + col("n_tokens"), lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - col("start") + 1).cast("int"), count.cast("int")
        )
        return self._placed(tokens).select(
            "doc_id",
            slice_start.alias("start"),
            count.alias("n_tokens"),
            ids.alias("ids"),
        )

    def checksums(self) -> DataFrame:
        """Like ``read``, but replace ``ids`` with ``ids_crc32``, their CRC-32 checksum.

        The checksum is computed over the ids as little-endian 32-bit integers.
        """
        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        with small_batches(self.spark):
            return materialize(self.read().mapInArrow(_compute_checksums, schema))

    def _placed(self, tokens: DataFrame) -> DataFrame:
        partitions = self._parts()
        return tokens.join(
            prepare_lookup(partitions, partitions.count()), "part"
        ).select(
            "doc_id",
            (col("first") + col("begin")).alias("start"),
            (col("end") - col("begin")).alias("n_tokens"),
            "ids",
        )

    def _tokens(self) -> DataFrame:
        return self.spark.read.schema(_TOKENS_SCHEMA).parquet(f"{self.path}/tokens")

    def _parts(self) -> DataFrame:
        return self.spark.read.schema(_PARTITIONS_SCHEMA).parquet(f"{self.path}/parts")


def _encode_partition(
    tokenizer: SharedTokenizer, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for chunk in chunks(batches):
        ids = tokenizer.encode(chunk["text"])
        terminated_ids = np.insert(ids.values, ids.bounds[1:], end_id)
        ids = Ragged(terminated_ids, ids.bounds + np.arange(len(ids.bounds)))
        bounds = offset + ids.bounds
        offset = bounds[-1]
        columns = [
            chunk["doc_id"],
            chunk["part"],
            bounds[:-1],
            bounds[1:],
            ids.to_arrow(),
        ]
        yield pa.record_batch(columns, ["doc_id", "part", "begin", "end", "ids"])


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = Ragged(batch["ids"].values.to_numpy(), batch["ids"].offsets.to_numpy())
        checksums = pa.array([zlib.crc32(row.astype("<u4")) for row in ids], pa.int64())
        yield batch.drop_columns("ids").append_column("ids_crc32", checksums)
