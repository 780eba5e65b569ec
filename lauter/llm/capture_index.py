"""A two-level index from URLs to captures: sorted, compressed blocks and a sparse block index.

Each index file covers one key range. It contains one gzip member per block of ``<key> <JSON>``
lines, followed by a member with the block index: the first key, last key and byte range of every
block. The ``files`` table is a manifest with one row per index file and is written last.

A lookup binary-searches the manifest and then the block indexes, reads only the blocks that may
contain its key, and binary-searches their lines.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import batched
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    when,
)

from lauter.llm.task_files import AtomicFileWriter, RangeReader

# A key range, with the file and byte range of its block or block index.
_RANGE_SCHEMA = "low string, high string, file string, offset long, length long"
_RANGE_FIELDS = ("low", "high", "file", "offset", "length")

_URL_PATTERN = (
    r"(?s)^[^/?#]*://(?:[^/?#]*@)?(?i:www\.)?([^/?#]*?)(:\d+)?(?=[/?#]|\z)/?([^#]*)"
)
_MAX_UNICODE_CHAR = "\U0010ffff"
_ROWS_PER_BATCH = 4096

# The manifest is broadcast to every lookup task. At this limit it takes about 20 MB.
_MAX_FILES = 100_000


def url_key(url: Column) -> Column:
    """Build a URL's sort key: ``https://www.Example.org/a?b#c`` becomes ``org,example)/a?b``.

    Strips the scheme, user info, leading ``www.``, fragment, spaces and control characters. A
    non-URL string is used as its own key, and null maps to an empty key.
    """
    url = regexp_replace(coalesce(url, lit("")), r"[\x00-\x20]", "")
    host, port, path_and_query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    key = concat(reverse_host(host), port, lit(")/"), path_and_query)
    return when(url.rlike(_URL_PATTERN), key).otherwise(url)


def reverse_host(host: Column) -> Column:
    """Lowercase a hostname and join its labels with commas in reverse order."""
    return array_join(reverse(split(lower(host), r"\.")), ",")


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored under ``path``, which must include the filesystem scheme."""

    spark: SparkSession
    path: str

    def write(self, entries: DataFrame, block_lines: int = 1024) -> None:
        """Write the index from rows of ``key`` and ``entry``, where each entry is one line of text.

        Entries for a hot key can span multiple blocks and files.
        """
        (
            entries.repartitionByRange("key", "entry")
            .coalesce(_MAX_FILES)
            .sortWithinPartitions("key", "entry")
            .mapInArrow(
                partial(_write_index_file, f"{self.path}/blocks", block_lines),
                _RANGE_SCHEMA,
            )
            .write.parquet(f"{self.path}/files")
        )

    def find_urls(self, urls: DataFrame) -> DataFrame:
        """Return each ``entry`` whose key matches a ``url``, once even if several URLs match."""
        key = url_key(col("url"))
        return self._find(urls.select(key.alias("low"), key.alias("high")).distinct())

    def find_domain(self, domain: str) -> DataFrame:
        """Return the ``entry`` for each URL on the domain or its subdomains, on any port."""
        host = reverse_host(lit(domain.lower().removeprefix("www.")))
        prefixes = array(*(concat(host, lit(delimiter)) for delimiter in "),:"))
        ranges_df = self.spark.range(1).select(explode(prefixes).alias("low"))
        return self._find(
            ranges_df.withColumn("high", concat("low", lit(_MAX_UNICODE_CHAR)))
        )

    def _find(self, ranges_df: DataFrame) -> DataFrame:
        """Look up keys from ``low`` to ``high``, partitioning by block so each is read once."""
        manifest = (
            self.spark.read.schema(_RANGE_SCHEMA)
            .parquet(f"{self.path}/files")
            .collect()
        )
        files = self.spark.sparkContext.broadcast(sorted(map(tuple, manifest)))
        folder = f"{self.path}/blocks"
        return (
            ranges_df.orderBy("low")
            .mapInArrow(partial(_locate_blocks, folder, files), _RANGE_SCHEMA)
            .repartition("file", "offset")
            .sortWithinPartitions("file", "offset")
            .mapInArrow(partial(_search_blocks, folder), "entry string")
        )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterable[tuple], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch([pa.array(column) for column in zip(*chunk)], list(names))


def _write_index_file(
    folder: str, block_lines: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    writer, block_index = None, []
    for block in batched(iter_rows(batches), block_lines):
        writer = writer or AtomicFileWriter(folder)
        lines = "".join(f"{key} {entry}\n" for key, entry in block)
        block_index.append(
            (block[0][0], block[-1][0], *writer.append(_compress(lines)))
        )
    if writer:
        byte_range = writer.append(_compress(json.dumps(block_index)))
        manifest_row = (
            block_index[0][0],
            block_index[-1][1],
            writer.publish(".cdx.gz"),
            *byte_range,
        )
        yield from _to_record_batches([manifest_row], _RANGE_FIELDS)


def _compress(text: str) -> bytes:
    return gzip.compress(text.encode(), compresslevel=4, mtime=0)


def _find_overlapping_ranges(
    ranges: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Binary-search sorted key ranges for those that overlap ``[low, high]``."""
    start = bisect_left(ranges, low, key=itemgetter(1))
    return ranges[start : bisect_right(ranges, high, key=itemgetter(0))]


def _locate_blocks(
    folder: str, files: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(RangeReader(folder)) as reader:

        @lru_cache(maxsize=4)
        def read_block_index(name: str, offset: int, length: int) -> list:
            return json.loads(gzip.decompress(reader.read(name, offset, length)))

        block_lookups = (
            (low, high, name, offset, length)
            for low, high in iter_rows(batches)
            for _, _, name, *byte_range in _find_overlapping_ranges(
                files.value, low, high
            )
            for _, _, offset, length in _find_overlapping_ranges(
                read_block_index(name, *byte_range), low, high
            )
        )
        yield from _to_record_batches(block_lookups, _RANGE_FIELDS)


def _search_blocks(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(RangeReader(folder)) as reader:

        @lru_cache(maxsize=1)
        def read_block(
            name: str, offset: int, length: int
        ) -> list[tuple[str, str, str]]:
            lines = (
                gzip.decompress(reader.read(name, offset, length)).decode().split("\n")
            )
            return [
                (key, key, entry)
                for key, entry in (line.split(" ", 1) for line in lines[:-1])
            ]

        matches = (
            (entry,)
            for low, high, *location in iter_rows(batches)
            for _, _, entry in _find_overlapping_ranges(
                read_block(*location), low, high
            )
        )
        yield from _to_record_batches(matches, ["entry"])
