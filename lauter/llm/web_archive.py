"""WARC storage for web pages, with payload deduplication and indexed byte-range reads."""

import json
import string
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache, partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    from_json,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lauter.llm.capture_index import CaptureIndex, iter_rows, url_key
from lauter.llm.segments import chunks
from lauter.llm.task_files import AtomicFileWriter, RangeReader
from lauter.llm.warc_records import (
    RESPONSE,
    REVISIT,
    IDENTICAL_PAYLOAD_PROFILE,
    Record,
    hex_to_base32,
    payload_digest,
)
from lauter.operators.joins import join_groups
from lauter.session import get_shuffle_partitions
from lauter.sources.files import Location
from lauter.sources.scratch import materialize

_LOCATION_TYPE = "struct<file: string, offset: long, length: long>"
_WRITTEN_RECORD_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "sha1": pa.string(),
        "is_response": pa.bool_(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "file": pa.string(),
    }
)
_CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_PLACEHOLDER_URL = "about:blank"

# Bound task memory: a task buffers one file's record locations and one batch of payloads.
_MAX_RECORDS_PER_FILE = 100_000
_BATCH_BYTES = 4 << 20


class WebArchive:
    """An archive at ``path``, with WARC files in ``warc`` and their ``CaptureIndex`` in ``index``.

    Reads return one row per record: ``page_id``, ``url``, ``record_type``, ``refers_to`` (the
    original page of a revisit), the full ``payload`` and its verified ``payload_digest``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._root = Location(spark, path).qualified()
        self._folder = (self._root / "warc").path
        self._index = CaptureIndex(spark, (self._root / "index").path)

    def write(
        self,
        pages_df: DataFrame,
        captured_at: datetime,
        file_bytes: int = 1 << 30,
        block_lines: int = 1024,
        compression_level: int = 3,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. The directory must be new.

        Pages are deduplicated by payload: the one with the highest (id, URL) becomes a response and
        the rest become revisits of it. Exact duplicates of that row are also written as responses.
        Null ids sort lowest. Null ``html`` is an empty payload, and payloads are never truncated.
        A null or empty URL is written as ``about:blank``, and invalid URI characters are
        percent-encoded. Other columns are ignored, and empty input produces an empty archive.
        """
        if self._root.names():
            raise FileExistsError(f"{self._root.path} is not empty")
        date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        writer = _WarcWriter(self._folder, date, file_bytes, compression_level)
        records_df = _join_original_pages(pages_df).sortWithinPartitions(
            "sha1", "page_id", "url"
        )
        written_df = materialize(
            records_df.mapInArrow(
                writer.write, from_arrow_schema(_WRITTEN_RECORD_SCHEMA)
            )
        )
        self._index.write(_build_index_entries(written_df), block_lines)

    def read_urls(self, urls_df: DataFrame) -> DataFrame:
        """Read the records that match any input ``url`` on ``url_key``, returning each once."""
        return self._read(self._index.find_urls(urls_df))

    def read_domain(self, domain: str) -> DataFrame:
        """Read the records for a host and all its subdomains."""
        return self._read(self._index.find_domain(domain))

    def _read(self, entries_df: DataFrame) -> DataFrame:
        locations = from_json(
            "entry", f"record {_LOCATION_TYPE}, original {_LOCATION_TYPE}"
        )
        offset_bucket = floor(col("record.offset") / _BATCH_BYTES)
        return (
            entries_df.select(inline(array(locations)))
            .repartition(
                get_shuffle_partitions(entries_df.sparkSession),
                "record.file",
                offset_bucket,
            )
            .sortWithinPartitions("record")
            .select("record.*", "original.*")
            .toDF(
                "file",
                "offset",
                "length",
                "original_file",
                "original_offset",
                "original_length",
            )
            .mapInArrow(
                partial(_read_records, self._folder), from_arrow_schema(_CAPTURE_SCHEMA)
            )
        )


@dataclass(frozen=True)
class _WarcWriter:
    folder: str
    date: str
    file_bytes: int
    level: int

    def write(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, written_records = None, []
        for page_id, url, sha1, size, is_response, *rest in iter_rows(
            chunks(batches, "payload")
        ):
            file = file or AtomicFileWriter(self.folder)
            member = self._record(page_id, url, sha1, is_response, *rest).pack(
                size, self.level
            )
            written_records.append((url, sha1, is_response, *file.append(member)))
            if (
                file.size >= self.file_bytes
                or len(written_records) == _MAX_RECORDS_PER_FILE
            ):
                yield _publish_file(file, written_records)
                file, written_records = None, []
        if file:
            yield _publish_file(file, written_records)

    def _record(
        self,
        page_id: int | None,
        url: str | None,
        sha1: str,
        is_response: bool,
        original_id: int | None,
        original_url: str | None,
        payload: bytes | None,
    ) -> Record:
        fields = {
            "WARC-Type": RESPONSE if is_response else REVISIT,
            "WARC-Record-ID": _make_record_id(page_id, url, sha1),
            "WARC-Date": self.date,
            "WARC-Target-URI": _encode_target_uri(url),
            "WARC-Payload-Digest": f"sha1:{hex_to_base32(sha1)}",
            "Page-ID": page_id,
        }
        if not is_response:
            fields |= {
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _make_record_id(original_id, original_url, sha1),
                "WARC-Refers-To-Target-URI": _encode_target_uri(original_url),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original_id,
            }
        return Record(fields, payload or b"")


def _join_original_pages(pages_df: DataFrame) -> DataFrame:
    """Join each page to the original that stores its payload, matching on the digest only."""
    payload = coalesce("html", lit("")).cast("binary")
    page = struct(col("page_id").cast("long").alias("page_id"), "url")
    hashed_df = pages_df.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    originals_df = hashed_df.groupBy("sha1").agg(F.max("page").alias("original"))
    is_response = col("page") == col("original")
    return join_groups(hashed_df, originals_df, ["sha1"]).select(
        "page.*",
        "sha1",
        F.length("payload").alias("size"),
        is_response.alias("is_response"),
        col("original.page_id").alias("original_id"),
        col("original.url").alias("original_url"),
        when(is_response, col("payload")).alias("payload"),
    )


def _build_index_entries(written_df: DataFrame) -> DataFrame:
    """Build index entries with each record's location and, for revisits, the original's."""
    locations_df = written_df.withColumn("record", struct("file", "offset", "length"))
    responses_df = locations_df.where("is_response")
    originals_df = responses_df.groupBy("sha1").agg(F.min("record").alias("original"))
    revisits_df = join_groups(
        locations_df.where("not is_response"), originals_df, ["sha1"]
    )
    return responses_df.unionByName(revisits_df, allowMissingColumns=True).select(
        url_key(col("url")).alias("key"),
        to_json(struct("record", "original")).alias("entry"),
    )


def _encode_target_uri(url: str | None) -> str:
    return quote(url or _PLACEHOLDER_URL, safe=string.punctuation)


def _make_record_id(page_id: int | None, url: str | None, sha1: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, json.dumps([page_id, url, sha1])).urn}>"


def _publish_file(file: AtomicFileWriter, records: list[tuple]) -> pa.RecordBatch:
    filename = file.publish(".warc.gz")
    return pa.record_batch(
        [*zip(*records), [filename] * len(records)], _WRITTEN_RECORD_SCHEMA
    )


def _read_records(
    folder: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with closing(RangeReader(folder)) as reader, closing(
        RangeReader(folder)
    ) as original_reader:

        @lru_cache(maxsize=1)
        def read_original_payload(filename: str, offset: int, length: int) -> bytes:
            return Record.unpack(original_reader.read(filename, offset, length)).payload

        captures, buffered_bytes = [], 0
        for filename, offset, length, *original_location in iter_rows(batches):
            record = Record.unpack(reader.read(filename, offset, length))
            is_revisit = record.fields["WARC-Type"] == REVISIT
            payload = (
                read_original_payload(*original_location)
                if is_revisit
                else record.payload
            )
            captures.append(_to_capture_row(record, payload))
            buffered_bytes += length + len(payload)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*captures)), _CAPTURE_SCHEMA)
                captures, buffered_bytes = [], 0
        if captures:
            yield pa.record_batch(list(zip(*captures)), _CAPTURE_SCHEMA)


def _to_capture_row(record: Record, payload: bytes) -> tuple:
    fields = record.fields
    digest = payload_digest(payload)
    if fields["WARC-Payload-Digest"] != f"sha1:{digest}":
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return (
        page_id,
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to,
        digest,
        payload,
    )
