"""The bronze layer: full, timestamped snapshots of the brewery directory.

Jobs use the ``Bronze`` interface and run on either implementation. ``BronzeStore`` is a directory
of JSON snapshots. ``BronzeTables`` holds the same data as an object listing and a records table.

Only the listing, with one entry per stored object, is collected to the driver.
"""

import json
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, to_json, unix_micros
from pyspark.sql.types import DataType

from lauter.errors import CorruptSnapshotError, SnapshotNotFoundError
from lauter.operators.joins import prepare_lookup, union_all
from lauter.schemas import (
    BIGINT,
    BOOLEAN,
    OBJECT_SCHEMA,
    RAW_SCHEMA,
    RECORD_FIELDS,
    STRING,
    build_schema,
)
from lauter.sources.catalog import load_table
from lauter.sources.files import Location, micros_to_utc_datetime
from lauter.sources.json_files import read_json_file
from lauter.sources.tables import empty_table, local_table, read_json

SNAPSHOT_PREFIX = "breweries_"

_CATALOG_SCHEMA = build_schema(
    OBJECT_SCHEMA,
    records=BIGINT,
    crawl_id=BIGINT,
    folder=STRING,
    bytes=BIGINT,
    wrapped=BOOLEAN,
)
_LINE_SCHEMA = build_schema(page=BIGINT, position=BIGINT, record=RAW_SCHEMA)

# Version 0.1 added these two fields to the record instead of wrapping it in an envelope.
_UNWRAPPED_LINE_SCHEMA = build_schema(
    build_schema(_page=BIGINT, _position=BIGINT), RAW_SCHEMA
)


@dataclass(frozen=True)
class Snapshot:
    """A committed bronze object. The last five fields come from its catalog entry, if any."""

    object_key: str
    last_modified: datetime
    records: int | None = None
    crawl_id: int | None = None
    folder: str | None = None
    bytes: int | None = None
    wrapped: bool | None = None

    @property
    def stamp(self) -> str:
        """A chronologically sortable identifier that tables use to track loaded snapshots."""
        return (
            f"{self.last_modified.isoformat(timespec='microseconds')} {self.object_key}"
        )


def snapshot_name(taken_at: datetime, prefix: str = SNAPSHOT_PREFIX) -> str:
    """Return the object key for a snapshot taken at the given UTC timestamp."""
    return f"{prefix}{taken_at:%Y-%m-%d_%H-%M-%S}.json"


def collect_snapshots(listing: DataFrame) -> list[Snapshot]:
    """Collect a listing as ``Snapshot`` objects. Its columns must be ``Snapshot`` fields."""
    rows = listing.withColumn("last_modified", unix_micros("last_modified")).collect()
    return [
        Snapshot(
            **row.asDict()
            | {"last_modified": micros_to_utc_datetime(row.last_modified)}
        )
        for row in rows
    ]


@contextmanager
def naming_damage(snapshots: Sequence[Snapshot]) -> Iterator[None]:
    """Re-raise Spark parse errors as a ``CorruptSnapshotError`` that names the snapshots."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if "MALFORMED_RECORD_IN_PARSING" not in str(error):
            raise
        object_keys = " or ".join(snapshot.object_key for snapshot in snapshots)
        raise CorruptSnapshotError(f"{object_keys} is not whole JSON") from error


class Bronze(ABC):
    """A snapshot history, limited to objects whose key starts with ``prefix``."""

    seq_type: DataType

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self.spark = spark
        self.prefix = prefix

    @abstractmethod
    def objects(self) -> list[Snapshot]:
        """List all committed objects, regardless of key prefix."""

    @abstractmethod
    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return the snapshots' raw records, with ``object_key`` and ``seq``.

        Within a snapshot, ``seq`` sorts in arrival order. Its type is ``seq_type``.
        """

    def snapshots(self, skip_empty: bool = False) -> list[Snapshot]:
        """List the snapshots sorted by modification time and then key, oldest first.

        Crawls that ended in the same second share a key, in which case only the latest is kept.
        """
        matching = [
            entry
            for entry in self.objects()
            if entry.object_key.startswith(self.prefix)
        ]
        matching.sort(key=lambda entry: (entry.stamp, entry.crawl_id or 0))
        latest_by_key = {entry.object_key: entry for entry in matching}
        snapshots = [
            entry for entry in matching if latest_by_key[entry.object_key] is entry
        ]
        if skip_empty:
            return [
                snapshot for snapshot in self.counted(snapshots) if snapshot.records
            ]
        return snapshots

    def latest(self) -> Snapshot:
        """Return the latest snapshot, even if it is empty."""
        snapshots = self.snapshots()
        if not snapshots:
            raise SnapshotNotFoundError(
                f"bronze has no finished snapshot named {self.prefix}*"
            )
        return snapshots[-1]

    def find(self, stamp: str) -> Snapshot:
        """Return the snapshot identified by ``stamp``."""
        for snapshot in self.snapshots():
            if snapshot.stamp == stamp:
                return snapshot
        raise SnapshotNotFoundError(f"bronze no longer holds the snapshot {stamp}")

    def counted(self, snapshots: Sequence[Snapshot]) -> list[Snapshot]:
        """Return the snapshots with ``records`` set, computing any missing counts in one scan."""
        uncounted = [snapshot for snapshot in snapshots if snapshot.records is None]
        if not uncounted:
            return list(snapshots)
        counts = dict(self.records(uncounted).groupBy("object_key").count().collect())
        return [
            replace(
                snapshot, records=snapshot.records or counts.get(snapshot.object_key, 0)
            )
            for snapshot in snapshots
        ]


class BronzeTables(Bronze):
    """A bronze layer backed by an object listing and a single table of all records."""

    seq_type = BIGINT

    def __init__(
        self, listing: DataFrame, rows: DataFrame, prefix: str = SNAPSHOT_PREFIX
    ) -> None:
        super().__init__(listing.sparkSession, prefix)
        self.listing = listing
        self.rows = rows

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "BronzeTables":
        """Load the ``bronze_objects`` and ``bronze_records`` tables from a data directory."""
        return cls(
            load_table(spark, data_dir, "bronze_objects"),
            load_table(spark, data_dir, "bronze_records"),
        )

    def objects(self) -> list[Snapshot]:
        return collect_snapshots(self.listing.select(*OBJECT_SCHEMA.names))

    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        keys = [snapshot.object_key for snapshot in snapshots]
        return self.rows.filter(col("object_key").isin(keys))


class BronzeStore(Bronze):
    """A bronze layer backed by a directory of JSON files.

    A snapshot is a directory of JSON Lines files that tasks can write and read in parallel. It is
    committed only once a catalog file references it, so partial writes are never visible::

        bronze/catalog/<landing>.json
        bronze/data/landing=<landing>/folder=<n>-breweries_2025-03-04_04-45-01.json/part-...

    Each line is an envelope, ``{"page": 1, "position": 1, "record": {...}}``, so metadata cannot
    collide with the record's field names. A single file written directly to the root by an external
    tool is also a snapshot. It may contain one JSON array or JSON Lines.
    """

    seq_type = build_schema(page=BIGINT, position=BIGINT)

    def __init__(
        self, spark: SparkSession, path: str, prefix: str = SNAPSHOT_PREFIX
    ) -> None:
        super().__init__(spark, prefix)
        self.root = Location(spark, path)
        self._files_read: dict[str, DataFrame] = {}

    def objects(self) -> list[Snapshot]:
        retired = self._retired_stamps()
        return [
            snapshot for snapshot in self.ever_landed() if snapshot.stamp not in retired
        ]

    def ever_landed(self) -> list[Snapshot]:
        """List all committed objects, including retired ones."""
        snapshots = [
            Snapshot(name, modified) for name, modified in self.root.files().items()
        ]
        catalog = self.root / "catalog"
        if catalog.exists():
            snapshots += collect_snapshots(
                read_json(self.spark, catalog.path, _CATALOG_SCHEMA)
            )
        return snapshots

    def retire(self, snapshots: Sequence[Snapshot]) -> None:
        """Soft-delete snapshots. Their JSON files remain until a retention job expires them."""
        stamps = json.dumps([snapshot.stamp for snapshot in snapshots])
        (self.root / f"retired/{uuid4().hex[:12]}.json").publish_text(stamps)

    def retired_paths(self) -> list[str]:
        """List the files and directories of retired snapshots, which jobs no longer read."""
        retired = self._retired_stamps()
        return [
            (
                self.root
                / (f"data/{entry.folder}" if entry.folder else entry.object_key)
            ).path
            for entry in self.ever_landed()
            if entry.stamp in retired and entry.records != 0
        ]

    def notices(self) -> DataFrame:
        """Read the catalog as a stream with one row per committed snapshot."""
        catalog = self.root / "catalog"
        catalog.create_folder()
        return self.spark.readStream.schema(_CATALOG_SCHEMA).json(catalog.path)

    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return the records with additional ``crawl_id``, ``page`` and ``position`` columns."""
        scans = [
            self._read_file(snapshot)
            for snapshot in snapshots
            if snapshot.folder is None
        ]
        non_empty = [s for s in snapshots if s.folder and s.records]
        for wrapped in {s.wrapped for s in non_empty} or {True}:
            scans.append(
                self._read_folders([s for s in non_empty if s.wrapped == wrapped])
            )
        seq_cols = self.seq_type.names
        return union_all(scans).select(
            struct(*seq_cols).alias("seq"),
            "object_key",
            *RECORD_FIELDS,
            "crawl_id",
            *seq_cols,
        )

    def land(
        self, lines: DataFrame, snapshots: Sequence[Snapshot], on: str
    ) -> list[Snapshot]:
        """Write multiple snapshots in one job, then commit them atomically.

        ``lines`` holds each record's JSON ``line``, ``page`` and ``position``, plus the join key
        ``on`` (``object_key`` or ``crawl_id``) that maps it to one of ``snapshots``.
        Each snapshot must have its ``records`` count set, which readers check later.
        """
        landing_id = uuid4().hex[:12]
        labels = [
            f"{index}-{re.sub(r'[^A-Za-z0-9_.-]', '_', snapshot.object_key):.100}"
            for index, snapshot in enumerate(snapshots)
        ]
        lookup_df = self._lookup(
            [replace(s, folder=label) for s, label in zip(snapshots, labels)]
        )
        (
            lines.join(lookup_df.select(on, "folder"), on)
            .sortWithinPartitions("folder", "page", "position")
            .select("folder", "line")
            .write.partitionBy("folder")
            .text((self.root / f"data/landing={landing_id}").path)
        )
        folders = (f"landing={landing_id}/folder={label}" for label in labels)
        landed = [
            replace(
                s,
                folder=folder,
                bytes=(self.root / "data" / folder).size(),
                wrapped=True,
            )
            for s, folder in zip(snapshots, folders)
        ]
        entries = (
            json.dumps(asdict(snapshot), default=datetime.isoformat)
            for snapshot in landed
        )
        (self.root / f"catalog/{landing_id}.json").publish_text("\n".join(entries))
        return landed

    def import_tables(
        self, tables: BronzeTables, objects: Sequence[Snapshot] | None = None
    ) -> list[Snapshot]:
        """Import ``objects`` (all by default) from ``tables``, skipping any already ingested.

        A record's ``seq`` becomes its ``position``.
        """
        objects = tables.objects() if objects is None else objects
        existing_stamps = {snapshot.stamp for snapshot in self.ever_landed()}
        missing = tables.counted(
            [entry for entry in objects if entry.stamp not in existing_stamps]
        )
        if not missing:
            return []
        envelope = struct("page", "position", struct(*RECORD_FIELDS).alias("record"))
        lines = (
            tables.records(missing)
            .withColumns({"page": lit(1), "position": col("seq")})
            .withColumn("line", to_json(envelope, {"ignoreNullFields": "false"}))
        )
        return self.land(lines, missing, on="object_key")

    def _retired_stamps(self) -> set[str]:
        folder = self.root / "retired"
        stamp_lists = (
            json.loads((folder / name).read_bytes()) for name in folder.names()
        )
        return {stamp for stamps in stamp_lists for stamp in stamps}

    def _read_folders(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        if not snapshots:
            return empty_table(
                self.spark, build_schema(self.seq_type, RAW_SCHEMA, _CATALOG_SCHEMA)
            )
        data_dir = self.root / "data"
        for snapshot in snapshots:
            # Check the size, because JSON Lines data still parses when lines or files are missing.
            if (data_dir / snapshot.folder).size() < snapshot.bytes:
                raise CorruptSnapshotError(
                    f"{snapshot.object_key} has lost some of its {snapshot.records} records"
                )
        wrapped = snapshots[0].wrapped
        line_schema = _LINE_SCHEMA if wrapped else _UNWRAPPED_LINE_SCHEMA
        lines = read_json(
            self.spark,
            [(data_dir / snapshot.folder).path for snapshot in snapshots],
            build_schema(line_schema, landing=STRING, folder=STRING),
            basePath=data_dir.path,
        )
        folder = concat(lit("landing="), "landing", lit("/folder="), "folder")
        columns = ("page", "position", "record.*") if wrapped else line_schema.names
        records = lines.select(*columns, folder).toDF(
            "page", "position", *RECORD_FIELDS, "folder"
        )
        return records.join(self._lookup(snapshots), "folder")

    def _read_file(self, snapshot: Snapshot) -> DataFrame:
        if snapshot.stamp not in self._files_read:
            file = self.root / snapshot.object_key
            self._files_read[snapshot.stamp] = read_json_file(
                self.spark, file.path, RAW_SCHEMA
            )
        return self._files_read[snapshot.stamp].withColumn(
            "object_key", lit(snapshot.object_key)
        )

    def _lookup(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        catalog_df = local_table(self.spark, map(asdict, snapshots), _CATALOG_SCHEMA)
        return prepare_lookup(catalog_df, len(snapshots))
