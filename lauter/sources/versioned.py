"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes a table before writing it, so a failed job leaves nothing to
read, and a job cannot read the table it is replacing. Here, every write goes to a new directory. A
small commit file then lists the directories that make up the table::

    table/_commits/00000002.json
    table/v00000001-5f3a9c1e/country=.../state=.../part-....parquet
    table/v00000002-c04b77d2/country=.../state=.../part-....parquet

Readers use the latest commit, so they see either the old version or the new one, never a mix.
Nothing is deleted: ``unused_folders`` lists what a retention job may expire. Concurrent writers are
not supported.
"""

import json
import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lauter.sources.files import Location
from lauter.sources.tables import empty_table, write_table

Partition = tuple[str | None, ...]

_VERSION_FOLDER = re.compile(r"v\d{8}-[0-9a-f]{8}")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WHOLE_FOLDER = [""]
_MOST_SINGLE_PARTITIONS = 50_000


@dataclass(frozen=True)
class Version:
    """The manifest of one table version.

    ``folders`` maps each referenced directory to its active partition paths. ``notes`` is metadata
    committed atomically with the data, which lets a job record exactly what it has applied.
    """

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedTable:
    """A Parquet table with a declared schema and atomic writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.rebalance = rebalance
        self._last_seen = 0
        self._listings: dict[str, list[str]] = {}

    def current(self) -> Version:
        """Return the latest committed version, or an empty version 0 before the first commit."""
        number = self._newest_number()
        if number:
            return Version(**json.loads(self._commit_file(number).read_bytes()))
        return Version()

    def note(self, name: str, default: Any = None) -> Any:
        """Return the metadata value stored under ``name`` in the latest commit."""
        return self.current().notes.get(name, default)

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version, by default the latest. Later commits do not affect the result."""
        paths = self.data_paths(version)
        if not paths:
            return empty_table(self.spark, self.schema)
        # ignoreInvalidPartitionPaths lets one scan read partitions across version directories.
        reader = self.spark.read.options(
            basePath=self.root.path, ignoreInvalidPartitionPaths=True
        )
        return reader.schema(self.schema).parquet(*paths).select(*self.schema.names)

    def read_partitions(
        self, partitions: Collection[Partition], version: Version | None = None
    ) -> DataFrame:
        """Like ``read``, but scan only the directories of the given partitions."""
        version = version or self.current()
        folders = (
            self._select(version, set(partitions).__contains__) if partitions else {}
        )
        return self.read(Version(version.number, folders))

    def partitions(self, version: Version) -> dict[Partition, set[str]]:
        """Map each partition of a version to the version directories that contain its rows."""
        folders_by_partition: dict[Partition, set[str]] = {}
        for name, paths in version.folders.items():
            for path in self._listed(name, paths):
                folders_by_partition.setdefault(_partition_values(path), set()).add(
                    name
                )
        return folders_by_partition

    def data_paths(self, version: Version | None = None) -> list[str]:
        """Return the data directories of a version, by default the latest."""
        folders = (version or self.current()).folders
        return [
            (self.root / name / path).path for name in folders for path in folders[name]
        ]

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded versions, partitions and uncommitted writes."""
        current = self.current()
        unused = [
            self.root / name
            for name in filter(_VERSION_FOLDER.fullmatch, self.root.names())
            if name not in current.folders and name < f"v{current.number + 1:08d}"
        ]
        for name, paths in current.folders.items():
            if paths != _WHOLE_FOLDER:
                replaced = set(self._listed(name, _WHOLE_FOLDER)).difference(paths)
                unused += [self.root / name / path for path in sorted(replaced)]
        return [folder.path for folder in unused]

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with ``rows``."""
        self.commit(self.stage(rows), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append ``rows`` to the table."""
        self.replace_partitions(rows, (), **notes)

    def replace_partitions(
        self, rows: DataFrame, stale: Collection[Partition], **notes: Any
    ) -> None:
        """Drop the ``stale`` partitions and append ``rows``, leaving all other files unchanged."""
        self.commit_partitions(self.stage(rows), stale, **notes)

    def commit_partitions(
        self, staged: Version, stale: Collection[Partition], **notes: Any
    ) -> None:
        """Commit a staged version together with the current partitions that are not ``stale``."""
        current, stale = self.current(), set(stale)
        retained = (
            self._select(current, lambda p: p not in stale)
            if stale
            else current.folders
        )
        self.commit(Version(staged.number, retained | staged.folders), **notes)

    def annotate(self, **notes: Any) -> None:
        """Commit a version that replaces the metadata without changing the data."""
        current = self.current()
        self.commit(Version(current.number + 1, current.folders), **notes)

    def new_draft(self) -> tuple[Version, str]:
        """Return the next version and the path of its single, not yet written, directory."""
        number = self.current().number + 1
        folder = f"v{number:08d}-{uuid4().hex[:8]}"
        return Version(number, {folder: _WHOLE_FOLDER}), (self.root / folder).path

    def stage(self, rows: DataFrame) -> Version:
        """Write ``rows`` as a staged version that can be read and validated before committing."""
        staged, path = self.new_draft()
        write_table(
            rows.select(*self.schema.names), path, self.partition_by, self.rebalance
        )
        return staged

    def commit(self, staged: Version, **notes: Any) -> None:
        """Commit a staged version. Fails if another version was committed since staging began."""
        manifest = json.dumps(
            asdict(Version(staged.number, staged.folders, notes)), indent=1
        )
        self._commit_file(staged.number).publish_text(manifest)

    def _commit_file(self, number: int) -> Location:
        return self.root / f"_commits/{number:08d}.json"

    def _newest_number(self) -> int:
        """Return the latest version number. List commits only once: streams add one per batch."""
        if not self._last_seen:
            names = (self.root / "_commits").names()
            self._last_seen = int(names[-1].removesuffix(".json")) if names else 0
        while self._commit_file(self._last_seen + 1).exists():
            self._last_seen += 1
        return self._last_seen

    def _select(
        self, version: Version, predicate: Callable[[Partition], bool]
    ) -> dict[str, list[str]]:
        """Return a version's ``folders``, filtered to the partitions matching ``predicate``."""
        selected = {
            name: [
                path
                for path in self._listed(name, paths)
                if predicate(_partition_values(path))
            ]
            for name, paths in version.folders.items()
        }
        return {name: paths for name, paths in selected.items() if paths}

    def _listed(self, folder: str, paths: list[str]) -> list[str]:
        """Expand ``paths`` into partition paths. Spark lists each directory once, in parallel."""
        if paths != _WHOLE_FOLDER or not self.partition_by:
            return paths
        if folder not in self._listings:
            files = self.read(Version(folders={folder: paths})).inputFiles()
            segments = (
                file.split("/")[-1 - len(self.partition_by) : -1] for file in files
            )
            self._listings[folder] = sorted(
                {unquote("/".join(names)) for names in segments}
            )
        return self._listings[folder]


def collect_partitions_within_limit(partitions_df: DataFrame) -> list[Partition] | None:
    """Collect partition values, or return None if there are too many to replace individually."""
    rows = partitions_df.limit(_MOST_SINGLE_PARTITIONS + 1).collect()
    return list(map(tuple, rows)) if len(rows) <= _MOST_SINGLE_PARTITIONS else None


def _partition_values(path: str) -> Partition:
    values = (
        unquote(segment.partition("=")[2]) for segment in path.split("/") if segment
    )
    return tuple(None if value == _NULL_PARTITION else value for value in values)
