"""A versioned table mirrored to a fixed path as plain Parquet, so that any tool can read it.

Versions are stored in ``<path>.versions``. After each commit, a standard Spark overwrite updates
the plain copy. Versioned reads are always consistent. Readers of the plain copy should wait for the
job to finish, as with any Parquet directory that is being overwritten.
"""

from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lauter.errors import TableNotFoundError
from lauter.sources.files import Location
from lauter.sources.tables import read_table
from lauter.sources.versioned import Partition, Version, VersionedTable


class PublishedTable(VersionedTable):
    """A ``VersionedTable`` with a plain Parquet copy at ``path``.

    A fully written plain table that predates the first commit is treated as version 0.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        super().__init__(spark, f"{path.rstrip('/')}.versions", schema, partition_by)
        self.plain = Location(spark, path)
        if (self.plain / "_commits").exists():
            raise TableNotFoundError(
                f"{path} holds versions; rename it to {self.root.path}"
            )

    def read(self, version: Version | None = None) -> DataFrame:
        version = version or self.current()
        if not version.folders and self._is_only_plain():
            return read_table(self.spark, self.plain.path, self.schema)
        return super().read(version)

    def read_existing(self) -> DataFrame:
        """Like ``read``, but raise ``TableNotFoundError`` if the table was never published."""
        if not self.current().number and not self._is_only_plain():
            raise TableNotFoundError(f"there is no table at {self.plain.path}")
        return self.read()

    def read_partitions(
        self, partitions: Collection[Partition], version: Version | None = None
    ) -> DataFrame:
        self._adopt()
        return super().read_partitions(partitions, version)

    def replace_partitions(
        self, rows: DataFrame, stale: Collection[Partition], **notes: Any
    ) -> None:
        self._adopt()
        super().replace_partitions(rows, stale, **notes)

    def annotate(self, **notes: Any) -> None:
        self._adopt()
        super().annotate(**notes)

    def commit(self, staged: Version, **notes: Any) -> None:
        previous = self.current()
        super().commit(staged, **notes)
        self._copy(
            self.current(), previous if self._receipt(previous).exists() else Version()
        )

    def settle(self) -> None:
        """Sync the versions and plain copy after an interrupted job or for an unversioned table."""
        self._adopt()
        current = self.current()
        if current.number and not self._receipt(current).exists():
            self._copy(current, Version())

    def _adopt(self) -> None:
        """Import an unversioned plain table as the first version, the base for later changes."""
        if self._is_only_plain():
            super().commit(self.stage(self.read()))
            self._receipt(self.current()).publish_text("")

    def _is_only_plain(self) -> bool:
        return not self.current().number and (self.plain / "_SUCCESS").exists()

    def _receipt(self, version: Version) -> Location:
        return self.root / f"_copied/{version.number:08d}"

    def _copy(self, version: Version, previous: Version) -> None:
        """Incrementally update the plain copy from ``previous`` to ``version``.

        Spark can overwrite individual partitions, but dropping one requires a full overwrite.
        """
        overlap = version.folders.keys() & previous.folders.keys()
        old, new = (self.partitions(v) if overlap else {} for v in (previous, version))
        if not overlap or old.keys() - new.keys():
            self._writer(self.read(version), version, "static").save()
        elif not all(old[partition] <= new[partition] for partition in old):
            changed = [
                partition for partition in new if new[partition] != old.get(partition)
            ]
            self._writer(
                self.read_partitions(changed, version), version, "dynamic"
            ).save()
        elif new != old:
            added = {
                name: paths
                for name, paths in version.folders.items()
                if name not in overlap
            }
            self._writer(self.read(Version(folders=added)), version, "static").mode(
                "append"
            ).save()
        self._receipt(version).publish_text("")

    def _writer(
        self, rows: DataFrame, version: Version, overwrite_mode: str
    ) -> DataFrameWriter:
        """Build the plain copy's writer. The input is already partitioned and needs no shuffle."""
        writer = (
            rows.write.format("parquet")
            .mode("overwrite")
            .partitionBy(*self.partition_by)
        )
        return writer.options(
            path=self.plain.path,
            partitionOverwriteMode=overwrite_mode,
            maxRecordsPerFile=version.notes.get("rows_per_file", 0),
        )
