"""A deduplicated archive for superseded snapshots.

Each snapshot is a full copy of the brewery directory, so most records repeat the previous day's.
The archive stores the 15 fields of each distinct record once; snapshots reference them by digest.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, sha2, struct, to_json, unhex
from pyspark.sql.types import BinaryType

from lauter.errors import SnapshotNotFoundError, VerificationError
from lauter.operators.joins import join_groups, union_all
from lauter.schemas import OBJECT_SCHEMA, RAW_SCHEMA, RECORD_FIELDS, build_schema
from lauter.sources.bronze import BronzeStore, Snapshot, naming_damage
from lauter.sources.scratch import reusing
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


class BronzeArchive:
    """Archive of one bronze store, in the ``contents`` and ``entries`` tables under ``path``."""

    def __init__(self, store: BronzeStore, path: str) -> None:
        self.store = store
        contents_schema = build_schema(RAW_SCHEMA, digest=BinaryType())
        entries_schema = build_schema(
            OBJECT_SCHEMA, seq=store.seq_type, digest=BinaryType()
        )
        self.contents = VersionedTable(store.spark, f"{path}/contents", contents_schema)
        self.entries = VersionedTable(
            store.spark,
            f"{path}/entries",
            entries_schema,
            ["object_key"],
            rebalance=False,
        )

    def keys(self) -> list[str]:
        """Return the object keys of all archived snapshots, including empty snapshots."""
        return self.entries.note("snapshots", [])

    def take_superseded(self) -> list[Snapshot]:
        """Archive all snapshots except the latest, remove them from bronze and return them.

        Snapshots are committed and removed only after verifying that they restore exactly. Every
        step is idempotent, so an interrupted run can be retried without data loss or duplicates.
        """
        superseded = self.store.snapshots()[:-1]
        if not superseded:
            return []
        keys = [snapshot.object_key for snapshot in superseded]
        archived_keys = self.keys()
        with naming_damage(superseded), reusing(self._digested(superseded)) as records:
            deduplicated = records.select(*self.contents.schema.names).distinct()
            self.contents.append(
                deduplicated.join(self.contents.read(), "digest", "left_anti")
            )
            draft = self.entries.stage(
                records.filter(~col("object_key").isin(archived_keys))
            )
            entries = union_all([self.entries.read(draft), self._entries_of(keys)])
            _verify(records, _restore_records(entries, self.contents.read()))
        self.entries.commit_partitions(
            draft, (), snapshots=sorted({*archived_keys, *keys})
        )
        self.store.retire(superseded)
        log.info("archived %s", ", ".join(keys))
        return superseded

    def restore(self, object_key: str) -> DataFrame:
        """Return one snapshot's original bronze records, ordered by ``seq``."""
        if object_key not in self.keys():
            raise SnapshotNotFoundError(f"the archive does not hold {object_key}")
        records = _restore_records(self._entries_of([object_key]), self.contents.read())
        return records.orderBy("seq")

    def restore_all(self) -> DataFrame:
        """Return all archived records, with ``first_seq`` from each digest's first occurrence."""
        entries = self.entries.read()
        first_seq = F.min(struct("last_modified", "object_key", "seq"))["seq"]
        first_occurrences = entries.groupBy("digest").agg(first_seq.alias("first_seq"))
        return _restore_records(
            entries, self.contents.read().join(first_occurrences, "digest")
        )

    def _digested(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        snapshot_metadata = Timeline(self.store, snapshots).lookup(*OBJECT_SCHEMA.names)
        records = self.store.records(snapshots).join(snapshot_metadata, "object_key")
        columns = ("seq", *OBJECT_SCHEMA.names, *RECORD_FIELDS)
        return records.select(*columns, _digest().alias("digest"))

    def _entries_of(self, keys: Sequence[str]) -> DataFrame:
        return self.entries.read_partitions([(key,) for key in keys])


def _restore_records(entries: DataFrame, contents: DataFrame) -> DataFrame:
    record_refs = entries.select("seq", *OBJECT_SCHEMA.names, "digest")
    return join_groups(record_refs, contents, ["digest"]).drop("digest")


def _verify(original: DataFrame, restored: DataFrame) -> None:
    signed_dfs = (
        rows.select("object_key", "seq", "digest", lit(sign).alias("sign"))
        for rows, sign in (
            (original, 1),
            (restored.withColumn("digest", _digest()), -1),
        )
    )
    count_diffs = (
        union_all(signed_dfs).groupBy("object_key", "seq", "digest").sum("sign")
    )
    mismatch = count_diffs.filter(col("sum(sign)") != 0).first()
    if mismatch:
        raise VerificationError(
            f"{mismatch.object_key} does not restore at {mismatch.seq}"
        )


def _digest() -> Column:
    return unhex(sha2(to_json(array(*RECORD_FIELDS)), 256))
