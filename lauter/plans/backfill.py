"""Backfill silver and the main gold table for every stored snapshot."""

import logging
import math
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lauter.operators.summaries import count_by
from lauter.plans.gold import MART_SCHEMAS, TYPE_KEY
from lauter.plans.silver import to_silver
from lauter.schemas import OBJECT_SCHEMA, SILVER_SCHEMA, build_schema
from lauter.sources.bronze import Bronze, Snapshot
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

_MAX_RECORDS_PER_JOB = 100_000_000

_VERSION_SCHEMA = build_schema(OBJECT_SCHEMA, SILVER_SCHEMA)
_COUNT_SCHEMA = build_schema(OBJECT_SCHEMA, MART_SCHEMAS["breweries_by_type_country"])


class Backfill:
    """Backfill the ``silver`` and ``counts`` tables under ``path``, partitioned by snapshot.

    Snapshots are processed and committed in batches of up to ``snapshots_per_job``, or one at a
    time if very large. Each table tracks its completed snapshots, so a restart skips them.
    """

    def __init__(self, bronze: Bronze, path: str, snapshots_per_job: int = 8) -> None:
        self.bronze = bronze
        self.snapshots_per_job = snapshots_per_job
        self.silver = VersionedTable(
            bronze.spark,
            f"{path}/silver",
            _VERSION_SCHEMA,
            ["object_key"],
            rebalance=False,
        )
        self.counts = VersionedTable(
            bronze.spark, f"{path}/counts", _COUNT_SCHEMA, ["object_key"]
        )

    def run(self) -> DataFrame:
        """Backfill missing snapshots and return counts by type and country for all snapshots."""
        snapshots = self.bronze.counted(self.bronze.snapshots())
        for snapshot in snapshots:
            if not snapshot.records:
                log.warning(
                    "backfill: skipping %s, which has no records", snapshot.object_key
                )
        non_empty = [snapshot for snapshot in snapshots if snapshot.records]
        self._extend(self.silver, non_empty, self._clean)
        self._extend(self.counts, non_empty, self._count)
        return self.counts.read()

    def _extend(
        self,
        table: VersionedTable,
        snapshots: Sequence[Snapshot],
        build_batch: Callable[[Sequence[Snapshot]], DataFrame],
    ) -> None:
        processed_keys = table.note("snapshots", [])
        missing = [
            snapshot
            for snapshot in snapshots
            if snapshot.object_key not in processed_keys
        ]
        max_records = max((snapshot.records for snapshot in missing), default=1)
        batch_size = min(
            self.snapshots_per_job, math.ceil(_MAX_RECORDS_PER_JOB / max_records)
        )
        for batch in batched(missing, batch_size):
            processed_keys += [snapshot.object_key for snapshot in batch]
            table.append(build_batch(batch), snapshots=processed_keys)
            log.info(
                "backfill: %s holds %d snapshots", table.root.path, len(processed_keys)
            )

    def _clean(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        timeline = Timeline(self.bronze, snapshots)
        return timeline.label(
            to_silver(timeline.kept(), ["step"]), *OBJECT_SCHEMA.names
        )

    def _count(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        keys = [snapshot.object_key for snapshot in snapshots]
        silver_rows = self.silver.read().filter(col("object_key").isin(keys))
        return count_by(silver_rows, [*OBJECT_SCHEMA.names, *TYPE_KEY])
