"""Refresh silver and gold as soon as a newer snapshot is published."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lauter.errors import CorruptSnapshotError, EmptySnapshotError
from lauter.plans.gold import GoldMarts, run_gold
from lauter.plans.silver import SilverTable, run_silver
from lauter.sources.bronze import Bronze, collect_snapshots

log = logging.getLogger(__name__)


class SnapshotFollower:
    """Serves the latest snapshot it has been notified of, skipping empty and corrupt ones.

    Silver records its source snapshot in the same commit as its data, so the served snapshot
    persists across restarts, and an older snapshot that arrives late is ignored.
    """

    def __init__(
        self, bronze: Bronze, silver: SilverTable, gold: GoldMarts, path: str
    ) -> None:
        self.bronze = bronze
        self.silver = silver
        self.gold = gold
        self.path = path

    def job(self, notifications: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of bronze listing entries."""
        snapshots = notifications.filter(
            col("object_key").startswith(self.bronze.prefix)
        )
        writer = snapshots.writeStream.foreachBatch(self._apply)
        return writer.option("checkpointLocation", f"{self.path}/checkpoint")

    def served_key(self) -> str | None:
        """Return the object key of the snapshot currently in silver, if any."""
        return self.silver.note("snapshot", "").partition(" ")[2] or None

    def _apply(self, notifications: DataFrame, batch_id: int) -> None:
        served_stamp = self.silver.note("snapshot", "")
        candidates = [
            snapshot
            for snapshot in collect_snapshots(notifications)
            if snapshot.stamp >= served_stamp
        ]
        for snapshot in sorted(
            candidates, key=lambda candidate: candidate.stamp, reverse=True
        ):
            try:
                # The served snapshot is replayed if the job stopped after the silver commit.
                if snapshot.stamp == served_stamp:
                    self.silver.settle()
                else:
                    run_silver(self.bronze, self.silver, snapshot)
            except (CorruptSnapshotError, EmptySnapshotError) as error:
                log.warning("passing over %s: %s", snapshot.object_key, error)
            else:
                run_gold(self.silver, self.gold)
                return
        log.info("batch %d brought no newer usable snapshot", batch_id)
