"""A quality gate that keeps empty, corrupt or undersized snapshots out of silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from lauter.errors import CorruptSnapshotError
from lauter.plans.silver import SilverTable, run_silver
from lauter.quality.audits import reconcile_layers
from lauter.schemas import BIGINT, STRING, build_schema
from lauter.sources.bronze import Bronze, Snapshot, naming_damage
from lauter.sources.tables import local_table
from lauter.sources.timeline import Timeline
from lauter.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

PUBLISHED = "published"

_VERDICT_SCHEMA = build_schema(
    object_key=STRING,
    bronze_rows=BIGINT,
    silver_rows=BIGINT,
    verdict=STRING,
    serving_key=STRING,
)


@dataclass(frozen=True)
class Thresholds:
    """Minimum silver row counts, as percentages of the raw snapshot and of the published table."""

    kept_percent: int = 85
    size_percent: int = 80

    def judge(
        self, bronze_rows: int | None, silver_rows: int | None, baseline_rows: int
    ) -> str:
        """Return ``published`` or the first rejection reason. Counts are None if unreadable."""
        if bronze_rows is None:
            return "damaged"
        if bronze_rows == 0:
            return "empty"
        if 100 * silver_rows < self.kept_percent * bronze_rows:
            return "too_many_rejects"
        if 100 * silver_rows < self.size_percent * baseline_rows:
            return "shrunk"
        return PUBLISHED


class QualityGate:
    """Validates snapshots in order, storing ``verdicts`` and ``alerts`` tables under ``path``."""

    def __init__(
        self, bronze: Bronze, path: str, thresholds: Thresholds = Thresholds()
    ) -> None:
        self.bronze = bronze
        self.thresholds = thresholds
        self.verdicts = VersionedTable(
            bronze.spark, f"{path}/verdicts", _VERDICT_SCHEMA
        )
        self.alerts = VersionedTable(bronze.spark, f"{path}/alerts", _VERDICT_SCHEMA)

    def publish(self, silver: SilverTable) -> DataFrame:
        """Publish the latest valid snapshot, write an alert per rejection, and return all verdicts.

        Each snapshot is compared with the last one that passed, so a rejected snapshot does not
        lower the baseline for the next.
        """
        snapshots = self.bronze.snapshots()
        row_counts = self._sizes(snapshots)
        last_valid, baseline_rows, verdicts = None, 0, []
        for snapshot in snapshots:
            bronze_rows, silver_rows = row_counts.get(snapshot.object_key, (None, None))
            verdict = self.thresholds.judge(bronze_rows, silver_rows, baseline_rows)
            if verdict == PUBLISHED:
                last_valid, baseline_rows = snapshot, silver_rows
            else:
                log.warning("gate: refused %s as %s", snapshot.object_key, verdict)
            serving_key = last_valid.object_key if last_valid else None
            values = (
                snapshot.object_key,
                bronze_rows,
                silver_rows,
                verdict,
                serving_key,
            )
            verdicts.append(dict(zip(_VERDICT_SCHEMA.names, values)))

        verdicts_df = local_table(
            self.bronze.spark, verdicts, _VERDICT_SCHEMA
        ).coalesce(1)
        self.alerts.replace(verdicts_df.filter(col("verdict") != PUBLISHED))
        if last_valid and silver.note("snapshot") != last_valid.stamp:
            run_silver(self.bronze, silver, last_valid)
        elif last_valid:
            silver.settle()
        self.verdicts.replace(verdicts_df)
        return self.verdicts.read()

    def _sizes(self, snapshots: list[Snapshot]) -> dict[str, tuple[int, int]]:
        """Return bronze and silver row counts per readable snapshot, reusing stored counts."""
        counts = self.verdicts.read().filter(col("bronze_rows").isNotNull()).collect()
        counted_keys = {row.object_key for row in counts}
        uncounted = [
            snapshot
            for snapshot in snapshots
            if snapshot.object_key not in counted_keys
        ]
        if uncounted:
            counts += self._count(uncounted)
        return {row.object_key: (row.bronze_rows, row.silver_rows) for row in counts}

    def _count(self, snapshots: list[Snapshot]) -> list[Row]:
        """Count rows in one job. On corruption, retry per snapshot and skip the corrupt ones."""
        try:
            with naming_damage(snapshots):
                return reconcile_layers(Timeline(self.bronze, snapshots)).collect()
        except CorruptSnapshotError:
            if len(snapshots) == 1:
                return []
            return [row for snapshot in snapshots for row in self._count([snapshot])]
