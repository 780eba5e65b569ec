"""Run the bronze, silver and gold jobs as one resumable pipeline."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from lauter.errors import CrawlFailedError
from lauter.operators.joins import union_all
from lauter.plans.bronze import run_bronze
from lauter.plans.gold import MART_SCHEMAS, GoldMarts, run_gold
from lauter.plans.silver import SilverTable, run_silver
from lauter.sources.bronze import BronzeStore
from lauter.sources.files import Location

log = logging.getLogger(__name__)

RETRIES = 3


@dataclass(frozen=True)
class Lake:
    """The bronze, silver and gold storage layers."""

    bronze: BronzeStore
    silver: SilverTable
    gold: GoldMarts

    @classmethod
    def under(cls, spark: SparkSession, path: str) -> "Lake":
        """Open the layers in the ``bronze``, ``silver`` and ``gold`` subdirectories of ``path``."""
        return cls(
            BronzeStore(spark, f"{path}/bronze"),
            SilverTable(spark, f"{path}/silver"),
            GoldMarts(spark, f"{path}/gold"),
        )

    def inventory(self) -> DataFrame:
        """Return the ``row_count`` and number of ``breweries`` represented in each ``layer``."""
        layers = {
            "bronze": (self.bronze.records([self.bronze.latest()]), lit(1)),
            "silver": (self.silver.read(), lit(1)),
        }
        for mart, schema in MART_SCHEMAS.items():
            layers[mart] = (self.gold.read(mart), col(schema.names[-1]))
        return union_all(
            df.agg(
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                zeroifnull(F.sum(brewery_count)).alias("breweries"),
            )
            for layer, (df, brewery_count) in layers.items()
        )


class RefreshRun:
    """A refresh that can resume across restarts, with a journal of stage attempts at ``path``.

    Each attempt is logged as ``started``, then as ``finished`` or ``failed``. An attempt with only
    a ``started`` entry was terminated externally.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        retries: int = RETRIES,
        pause_seconds: float = 0.0,
    ) -> None:
        self.folder = Location(spark, path)
        self.retries = retries
        self.pause_seconds = pause_seconds

    def journal(self) -> list[dict]:
        """Return the journal entries, oldest first, each with ``stage``, ``outcome`` and ``at``."""
        return [
            json.loads((self.folder / name).read_bytes())
            for name in self.folder.names()
        ]

    def complete(self, stage: str, task: Callable[[], object]) -> None:
        """Run a stage unless it already finished. Re-raise its error once retries are exhausted."""
        finished = {
            entry["stage"] for entry in self.journal() if entry["outcome"] == "finished"
        }
        if stage in finished:
            log.info("%s: finished in an earlier start", stage)
            return
        for retries_left in range(self.retries, -1, -1):
            self._enter(stage, "started")
            try:
                task()
            except Exception as error:
                self._enter(stage, "failed", error=f"{type(error).__name__}: {error}")
                if not retries_left:
                    raise
                log.warning(
                    "%s: failed, %d retries left: %s", stage, retries_left, error
                )
                time.sleep(self.pause_seconds)
            else:
                self._enter(stage, "finished")
                return

    def _enter(self, stage: str, outcome: str, **details: str) -> None:
        entry = {
            "stage": stage,
            "outcome": outcome,
            "at": datetime.now(UTC).isoformat(),
            **details,
        }
        (self.folder / f"{len(self.folder.names()) + 1:06d}.json").publish_text(
            json.dumps(entry)
        )


def refresh(
    lake: Lake, run: RefreshRun, source: Callable[[], DataFrame] | None = None
) -> None:
    """Ingest the source's crawls, clean the latest snapshot and rebuild gold.

    ``source`` returns a response log and is called on every attempt, so a retry crawls again. If
    omitted, the refresh starts from the snapshots already in bronze. Each stage reads the previous
    stage's stored output, and a stage that exhausts its retries leaves downstream layers unchanged.
    """
    if source is not None:
        run.complete("bronze", lambda: land_or_fail(source(), lake.bronze))
    run.complete("silver", lambda: run_silver(lake.bronze, lake.silver))
    run.complete("gold", lambda: run_gold(lake.silver, lake.gold))


def land_or_fail(responses_df: DataFrame, store: BronzeStore) -> None:
    """Run the bronze job, and fail unless at least one crawl in ``responses_df`` succeeded."""
    report = run_bronze(responses_df, store)
    if not report.landed and not report.landed_before:
        raise CrawlFailedError(
            "; ".join(map(str, report.failures)) or "the source has no crawls"
        )
