"""Read multiple snapshots as one table, identifying each by its chronological position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lauter.functions.listings import is_complete
from lauter.operators.dedup import first_per_key, gather_copies
from lauter.operators.joins import prepare_lookup
from lauter.schemas import (
    INT,
    OBJECT_SCHEMA,
    RECORD_FIELDS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from lauter.sources.bronze import Bronze, BronzeTables, Snapshot
from lauter.sources.tables import local_table

# Columns that identify duplicates. Sorts are much faster with the highest-cardinality column first.
DEDUP_KEY = ("id", "step")

_STEP_SCHEMA = build_schema(
    OBJECT_SCHEMA, step=INT, previous_key=STRING, next_modified=TIMESTAMP
)


class Timeline:
    """Snapshots and their records, numbered by ``step`` from 1, oldest first.

    Jobs shuffle the compact step instead of the object key, find adjacent snapshots by adding or
    subtracting one, and call ``label`` to join snapshot metadata onto the final result.
    """

    def __init__(self, bronze: Bronze, snapshots: Sequence[Snapshot]) -> None:
        self.bronze = bronze
        self.snapshots = list(snapshots)
        previous_keys = [None, *(snapshot.object_key for snapshot in snapshots)]
        next_timestamps = [
            *(snapshot.last_modified for snapshot in snapshots[1:]),
            None,
        ]
        rows = (
            {
                "object_key": snapshot.object_key,
                "last_modified": snapshot.last_modified,
                "step": index + 1,
                "previous_key": previous_keys[index],
                "next_modified": next_timestamps[index],
            }
            for index, snapshot in enumerate(snapshots)
        )
        self.steps = local_table(bronze.spark, rows, _STEP_SCHEMA)

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, skip_empty: bool = False
    ) -> "Timeline":
        """Load all snapshots in a data directory, optionally skipping empty ones."""
        bronze = BronzeTables.load(spark, data_dir)
        return cls(bronze, bronze.snapshots(skip_empty))

    def __len__(self) -> int:
        return len(self.snapshots)

    def lookup(self, *columns: str) -> DataFrame:
        """Return the given columns of ``steps`` as a lookup for joining to a large table."""
        return prepare_lookup(self.steps.select(*columns), len(self))

    def records(self) -> DataFrame:
        """Return all raw records with their ``step`` and ``seq``."""
        return (
            self.bronze.records(self.snapshots)
            .join(self.lookup("object_key", "step"), "object_key")
            .select("step", "seq", *RECORD_FIELDS)
        )

    def first_copies(self, by_id: bool = False) -> DataFrame:
        """Deduplicate each snapshot, keeping the first record for each non-null id.

        Each id has at most one row per snapshot, so windows partitioned by id stay small. With
        ``by_id``, ``BronzeTables`` rows are pre-partitioned by id, saving those windows a shuffle.
        """
        records_df = self.records().filter(col("id").isNotNull())
        # gather_copies scans the ids first. For JSON, that costs more than the shuffle it avoids.
        if by_id and isinstance(self.bronze, BronzeTables):
            records_df = gather_copies(records_df, DEDUP_KEY, ["seq"], by="id")
        return first_per_key(records_df, DEDUP_KEY, ["seq"])

    def kept(self) -> DataFrame:
        """Return each snapshot's deduplicated, complete raw records, which qualify for silver.

        Completeness is evaluated before the shuffle so that unused columns can be pruned from it.
        """
        df = (
            self.records()
            .filter(col("id").isNotNull())
            .withColumn("complete", is_complete())
        )
        return first_per_key(df, DEDUP_KEY, ["seq"]).filter("complete").drop("complete")

    def label(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace ``step`` with ``columns`` from ``steps``, placed first. Drop unmatched rows."""
        other_columns = [column for column in df.columns if column != "step"]
        return df.join(self.lookup("step", *columns), "step").select(
            *columns, *other_columns
        )


def get_latest_snapshot_records(bronze: Bronze) -> DataFrame:
    """Return the first raw record for each non-null id in the latest snapshot."""
    return Timeline(bronze, [bronze.latest()]).first_copies()
