"""Summary statistics over all records ever ingested."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from lauter.functions.columns import all_of, sum_of
from lauter.functions.listings import clean_place
from lauter.operators.summaries import count_by, reaggregate_counts
from lauter.reports.marts import ROLLUP_LEVELS
from lauter.schemas import BIGINT, CITY_KEY, STATE_KEY, STRING, build_schema
from lauter.sources.scratch import checkpoint
from lauter.sources.versioned import VersionedTable

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_SKETCH_BITS = 14

_SKETCH_SCHEMA = build_schema(
    object_key=STRING, country=STRING, state=STRING, records=BIGINT, ids=BinaryType()
)


class IdSketches(VersionedTable):
    """A table of HyperLogLog sketches of brewery ids, one per bronze object and state.

    Sketches are mergeable, so distinct ids can be estimated over any set of objects and locations
    without rescanning the records.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _SKETCH_SCHEMA)

    def object_keys(self) -> list[str]:
        """Return the keys of the objects that already have sketches."""
        return [
            row.object_key
            for row in self.read().select("object_key").distinct().collect()
        ]

    def add(self, records: DataFrame) -> None:
        """Append sketches for new objects. ``records`` must contain all rows of each object."""
        existing_keys = self.object_keys()
        # Hash the ids first, because the sketch would otherwise ignore empty strings.
        sketch = hll_sketch_agg(xxhash64("id"), _SKETCH_BITS)
        self.append(
            records.filter(
                col("id").isNotNull() & ~col("object_key").isin(existing_keys)
            )
            .groupBy(
                "object_key",
                *(clean_place(column).alias(column) for column in STATE_KEY)
            )
            .agg(count("*").alias("records"), sketch.alias("ids"))
        )

    def estimate(self) -> DataFrame:
        """Roll up exact ``records`` and approximate distinct ``breweries`` from state to world."""
        depth = len(STATE_KEY) - sum_of(map(grouping, STATE_KEY))
        return (
            self.read()
            .rollup(*STATE_KEY)
            .agg(
                get(lit(list(ROLLUP_LEVELS)), depth).alias("level"),
                F.sum("records").alias("records"),
                hll_sketch_estimate(hll_union_agg("ids")).alias("breweries"),
            )
            .select("level", *STATE_KEY, "records", "breweries")
        )


def frequent_cities(records: DataFrame, least_share: float = 0.0025) -> DataFrame:
    """Return cities with at least ``least_share`` of the records that have a complete location.

    The counts are exact. Partial aggregation already reduces each task's output to one row per
    spelling, so a frequency sketch would add error for a negligible saving.
    """
    cleaned_cols = {column: clean_place(column) for column in CITY_KEY}
    counts = checkpoint(
        reaggregate_counts(
            count_by(records, CITY_KEY, into="records"), cleaned_cols, ["records"]
        )
    )
    city_counts = counts.filter(all_of(col(column).isNotNull() for column in CITY_KEY))
    total_records = city_counts.agg(F.sum("records")).first()[0] or 0
    frequent_df = city_counts.filter(col("records") >= least_share * total_records)
    return frequent_df.withColumn("total_records", lit(total_records).cast("bigint"))
