"""Raw data profiling. Rows are pre-aggregated by value, so repeated values are evaluated once."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, spark_partition_id, trim, when

from lauter.functions.listings import clean_place
from lauter.functions.text import is_ascii
from lauter.operators.joins import union_all
from lauter.operators.summaries import most_frequent_value, count_by
from lauter.schemas import CITY_KEY, RECORD_FIELDS
from lauter.session import preferring, get_shuffle_partitions
from lauter.sources.scratch import materialize

# This many short values, if all distinct, produce a hash table of roughly 200 MB.
_CELLS_PER_TASK = 1_000_000

# Separate scans of different Parquet columns only re-read the key columns and file footers.
_MOST_PARQUET_SCANS = 8
_SMALL_SPLITS = {"spark.sql.files.maxPartitionBytes": "16m"}

# Value counts are up to 15x larger in memory than as compressed shuffle data.
_SMALL_PARTITIONS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10m"}
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def profile_columns(
    rows: DataFrame,
    keys: Sequence[str] = ("object_key",),
    fields: Sequence[str] = RECORD_FIELDS,
) -> DataFrame:
    """Profile each string field per group: nulls, blanks, cardinality, maximum length and mode."""
    value = col("value")

    def row_count_if(condition: Column) -> Column:
        return when(condition, col("count")).otherwise(0)

    with _value_counts(rows, keys, fields) as counts:
        profile = counts.groupBy(*keys, "field").agg(
            F.sum("count").alias("records"),
            F.sum(row_count_if(value.isNull())).alias("nulls"),
            F.sum(row_count_if(trim(value) == "")).alias("blanks"),
            F.sum(row_count_if(~is_ascii(value))).alias("non_ascii"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
            most_frequent_value("value", "count").alias("top_value"),
            F.max(row_count_if(value.isNotNull())).alias("top_count"),
        )
        return materialize(profile)


def spelling_variants(
    records: DataFrame, fields: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Count the raw spellings of each cleaned place name and pick the most frequent for display."""
    # Filter after aggregating; otherwise predicate pushdown would run clean_place on every row.
    with _value_counts(records, [], fields) as counts:
        variants = counts.groupBy("field", clean_place("value").alias("cleaned")).agg(
            F.sum("count").alias("records"),
            count(clean_place("value")).alias("spellings"),
            most_frequent_value("value", "count").alias("display_spelling"),
            F.max("count").alias("display_records"),
        )
        return materialize(variants.filter(col("spellings") > 0))


@contextmanager
def _value_counts(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the ``count`` per group, ``field`` and ``value``; evaluate it in the ``with`` block.

    With high-cardinality fields such as ids, a whole file split or a fixed fraction of the table is
    too large for one hash table, so the number of partial and final aggregation tasks scales with
    the input. Partial counts run map-side, each task handling a subset of the fields of one split.
    Full rows are shuffled first only if the splits are too large for that.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    with preferring(spark, _SMALL_SPLITS):
        with_split_id = rows.select(
            *keys, *fields, spark_partition_id().alias("_split")
        )
        split_stats = count_by(with_split_id, ["_split"]).agg(
            F.sum("count"), F.max("count")
        )
        total_rows, max_split_rows = split_stats.fillna(0).first()
        num_tasks = max(
            math.ceil(total_rows * len(fields) / _CELLS_PER_TASK), num_cores
        )
        cells_per_task = min(_CELLS_PER_TASK, total_rows * len(fields) // num_cores)
        fields_per_task = cells_per_task // max(max_split_rows, 1)
        if fields_per_task * _max_scans(rows) >= len(fields):
            num_scans = math.ceil(len(fields) / fields_per_task)
            unpivoted = union_all(
                _unpivot_fields(rows, keys, fields[offset::num_scans])
                for offset in range(num_scans)
            )
        else:
            # The split id acts as a salt, so very frequent rows do not skew a single partition.
            unpivoted = _unpivot_fields(
                with_split_id.repartition(num_tasks, *with_split_id.columns),
                keys,
                fields,
            )
        num_partitions = str(max(num_tasks, get_shuffle_partitions(spark)))
        with preferring(
            spark, _SMALL_PARTITIONS | {_INITIAL_PARTITIONS: num_partitions}
        ):
            yield count_by(unpivoted, [*keys, "field", "value"])


def _unpivot_fields(
    rows: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    return rows.unpivot(list(keys), list(fields), "field", "value")


def _max_scans(rows: DataFrame) -> int:
    """Return the scan limit for the input. Unlike Parquet, JSON is fully parsed on every scan."""
    files = rows.inputFiles()
    return (
        _MOST_PARQUET_SCANS
        if files and all(file.endswith(".parquet") for file in files)
        else 1
    )
