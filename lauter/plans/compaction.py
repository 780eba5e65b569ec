"""Compact a partitioned table's small files into the fewest files of a bounded size."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    input_file_name,
    lit,
    pmod,
    xxhash64,
)

from lauter.errors import VerificationError
from lauter.operators.joins import join_groups
from lauter.operators.ranking import add_row_numbers
from lauter.sources.published import PublishedTable
from lauter.sources.scratch import materialize
from lauter.sources.versioned import Version, collect_partitions_within_limit

log = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000


def compact(
    table: PublishedTable, key: str = "id", rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact each partition into the fewest files of at most ``rows_per_file`` rows each.

    Partitions that are already compact keep their files. ``key`` is a high-cardinality column used
    to distribute large partitions across tasks. New files are committed only after their row counts
    have been read back and verified. Returns ``row_count``, ``files_before`` and ``files_after``
    per partition.
    """
    partition_cols = table.partition_by
    stats = materialize(_compute_partition_stats(table.read(), partition_cols))
    min_files = ceil(col("row_count") / rows_per_file)
    needs_compaction = (col("files") > min_files) | (col("largest") > rows_per_file)
    to_compact = collect_partitions_within_limit(
        stats.filter(needs_compaction).select(*partition_cols)
    )
    table.settle()

    if to_compact is None or to_compact:
        metadata = table.current().notes | {"rows_per_file": rows_per_file}
        rows = table.read_partitions(to_compact) if to_compact else table.read()
        input_stats = stats.filter(needs_compaction) if to_compact else stats
        file_counts = input_stats.select(*partition_cols, min_files.alias("_files"))
        draft = _rewrite_partitions(table, rows, file_counts, key, rows_per_file)
        expected = input_stats.select(*partition_cols, "row_count", min_files)
        actual = materialize(
            _compute_partition_stats(table.read(draft), partition_cols).drop("largest")
        )
        mismatch = expected.exceptAll(actual).union(actual.exceptAll(expected)).first()
        if mismatch:
            raise VerificationError(
                f"compaction did not reproduce a partition: {mismatch}"
            )
        if to_compact:
            table.commit_partitions(draft, to_compact, **metadata)
        else:
            table.commit(draft, **metadata)
        log.info(
            "compacted %s partitions of %s",
            len(to_compact) if to_compact else "all",
            table.plain.path,
        )
    file_count_cols = (
        col("files").alias("files_before"),
        min_files.alias("files_after"),
    )
    return stats.select(*partition_cols, "row_count", *file_count_cols)


def _compute_partition_stats(rows: DataFrame, places: tuple[str, ...]) -> DataFrame:
    """Return the row count, file count and largest file's row count for each partition.

    ``places`` lists the partition columns. ``rows`` must be read directly from the table's files.
    """
    return (
        rows.select(*places, input_file_name().alias("file"))
        .groupBy(*places, "file")
        .count()
        .groupBy(*places)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("files"),
            F.max("count").alias("largest"),
        )
    )


def _rewrite_partitions(
    table: PublishedTable,
    rows: DataFrame,
    file_counts: DataFrame,
    key: str,
    rows_per_file: int,
) -> Version:
    """Write a draft version with ``_files`` files per partition, as given in ``file_counts``."""
    partition_cols = table.partition_by
    total_files, max_files = file_counts.agg(F.sum("_files"), F.max("_files")).first()
    if max_files > 1:
        assigned = _assign_files(
            join_groups(rows, file_counts, partition_cols),
            partition_cols,
            key,
            rows_per_file,
        )
    else:
        assigned = rows.withColumn("_file", lit(0))
    draft, path = table.new_draft()
    num_write_tasks = min(total_files, 4 * table.spark.sparkContext.defaultParallelism)
    (
        assigned.repartition(num_write_tasks, *partition_cols, "_file")
        .select(*rows.columns)
        .write.option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_cols)
        .parquet(path)
    )
    return draft


def _assign_files(
    rows: DataFrame, places: tuple[str, ...], key: str, rows_per_file: int
) -> DataFrame:
    """Add a ``_file`` index so that every file in a partition is full, except possibly the last.

    Hashing alone would overfill some files and create extra ones, so partitions that need multiple
    files are split by exact row number.
    """
    is_large = col("_files") > 1
    hash_bucket = pmod(xxhash64(key), col("_files"))
    numbered = add_row_numbers(
        rows.filter(is_large), places, hash_bucket, [key], "_file"
    )
    assigned = numbered.withColumn("_file", floor((col("_file") - 1) / rows_per_file))
    return assigned.unionByName(rows.filter(~is_large).withColumn("_file", lit(0)))
