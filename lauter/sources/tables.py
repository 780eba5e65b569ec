"""Read and write plain Parquet and JSON tables by path."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lauter.session import CODEGEN_CONF, preferring, get_shuffle_partitions

FILES_PER_BATCH = 1000

# File count, not size, drives the cost of a partitioned write, so use all cores even on small data.
_WRITE_PARALLELISM_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Splitting a shuffle partition splits every table partition in it, so small table partitions should
# rarely share one with a large one. Above this count, Spark tracks only approximate shuffle sizes.
_SHUFFLE_SLOTS = 2000


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: bool = True
) -> None:
    """Overwrite the entire Parquet table at ``path``, leaving no stale partitions.

    Rows are rebalanced on the partition columns: a small partition becomes one file, and a very
    large one is split across as many tasks as needed. When writing only a few large partitions,
    pass ``rebalance=False`` to skip that shuffle.
    """
    spark, conf = df.sparkSession, CODEGEN_CONF
    if partition_by and rebalance:
        num_partitions = max(_SHUFFLE_SLOTS, get_shuffle_partitions(spark))
        df = df.hint("rebalance", num_partitions, *partition_by)
        conf = conf | _WRITE_PARALLELISM_CONF
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with preferring(spark, conf):
        writer.partitionBy(*partition_by).parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its declared schema and column order.

    The schema keeps partition values as strings, so the states ``01`` and ``1`` remain distinct. An
    empty partition value is read back as null.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a stream that processes each new file once."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def write_and_read_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def read_json(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | None = None,
    **options: Any
) -> DataFrame:
    """Read JSON records, failing on malformed input instead of converting it to nulls.

    A line may contain one record or an array of records. Pass ``multiLine=True`` for files that
    each contain a single multi-line value. Without a schema, inference takes an extra pass.
    """
    return spark.read.options(mode="FAILFAST", **options).json(path, schema=schema)


def local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local metadata rows, with exact size statistics for join planning."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from unions and joins."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)
