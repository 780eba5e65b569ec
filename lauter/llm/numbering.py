"""Global row numbering without moving all data to a single partition."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from lauter.operators.joins import prepare_lookup
from lauter.session import get_shuffle_partitions
from lauter.sources.scratch import materialize


def rank_distinct_rows(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count (``ties``) and zero-based rank (``number``).

    Intended for narrow DataFrames. Each range partition is sorted and counted by one task. The
    partitions are materialized so that executor loss cannot change their boundaries between
    counting and ranking.
    """
    partitioned_df = materialize(
        df.groupBy(*df.columns)
        .agg(count("*").alias("ties"))
        .repartitionByRange(*df.columns)
        .withColumn("part", spark_partition_id())
    )
    offsets = add_partition_offsets(
        partitioned_df.groupBy("part").agg(F.sum("ties").alias("size"))
    )
    running_count = F.sum("ties").over(Window.partitionBy("part").orderBy(*df.columns))
    rank = col("first") + running_count - col("ties")
    lookup = prepare_lookup(offsets, get_shuffle_partitions(df.sparkSession))
    return partitioned_df.join(lookup, "part").select(
        *df.columns, "ties", rank.alias("number")
    )


def add_partition_offsets(sizes: DataFrame) -> DataFrame:
    """Add each partition's offset as ``first``: the total ``size`` of every earlier ``part``."""
    return sizes.withColumn(
        "first", F.sum("size").over(Window.orderBy("part")) - col("size")
    )
