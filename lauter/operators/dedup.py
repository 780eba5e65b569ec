"""Deduplication operators that keep one complete row per key.

Every operator reduces hot keys within each input partition before the shuffle, so a key that holds
a third of all rows does not overload a single task.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from lauter.functions.columns import ColumnOrName
from lauter.operators.ranking import top_k_per_group
from lauter.session import get_shuffle_partitions

# Distinct counts have about 5% error, so a ratio above this indicates duplicates rather than noise.
_MAX_ROWS_PER_KEY = 1.25


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Keep the first row per key in sort order. Key comparison is exact and null-safe.

    Without ``order_by``, rows are sorted by all columns, so the result is deterministic regardless
    of input partitioning.
    """
    return top_k_per_group(rows, keys, order_by or rows.columns, 1, "_copy").drop(
        "_copy"
    )


def gather_copies(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], by: str
) -> DataFrame:
    """Repartition ``by`` one of the keys, so ``first_per_key`` and windows over it share a shuffle.

    Spark cannot drop duplicates before such a shuffle, so an eager scan of the keys finds the
    partitions that duplicates would skew, and only their rows are deduplicated beforehand.
    """
    partition = pmod(F.hash(by), lit(get_shuffle_partitions(rows.sparkSession)))
    rows_per_key = count("*") / approx_count_distinct(xxhash64(*keys))
    loads = rows.groupBy(partition.alias("partition")).agg(rows_per_key.alias("load"))
    skewed_ids = [
        row.partition for row in loads.filter(col("load") > _MAX_ROWS_PER_KEY).collect()
    ]
    if skewed_ids:
        deduplicated = first_per_key(
            rows.filter(partition.isin(skewed_ids)), keys, order_by
        )
        rows = rows.filter(~partition.isin(skewed_ids)).unionByName(deduplicated)
    return rows.repartition(by)


def deduplicate_with_counts(
    rows: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep the row with the minimum non-null ``order_by`` per key; count rows as ``copies``."""
    value_columns = [column for column in rows.columns if column not in keys]
    return (
        rows.groupBy(*keys)
        .agg(
            min_by(struct(*value_columns), order_by).alias("first"),
            count("*").alias("copies"),
        )
        .select(*keys, "first.*", "copies")
        .select(*rows.columns, "copies")
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null numeric ``key``, however late the duplicates arrive.

    Spark's streaming deduplication shuffles every duplicate to the task holding the key's state,
    and a stream cannot be sorted, so duplicates within each Arrow batch are dropped first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key].to_numpy(), return_index=True)
            yield (
                batch if len(first_indices) == len(batch) else batch.take(first_indices)
            )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
