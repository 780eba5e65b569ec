"""Shuffle a table into shards using a seeded permutation of its row numbers.

Rows are numbered from 0 in sort key order. A Feistel network with cycle walking (Black and
Rogaway, CT-RSA 2002) maps each number to a unique position, and positions are assigned to shards
round-robin. A row's position depends only on its row number, the row count and the seed.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from lauter.functions.columns import ColumnOrName, let
from lauter.llm.numbering import rank_distinct_rows
from lauter.operators.ranking import add_row_numbers
from lauter.session import get_shuffle_partitions
from lauter.sources.scratch import materialize

_FEISTEL_ROUNDS = 8

# Shards are written once and read every epoch, so high compression is worth the slower write.
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
}


def assign_shards(
    df: DataFrame, order_by: Sequence[ColumnOrName], shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. The result is
    independent of the input's storage layout and partitioning. Null keys are numbered first. Ties
    in ``order_by`` are broken nondeterministically, so use a key that distinguishes different rows.
    Other columns do not affect the assignment. Empty input produces empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    keyed = df.select(struct(*order_by).alias("key"), struct("*").alias("row"))
    ranked_keys = materialize(rank_distinct_rows(keyed.select("key")))
    row_count, max_ties = (
        ranked_keys.agg(F.sum("ties"), F.max("ties")).fillna(0).first()
    )
    numbered = keyed.join(ranked_keys.filter("ties = 1"), "key").select("row", "number")
    if max_ties > 1:
        numbered = numbered.union(
            _break_ties(keyed.join(ranked_keys.filter("ties > 1"), "key"))
        )

    position = col("position")
    row = (
        col("row")
        .withField("shard", (position % shards).cast("int"))
        .withField("slot", _integer_divide(position, shards))
    )
    return (
        numbered.select(
            "row", permute_index(col("number"), row_count, seed).alias("position")
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the rows to a new Parquet directory partitioned by ``shard`` and read them back.

    Multiple tasks write each shard. Reading its files in name order yields rows in ``slot`` order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.options(**_COMPRESSION_OPTIONS).partitionBy("shard").parquet(path)
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a seeded permutation of ``[0, size)``.

    The Feistel network permutes the cells of a nearly square grid with fewer than sqrt(size)
    out-of-range cells. Cycle walking re-encrypts an out-of-range result until it is in range,
    which takes at most one step per out-of-range cell.
    """
    height = math.isqrt(max(size - 1, 0)) + 1
    width = max(-(-size // height), 1)

    def feistel_round(cell: Column, round_number: Column) -> Column:
        left = _integer_divide(cell, width)
        right = cell % width
        shift = pmod(xxhash64(lit(seed), round_number, right), lit(height))
        return right * height + (left + shift) % height

    def encrypt(cell: Column) -> Column:
        return aggregate(sequence(lit(1), lit(_FEISTEL_ROUNDS)), cell, feistel_round)

    def encrypt_if_out_of_range(cell: Column, _: Column) -> Column:
        return when(cell < size, cell).otherwise(encrypt(cell))

    def cycle_walk(cell: Column) -> Column:
        result = aggregate(
            array_repeat(cell, height * width - size), cell, encrypt_if_out_of_range
        )
        return when(cell < size, cell).otherwise(result)

    return let(encrypt(index.cast("long")), cycle_walk)


def _break_ties(tied: DataFrame) -> DataFrame:
    """Number tied rows consecutively from ``number``, salting to spread large ties across tasks."""
    salt = monotonically_increasing_id().alias("salt")
    salted = materialize(tied.select("row", "number", salt))
    bucket = col("salt") % get_shuffle_partitions(tied.sparkSession)
    numbered = add_row_numbers(salted, ["number"], bucket, ["salt"], "copy")
    return numbered.select("row", (col("number") + col("copy") - 1).alias("number"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
