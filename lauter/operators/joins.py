"""Join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, struct

# Metadata rows hold a key, a timestamp and a few numbers, so this caps a broadcast at about 10 MB.
_MAX_BROADCAST_ROWS = 100_000


def prepare_lookup(metadata: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to snapshot or crawl metadata if ``row_count`` is small enough.

    The hint overrides the session's threshold, because shuffling on so few keys would skew the
    joined records onto a handful of tasks. With many keys, a regular join performs well.
    """
    return broadcast(metadata) if row_count <= _MAX_BROADCAST_ROWS else metadata


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics.

    Also use this to join a per-key aggregate back to its rows. A plain join would reuse the
    aggregate's partitioning, which prevents adaptive query execution (AQE) from splitting a hot
    key. Here each side gets its own shuffle, so AQE can split skewed partitions.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    joined = left.join(right.withColumnsRenamed(aliases), conditions, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def join_as_structs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    payload_columns: Sequence[str],
) -> DataFrame:
    """Join on ``keys`` and return each side's ``payload_columns`` as structs ``a`` and ``b``.

    The structs are built after the join, so filters on their fields are pushed down into the join
    as predicates on plain columns, and rejected pairs are never built.
    """
    aliases = {
        side: {column: f"{side}_{column}" for column in payload_columns}
        for side in "ab"
    }
    left = left.select(*keys, *payload_columns).withColumnsRenamed(aliases["a"])
    right = right.select(*keys, *payload_columns).withColumnsRenamed(aliases["b"])
    structs = (
        struct(*(col(new).alias(old) for old, new in aliases[side].items())).alias(side)
        for side in "ab"
    )
    return left.join(right, list(keys)).select(*structs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
