"""Top-k, ranking and exact median operators that avoid sorting a large group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    isnull,
    shiftright,
    struct,
    substring,
)

from lauter.functions.columns import ColumnOrName
from lauter.operators.joins import join_groups


def ranking_order(metric: str, tie_break: str) -> list[Column]:
    """Return the sort order ``metric`` descending, then ``tie_break`` ascending with nulls last."""
    return [desc(metric), asc_nulls_last(tie_break)]


def top_k(rows: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows. Each task keeps its local top ``k``, avoiding a global sort."""
    return rows.orderBy(*order_by).limit(k)


def top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered from 1 in the column named by ``rank``.

    Spark also applies the limit before the shuffle for any ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank, row_number).filter(col(rank) <= k)


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    section: Column,
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add 1-based row numbers within each group, ordered by ``section`` and then ``order_by``.

    ``section`` splits each group into buckets. Each is numbered independently, then offset by the
    row count of the preceding sections. A task therefore processes one section's rows, or one count
    per section, rather than a whole group.
    """
    sectioned = rows.withColumn("_section", section)
    row_number = F.row_number().over(
        Window.partitionBy(*keys, "_section").orderBy(*order_by)
    )
    offsets = _section_offsets(sectioned, keys).drop("_size", "_total")
    return (
        join_groups(
            sectioned.withColumn(output_col, row_number), offsets, [*keys, "_section"]
        )
        .withColumn(output_col, col("_offset") + col(output_col))
        .select(*rows.columns, output_col)
    )


def rank_by_count(
    rows: DataFrame, keys: Sequence[str], count_col: str, name_col: str, rank: str
) -> DataFrame:
    """Rank the rows of each group in the order defined by ``ranking_order``.

    Rows are bucketed by count and the first character of the name. Counts that sum to n have fewer
    than sqrt(2n) distinct values, so there are few sections even with a long tail of rare names.
    """
    section = struct(-col(count_col), isnull(name_col), substring(name_col, 1, 1))
    ranked = add_row_numbers(rows, keys, section, [name_col], rank)
    return ranked.withColumn(rank, col(rank).cast("int"))


def compute_lower_median(
    rows: DataFrame, keys: Sequence[str], value_col: str, section: Column
) -> DataFrame:
    """Return the non-null count (``size``) and exact lower ``median`` of ``value_col`` per group.

    ``section`` must be an order-preserving bucketing of the value, such as its floor. A histogram
    locates the section containing the median, and only the distinct values in that section are
    sorted.
    """
    sectioned = rows.filter(col(value_col).isNotNull()).select(
        *keys, value_col, section.alias("_section")
    )
    median_sections = (
        _section_offsets(sectioned, keys)
        .withColumn("_wanted", shiftright(col("_total") + 1, 1) - col("_offset"))
        .filter(col("_wanted").between(1, col("_size")))
    )
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(value_col))
    return (
        join_groups(sectioned, median_sections, [*keys, "_section"])
        .groupBy(*keys, value_col, "_wanted", "_total")
        .count()
        .withColumn("_beyond", cumulative_count - col("_wanted"))
        .filter(col("_beyond").between(0, col("count") - 1))
        .select(*keys, col("_total").alias("size"), col(value_col).alias("median"))
    )


def _section_offsets(sectioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each section's row count, its offset within the group, and the group's row count."""
    group_window = Window.partitionBy(*keys)
    return (
        sectioned.groupBy(*keys, "_section")
        .agg(count("*").alias("_size"))
        .withColumn(
            "_offset",
            F.sum("_size").over(group_window.orderBy("_section")) - col("_size"),
        )
        .withColumn("_total", F.sum("_size").over(group_window))
    )
