"""Cleaning, deduplication, joins and ranking."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, floor

from lauter.operators.cleaning import conform, merge_columns, drop_nulls, filter_by_flag
from lauter.operators.dedup import first_per_key, deduplicate_with_counts
from lauter.operators.joins import join_groups
from lauter.operators.ranking import (
    ranking_order,
    rank_by_count,
    compute_lower_median,
    top_k,
)
from lauter.operators.summaries import most_frequent_value, count_by
from lauter.schemas import DOUBLE, STRING, build_schema
from tests.support import values


def test_drop_nulls_keeps_blank_strings(spark):
    df = spark.createDataFrame(
        [("", "x"), (" ", None), (None, "x")], "a string, b string"
    )
    assert values(drop_nulls(df, ["a"])) == [("", "x"), (" ", None)]


def test_merge_columns_skips_nulls_and_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [("x", "", "z"), (None, None, None)], "a string, b string, c string"
    )
    assert values(merge_columns(df, ["a", "b", "c"], "a")) == [("",), ("x, , z",)]


@pytest.mark.parametrize("kind", ["boolean", "string"])
def test_filter_by_flag_accepts_boolean_or_string(spark, kind):
    df = spark.createDataFrame(
        [(1, True), (2, False), (3, None)], "n int, flag boolean"
    )
    filtered_df = filter_by_flag(df.withColumn("flag", col("flag").cast(kind)), "flag")
    assert values(filtered_df, "n") == [(1,)]


def test_conform_matches_by_name_and_requires_all_columns(spark):
    df = spark.createDataFrame([("n/a", True, 0)], "x string, flag boolean, extra int")
    assert values(conform(df, build_schema(flag=STRING, x=DOUBLE))) == [("true", None)]
    with pytest.raises(AnalysisException):
        conform(df, build_schema(absent=STRING))


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_whole_row_regardless_of_partitioning(spark, partitions):
    data = [
        ("a", 2, "late"),
        ("a", 1, None),
        ("A", 3, "x"),
        (None, 5, "y"),
        (None, 4, "z"),
    ]
    df = spark.createDataFrame(data, "id string, seq int, name string").repartition(
        partitions
    )
    expected = [(None, 4, "z"), ("A", 3, "x"), ("a", 1, None)]
    assert values(first_per_key(df, ["id"], ["seq"])) == expected
    assert values(first_per_key(df, ["id"])) == expected
    expected_with_counts = [(*row, count) for row, count in zip(expected, (2, 1, 2))]
    assert values(deduplicate_with_counts(df, ["id"], "seq")) == expected_with_counts


def test_join_groups_is_null_safe(spark):
    left_df = spark.createDataFrame([(None, 1), ("", 2)], "key string, a int")
    right_df = spark.createDataFrame([(None, 3), ("k", 4)], "key string, b int")
    joined_df = join_groups(left_df, right_df, ["key"], "full")
    assert values(joined_df) == [(None, 1, 3), ("", 2, None), ("k", None, 4)]


def test_counts_and_tie_breaking(spark):
    df = spark.createDataFrame(
        [(name,) for name in [None, None, "b", "b", "a", "a", "c"]], ["s"]
    )
    counts_df = count_by(df, ["s"])
    top_rows = top_k(counts_df, ranking_order("count", "s"), 3).collect()
    assert [row.s for row in top_rows] == ["a", "b", None]
    assert counts_df.agg(most_frequent_value("s", "count")).first()[0] == "a"
    assert values(count_by(df, ["s"], of="s"))[0] == (None, 0)


def test_rank_by_count_matches_full_sort(spark):
    rng = random.Random(1)
    names = [None, "", "🍺", "￠", *(f"{rng.choice('abC')}{n}" for n in range(200))]
    data = [(group, name, rng.randrange(4)) for group in (None, 1) for name in names]
    df = spark.createDataFrame(data, "g int, name string, n bigint")
    expected = set()
    for group in (None, 1):
        group_rows = [row for row in data if row[0] == group]
        group_rows.sort(key=lambda row: (-row[2], row[1] is None, row[1]))
        expected |= {(*row, rank) for rank, row in enumerate(group_rows, start=1)}
    assert set(values(rank_by_count(df, ["g"], "n", "name", "rank"))) == expected


def test_lower_median_matches_full_sort(spark):
    rng = random.Random(2)
    data = [
        (int(rng.paretovariate(0.7)), round(rng.gauss(0, 2), 1)) for _ in range(2000)
    ]
    groups = defaultdict(list)
    for group, value in data:
        groups[group].append(value)
    df = spark.createDataFrame([*data, (1, None), (None, 5.0)], "g bigint, v double")
    expected = [
        (g, len(groups[g]), statistics.median_low(groups[g])) for g in sorted(groups)
    ]
    assert values(compute_lower_median(df, ["g"], "v", floor("v"))) == [
        (None, 1, 5.0),
        *expected,
    ]
