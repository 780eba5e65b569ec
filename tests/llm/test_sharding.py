"""Tests for the Feistel permutation and the shard assignment built on it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from lauter.llm import sql
from lauter.llm.numbering import rank_distinct_rows
from lauter.llm.queries import shuffled_shards
from lauter.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    uses_python_workers,
    add_conflicting_columns,
)
from tests.support import (
    assert_tables_equal,
    list_parquet_files,
    run_sql,
    settings,
    values,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def permutation(spark, size, seed=0):
    return [
        row[0]
        for row in spark.range(size)
        .select(permute_index(col("id"), size, seed))
        .collect()
    ]


def assign_round_robin(num_rows, num_shards):
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 3, 5, 7, 64, 65, 1000, 10_001])
def test_permutation_is_bijective(spark, size):
    assert sorted(permutation(spark, size)) == list(range(size))


def test_permutation_is_uncorrelated_with_input_other_seeds_and_neighbours(spark):
    first = permutation(spark, 5000)
    second = permutation(spark, 5000, seed=1)
    for a, b in ((first, range(5000)), (first, second), (first[1:], first[:-1])):
        assert abs(np.corrcoef(a, b)[0, 1]) < 0.06


def test_permute_index_scales_to_a_trillion_rows(spark):
    size = 10**12 + 39
    tail_df = spark.range(size - 500, size)
    positions = values(tail_df.select(permute_index(col("id"), size, 0).alias("at")))
    assert (
        len(set(positions)) == 500
        and 0 <= positions[0][0] < size / 50 < positions[-1][0] < size
    )


def test_ranks_rows_globally_across_partitions(spark):
    with settings(spark, NO_COALESCE_CONF):
        ranked_df = rank_distinct_rows(
            spark.range(1000).select((col("id") % 500).alias("value"))
        )
    assert values(ranked_df) == [(n, 2, 2 * n) for n in range(500)]


def test_shard_assignment_follows_key_rank_regardless_of_partitioning(spark):
    documents_df = make_documents_df(spark, ((3 * n, "text") for n in range(100)))
    expected = [
        (3 * n, pos % 7, pos // 7)
        for n, pos in enumerate(permutation(spark, 100, seed=5))
    ]
    with settings(spark, NO_COALESCE_CONF):
        for df in (documents_df, documents_df.repartition(5)):
            sharded_df = assign_shards(df, ["doc_id"], 7, seed=5)
            assert values(sharded_df, "doc_id", "shard", "slot") == expected
    assert not uses_python_workers(sharded_df)


def test_writes_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [
        (None, None),
        (None, "a"),
        *[(1, "same")] * 30,
        *enumerate(EDGE_CASE_TEXTS),
        (9, "y" * 10**6),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, rows), "key", "row", "number", "slot"
    )
    with settings(spark, NO_COALESCE_CONF):
        stored_df = write_shards(
            assign_shards(documents_df, ["doc_id"], 3), f"{tmp_path}/shards"
        )
    assert Counter(values(stored_df, "doc_id", "text", "row")) == Counter(
        (*r, "mine") for r in rows
    )
    assert values(stored_df, "shard", "slot") == assign_round_robin(len(rows), 3)
    files = sorted(list_parquet_files(tmp_path / "shards/shard=1"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == sorted(slots)


def test_empty_input_writes_empty_shards(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, []), ["doc_id"], 8)
    assert write_shards(sharded_df, f"{tmp_path}/shards").collect() == []


def test_query_shards_all_documents_unchanged(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    result_df = shuffled_shards(spark, data_dir)
    assert values(result_df, "shard", "slot") == assign_round_robin(200, 8)
    assert_tables_equal(
        result_df.select("doc_id", "size"), run_sql(data_dir, sql.DOCUMENT_SIZES)
    )
