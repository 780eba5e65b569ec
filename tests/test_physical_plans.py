"""Check the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from lauter.operators import queries as steps
from lauter.operators.joins import prepare_lookup, join_groups
from lauter.plans import queries as layers
from lauter.plans.silver import clean_snapshot
from lauter.sources.bronze import BronzeTables
from lauter.sources.queries import partitioned_scan
from lauter.sources.tables import write_table
from lauter.sources.timeline import Timeline
from tests.support import list_parquet_files, get_executed_plan, settings

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 100)
    return spark.range(300_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("v")
    )


def test_cleaning_uses_one_shuffle_and_no_python_udfs(spark, data_dir):
    bronze = BronzeTables.load(spark, data_dir)
    plan = get_executed_plan(clean_snapshot(bronze.records([bronze.latest()])))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)
    assert not re.search("Python|ExistingRDD|phone|website_url", plan)


def test_top_states_avoids_global_sort_and_prunes_columns(spark, data_dir):
    plan = get_executed_plan(layers.top_states_active(spark, data_dir))
    assert "TakeOrderedAndProject(limit=10" in plan
    assert not re.search("rangepartitioning|address_1|latitude", plan)


def test_active_filter_is_pushed_down_to_parquet(spark, data_dir):
    assert "EqualTo(active_status,true)" in get_executed_plan(
        steps.filter_active(spark, data_dir)
    )


def test_partitioned_scan_prunes_partitions(spark, data_dir):
    plan = get_executed_plan(partitioned_scan(spark, data_dir))
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[\(\(country", plan)


def test_timeline_records_use_broadcast_join_without_shuffle(spark, data_dir):
    with settings(spark, SMALL_PARTITION_CONF):
        plan = get_executed_plan(Timeline.load(spark, data_dir).records())
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_lookup_is_not_broadcast(spark):
    with settings(spark, SMALL_PARTITION_CONF):
        joined_df = spark.range(10).join(
            prepare_lookup(spark.range(200_000), 200_000), "id"
        )
        assert "Broadcast" not in get_executed_plan(joined_df)


def test_join_to_aggregate_splits_skewed_key(spark, skewed):
    with settings(spark, SMALL_PARTITION_CONF):
        joined_df = join_groups(skewed, skewed.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.agg(F.max(col("v") % col("count")))
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    with settings(spark, SMALL_PARTITION_CONF):
        write_table(skewed, str(tmp_path), ["key"])
    assert len(list_parquet_files(tmp_path / "key=0")) > 4
    assert len(list_parquet_files(tmp_path)) < 150
