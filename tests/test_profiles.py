"""Check that value counts stay exact when profiling is split into tasks of bounded size."""

import re

import pytest
from pyspark.sql.functions import col, lit, when

from lauter.quality import profiles
from lauter.quality.queries import column_profile
from lauter.quality.sql import COLUMN_PROFILE
from lauter.schemas import RECORD_FIELDS, RECORD_SCHEMA
from lauter.sources.catalog import load_table
from lauter.sources.tables import read_json
from tests.support import (
    append_rows,
    assert_tables_equal,
    get_executed_plan,
    record,
    run_sql,
    values,
)


@pytest.fixture
def rows(spark, monkeypatch):
    """Return a single-partition DataFrame with 40 times the per-task cell limit."""
    monkeypatch.setattr(profiles, "_CELLS_PER_TASK", 300, raising=False)
    return spark.range(6000, numPartitions=1).select(
        lit(None).cast("string").alias("object_key"),
        col("id").cast("string").alias("name"),
        when(col("id") % 3 == 0, "Förd").when(col("id") % 6 == 1, "FORD").alias("city"),
    )


@pytest.mark.parametrize(
    "summarize", [profiles.profile_columns, profiles.spelling_variants]
)
def test_large_split_is_repartitioned_by_size_before_aggregation(
    rows, monkeypatch, summarize
):
    def execute_preserving_plan(df):
        df.collect()
        return df

    monkeypatch.setattr(profiles, "materialize", execute_preserving_plan, raising=False)
    plan = get_executed_plan(summarize(rows, fields=["name", "city"]))
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == ["40"] * 3
    assert plan.rindex("Aggregate") < plan.rindex("Exchange")


def test_partial_counts_are_merged_across_tasks(rows):
    assert values(profiles.profile_columns(rows, fields=["name", "city"])) == [
        (None, "city", 6000, 3000, 0, 2000, 2, 4, "Förd", 2000),
        (None, "name", 6000, 0, 0, 0, 6000, 4, "0", 1),
    ]
    variants = profiles.spelling_variants(rows, ["city"])
    assert values(variants) == [("city", "ford", 3000, 2, "Förd", 2000)]


@pytest.fixture
def data_dir(spark, tmp_path, monkeypatch):
    """Write a file of ten edge-case records per core. Disable materialization to preserve plans."""
    edge_cases = [
        record("a", object_key="one", city="Förd"),
        record("a", object_key="two", city=" "),
        record("", object_key="one", name=None),
        record(None, object_key=None, city=""),
    ]
    for index in range(spark.sparkContext.defaultParallelism):
        append_rows(
            tmp_path,
            "bronze_records",
            [*edge_cases, *edge_cases, {}, record(f"{index:04d}")],
        )
    monkeypatch.setattr(profiles, "materialize", lambda df: df)
    return str(tmp_path)


@pytest.mark.parametrize("cells, scans", [(150, 1), (80, 2), (79, 3), (20, 8)])
def test_columns_are_split_across_scans_and_only_counts_are_shuffled(
    spark, data_dir, monkeypatch, cells, scans
):
    monkeypatch.setattr(profiles, "_CELLS_PER_TASK", cells)
    plan = get_executed_plan(column_profile(spark, data_dir))
    schemas = re.findall(r"FileScan parquet \[object_key#\d+,(.*?)\]", plan)
    fields_per_scan = [re.findall(r"(\w+)#", schema) for schema in schemas]
    assert plan.count("Exchange") == 2 and len(fields_per_scan) == scans
    assert sorted(field for fields in fields_per_scan for field in fields) == sorted(
        RECORD_FIELDS
    )
    assert max(map(len, fields_per_scan)) * 10 <= cells


@pytest.mark.parametrize("cells", [150, 40, 19])
def test_edge_case_profile_is_independent_of_task_size(
    spark, data_dir, monkeypatch, cells
):
    monkeypatch.setattr(profiles, "_CELLS_PER_TASK", cells)
    assert_tables_equal(
        column_profile(spark, data_dir), run_sql(data_dir, COLUMN_PROFILE)
    )


@pytest.mark.parametrize("cells, shuffles", [(150, 2), (80, 3)])
def test_json_fields_are_parsed_in_one_scan(
    spark, data_dir, monkeypatch, cells, shuffles
):
    monkeypatch.setattr(profiles, "_CELLS_PER_TASK", cells)
    load_table(spark, data_dir, "bronze_records").write.json(f"{data_dir}/json")
    records = read_json(spark, f"{data_dir}/json", RECORD_SCHEMA)
    plan = get_executed_plan(profiles.profile_columns(records))
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == shuffles
