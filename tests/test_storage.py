"""Tests for unversioned tables, versioned tables and the shared scratch directory."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from lauter.errors import LauterError, TableNotFoundError
from lauter.plans.silver import SilverTable
from lauter.schemas import SILVER_SCHEMA, STATE_KEY
from lauter.session import preferring
from lauter.sources.scratch import materialize, scratch_path
from lauter.sources.tables import read_json, read_table, write_table
from tests.support import (
    brewery,
    list_parquet_files,
    get_executed_plan,
    settings,
    create_silver_df,
    stopping,
    values,
)

STATES = [
    "01",
    "1",
    "a/b",
    "new york",
    "50%",
    "%41",
    "a+b",
    "a=b",
    "{x}*",
    "tab\t",
    "ζ",
    None,
]


def test_partition_values_round_trip_as_strings(spark, tmp_path):
    silver_df = create_silver_df(
        spark, [brewery(str(n), state=state) for n, state in enumerate([*STATES, ""])]
    )
    write_table(silver_df, str(tmp_path), STATE_KEY)
    stored_df = read_table(spark, str(tmp_path), SILVER_SCHEMA)
    assert stored_df.columns == SILVER_SCHEMA.names
    assert dict(values(stored_df, "id", "state")) == {
        str(n): s for n, s in enumerate([*STATES, None])
    }


def test_overwrite_removes_stale_partitions(spark, tmp_path):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        for country in ("old", "new"):
            write_table(
                create_silver_df(spark, [brewery("a", country=country)]),
                str(tmp_path),
                STATE_KEY,
            )
    assert [partition_dir.name for partition_dir in tmp_path.glob("country=*")] == [
        "country=new"
    ]


def test_read_json_infers_schema(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        '[{"id": "a", "unused": null}, {"id": "b", "n": 1}]'
    )
    df = read_json(spark, str(tmp_path))
    assert values(df, "id", "n", "unused") == [("a", None, None), ("b", 1, None)]


def test_table_without_commits_is_empty(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))
    table.stage(create_silver_df(spark, [brewery("draft")]))
    assert table.read().collect() == []
    with pytest.raises(TableNotFoundError):
        table.read_existing()


def test_reads_have_snapshot_isolation(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))
    table.replace(create_silver_df(spark, [brewery("old")]), source="first")
    old_df = table.read()
    table.replace(old_df.withColumn("id", lit("new")), source="second")
    assert (values(old_df, "id"), values(table.read(), "id")) == (
        [("old",)],
        [("new",)],
    )
    assert table.note("source") == "second"


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))
    table.replace(create_silver_df(spark, [brewery("old")]))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            table.read().withColumn("name", raise_error("lost").cast("string"))
        )
    assert values(table.read(), "id") == [("old",)]


def test_second_concurrent_commit_is_rejected(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))
    first_version, second_version = (
        table.stage(create_silver_df(spark, [brewery(key)])) for key in "ab"
    )
    assert table.unused_folders() == []
    table.commit(first_version)
    with pytest.raises(FileExistsError):
        table.commit(second_version)
    assert values(table.read(), "id") == [("a",)]
    assert table.unused_folders() == [
        f"{table.root.path}/{name}" for name in second_version.folders
    ]


@pytest.mark.parametrize("stale", [STATES[::2], STATES[1::2]])
def test_replace_partitions_preserves_other_partitions(spark, tmp_path, stale):
    table = SilverTable(spark, str(tmp_path))
    table.replace(
        create_silver_df(spark, [brewery("old", state=state) for state in STATES])
    )
    new_df = create_silver_df(spark, [brewery("new", state=stale[0])])
    table.replace_partitions(new_df, [("vale", state) for state in stale])
    unchanged_rows = {("old", state) for state in STATES if state not in stale}
    assert set(values(table.read(), "id", "state")) == unchanged_rows | {
        ("new", stale[0])
    }
    assert len(list_parquet_files(table.root.path)) == len(STATES) + 1
    assert len(table.unused_folders()) == len(stale)
    assert not set(table.unused_folders()) & set(table.data_paths())


def test_read_after_multiple_appends_uses_single_partition_pruned_scan(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))
    for batch in "abc":
        table.append(
            create_silver_df(
                spark, [brewery(batch), brewery(batch.upper(), state="south")]
            )
        )
    north_df = table.read().filter("state = 'north'")
    assert values(north_df, "id") == [("a",), ("b",), ("c",)]
    plan = get_executed_plan(north_df)
    assert plan.count("FileScan") == 1 and "DataFilters: []" in plan


def test_existing_unversioned_table_can_be_read_and_updated(spark, tmp_path):
    write_table(
        create_silver_df(spark, [brewery("a"), brewery("b", state="x")]),
        str(tmp_path),
        STATE_KEY,
    )
    table = SilverTable(spark, str(tmp_path))
    assert values(table.read_existing(), "id") == [("a",), ("b",)]
    table.replace_partitions(
        create_silver_df(spark, [brewery("c", state="x")]), [("vale", "x")]
    )
    assert values(table.read(), "id", "state") == [("a", "north"), ("c", "x")]


def test_scratch_tables_use_unique_paths_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LauterError, match="spark.checkpoint.dir"):
        scratch_path(Mock(sparkContext=spark_context, conf={}), "x")


def test_preferred_settings_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with preferring(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "99",
        )
    assert spark.conf.get(unset_key) == "0"


def test_preferred_settings_apply_until_last_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first_context = preferring(spark, {key: "99"})
    first_context.__enter__()
    with preferring(spark, {key: "99"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "99"
    assert spark.conf.get(key) == "0"


def test_direct_parquet_reads_match_current_version(spark, tmp_path):
    table = SilverTable(spark, str(tmp_path))

    def create_df(**state_by_id: str):
        return create_silver_df(
            spark, [brewery(key, state=state) for key, state in state_by_id.items()]
        )

    def read_parquet_ids() -> str:
        arrow_ids = sorted(pq.read_table(tmp_path)["id"].to_pylist())
        assert values(spark.read.parquet(str(tmp_path)), "id") == list(zip(arrow_ids))
        return "".join(arrow_ids)

    table.replace(create_df(a="gone"))
    table.replace(create_df(b="north", c="south"))
    assert read_parquet_ids() == "bc"
    north_files = list_parquet_files(tmp_path / "country=vale/state=north")
    table.append(create_df(d="south", e="west"))
    assert read_parquet_ids() == "bcde"
    table.replace_partitions(create_df(f="south"), [("vale", "south")])
    assert read_parquet_ids() == "bef" and north_files < list_parquet_files(tmp_path)
    table.replace_partitions(create_df(), [("vale", "west")])
    assert read_parquet_ids() == "bf"
    with stopping(SilverTable, "_copy"):
        table.replace(create_df(g="east"))
    assert values(table.read(), "id") == [("g",)]
    SilverTable(spark, str(tmp_path)).settle()
    assert read_parquet_ids() == "g"
