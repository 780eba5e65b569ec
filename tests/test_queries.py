"""Run every registered query and compare it with its DuckDB reference SQL, if any."""

import importlib
import importlib.util

import pytest

from lauter.errors import CrawlFailedError, SnapshotNotFoundError
from lauter.queries import get_query_registry
from lauter.sources.catalog import TABLES
from tests.awkward import write_edge_case_tables
from tests.support import append_rows, assert_tables_equal, run_sql

QUERIES = get_query_registry()


def get_query_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


QUERIES_WITH_SQL = [name for name in QUERIES if get_query_sql(name)]

MISSING_INPUT_ERRORS = {
    "medallion_refresh": CrawlFailedError,
    "closure_risk": SnapshotNotFoundError,
    "gold_incremental_update": SnapshotNotFoundError,
    "latest_snapshot_scan": SnapshotNotFoundError,
    "predict_brewery_type": SnapshotNotFoundError,
    "silver_clean": SnapshotNotFoundError,
    "silver_partition_refresh": SnapshotNotFoundError,
    "silver_upsert": SnapshotNotFoundError,
    "top_states_active": SnapshotNotFoundError,
    "transliterated_silver": SnapshotNotFoundError,
}


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLES:
        append_rows(data_dir, table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_on_sample_tables(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(data_dir, get_query_sql(name))
    assert expected.num_rows > 0
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_edge_case_tables(spark, awkward_dir, name):
    result = QUERIES[name](spark, awkward_dir)
    assert result.collect()
    if name in QUERIES_WITH_SQL:
        assert_tables_equal(result, run_sql(awkward_dir, get_query_sql(name)))


@pytest.mark.parametrize("name", QUERIES)
def test_query_on_empty_tables(spark, empty_dir, name):
    if name in MISSING_INPUT_ERRORS:
        with pytest.raises(MISSING_INPUT_ERRORS[name]):
            QUERIES[name](spark, empty_dir)
    else:
        assert QUERIES[name](spark, empty_dir).collect() == []
