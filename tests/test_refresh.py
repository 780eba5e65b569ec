"""End-to-end pipeline refresh: stage ordering, retries and restarts."""

import pytest

from lauter.errors import CrawlFailedError, EmptySnapshotError
from lauter.plans.gold import GoldMarts
from lauter.plans.refresh import Lake, RefreshRun, refresh
from lauter.plans.silver import SilverTable
from lauter.schemas import RESPONSE_SCHEMA
from lauter.sources.tables import local_table
from tests.support import list_parquet_files, record, response, stopping, values


@pytest.fixture
def lake(spark, tmp_path):
    return Lake.under(spark, str(tmp_path))


@pytest.fixture
def run(spark, tmp_path):
    return RefreshRun(spark, f"{tmp_path}/run")


def create_response_source(spark, *responses):
    return lambda: local_table(spark, responses, RESPONSE_SCHEMA)


def get_stage_outcomes(run: RefreshRun) -> list[str]:
    return [f"{entry['stage']} {entry['outcome']}" for entry in run.journal()]


def test_run_fails_after_three_stage_retries(spark, lake, run, tmp_path):
    with pytest.raises(CrawlFailedError, match="page 1 with status 503"):
        refresh(
            lake, run, create_response_source(spark, response(1, 1, 1, "", status=503))
        )
    assert get_stage_outcomes(run) == ["bronze started", "bronze failed"] * 4
    assert not list_parquet_files(tmp_path)


def test_retry_refetches_from_source(spark, lake, run):
    responses = iter(
        [response(1, 1, 1, None, status=None), response(2, 2, 1, [record("a")])]
    )
    refresh(lake, run, lambda: create_response_source(spark, next(responses))())
    assert get_stage_outcomes(run)[:4] == [
        *("bronze started", "bronze failed"),
        *("bronze started", "bronze finished"),
    ]
    assert values(lake.gold.read("top_states_active")) == [("north", 1)]


def test_empty_latest_snapshot_leaves_downstream_layers_unchanged(
    spark, lake, run, tmp_path
):
    source = create_response_source(
        spark, response(1, 1, 1, [record("a")]), response(2, 2, 1, [])
    )
    with pytest.raises(EmptySnapshotError):
        refresh(lake, run, source)
    assert not list_parquet_files(tmp_path)


def test_run_resumes_and_completes_after_two_interruptions(spark, lake, run, tmp_path):
    old_source = create_response_source(
        spark, response(1, 1, 1, [record("old", state="Gone", country="Gone")])
    )
    new_source = create_response_source(
        spark, response(2, 2, 1, [record("a"), record("b", brewery_type="closed")])
    )
    refresh(lake, RefreshRun(spark, f"{tmp_path}/earlier"), old_source)

    with stopping(SilverTable, "commit"):
        refresh(lake, run, new_source)
    assert values(lake.silver.read(), "id") == [("old",)]
    with stopping(GoldMarts, "write", after_calls=1):
        refresh(lake, run, new_source)
    refresh(lake, run, new_source)

    assert get_stage_outcomes(run) == [
        *("bronze started", "bronze finished"),
        *("silver started", "silver started", "silver finished"),
        *("gold started", "gold started", "gold finished"),
    ]
    assert values(lake.gold.read("top_states_active")) == [("north", 1)]
    assert values(lake.inventory()) == [
        ("breweries_by_type_country", 2, 2),
        ("bronze", 2, 2),
        ("silver", 2, 2),
        ("top_states_active", 1, 1),
    ]
