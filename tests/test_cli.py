"""End-to-end CLI tests against data lakes built through the CLI."""

import json
from datetime import timedelta

import pytest

from lauter.cli import main
from lauter.cli.analyses import MODELS, REPORTS
from lauter.plans.incremental import TypeCountsTable
from lauter.plans.refresh import Lake
from lauter.queries import get_query_registry
from lauter.streaming.records import ClosureAlerts, CurrentCounts, CurrentSilver
from lauter.streaming.responses import ContinuousLanding, SourceHealth
from tests.support import START_TIME, append_rows, record, response, values

# The addresses and phone number are synthetic test data.
FORD_LOCATION = {
    "city": "Ford",
    "postal_code": "01",
    "latitude": "50.1",
    "longitude": "10.2",
}
UNCHANGED_RECORDS = [
    record("a", name="Hop Kiln", phone="555-0100", **FORD_LOCATION),
    record("b", name="Hop Kilns", phone="555-0100", **FORD_LOCATION),
    record("b", name="Second copy"),
    record("c", brewery_type="mirco", **FORD_LOCATION),
    record("d", **FORD_LOCATION | {"latitude": "10.2", "longitude": "50.1"}),
    record("e", **FORD_LOCATION | {"city": None}),
    record("f", **FORD_LOCATION | {"state": None}),
    record("g", country="Fell"),
]


def set_layer_env_vars(monkeypatch, lake_dir) -> None:
    for layer in ("bronze", "silver", "gold"):
        monkeypatch.setenv(f"LAUTER_{layer.upper()}", f"{lake_dir}/{layer}")


@pytest.fixture(scope="module")
def filled_folder(spark, tmp_path_factory):
    """Create input tables and a lake from two crawls, with one brewery closing between them."""
    lake_dir = tmp_path_factory.mktemp("lake")
    updated_records = [*UNCHANGED_RECORDS, record("h", brewery_type="closed")]
    crawls = [
        response(1, 1, 1, [*UNCHANGED_RECORDS, record("h")]),
        response(2, 2, 1, updated_records, fetched_at=START_TIME + timedelta(days=1)),
    ]
    bbox = {
        "min_latitude": 50,
        "max_latitude": 51,
        "min_longitude": 10,
        "max_longitude": 11,
    }
    verdict = {
        "review_id": 1,
        "id_a": "a",
        "id_b": "b",
        "same_brewery": True,
        "reviewed_at": START_TIME,
    }
    append_rows(lake_dir, "api_pages", crawls)
    append_rows(
        lake_dir,
        "known_places",
        [{"place_id": 1, "country": "vale", "state": "north", **bbox}],
    )
    append_rows(lake_dir, "match_reviews", [verdict])
    path_args = [
        f"--{name}={lake_dir}/{name}" for name in ("bronze", "silver", "gold", "run")
    ]
    assert main(["refresh", f"--source={lake_dir}/api_pages.parquet", *path_args]) == 0
    return lake_dir


@pytest.fixture
def lake(spark, filled_folder, monkeypatch):
    """Return the populated lake, with all input paths set through environment variables."""
    set_layer_env_vars(monkeypatch, filled_folder)
    inputs = {
        "SOURCE": "api_pages",
        "PLACES": "known_places",
        "VERDICTS": "match_reviews",
    }
    for name, table in inputs.items():
        monkeypatch.setenv(f"LAUTER_{name}", f"{filled_folder}/{table}.parquet")
    return Lake.under(spark, str(filled_folder))


def test_failed_job_exits_with_code_1_and_logs_error(spark, tmp_path, caplog):
    assert main(["silver", "--bronze", str(tmp_path)]) == 1
    assert "give --silver or set LAUTER_SILVER" in caplog.text
    assert (
        main(["silver", "--bronze", str(tmp_path), "--silver", f"{tmp_path}/silver"])
        == 1
    )
    assert "no finished snapshot" in caplog.text


def test_update_counts_rejects_empty_snapshot(spark, tmp_path, monkeypatch, caplog):
    set_layer_env_vars(monkeypatch, tmp_path)
    (tmp_path / "bronze").mkdir()
    (tmp_path / "bronze/breweries_1.json").write_text("[]")
    assert main(["update-counts", "--to", f"{tmp_path}/counts"]) == 1
    assert "has no records" in caplog.text


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(get_query_registry())
    assert all(line.endswith(".") for line in lines)


def test_table_commands_run_end_to_end(spark, tmp_path, monkeypatch, capsys):
    set_layer_env_vars(monkeypatch, tmp_path)
    append_rows(
        tmp_path, "api_pages", [response(1, 1, 1, [record("a"), record("gone")])]
    )
    append_rows(tmp_path, "known_places", [])
    for page, records in enumerate([[record("a")], [record("b")], []], start=1):
        (tmp_path / f"{page}.json").write_text(json.dumps(records))
    url = f"{tmp_path.as_uri()}/{{page}}.json"

    assert main(["bronze", "--source", f"{tmp_path}/api_pages.parquet"]) == 0
    assert main(["update-counts", "--to", f"{tmp_path}/update-counts"]) == 0
    assert (
        main(
            [
                "refresh",
                "--source",
                url,
                "--connections",
                "1",
                "--run",
                f"{tmp_path}/run",
            ]
        )
        == 0
    )
    for command in (
        "silver",
        "upsert",
        "refresh-partitions",
        "compact",
        "gold",
        "folders",
    ):
        assert main([command]) == 0
    for command in (
        "follow",
        "gate",
        "backfill",
        "changes",
        "versions",
        "quarantine",
        "export",
    ):
        assert main([command, "--to", f"{tmp_path}/{command}"]) == 0
    assert main(["update-counts", "--to", f"{tmp_path}/update-counts"]) == 0
    places_path = f"{tmp_path}/known_places.parquet"
    assert (
        main(["validate", "--places", places_path, "--to", f"{tmp_path}/checks"]) == 0
    )
    assert main(["archive", "--to", f"{tmp_path}/archive"]) == 0
    assert (
        main(
            [
                "evolve",
                f"--source={tmp_path}/api_pages.parquet",
                f"--to={tmp_path}/typed",
            ]
        )
        == 0
    )
    assert main(["query", "crawl_audit", "--data", str(tmp_path)]) == 0

    lake = Lake.under(spark, str(tmp_path))
    assert values(lake.gold.read("top_states_active")) == [("north", 2)]
    assert values(lake.silver.read(), "id") == [("a",), ("b",)]
    assert values(TypeCountsTable(spark, f"{tmp_path}/update-counts").read()) == [
        ("micro", "vale", 2)
    ]
    stdout = capsys.readouterr().out
    assert f"current {lake.silver.data_paths()[0]}" in stdout and "open" in stdout


@pytest.mark.parametrize("name", REPORTS)
def test_each_report_runs_on_stored_layers(spark, lake, tmp_path, name):
    assert name in get_query_registry()
    assert main(["report", name, "--save", str(tmp_path)]) == 0
    assert not spark.read.parquet(f"{tmp_path}/{name}").isEmpty()


@pytest.mark.parametrize("name", MODELS)
def test_model_is_trained_once_and_reused(spark, lake, tmp_path, name):
    for run_name in ("first", "second"):
        assert (
            main(
                [
                    "score",
                    name,
                    f"--model={tmp_path}/model",
                    f"--save={tmp_path}/{run_name}",
                ]
            )
            == 0
        )
    assert len(list(tmp_path.glob("model/folds-*"))) == 1
    first_df, second_df = (
        spark.read.parquet(str(path)) for path in tmp_path.glob(f"*/{name}")
    )
    assert values(first_df) == values(second_df) != []


def test_distinct_command_is_idempotent(spark, lake, tmp_path):
    for _ in range(2):
        assert (
            main(["distinct", f"--to={tmp_path}/sketches", f"--save={tmp_path}"]) == 0
        )
    world_df = spark.read.parquet(f"{tmp_path}/approx_distinct_breweries").filter(
        "level = 'world'"
    )
    assert values(world_df, "records", "breweries") == [(18, 8)]


def test_record_streams_process_bronze_snapshots(lake, tmp_path):
    for name in ("silver", "counts", "alerts"):
        assert main(["stream-records", name, "--to", f"{tmp_path}/{name}"]) == 0
    silver_df = CurrentSilver(lake.bronze, f"{tmp_path}/silver").read()
    assert values(silver_df.drop("object_key", "seq")) == values(lake.silver.read())
    counts_df = CurrentCounts(lake.bronze, f"{tmp_path}/counts").read()
    assert values(counts_df.drop("active")) == values(
        lake.gold.read("breweries_by_type_country")
    )
    alerts_df = ClosureAlerts(lake.bronze, f"{tmp_path}/alerts").read()
    assert values(alerts_df, "id", "event") == [("h", "closed")]


def test_response_streams_process_response_log(spark, lake, tmp_path):
    for name in ("landing", "health"):
        assert main(["stream-responses", name, "--to", f"{tmp_path}/{name}"]) == 0
    assert ContinuousLanding(spark, f"{tmp_path}/landing").records().count() == 18
    assert SourceHealth(spark, f"{tmp_path}/health").table.read().count() == 2
