"""Tests for warehouse exports, sampling, approximate aggregates and validation rule counts."""

import csv
from collections import Counter, defaultdict

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, floor, lit

from lauter.errors import VerificationError
from lauter.functions.geo import has_valid_coordinates
from lauter.maps.views import state_extents
from lauter.quality.sampling import stratified_sample
from lauter.quality.validation import validate_silver
from lauter.reports import sql, warehouse
from lauter.reports.census import IdSketches
from lauter.reports.queries import approx_distinct_breweries
from lauter.schemas import CITY_KEY, PLACE_SCHEMA
from lauter.sources.catalog import load_table
from lauter.sources.tables import empty_table
from tests.support import (
    assert_tables_equal,
    brewery,
    create_bronze_tables,
    record,
    run_sql,
    create_silver_df,
    values,
)

CSV_EDGE_CASES = [
    *(
        None,
        "",
        " ",
        '"',
        '""',
        '"a"',
        ",",
        "\\",
        'a\\"',
        "\\N",
        "null",
        "#",
        "007",
        " x ",
    ),
    *("a\nb", "a\r\nb", "a\rb", "\r", "\n", "\t", "\x00", "﻿", "🍺", "x" * 9000),
]


@settings(max_examples=3)
@given(st.lists(st.none() | st.text(' a,"\\\r\n\té'), min_size=30, max_size=60))
@example(CSV_EDGE_CASES)
def test_export_round_trip_is_lossless(spark, tmp_path_factory, texts):
    latitudes = [None, 0.1 + 0.2, -1e-300, float("inf"), float("nan")]
    rows = [
        brewery(
            f"#{n}",
            name=text,
            city=text,
            country=texts[n - 1],
            latitude=latitudes[n % 5],
        )
        for n, text in enumerate(texts)
    ]
    export = warehouse.WarehouseExport(spark, str(tmp_path_factory.mktemp("export")))
    export.write(create_silver_df(spark, rows))
    assert_tables_equal(
        export.joined().drop("place_key", "type_key"), create_silver_df(spark, rows)
    )

    places = {tuple(row[column] for column in CITY_KEY) for row in rows}
    row_counts = {name: entry["rows"] for name, entry in export.manifest().items()}
    assert row_counts == {
        "fact_brewery": len(rows),
        "dim_place": len(places),
        "dim_type": 1,
    }


def test_export_writes_standard_csv_with_stable_surrogate_keys(spark, tmp_path):
    first_rows = []
    for name, extra_rows in (("alone", []), ("with_more", [brewery("b", city="a")])):
        silver_df = create_silver_df(
            spark, [brewery("a", name='say "hi",\nbye'), *extra_rows]
        ).coalesce(1)
        warehouse.WarehouseExport(spark, f"{tmp_path}/{name}").write(silver_df)
        with next((tmp_path / name / "fact_brewery").glob("*.csv")).open(
            newline=""
        ) as file:
            first_rows.append(next(csv.DictReader(file)))
    assert first_rows[0] == first_rows[1]
    assert first_rows[0]["name"] == 'say "hi",\nbye'


def test_export_writes_no_manifest_on_surrogate_key_collision(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "_surrogate", lambda columns: lit(1))
    with pytest.raises(VerificationError, match="dim_place"):
        silver_df = create_silver_df(spark, [brewery("a"), brewery("b", city="mill")])
        warehouse.WarehouseExport(spark, str(tmp_path)).write(silver_df)
    assert not (tmp_path / "manifest.json").exists()


def test_approx_distinct_counts_are_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_counts = {
        (row["level"], row["country"], row["state"]): row
        for row in run_sql(data_dir, sql.EXACT_DISTINCT_BREWERIES).to_pylist()
    }
    estimates = approx_distinct_breweries(spark, data_dir).collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row.records == exact_counts[row[:3]]["records"]
        assert row.breweries == pytest.approx(
            exact_counts[row[:3]]["breweries"], rel=0.05, abs=2
        )


def test_sketches_add_each_snapshot_once_and_count_empty_ids(spark, tmp_path):
    sketches = IdSketches(spark, str(tmp_path))
    second_df = create_bronze_tables(
        spark, {2: [record("a", state="South"), record("b")]}
    ).rows
    first_df = create_bronze_tables(
        spark, {1: [record("a"), record(""), record(None)]}
    ).rows
    for records_df in (first_df, second_df, second_df):
        sketches.add(records_df)
    assert values(sketches.estimate(), "level", "state", "records", "breweries") == [
        ("country", None, 4, 3),
        ("state", "north", 3, 3),
        ("state", "south", 1, 1),
        ("world", None, 4, 3),
    ]


def test_state_extents_are_within_quantile_rank_tolerance(spark, data_root):
    silver_df = load_table(spark, f"{data_root}/sf0.1", "silver_breweries").repartition(
        5
    )
    coords_by_state = defaultdict(list)
    for row in silver_df.filter(has_valid_coordinates()).collect():
        coords_by_state[row.country, row.state].append((row.latitude, row.longitude))
    extents = state_extents(silver_df).collect()
    assert {row[:2]: row.located for row in extents} == {
        key: len(coords_by_state[key]) for key in coords_by_state
    }
    for row in extents:
        for estimates, coords in zip(
            (row[3:6], row[6:9]), zip(*coords_by_state[row[:2]])
        ):
            for estimate, quantile in zip(estimates, (0.05, 0.5, 0.95)):
                ranks = [
                    rank
                    for rank, coord in enumerate(sorted(coords), start=1)
                    if coord == estimate
                ]
                assert (
                    min(abs(rank - quantile * row.located) for rank in ranks)
                    <= 0.005 * row.located + 1
                )


def test_stratified_sample_is_deterministic_and_weights_sum_to_row_count(spark):
    strata = [None] * 50 + [""] * 3 + ["vale"] * 20
    silver_df = create_silver_df(
        spark, [brewery(str(n), country=country) for n, country in enumerate(strata)]
    )
    sample_df = stratified_sample(silver_df, ["country"], "id", 20)
    expected_draws = [
        (c, n + 1)
        for c, size in ((None, 20), ("", 3), ("vale", 20))
        for n in range(size)
    ]
    assert values(sample_df, "country", "draw") == expected_draws
    assert sum(weight for _, weight in set(values(sample_df, "id", "weight"))) == len(
        strata
    )
    assert_tables_equal(
        sample_df, stratified_sample(silver_df.repartition(7), ["country"], "id", 20)
    )


def test_stratified_sample_is_uniform_within_strata(spark):
    df = spark.range(20_000).select("id", floor(col("id") / 10).alias("stratum"))
    draw_counts = Counter(
        row.id % 10 for row in stratified_sample(df, ["stratum"], "id", 3).collect()
    )
    assert all(
        draw_counts[position] == pytest.approx(600, abs=80) for position in range(10)
    )


def test_rule_counts_include_zeros(spark, tmp_path):
    silver_df = create_silver_df(spark, [brewery("a", name=" "), brewery("b")])
    validate_silver(silver_df, empty_table(spark, PLACE_SCHEMA), str(tmp_path))
    assert dict(spark.read.parquet(f"{tmp_path}/rule_counts").collect()) == {
        "blank_name": 1,
        "unknown_type": 0,
        "unknown_place": 2,
        "postal_format": 0,
        "bad_coordinates": 0,
        "outside_state": 0,
    }
