"""Suggested data repairs and master record selection. Invalid values are synthetic test data."""

from lauter.learning.duplicates import get_latest_verdicts
from lauter.matching.masters import count_masters, with_masters
from lauter.quality.repairs import repair_cities, repair_coordinates, repair_types
from lauter.schemas import PLACE_SCHEMA
from lauter.sources.catalog import load_table
from lauter.sources.tables import local_table
from tests.support import (
    brewery,
    create_bronze_tables,
    record,
    create_silver_df,
    values,
)


def test_repairs_sign_flipped_and_swapped_coordinates(spark):
    bbox = {
        "min_latitude": 50,
        "max_latitude": 51,
        "min_longitude": -100,
        "max_longitude": -99,
    }
    places_df = local_table(
        spark, [{"country": "vale", "state": "north", **bbox}], PLACE_SCHEMA
    )
    repairable = {
        "both_signs": (-50.5, 99.5),
        "latitude_sign": (-50.5, -99.5),
        "longitude_sign": (50.5, 99.5),
        "swapped": (-99.5, 50.5),
    }
    skipped = {"right": (50.5, -99.5), "hopeless": (1.0, 2.0), "half": (50.5, None)}
    rows = (
        brewery(key, latitude=latitude, longitude=longitude)
        for key, (latitude, longitude) in (repairable | skipped).items()
    )
    repairs_df = repair_coordinates(create_silver_df(spark, rows), places_df)
    assert values(
        repairs_df, "id", "slip", "repaired_latitude", "repaired_longitude"
    ) == [(error_type, error_type, 50.5, -99.5) for error_type in repairable]


def test_type_is_suggested_only_for_close_matches(spark):
    types = [" MICRO", None, "mirco", "Mirco ", "brew pub", "bat", "war2", ""]
    records = create_bronze_tables(
        spark, {1: [record("a", brewery_type=raw_type) for raw_type in types]}
    ).rows
    assert values(repair_types(records)) == [
        ("", 1, None, None),
        ("bat", 1, "bar", 1),
        ("brew pub", 1, "brewpub", 1),
        ("mirco", 2, "micro", 2),
        ("war2", 1, None, None),
    ]


def test_city_suggestion_requires_majority_within_country_and_postal_code(spark):
    cities = {"1": ["ford", "ford", "ford", "mill", None], "2": ["ford", "mill", ""]}
    rows = [
        brewery(f"{code}-{index}", postal_code=code, city=city)
        for code in cities
        for index, city in enumerate(cities[code])
    ]
    other_country_row = brewery("abroad", postal_code="1", city=None, country="fell")
    assert values(
        repair_cities(create_silver_df(spark, [*rows, other_country_row]))
    ) == [("1-4", "vale", "1", "ford", 3, 0.75)]


def test_transitive_matches_use_most_complete_listing_as_master(spark):
    shared_fields = {"postal_code": "1"}
    silver_df = create_silver_df(
        spark,
        [
            brewery("a", name="Hop Kiln", **shared_fields),
            brewery("b", name="HOP KILN", **shared_fields),
            brewery("c", name="Hop Kilns", address="1 Lane", **shared_fields),
            brewery(
                "d",
                name="Oast",
                address="1 LANE",
                latitude=1.0,
                longitude=1.0,
                **shared_fields,
            ),
            brewery("branch", name="Hop Kiln", postal_code="2"),
            brewery("uncoded", name="Hop Kiln"),
        ],
    )
    assert values(
        with_masters(silver_df).filter("listings > 1"), "id", "master_id", "listings"
    ) == [(key, "d", 4) for key in "abcd"]
    assert values(count_masters(silver_df)) == [("micro", "vale", 6, 3)]


def test_exact_duplicates_are_merged_without_pairwise_comparison(spark):
    duplicates = (
        brewery(f"{n:05d}", name="Hop Kiln", postal_code="1") for n in range(50_000)
    )
    merged_df = with_masters(create_silver_df(spark, duplicates)).select(
        "master_id", "listings"
    )
    assert values(merged_df.distinct()) == [("00000", 50_000)]


def test_merge_precision_against_manual_reviews(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    listings_df = with_masters(load_table(spark, data_dir, "silver_breweries"))
    master_by_id = dict(values(listings_df, "id", "master_id"))
    reviews = (
        get_latest_verdicts(load_table(spark, data_dir, "match_reviews"))
        .dropna()
        .collect()
    )
    merge_verdicts = [
        verdict
        for a, b, verdict in reviews
        if a in master_by_id and master_by_id[a] == master_by_id.get(b)
    ]
    assert len(merge_verdicts) > 300
    assert sum(merge_verdicts) / len(merge_verdicts) > 0.95
