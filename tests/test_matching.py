"""Check similarity joins and connected components against brute-force results."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list

from lauter.matching.businesses import phone_contact, web_contact
from lauter.operators.components import connected_components
from lauter.operators.similarity import edit_distance_pairs, trigram_similarity_pairs
from tests.support import (
    apply_column_function,
    find_connected_components,
    settings,
    values,
)


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (left != right), prev_costs[j + 1] + 1, costs[j] + 1
                )
            )
    return costs[-1]


def trigram_similarity(a: str, b: str) -> float:
    left, right = ({text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b))
    return len(left & right) / max(1, len(left | right))


def generate_misspelt_names(count: int) -> list[tuple]:
    """Generate (id, group, text) rows by adding random typos to a few base names."""
    rng = random.Random(3)
    names = [
        "",
        "ab",
        "aaaaa",
        "hop 🍺 kiln",
        "old kiln brewing company",
        "new kiln brewing company",
    ]
    rows = [("no text", 0, None), ("no group", None, "ab")]
    for index in range(count):
        text = rng.choice(names)
        for _ in range(rng.randrange(4)):
            position = rng.choice([0, len(text), rng.randint(0, len(text))])
            inserted = rng.choice(["", "a", "b", "é", "🍺"])
            text = text[:position] + inserted + text[position + rng.randrange(2) :]
        rows.append((str(index), index % 5 // 4, text))
    return rows


def score_pairs_brute_force(rows: list[tuple], score) -> list[tuple]:
    valid_rows = sorted(row for row in rows if None not in row)
    return [
        (a[0], b[0], score(a[2], b[2]))
        for a, b in combinations(valid_rows, 2)
        if a[1] == b[1]
    ]


def run_similarity_join(spark, join_func, rows: list[tuple], *join_args) -> list[tuple]:
    df = spark.createDataFrame(rows, "id string, g int, name string")
    return values(
        join_func(df, "id", ["g"], col("name"), *join_args), "a.id", "b.id", "score"
    )


@pytest.mark.parametrize(
    ("max_edits", "block_size"), [(2, 1000), (2, 2), (1, 2), (3, 8)]
)
def test_edit_distance_pairs_match_brute_force(spark, max_edits, block_size):
    rows = generate_misspelt_names(300)
    expected = [
        pair
        for pair in score_pairs_brute_force(rows, edit_distance)
        if pair[2] <= max_edits
    ]
    assert (
        run_similarity_join(spark, edit_distance_pairs, rows, max_edits, block_size)
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(0.8, 1000), (0.8, 1), (0.5, 1), (1.0, 1)]
)
def test_trigram_pairs_match_brute_force(spark, threshold, block_size):
    rows = generate_misspelt_names(400)
    expected = [
        pair
        for pair in score_pairs_brute_force(rows, trigram_similarity)
        if pair[2] >= threshold
    ]
    assert (
        run_similarity_join(
            spark, trigram_similarity_pairs, rows, threshold, block_size
        )
        == expected
    )


def test_fully_matching_group_returns_every_pair_once(spark):
    duplicates = [(f"copy {n}", 1, "same name") for n in range(300)]
    variants = [(f"variant {n}", 1, f"same nam{chr(0x4E00 + n)}") for n in range(300)]
    pairs = run_similarity_join(spark, edit_distance_pairs, duplicates + variants, 2)
    assert len(pairs) == len(set(pairs)) == 600 * 599 // 2


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(n, n + 1) for n in range(2000)],
        [(-1, n) for n in range(500)]
        + [(7, 7), (1000, 1001), (1001, 1000), (2000, 2000)],
        [tuple(random.Random(n).sample(range(1500), 2)) for n in range(800)],
    ],
    ids=["empty", "chain", "star", "random"],
)
@pytest.mark.parametrize("in_one_task", ["true", "false"])
def test_connected_components_match_graph_search(spark, edges, in_one_task):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": in_one_task}
    ):
        components_df = connected_components(
            spark.createDataFrame(edges, "x bigint, y bigint")
        )
    members = components_df.groupBy("component").agg(collect_list("node")).collect()
    expected = [
        sorted(group) for group in find_connected_components(edges) if len(group) > 1
    ]
    assert sorted(sorted(nodes) for _, nodes in members) == sorted(expected)
    assert all(component in nodes for component, nodes in members)


def test_contacts_ignore_formatting_and_placeholders(spark):
    # The phone numbers and URLs are synthetic test data.
    phones = {
        "+1 (555) 01-23": "15550123",
        "555012": None,
        "000-000-0000": None,
        None: None,
    }
    urls = {
        " HTTPS://WWW.Kiln.example/Bar// ": "kiln.example/bar",
        "www.http://a.example": "http://a.example",
        "http://www.kiln": None,
        None: None,
    }
    assert apply_column_function(spark, phone_contact, phones) == list(phones.values())
    assert apply_column_function(spark, web_contact, urls) == list(urls.values())
