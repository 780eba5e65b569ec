"""Tests for the grouped prefix-filter Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from unittest import mock

import pytest

from lauter.llm import sql
from lauter.llm.jaccard import JaccardJoin
from lauter.llm.queries import near_duplicate_classes
from tests.llm.corpus import make_documents_df, generate_words, add_conflicting_columns
from tests.support import (
    assert_tables_equal,
    find_connected_components,
    run_sql,
    values,
)


def shingles(text, width):
    words = text.encode().lower().split()
    return frozenset(
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    )


def make_near_duplicates(seed):
    """Generate texts by small random edits, so many pairs are near the similarity threshold."""
    rng = random.Random(seed)
    texts = [generate_words(seed + n, rng.randint(5, 90)) for n in range(12)]
    while len(texts) < 300:
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randrange(len(words))])
        words[pos : pos + rng.randint(0, 3)] = rng.choice(texts)[: rng.randint(1, 14)]
        texts.append(words)
    return [" ".join(words) for words in texts + texts[::10]]


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.9, 2)])
def test_edges_and_components_match_brute_force(spark, threshold, width):
    texts = make_near_duplicates(width)
    shingle_sets = [shingles(text, width) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    similarities = (
        (a, b, Fraction(len(x & y), len(x | y))) for (a, x), (b, y) in pairs
    )
    edges = [edge for edge in similarities if edge[2] >= Fraction(str(threshold))]
    component_ids = {
        n: min(nodes)
        for nodes in find_connected_components(edge[:2] for edge in edges)
        for n in nodes
    }

    join = JaccardJoin(make_documents_df(spark, enumerate(texts)), threshold, width)
    assert values(join.classes()) == [
        (n, len(s), component_ids.get(n, n)) for n, s in enumerate(shingle_sets)
    ]
    representative_ids = {shingle_sets.index(s) for s in shingle_sets}
    assert values(join.links()) == [
        (a, b, float(s)) for a, b, s in edges if {a, b} <= representative_ids
    ]


def test_links_sets_with_shared_prefix_when_group_representative_differs(spark):
    suffixes = [generate_words(20, 20)] * 3 + [generate_words(21, 20)] * 2
    texts = [
        " ".join([*generate_words(group, 60), f"own{group}x{n}", *suffix])
        for group in range(10)
        for n, suffix in enumerate(suffixes)
    ]
    component_ids = [
        5 * group + offset for group in range(10) for offset in (0, 0, 0, 3, 3)
    ]
    join = JaccardJoin(make_documents_df(spark, enumerate(texts)))
    assert values(join.classes(), "doc_id", "component_id") == list(
        enumerate(component_ids)
    )
    assert [n for n, in values(join.one_of_each_class(), "doc_id")] == sorted(
        set(component_ids)
    )


def test_links_documents_differing_by_one_word(spark):
    words = generate_words(3, 100)
    texts = [" ".join(words), " ".join([*words[:50], "changed", *words[51:]])]
    assert values(JaccardJoin(make_documents_df(spark, enumerate(texts))).links()) == [
        (0, 1, 91 / 101)
    ]


def test_assigns_components_to_edge_case_rows(spark):
    long_doc_words = generate_words(1, 200_000)
    rows = [
        (None, "a b c", 1, 3),
        (None, "all alone", 1, None),
        (0, None, 0, 0),
        (1, "", 0, 1),
        (2, " \t\n\x0b\x0c\r", 0, 2),
        (3, "A  b\nC", 1, 3),
        (4, "a b c d", 1, 4),
        (5, "É", 1, 5),
        (6, "é", 1, 6),
        (7, "a\u00a0b c", 1, 7),
        (8, "x x x x x x x x", 1, 8),
        (9, "x x x x x", 1, 8),
        (10, "1 2 3 4 5 6 7 8", 4, 10),
        (10, "1 2 3 4 5 6 7 8", 4, 10),
        (11, "1 2 3 4 5 6 7", 3, 10),
        (12, "3 4 5 6 7 8", 2, 12),
        (13, " ".join(long_doc_words), len(shingles(" ".join(long_doc_words), 5)), 13),
        (
            14,
            " ".join(long_doc_words[9:]),
            len(shingles(" ".join(long_doc_words[9:]), 5)),
            13,
        ),
    ]
    documents_df = make_documents_df(spark, (row[:2] for row in rows))
    join = JaccardJoin(
        add_conflicting_columns(documents_df, "size", "text_hash", "component_id")
    )
    assert set(values(join.classes())) == {
        (n, size, component_id) for n, _, size, component_id in rows
    }
    assert join.classes().count() == len(rows)
    deduplicated_df = join.one_of_each_class()
    assert [n for n, in values(deduplicated_df, "doc_id")] == [
        None,
        *range(9),
        10,
        12,
        13,
    ]
    assert deduplicated_df.columns == [
        "doc_id",
        "text",
        "size",
        "text_hash",
        "component_id",
    ]


def test_clusters_many_near_duplicates_without_comparing_all_pairs(spark):
    words = generate_words(2, 150)
    texts = [
        " ".join([*words[: n % 150], f"own{n}", *words[n % 150 :]]) for n in range(1500)
    ]
    join = JaccardJoin(make_documents_df(spark, enumerate(texts + texts[:1] * 1500)))
    with mock.patch.object(join, "_verified", wraps=join._verified) as verify_spy:
        assert set(values(join.classes(), "component_id")) == {(0,)}
    assert sum(call.args[0].count() for call in verify_spy.call_args_list) < 10 * len(
        texts
    )


def test_empty_input_returns_no_components(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.classes().collect() == join.one_of_each_class().collect() == []


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = run_sql(data_dir, sql.NEAR_DUPLICATE_CLASSES)
    assert_tables_equal(near_duplicate_classes(spark, data_dir), expected)
