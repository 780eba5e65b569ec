"""Test benchmark decontamination against a brute-force sliding-window reference implementation."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lauter.llm.decontamination import Decontaminator
from lauter.llm.inputs import load_corpus_table
from lauter.llm.queries import benchmark_leaks
from lauter.llm.simhash import HammingSearch, simhash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    uses_python_workers,
    table,
    add_conflicting_columns,
)
from tests.support import values


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def bag(words):
    return Counter(zip(*(words[offset:] for offset in range(5))))


def find_best_windows(documents, items):
    """Yield the earliest best window per document and item, if its similarity is at least 0.75."""
    item_frequency = Counter(shingle for item in items for shingle in bag(item))

    def sum_weights(shingles):
        return sum(
            count / item_frequency[shingle] for shingle, count in shingles.items()
        )

    for doc_id, words in enumerate(documents):
        for item_id, item in enumerate(items):
            item_shingles, scores = bag(item), []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = bag(words[start : start + len(item)])
                overlap = sum_weights(window & item_shingles)
                item_weight = sum_weights(item_shingles)
                scores.append(
                    round(overlap / (item_weight + (window - item_shingles).total()), 9)
                )
            if max(scores) >= 0.75:
                yield doc_id, item_id, scores.index(max(scores)), max(scores)


def test_finds_all_windows_meeting_similarity_threshold(spark):
    rng = random.Random(0)
    template = generate_words(50, 40)
    items = [generate_words(n, 14 + 9 * n) for n in range(8)]
    items += [template + generate_words(n, 6) for n in (51, 52, 53)]
    documents = [template + generate_words(54, 6), items[7][:-6], items[3] * 3]
    for i in range(60):
        mutated_item = list(rng.choice(items))
        for _ in range(i % 3):
            position = rng.randrange(len(mutated_item))
            mutated_item[position : position + rng.randint(0, 1)] = [
                "changed"
            ] * rng.randint(0, 1)
        documents.append(
            generate_words(100 + i, i % 20)
            + mutated_item
            + generate_words(200 + i, i % 7)
        )
    texts = [[" ".join(words) for words in corpus] for corpus in (documents, items)]
    wide_radius_decontaminator = Decontaminator(
        make_benchmark_df(spark, enumerate(texts[1])), search=HammingSearch(31, 16)
    )
    matches_df = wide_radius_decontaminator.matches(
        make_documents_df(spark, enumerate(texts[0]))
    )
    expected = list(find_best_windows(documents, items))
    assert 30 < len(expected) < len(documents) and expected[0][0] == 1
    assert (
        values(matches_df, "doc_id", "item_id", "first_word", F.round("similarity", 9))
        == expected
    )


def test_matches_short_document_that_omits_item_template(spark):
    templates = [generate_words(1000, 24), generate_words(1001, 120)]
    items = [templates[n % 2] + generate_words(n, 60) for n in range(120)]
    documents = [item[-60:] for item in items[:20]]
    documents += [item[-size:] for item in items[:2] for size in range(44, 84, 3)]
    documents += [*templates, items[0][:-30], items[1][:-30]]
    texts = [[" ".join(words) for words in corpus] for corpus in (documents, items)]
    decontaminator = Decontaminator(make_benchmark_df(spark, enumerate(texts[1])))
    matches_df = decontaminator.matches(make_documents_df(spark, enumerate(texts[0])))
    expected = list(find_best_windows(documents, items))
    assert [match[:2] for match in expected[:20]] == [(n, n) for n in range(20)]
    assert (
        values(matches_df, "doc_id", "item_id", "first_word", F.round("similarity", 9))
        == expected
    )


def test_searches_all_windows_of_long_document(spark):
    first_item = generate_words(1, 20)
    last_item = generate_words(2, 30)
    text = " ".join(generate_words(3, 200_000) + first_item * 150 + last_item)
    benchmark = make_benchmark_df(
        spark, enumerate([" ".join(first_item), " ".join(last_item)])
    )
    matches_df = Decontaminator(benchmark).matches(
        make_documents_df(spark, [(7, text)])
    )
    assert values(matches_df, "item_id", "first_word", "similarity") == [
        (0, 200_000, 1.0),
        (1, 203_000, 1.0),
    ]


def test_finds_best_window_at_any_offset_among_similar_windows(spark):
    item = generate_words(1, 60)
    near_duplicates = item[1:] * 3
    documents = [
        near_duplicates[:start] + item + near_duplicates[: start % 3]
        for start in range(60, 132)
    ]
    texts = enumerate(" ".join(words) for words in documents)
    decontaminator = Decontaminator(make_benchmark_df(spark, [(0, " ".join(item))]))
    matches_df = decontaminator.matches(make_documents_df(spark, texts))
    expected = list(find_best_windows(documents, [item]))
    assert [match[2] for match in expected] == list(range(60, 132))
    assert (
        values(matches_df, "doc_id", "item_id", "first_word", F.round("similarity", 9))
        == expected
    )


@pytest.mark.parametrize(
    "search", [HammingSearch(), HammingSearch(3, 4), HammingSearch(5, 2)]
)
def test_hamming_search_returns_exactly_the_pairs_within_radius(spark, search):
    rng = random.Random(1)
    indexed = [rng.getrandbits(64) for _ in range(10)]
    bit_flips = (
        rng.sample(range(64), search.radius + rng.randint(-1, 1)) for _ in range(300)
    )
    probes = [rng.choice(indexed) ^ sum(1 << bit for bit in bits) for bits in bit_flips]
    left, right = (
        table(
            spark,
            enumerate(x - 2**63 for x in fingerprints),
            f"{name} int, fingerprint long",
        )
        for name, fingerprints in (("probe", probes), ("item", indexed))
    )
    pairs = (
        (a, b, (x ^ y).bit_count())
        for a, x in enumerate(probes)
        for b, y in enumerate(indexed)
    )
    expected = [pair for pair in pairs if pair[2] <= search.radius]
    matches_df = search.join(
        *(df.withColumn("key", lit(0)) for df in (left, right)), "key"
    )
    assert values(matches_df, "probe", "item", "distance") == expected


def test_simhash_is_bitwise_majority_vote(spark):
    df = table(
        spark, [([0b0111, 0b0101, 0b1100],), ([-1, -2, 0],)], "features array<long>"
    )
    assert values(df.select(simhash(col("features")).alias("bits"))) == [
        (-2,),
        (0b0101,),
    ]


def test_handles_edge_case_rows(spark):
    item = " ".join(generate_words(1, 20))
    items = [(1, item), (1, item), (None, item.replace(" ", ",\n"))]
    items += [(3, None), (4, "?!"), (5, "Short one")]
    long_text = " ".join(generate_words(2, 60_000))
    clean_rows = [
        (None, "nothing"),
        (-2, "same id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, long_text),
    ]
    contaminated_rows = [(None, item), (-2, item), (-2, item), (-1, "a short, ONE!")]
    contaminated_rows.append((51, f"{long_text}. {item}"))
    documents = add_conflicting_columns(
        make_documents_df(spark, clean_rows + contaminated_rows),
        "words",
        "text_hash",
        "size",
    )
    decontaminator = Decontaminator(
        add_conflicting_columns(make_benchmark_df(spark, items), "doc_id", "size")
    )
    assert values(
        decontaminator.matches(documents), "doc_id", "item_id", "first_word"
    ) == [
        *((doc_id, item_id, 0) for doc_id in (None, -2) for item_id in (None, 1)),
        (-1, 5, 1),
        (51, None, 60_000),
        (51, 1, 60_000),
    ]
    assert values(decontaminator.clean(documents)) == [
        (*row, *["mine"] * 3) for row in clean_rows
    ]


def test_empty_inputs_produce_no_matches(spark):
    rows = [(1, "some words that make an item")]
    assert (
        values(
            Decontaminator(make_benchmark_df(spark, [])).clean(
                make_documents_df(spark, rows)
            )
        )
        == rows
    )
    assert (
        Decontaminator(make_benchmark_df(spark, rows))
        .matches(make_documents_df(spark, []))
        .isEmpty()
    )


def test_query_finds_items_quoted_in_sample_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    def load_normalized_texts(table_name, id_column):
        rows = values(load_corpus_table(spark, data_dir, table_name), id_column, "text")
        return [(n, re.sub(r"[\W_]+", " ", f" {text.lower()} ")) for n, text in rows]

    documents = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (n, item_id) for n, text in documents for item_id, item in items if item in text
    ]
    matches_df = benchmark_leaks(spark, data_dir)
    assert expected and values(matches_df, "doc_id", "item_id") == expected
    assert not uses_python_workers(matches_df)
