"""Tests for text statistics against a Python reference and for learned rules on held-out data."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col, isnull

from lauter.llm import sql
from lauter.llm.decision_list import DecisionList, Threshold
from lauter.llm.inputs import load_corpus_table
from lauter.llm.quality_rules import QualityRules
from lauter.llm.queries import quality_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    uses_python_workers,
    table,
    add_conflicting_columns,
)
from tests.support import assert_tables_equal, get_executed_plan, run_sql, values

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "a " * 8, "a " * 9, "a\n\n \n \na\na \na\r\n"]
    texts.append(" ".join(generate_words(0, 50_000) * 2))
    texts += [
        "".join(rng.choices(["a ", "🍺#\n", "<b>\t"], [6, 2, 1], k=n))
        for n in range(80)
    ]
    verdicts_df = QualityRules().verdicts(make_documents_df(spark, enumerate(texts)))
    expected = [(n, *counts(text or "")) for n, text in enumerate(texts)]
    assert values(verdicts_df, "doc_id", *COUNT_COLUMNS) == expected


def test_base_rule_boundaries_and_learned_rule_precedence(spark):
    words = [f"w{n}" for n in range(100)]
    texts = [words[:19], words[:20], words[:85] + words[:15], words[:84] + words[:15]]
    texts += [[f"{word}#" for word in words], [f"{word}#!" for word in words]]
    features = ("exclamations_per_word", "symbols_per_word")
    rules = [(Threshold(name, True, 0.5),) for name in features]
    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    verdicts_df = QualityRules(DecisionList(tuple(rules))).verdicts(documents_df)
    assert values(verdicts_df, "doc_id", "base_failed", "kept", "rule") == [
        (0, True, False, None),
        (1, False, True, None),
        (2, False, True, None),
        (3, True, False, None),
        (4, False, False, "symbols_per_word > 0.5"),
        (5, False, False, "exclamations_per_word > 0.5"),
    ]


def test_filter_preserves_passing_rows_and_computes_statistics_once(spark):
    valid_text = " ".join(generate_words(1, 40))
    rows = [(None, valid_text), (1, valid_text), (1, valid_text), (2, None), (3, "")]
    filtered_df = QualityRules().keep(
        add_conflicting_columns(
            make_documents_df(spark, rows), "kept", "n_words", "row"
        )
    )
    assert values(filtered_df) == [(*row, "mine", "mine", "mine") for row in rows[:3]]
    assert get_executed_plan(filtered_df).count(
        "regexp_extract_all"
    ) == 1 and not uses_python_workers(filtered_df)


def test_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)
    train_set, test_set = (
        {name: rng.random(6000) for name in "abcd"} for _ in range(2)
    )

    def ground_truth(x):
        return (x["a"] > 0.8) | ((x["b"] <= 0.3) & (x["c"] > 0.5))

    rules = DecisionList.learn(
        train_set, ground_truth(train_set) ^ (rng.random(6000) < 0.03)
    ).rules
    predicted = np.any(
        [
            np.all([condition.holds(test_set) for condition in rule], 0)
            for rule in rules
        ],
        0,
    )
    assert np.mean(predicted == ground_truth(test_set)) > 0.99
    assert [{condition.feature for condition in rule} for rule in rules] == [
        {"a"},
        {"b", "c"},
    ]


def test_learns_no_rules_from_noise_constant_feature_or_single_class():
    rng = np.random.default_rng(1)
    random_flags = rng.random(3000) < 0.3
    cases = [
        (rng.random(3000), random_flags),
        (np.ones(3000), random_flags),
        (random_flags, np.ones(3000, bool)),
    ]
    for feature, labels in cases:
        assert DecisionList.learn({"a": feature}, labels) == DecisionList()


def test_handles_invalid_labels_and_empty_input(spark):
    invalid_labels = [(None, False), (1, None), (2, True), (2, False)]
    labels_df = table(spark, invalid_labels, "doc_id long, good boolean")
    documents_df = make_documents_df(
        spark, ((n, " ".join(generate_words(0, 30))) for n in (None, 1, 2))
    )
    assert QualityRules().learn(documents_df, labels_df) == QualityRules()
    assert QualityRules().verdicts(make_documents_df(spark, [])).collect() == []


def test_learned_rules_reject_held_out_low_quality_documents_missed_by_base_rules(
    spark, data_root
):
    data_dir = f"{data_root}/sf0.01"
    documents_df, labels_df = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    labels_df = labels_df.withColumn("good", col("quality") == 1)
    rules = QualityRules().learn(documents_df, labels_df.filter("doc_id % 4 > 0"))
    base_passed_df = rules.verdicts(documents_df).filter("not base_failed")
    held_out_df = base_passed_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    pass_rates = dict(
        held_out_df.groupBy("good").agg(avg(isnull("rule").cast("int"))).collect()
    )
    assert pass_rates[True] > 0.95 and pass_rates[False] < 0.2


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    result_df = quality_rule_verdicts(spark, data_dir)
    assert_tables_equal(
        result_df.drop("kept", "rule"), run_sql(data_dir, sql.TEXT_STATISTICS)
    )
