"""Test importance resampling: reference weights, sampling distribution and held-out accuracy."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, desc

from lauter.llm.importance import ImportanceModel, Resample
from lauter.llm.inputs import load_corpus_table
from lauter.llm.queries import importance_resample
from tests.llm.corpus import make_documents_df, add_conflicting_columns
from tests.support import values

TARGET_TEXTS = ["malt hops malt", "hops, malt"]
RAW_TEXTS = [*TARGET_TEXTS, "spam spam spam!!", "malt spam"]


@pytest.fixture(scope="module")
def model(spark):
    target_df, raw_df = (
        make_documents_df(spark, enumerate(texts)).coalesce(2)
        for texts in (TARGET_TEXTS, RAW_TEXTS)
    )
    return ImportanceModel.fit(target_df, raw_df, smoothing=0.5)


def ngrams(text, order):
    tokens = text.replace(",", " ,").replace("!!", " !!").split()
    return list(zip(*(tokens[offset:] for offset in range(order))))


def log_weight(text):
    total = 0.0
    for order in (1, 2):
        target_counts, raw_counts = (
            Counter(ngram for text in texts for ngram in ngrams(text, order))
            for texts in (TARGET_TEXTS, RAW_TEXTS)
        )
        scale = target_counts.total() / raw_counts.total()
        for ngram in ngrams(text, order):
            total += math.log(
                (target_counts[ngram] + 0.5) / (raw_counts[ngram] * scale + 0.5)
            )
    return total


def test_weight_is_target_to_raw_likelihood_ratio(spark, model):
    texts = [*RAW_TEXTS, "unseen words", "malt hops " * 100_000]
    documents = make_documents_df(spark, enumerate(texts))
    weights = documents.select("doc_id", model.log_weight(col("text")))
    assert [weight for _, weight in values(weights)] == pytest.approx(
        list(map(log_weight, texts))
    )


def test_samples_documents_in_proportion_to_weight(spark, model):
    texts = ["hops", "spam"]
    documents = make_documents_df(spark, ((n, texts[n % 2]) for n in range(40_000)))
    sample = Resample.draw(documents, model, k=2000)
    sampled_ids = values(sample.keep(documents.repartition(3)), "doc_id")
    assert len(sampled_ids) == 2000
    assert sampled_ids == values(sample.verdicts().filter("kept"), "doc_id")
    assert sampled_ids == values(sample.keys.orderBy(desc("key")).limit(2000), "doc_id")
    hops_weight, spam_weight = np.exp(list(map(log_weight, texts)))
    assert np.mean(np.array(sampled_ids) % 2) == pytest.approx(
        spam_weight / (hops_weight + spam_weight), abs=0.03
    )


def test_handles_edge_case_rows(spark, model):
    in_domain_text = "malt hops " * 20
    rows = [
        (None, in_domain_text),
        (1, in_domain_text),
        (1, in_domain_text),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "spam " * 20),
    ]
    documents = add_conflicting_columns(
        make_documents_df(spark, rows), "key", "kept", "log_weight"
    )
    sample = Resample.draw(documents, model)
    assert values(sample.verdicts(), "doc_id", "kept") == [
        (n, text == in_domain_text) for n, text in rows
    ]
    assert values(sample.keep(documents)) == [
        (*row, "mine", "mine", "mine") for row in rows[:3]
    ]
    full_sample_df = Resample.draw(documents, model, least_share=1.0).keep(documents)
    assert values(full_sample_df, "doc_id") == [(None,), (1,), (1,), (5,)]


def test_keeps_all_rows_tied_at_cutoff(spark, model):
    documents = make_documents_df(spark, [(1, "malt")] * 3)
    assert Resample.draw(documents, model, k=1).keep(documents).count() == 3


def test_empty_inputs_produce_uniform_weights_and_empty_sample(spark):
    empty_df = make_documents_df(spark, [])
    model = ImportanceModel.fit(empty_df, make_documents_df(spark, [(1, "malt")]))
    assert not model.log_ratios.any()
    assert Resample.draw(empty_df, model).verdicts().collect() == []


def test_separates_held_out_documents_by_quality(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    documents, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target_df = documents.join(
        labels.filter("quality = 1 and doc_id % 2 = 0"), "doc_id"
    )
    model = ImportanceModel.fit(target_df, documents)
    positive_rate = labels.agg(avg("quality")).first()[0]
    decisions_df = Resample.draw(documents, model, least_share=positive_rate).verdicts()
    held_out_df = decisions_df.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    retention_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.95 and retention_rates[0] < 0.1


def test_query_returns_sampling_decision_for_every_document(spark, data_root):
    kept_flags = [
        row.kept for row in importance_resample(spark, f"{data_root}/sf0.001").collect()
    ]
    assert len(kept_flags) == 200 and 0.7 < np.mean(kept_flags) < 0.95
