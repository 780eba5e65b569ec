"""Tests for URL filter rules and the fallback model. All URLs are synthetic."""

import random

import numpy as np
from pyspark.sql.functions import avg, col

from lauter.llm.url_filter import ALLOW, BLOCK, UrlModel, UrlRule, classify_urls
from tests.llm.corpus import (
    generate_words,
    uses_python_workers,
    table,
    add_conflicting_columns,
)
from tests.support import values

BLOCK_ALL_MODEL = UrlModel(np.zeros(4), 3.0)


def make_urls_df(spark, urls):
    return table(spark, enumerate(urls), "n int, url string")


def make_labelled_urls_df(spark, rows):
    return table(spark, rows, "url string, blocked boolean")


def test_parses_host_and_path_from_arbitrary_text(spark):
    expected = {
        None: ("", ""),
        "": ("", ""),
        "a.test/no-scheme": ("", ""),
        "://": ("", ""),
        "HTTP://WWW.É.Test/A/b?q=/x#y": ("www.É.test", "/A/b"),
        "x://a.test?u=y://b.test/c": ("a.test", ""),
        "x://Me@a.test:80/line\nbreak#/": ("me@a.test:80", "/line\nbreak"),
        "x://a.test/" + "p" * 100_000: ("a.test", "/" + "p" * 100_000),
    }
    classified_df = classify_urls(
        add_conflicting_columns(make_urls_df(spark, expected), "host", "score", "own"),
        BLOCK_ALL_MODEL,
    )
    assert values(classified_df, "n", "host", "path", "verdict", "own") == [
        (n, *parts, BLOCK, "mine") for n, parts in enumerate(expected.values())
    ]


def test_applies_longest_matching_rule_or_falls_back_to_model(spark):
    rules = [
        UrlRule(ALLOW, "test"),
        UrlRule(BLOCK, "a.test", "/en/"),
        UrlRule(ALLOW, "a.test", "/en/"),
        UrlRule(ALLOW, "www.a.test", "/en/"),
    ]
    expected = [
        ("x://test/", "test/", ALLOW),
        ("x://ba.test/en/", "test/", ALLOW),
        ("x://a.test/EN/", "test/", ALLOW),
        ("x://m.A.test/en/1", "a.test/en/", BLOCK),
        ("x://m.A.test/en/1", "a.test/en/", BLOCK),
        ("x://m.www.a.test/en/", "www.a.test/en/", ALLOW),
        ("x://a.test", None, BLOCK),
        ("x://contest/", None, BLOCK),
    ]
    classified_df = classify_urls(
        make_urls_df(spark, (row[0] for row in expected)), BLOCK_ALL_MODEL, rules
    )
    assert values(classified_df, "url", "rule", "verdict") == sorted(expected)


def test_model_classifies_unseen_hosts_and_distinguishes_host_from_path(spark):
    rng = random.Random(0)
    label_by_template = {
        "x://{}-casino.test/{}": True,
        "x://{}.test/crack/{}": True,
        "x://{}.test/news/{}": False,
        "x://{}.test/{}-casino": False,
        "x://crack.{}.test/{}": False,
    }
    templates = rng.choices(list(label_by_template), k=900)
    rows = [
        (template.format(*generate_words(n, 2)), label_by_template[template])
        for n, template in enumerate(templates)
    ]
    model = UrlModel.fit(make_labelled_urls_df(spark, rows[:600]), most_examples=300)
    classified_df = classify_urls(
        make_labelled_urls_df(spark, rows[600:]).repartition(2), model
    )
    is_correct = (col("verdict") == BLOCK) == col("blocked")
    assert classified_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.98
    assert not uses_python_workers(classified_df)


def test_allows_all_urls_when_no_training_examples_are_valid(spark):
    invalid_examples = [
        (None, True),
        ("x://a/", None),
        ("x://b/", True),
        ("x://b/", False),
    ]
    model = UrlModel.fit(make_labelled_urls_df(spark, invalid_examples))
    classified_df = classify_urls(make_urls_df(spark, ["x://b/"]), model)
    assert values(classified_df, "score", "verdict") == [(0.5, ALLOW)]
    assert classify_urls(make_urls_df(spark, []), model).collect() == []
