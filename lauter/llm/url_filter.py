"""URL filtering by longest matching rule, with a logistic regression model as the fallback.

The model's features are hashed character n-grams of the host and path. Its weights are embedded in
the query plan as a literal, so classification is a single projection of built-in functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    exp,
    get,
    greatest,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    sqrt,
    transform,
    translate,
    when,
)

from lauter.functions.columns import let
from lauter.llm.documents import sample_training_labels

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_TRAINING_STEPS = 300


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per n-gram hash bucket and a bias term."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        most_examples: int = 10_000,
        num_buckets: int = 1 << 14,
        l2_penalty: float = 1e-5,
    ) -> "UrlModel":
        """Train on the ``url`` and boolean ``blocked`` columns, with L2 regularization.

        Samples up to ``most_examples`` distinct URLs by hash. Null URLs, null labels and URLs with
        conflicting labels are skipped. With no training examples, every score is 0.5.
        """
        sample_df = sample_training_labels(labelled_df, "url", "blocked", most_examples)
        host, path = extract_host_and_path(col("url"))
        rows = sample_df.select(
            _ngram_buckets(host, path, num_buckets), "blocked"
        ).collect()
        if not rows:
            return cls(np.zeros(num_buckets), 0.0)
        features, labels = zip(*rows)
        return cls(
            *_fit_logistic_regression(
                features, np.array(labels), num_buckets, l2_penalty
            )
        )

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL should be blocked."""
        weights_csv = lit(",".join(f"{weight:.6g}" for weight in self.weights))
        weights = split(weights_csv, ",").cast("array<double>")

        def compute_logit(buckets: Column) -> Column:
            total = aggregate(buckets, lit(0.0), lambda acc, i: acc + get(weights, i))
            return self.bias + total / sqrt(greatest(size(buckets), lit(1)))

        return 1 / (
            1 + exp(-let(_ngram_buckets(host, path, len(self.weights)), compute_logit))
        )


def classify_urls(
    df: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns derived from ``url``.

    The longest matching rule takes precedence, with ties broken by rule order. If none matches,
    ``rule`` is null and the URL is blocked when its score exceeds ``threshold``. Each row is
    classified independently, on its full URL. Existing columns with these five names are
    overwritten; all others are preserved.
    """
    matched_rule = verdict = when(lit(False), lit(None).cast("string"))
    for rule in sorted(rules, key=lambda r: -len(str(r))):
        matches = rule.fits(col("host"), col("path"))
        matched_rule = matched_rule.when(matches, str(rule))
        verdict = verdict.when(matches, rule.verdict)
    host, path = extract_host_and_path(col("url"))
    return (
        df.withColumns({"host": host, "path": path})
        .withColumns(
            {"rule": matched_rule, "score": model.score(col("host"), col("path"))}
        )
        .withColumn(
            "verdict", verdict.when(col("score") > threshold, BLOCK).otherwise(ALLOW)
        )
    )


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host (ASCII-lowercased) and the path that follow the first ``://``.

    Both are empty strings if the URL is null or has no ``://``.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _ngram_buckets(host: Column, path: Column, num_buckets: int) -> Column:
    """Hash n-grams into buckets, with boundary markers and separate salts for host and path."""

    def hash_ngrams(salt: int, text: Column) -> Column:
        padded = concat(lit("^"), text, lit("$"))
        patterns = (lit(f"(?s)(?=(.{{{length}}})).") for length in _NGRAM_LENGTHS)
        ngrams = concat(
            *(regexp_extract_all(padded, pattern, 1) for pattern in patterns)
        )
        return transform(ngrams, lambda x: pmod(F.hash(lit(salt), x), lit(num_buckets)))

    return concat(hash_ngrams(0, host), hash_ngrams(1, path))


def _fit_logistic_regression(
    features: Sequence[list[int]],
    labels: np.ndarray,
    num_buckets: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit with full-batch AdaGrad, scaling each example's features by 1 / sqrt(n-gram count)."""
    sizes = np.array([len(example) for example in features])
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = np.fromiter(chain.from_iterable(features), np.int64)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))
    params = np.zeros(num_buckets + 1)
    squared_grad_sum = np.full(num_buckets + 1, 1e-8)
    for _ in range(_TRAINING_STEPS):
        logits = params[-1] + scale * np.bincount(rows, params[columns], len(sizes))
        errors = ((1 + np.tanh(logits / 2)) / 2 - labels) / len(sizes)
        weight_grad = (
            np.bincount(columns, (errors * scale)[rows], num_buckets)
            + l2_penalty * params[:-1]
        )
        gradient = np.append(weight_grad, errors.sum())
        squared_grad_sum += gradient**2
        params -= gradient / np.sqrt(squared_grad_sum)
    return params[:-1], float(params[-1])
