"""Document quality filter with interpretable rules: two fixed, then a learned decision list."""

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, log1p, struct, xxhash64

from lauter.llm.decision_list import DecisionList
from lauter.llm.documents import sample_labelled_texts
from lauter.llm.text_statistics import compute_text_statistics

# Ratio features available to the learned rules, as (numerator, denominator) columns.
_RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


@dataclass(frozen=True)
class QualityRules:
    """Filters out documents that are too short, too repetitive or match a ``learned`` rule.

    Null, empty and blank texts have no words and count as too short. Long texts are not truncated.
    Each row is evaluated independently, regardless of its id or any duplicates.
    """

    learned: DecisionList = DecisionList()
    least_words: int = 20
    most_repeated_percent: int = 30

    def learn(
        self, documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
    ) -> "QualityRules":
        """Return a copy with rules trained to reject bad documents that pass the fixed rules.

        ``labels`` must have ``doc_id`` and a boolean ``good`` column. At most ``max_examples``
        labelled documents are sampled by id hash, and only their eight features are collected to
        the driver. No rules are learned unless both classes are present.
        """
        example = struct(xxhash64("doc_id", "text").alias("order"), "good").alias(
            "example"
        )
        evaluated = self._judged(
            sample_labelled_texts(documents, labels, max_examples), example
        )
        features = _build_features()
        examples = evaluated.filter("not base_failed").select(
            "example.*", *features.values()
        )
        rows = (
            examples.distinct()
            .orderBy("order")
            .limit(max_examples)
            .drop("order")
            .collect()
        )
        good, *columns = np.array(rows, float).reshape(-1, 1 + len(features)).T
        return replace(
            self, learned=DecisionList.learn(dict(zip(features, columns)), good == 0)
        )

    def verdicts(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, the text statistics, ``base_failed``, ``rule`` and ``kept`` per row.

        The statistics come from ``compute_text_statistics``. ``rule`` is the text of the first
        matching learned rule. Other input columns are ignored.
        """
        return self._judged(documents, col("doc_id"))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the documents that pass every rule, preserving all columns regardless of name."""
        return (
            self._judged(documents, struct("*").alias("row"))
            .filter("kept")
            .select("row.*")
        )

    def _judged(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        word_count = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.most_repeated_percent * word_count
        )
        return (
            documents.select(passthrough_col, compute_text_statistics(col("text")))
            .withColumn("base_failed", (word_count < self.least_words) | is_repetitive)
            .withColumn("rule", self.learned.first_match(_build_features()))
            .withColumn("kept", ~col("base_failed") & isnull("rule"))
        )


def _build_features() -> dict[str, Column]:
    ratios = {
        name: col(count) / greatest(total, lit(1))
        for name, (count, total) in _RATIOS.items()
    }
    # Unlike the plain type-token ratio, the log ratio barely decreases with text length.
    lexical_diversity = log1p("n_distinct_words") / log1p(greatest("n_words", lit(1)))
    return ratios | {"word_variety": lexical_diversity}
