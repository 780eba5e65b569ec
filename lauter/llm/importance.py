"""Data selection with importance resampling (DSIR; Xie et al., NeurIPS 2023).

Fits two hashed bag-of-n-grams models, one on the target corpus and one on the full raw corpus. A
document's importance weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    lit,
    log,
    shiftrightunsigned,
    xxhash64,
)

from lauter.functions.columns import holds
from lauter.llm.documents import small_batches
from lauter.llm.numbering import rank_distinct_rows
from lauter.llm.segments import Ragged, Words, chunks, ngram_hashes
from lauter.sources.scratch import materialize

# A token is a run of letters, digits and non-ASCII characters, or a run of punctuation.
_TOKEN_KINDS = bytes(
    0 if byte <= ord(" ") else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratios of target to raw probability, indexed by n-gram order and hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        target: DataFrame,
        raw: DataFrame,
        max_order: int = 2,
        num_buckets: int = 1 << 16,
        smoothing: float = 5.0,
    ) -> "ImportanceModel":
        """Fit the model on n-grams of 1 to ``max_order`` tokens from both ``text`` columns.

        Adds a pseudocount of ``smoothing`` to each target bucket and a proportional one to each raw
        bucket, so rare n-grams have a ratio near 1. If either DataFrame has no tokens, all ratios
        are 1.
        """
        target_counts, raw_counts = (
            _count_buckets(df, max_order, num_buckets) for df in (target, raw)
        )
        raw_totals = raw_counts.sum(axis=1, keepdims=True)
        expected = (
            raw_counts
            * target_counts.sum(axis=1, keepdims=True)
            / np.maximum(raw_totals, 1)
        )
        return cls(
            np.log((target_counts + smoothing) / (expected + smoothing))
            * (raw_totals > 0)
        )

    def log_weight(self, text: Column) -> Column:
        """Return the log importance weight of each full text, or null if it has no tokens."""
        log_ratios = self.log_ratios

        @arrow_udf("double")
        def log_weights(texts: pa.Array) -> pa.Array:
            text_chunks = chunks([pa.record_batch([texts], ["text"])])
            weights = [
                _compute_log_weights(chunk["text"], log_ratios) for chunk in text_chunks
            ]
            return pa.chunked_array(weights, pa.float64()).combine_chunks()

        return log_weights(text)


@dataclass(frozen=True)
class Resample:
    """A sample of the documents whose key (log weight plus noise) is at least ``threshold``."""

    model: ImportanceModel
    seed: int
    threshold: float
    keys: DataFrame

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        model: ImportanceModel,
        k: int | None = None,
        least_share: float = 0.0,
        seed: int = 0,
    ) -> "Resample":
        """Sample ``k`` documents without replacement.

        ``k`` defaults to the number of documents that are more likely under the target model than
        the raw model, but at least a fraction ``least_share`` of those with tokens. Set
        ``least_share`` if the target is small: sampling bias in its topics leaves many good
        documents with a slightly negative log weight.

        The noise is a hash of seed, id and text, so the sample is deterministic across
        partitionings and retries. Null, empty and blank texts are never sampled. A null id is
        treated like any other id. Rows with the same id and text tie, and all rows tied at the
        cutoff are included.
        """
        weighted_df = documents.select(
            "doc_id",
            model.log_weight(col("text")).alias("log_weight"),
            _gumbel_noise(seed).alias("key"),
        )
        with small_batches(documents.sparkSession):
            keys = materialize(
                weighted_df.withColumn("key", col("log_weight") + col("key"))
            )
        num_scored, num_positive = keys.agg(
            count("key"), count_if(col("log_weight") > 0)
        ).first()
        k = min(
            max(num_positive, round(least_share * num_scored)) if k is None else k,
            num_scored,
        )
        if k <= 0:
            return cls(model, seed, np.inf, keys)
        ranked_df = rank_distinct_rows(
            keys.select((-col("key")).alias("negated")).dropna()
        )
        negated_threshold = (
            ranked_df.filter(col("number") < k).agg(F.max("negated")).first()[0]
        )
        return cls(model, seed, -negated_threshold, keys)

    def verdicts(self) -> DataFrame:
        """Return ``doc_id``, ``log_weight``, ``key`` and a ``kept`` flag for each document."""
        return self.keys.withColumn("kept", holds(col("key") >= self.threshold))

    def keep(self, documents: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns. Keys are recomputed to avoid a shuffle."""
        key = self.model.log_weight(col("text")) + _gumbel_noise(self.seed)
        return documents.filter(key >= self.threshold)


def _gumbel_noise(seed: int) -> Column:
    """Generate standard Gumbel noise from 52 bits of a hash."""
    bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return -log(-log((bits + 0.5) / float(1 << 52)))


def _ngram_buckets(
    texts: pa.Array, max_order: int, num_buckets: int
) -> Iterator[Ragged]:
    tokens = Words.of_kinds(Ragged.of_bytes(texts), _TOKEN_KINDS).hashes()
    for order in range(1, max_order + 1):
        ngrams = ngram_hashes(tokens, order)
        yield Ragged(
            (ngrams.values % np.uint64(num_buckets)).view(np.int64), ngrams.bounds
        )


def _compute_log_weights(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    log_weights = np.zeros(len(texts))
    ngram_counts = np.zeros(len(texts))
    for ratios, ngrams in zip(log_ratios, _ngram_buckets(texts, *log_ratios.shape)):
        log_weights += np.bincount(ngrams.owners(), ratios[ngrams.values], len(texts))
        ngram_counts += ngrams.sizes()
    return pa.array(log_weights, mask=ngram_counts == 0)


def _count_buckets(df: DataFrame, max_order: int, num_buckets: int) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating to shuffle at most one row per task and bucket."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((max_order, num_buckets), np.int64)
        for chunk in chunks(batches):
            for row, ngrams in zip(
                counts, _ngram_buckets(chunk["text"], max_order, num_buckets)
            ):
                row += np.bincount(ngrams.values, minlength=num_buckets)
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            [nonzero_indices, counts.flat[nonzero_indices]], ["cell", "count"]
        )

    partial_counts = df.select("text").mapInArrow(
        count_partition, "cell long, count long"
    )
    with small_batches(df.sparkSession):
        bucket_counts = (
            partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
    totals = np.zeros((max_order, num_buckets))
    totals.flat[bucket_counts["cell"].to_numpy()] = bucket_counts["count"].to_numpy()
    return totals
