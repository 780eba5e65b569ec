"""Detect benchmark contamination in documents using SimHash over sliding windows.

A *window* is a run of document words with the same length as a benchmark item, or the whole
document if it is shorter. It matches an item of that size if their fingerprints are within a
Hamming radius and the exact weighted Jaccard similarity of their word shingles meets a threshold.

Shingles are treated as a multiset. An item's shingle is weighted by the inverse of the number of
distinct items containing it, which downweights shared templates. All other shingles have weight 1.

A window can meet the threshold only if at least that fraction of its shingles occurs in items of
its size. A single pass over a narrow table of all positions finds these candidates, and only they
are fingerprinted. They are sliced from short passages, so each document is tokenized and held in
memory once, regardless of its number of windows.

A document shorter than an item may omit the template, which changes the fingerprint a lot but
barely affects similarity. Such documents skip the radius check and are joined on rare shingles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_intersect,
    array_position,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lauter.functions.columns import let
from lauter.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    join_on_document_key,
    small_batches,
)
from lauter.llm.simhash import HammingSearch, simhash
from lauter.operators.joins import join_groups, union_all
from lauter.sources.scratch import materialize

# At this many (shingle, size) pairs, the broadcast hash table takes about 50 MB.
_MAX_BROADCAST_SHINGLES = 1_000_000

# A task holds all windows of a span in memory, so longer runs are split into multiple spans.
_WINDOWS_PER_SPAN = 64

# Floating-point tolerance so that rounding does not reject a match exactly at the threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Decontaminator:
    """Searches documents for items from a ``benchmark`` table of ``item_id`` and ``text``.

    Words are lowercased runs of letters, marks and digits. An item with fewer than ``width`` words
    is a single shingle and requires an exact match. Documents and items with no words never match.
    Texts are never truncated. Ids may be null or duplicated: a document is identified by its id and
    text together. Other columns are ignored, and there are no matches if either table is empty.
    """

    benchmark: DataFrame
    threshold: float = 0.75
    width: int = 5
    search: HammingSearch = HammingSearch()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the width must be positive"
            )

    def matches(self, documents: DataFrame) -> DataFrame:
        """Return the most similar window for each matching (document, item) pair.

        The columns are ``doc_id``, ``item_id``, the window's zero-based ``first_word``, the item's
        ``n_words``, the Hamming ``distance`` and ``similarity``. Ties go to the earliest window.
        """
        return self._best_windows(documents).drop("text_hash")

    def clean(self, documents: DataFrame) -> DataFrame:
        """Drop documents that contain a benchmark item, preserving all columns."""
        contaminated_df = self._best_windows(documents).select(*DOCUMENT_KEY).distinct()
        return join_on_document_key(documents, contaminated_df, "left_anti")

    def _best_windows(self, documents: DataFrame) -> DataFrame:
        items_df = materialize(
            self.benchmark.select("item_id", _words().alias("words"))
            .withColumns({"item": xxhash64("words"), "size": size("words")})
            .filter("size > 0")
            .withColumn("width", least("size", lit(self.width)))
        )
        widths = sorted(items_df.agg(collect_set("width")).first()[0]) or [self.width]
        with small_batches(documents.sparkSession):
            matches_df = union_all(
                self._matching_windows(
                    documents, items_df.filter(col("width") == width), width
                )
                for width in widths
            )
        sort_key = struct(
            "similarity", (-col("start")).alias("earliness"), "size", "distance"
        )
        return (
            matches_df.join(items_df.select("item", "item_id"), "item")
            .groupBy(*DOCUMENT_KEY, "item_id")
            .agg(F.max(sort_key).alias("best"))
            .select(
                *DOCUMENT_KEY,
                "item_id",
                (-col("best.earliness")).alias("first_word"),
                col("best.size").alias("n_words"),
                "best.distance",
                "best.similarity",
            )
        )

    def _matching_windows(
        self, documents: DataFrame, items_df: DataFrame, width: int
    ) -> DataFrame:
        items_df = materialize(
            _add_shingle_weights(items_df.dropDuplicates(["item"]), width)
        )
        spans_df = self._promising_spans(documents, items_df, width)
        candidates_df = join_on_document_key(
            select_keyed_texts(documents), spans_df, "inner", entries=size("spans")
        )
        windows_df = materialize(
            _build_windows(candidates_df, width).withColumn(
                "fingerprint", simhash(col("shingles"))
            )
        )
        fingerprints_df = items_df.select(
            "item", "size", simhash(col("shingles")).alias("fingerprint")
        )
        is_short = size("shingles") < col("size") - width + 1
        scored_df = (
            self.search.join(windows_df.filter(~is_short), fingerprints_df, "size")
            .unionByName(
                self._join_by_rare_shingles(
                    windows_df.filter(is_short), items_df, fingerprints_df
                )
            )
            .join(items_df.select("item", "weights"), "item")
            .withColumn(
                "similarity", _weighted_jaccard(col("shingles"), col("weights"))
            )
            .drop("shingles", "weights")
        )
        return materialize(scored_df).filter(
            col("similarity") >= self.threshold - _EPSILON
        )

    def _join_by_rare_shingles(
        self, windows_df: DataFrame, items_df: DataFrame, fingerprints_df: DataFrame
    ) -> DataFrame:
        """Join each window to every candidate ``item``, regardless of Hamming ``distance``.

        Shingles weighted below the threshold times the item's mean weight cannot reach the
        threshold on their own, so a matching window must contain at least one of the others.
        """
        weights = col("weights")
        min_weight = _total(weights) / size(weights) * (self.threshold - 2 * _EPSILON)
        rare_shingles_df = (
            items_df.withColumn("least", min_weight)
            .select(
                "item", "size", "least", explode(weights).alias("occurrence", "weight")
            )
            .filter(col("weight") >= col("least"))
        )
        window_key = ["text_hash", "size", "start"]
        pairs_df = (
            windows_df.select(
                *window_key,
                explode(_encode_occurrences(col("shingles"))).alias("occurrence"),
            )
            .join(rare_shingles_df, ["size", "occurrence"])
            .select(*window_key, "item")
            .distinct()
            .join(
                fingerprints_df.select("item", col("fingerprint").alias("listed")),
                "item",
            )
        )
        distance = bit_count(col("fingerprint").bitwiseXOR(col("listed")))
        joined_df = windows_df.join(pairs_df, window_key).withColumn(
            "distance", distance
        )
        return joined_df.drop("fingerprint", "listed")

    def _promising_spans(
        self, documents: DataFrame, items_df: DataFrame, width: int
    ) -> DataFrame:
        """Find candidate ``spans`` per document: an item ``size`` and ``[low, high]`` starts."""
        item_shingles_df = items_df.select(
            "size", explode("shingles").alias("shingle")
        ).distinct()
        if item_shingles_df.count() <= _MAX_BROADCAST_SHINGLES:
            item_shingles_df = broadcast(item_shingles_df)
        last_position = size("words") - width
        positions = when(last_position >= 0, sequence(lit(0), last_position))
        length = least("size", "n_words") - width + 1
        min_hits = greatest(
            ceil(length * (self.threshold - 2 * _EPSILON)), lit(1)
        ).cast("int")
        last_start = greatest(col("n_words") - col("size"), lit(0))
        return (
            select_keyed_texts(documents)
            .select(*DOCUMENT_KEY, _words().alias("words"))
            .withColumn("n_words", size("words"))
            .withColumn("at", explode(positions))
            .withColumn("shingle", _shingle_at(col("words"), col("at"), width))
            .select(*DOCUMENT_KEY, "n_words", "at", "shingle")
            .join(item_shingles_df, "shingle")
            .groupBy(*DOCUMENT_KEY, "n_words", "size")
            .agg(sort_array(collect_set("at")).alias("hits"))
            .select("*", inline(_find_dense_runs(col("hits"), length, min_hits)))
            .select(
                *DOCUMENT_KEY, "size", "low", least("high", last_start).alias("high")
            )
            .filter("low <= high")
            .withColumn("low", explode(sequence("low", "high", lit(_WINDOWS_PER_SPAN))))
            .withColumn("high", least("high", col("low") + (_WINDOWS_PER_SPAN - 1)))
            .groupBy(*DOCUMENT_KEY)
            .agg(collect_list(struct("size", "low", "high")).alias("spans"))
        )


def _build_windows(candidates_df: DataFrame, width: int) -> DataFrame:
    """Explode ``spans`` into windows with their ``size``, ``start`` and sorted ``shingles``."""
    words = col("words")

    def with_passage(span: Column) -> Column:
        last_position = least(span["high"] + span["size"], size(words)) - width
        positions = sequence(span["low"], last_position)
        hashes = transform(positions, lambda pos: _shingle_at(words, pos, width))
        return span.withField("passage", hashes)

    window = F.slice("passage", col("start") - col("low") + 1, col("size") - width + 1)
    return (
        candidates_df.select(*DOCUMENT_KEY, "spans", _words().alias("words"))
        .select(*DOCUMENT_KEY, inline(transform("spans", with_passage)))
        .withColumn("start", explode(sequence("low", "high")))
        .select(*DOCUMENT_KEY, "size", "start", sort_array(window).alias("shingles"))
    )


def _words() -> Column:
    text = lower(coalesce("text", lit("")))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_at(words: Column, position: Column, width: int) -> Column:
    return xxhash64(*(get(words, position + offset) for offset in range(width)))


def _hash_shingles(words: Column, width: int) -> Column:
    """Return sorted shingle hashes, including duplicates. Requires at least ``width`` words."""

    def hash_and_sort(words: Column) -> Column:
        positions = sequence(lit(0), size(words) - width)
        return sort_array(
            transform(positions, lambda pos: _shingle_at(words, pos, width))
        )

    return let(words, hash_and_sort)


def _encode_occurrences(shingles: Column) -> Column:
    """Encode a sorted multiset of shingles as a set by giving each occurrence its own hash."""
    return transform(
        shingles, lambda x, i: xxhash64(x, i - array_position(shingles, x))
    )


def _add_shingle_weights(items_df: DataFrame, width: int) -> DataFrame:
    """Compute each item's ``shingles`` and a ``weights`` map keyed by shingle occurrence."""
    postings_df = items_df.select(
        "item", "size", explode(_hash_shingles(col("words"), width)).alias("id")
    )
    weights_df = postings_df.groupBy("id").agg(
        (1 / count_distinct("item")).alias("weight")
    )
    return (
        join_groups(postings_df, weights_df, ["id"])
        .groupBy("item", "size")
        .agg(sort_array(collect_list(struct("id", "weight"))).alias("bag"))
        .select(
            "item",
            "size",
            col("bag.id").alias("shingles"),
            map_from_arrays(
                let(col("bag.id"), _encode_occurrences), "bag.weight"
            ).alias("weights"),
        )
    )


def _total(weights: Column) -> Column:
    return aggregate(map_values(weights), lit(0.0), lambda acc, x: acc + x)


def _weighted_jaccard(shingles: Column, weights: Column) -> Column:
    """Divide the intersection weight of a window and an item by their union weight."""

    def compute_similarity(intersection: Column) -> Column:
        shared_weight = aggregate(
            intersection, lit(0.0), lambda acc, x: acc + weights[x]
        )
        return shared_weight / (_total(weights) + (size(shingles) - size(intersection)))

    return let(
        array_intersect(map_keys(weights), _encode_occurrences(shingles)),
        compute_similarity,
    )


def _find_dense_runs(hits: Column, length: Column, min_hits: Column) -> Column:
    """Find start ranges where ``length`` positions cover at least ``min_hits`` sorted ``hits``."""

    def get_starts_for_hit(hit: Column, index: Column) -> Column:
        last_required_hit = get(hits, index + min_hits - 1)
        low = greatest(get(hits, index - 1) + 1, last_required_hit - length + 1, lit(0))
        return when(last_required_hit.isNotNull() & (low <= hit), sequence(low, hit))

    def merge_into_ranges(starts: Column) -> Column:
        lows = F.filter(starts, lambda x, i: ~get(starts, i - 1).eqNullSafe(x - 1))
        highs = F.filter(starts, lambda x, i: ~get(starts, i + 1).eqNullSafe(x + 1))
        return zip_with(
            lows, highs, lambda a, b: struct(a.alias("low"), b.alias("high"))
        )

    return let(
        flatten(array_compact(transform(hits, get_starts_for_hit))), merge_into_ranges
    )
