"""Exact similarity self-joins on text."""

from collections.abc import Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    col,
    collect_list,
    concat,
    explode,
    inline,
    least,
    left,
    levenshtein,
    lit,
    pmod,
    posexplode,
    shiftleft,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from lauter.functions.signatures import SIGNATURE_COLUMNS, min_set_difference_size
from lauter.functions.text import jaccard, trigrams_of
from lauter.operators.blocking import (
    BLOCK_SIZE,
    DistinctTexts,
    generate_candidate_pairs,
)
from lauter.operators.joins import join_groups
from lauter.sources.scratch import materialize

# If a block is still oversized when its sets share this many of their rarest trigrams, most of
# them are true matches. Splitting further would only generate duplicate candidate pairs.
_MAX_PREFIX_DEPTH = 3

# Entry columns carried through every block split.
_TEXT_ENTRY_COLUMNS = ("item", "copies", "text", *SIGNATURE_COLUMNS, "surplus")
_SET_ENTRY_COLUMNS = ("item", *SIGNATURE_COLUMNS, "size")


def edit_distance_pairs(
    rows: DataFrame,
    key: str,
    group: Sequence[str],
    text: Column,
    max_edits: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all row pairs ``a``, ``b`` in a group whose edit distance is at most ``max_edits``.

    ``score`` is the Levenshtein distance. Texts are blocked by group and length, then by segment as
    in Pass-Join (Li, Deng, Wang and Feng, VLDB 2012): if the shorter text is split into
    ``max_edits + 1`` segments, one of them must occur in the longer text near the same position.
    """
    texts = DistinctTexts(rows, group, text, gram_length=2)
    entries = texts.items.withColumn(
        "surplus", explode(lit(list(range(max_edits + 1))))
    ).select(
        *_TEXT_ENTRY_COLUMNS,
        col("text").alias("rest"),
        (col("surplus") == 0).alias("indexed"),
        xxhash64("block", F.length("text") - col("surplus")).alias("block"),
        lit(True).alias("divisible"),
    )
    a, b = col("a"), col("b")
    # A single edit removes at most two bigrams.
    can_match = (min_set_difference_size(a, b) <= 2 * max_edits) & (
        min_set_difference_size(b, a) <= 2 * max_edits
    )
    distance = levenshtein(a["text"], b["text"], max_edits)
    matches = generate_candidate_pairs(
        entries, partial(_block_by_segment, max_edits=max_edits), block_size
    ).filter(
        can_match & ((b["surplus"] > 0) | (a["item"] < b["item"])) & (distance > 0)
    )
    return texts.row_pairs(matches, distance, key, lit(0))


def _block_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Block entries by each segment of ``rest``, removing that segment from ``rest``.

    ``surplus`` is how much longer the text is than its candidate matches. Removing a shared,
    unedited segment from two texts keeps them within the same edit distance.
    """
    num_segments = max_edits + 1
    # Some matching segment has one edit per preceding segment, so its index bounds the shift.
    probes = array(
        *(
            struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
            for segment in range(num_segments)
            for shift in range(-segment, segment + 1)
        )
    )
    segment = col("segment")
    shift = col("shift")
    rest = col("rest")
    length = F.length(rest) - col("surplus")
    segment_offset = (segment * length / num_segments).cast("int")
    segment_length = ((segment + 1) * length / num_segments).cast(
        "int"
    ) - segment_offset
    start = col("start")
    end = col("start") + col("size")
    return (
        entries.select("*", inline(probes))
        .filter(F.abs(col("surplus") - shift) <= max_edits - segment)
        .withColumns({"start": segment_offset + shift, "size": segment_length})
        .filter((start >= 0) & (end <= F.length(rest)))
        .select(
            *_TEXT_ENTRY_COLUMNS,
            concat(left(rest, start), substr(rest, end + 1)).alias("rest"),
            (col("indexed") & (shift == 0)).alias("indexed"),
            xxhash64("block", segment, substr(rest, start + 1, col("size"))).alias(
                "block"
            ),
            (length - col("size") >= num_segments).alias("divisible"),
        )
    )


def trigram_similarity_pairs(
    rows: DataFrame,
    key: str,
    group: Sequence[str],
    text: Column,
    threshold: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find all row pairs ``a``, ``b`` in a group with trigram similarity of at least ``threshold``.

    ``score`` is the Jaccard similarity. Uses the PPJoin filters (Xiao, Wang, Lin and Yu, WWW 2008):
    with trigrams sorted by ascending frequency, matching sets must overlap within a short prefix.
    """
    exact_threshold = Fraction(str(threshold))
    texts = DistinctTexts(rows.filter(F.length(text) >= 3), group, text, gram_length=3)
    entries = texts.items.withColumn("size", array_size("grams")).select(
        *_SET_ENTRY_COLUMNS, "block", col("grams").alias("rest"), lit(0).alias("shared")
    )
    a, b = col("a"), col("b")
    is_smaller = (a["size"] < b["size"]) | (
        (a["size"] == b["size"]) & (a["item"] < b["item"])
    )
    overlap_bounds = (
        a["size"] - min_set_difference_size(a, b),
        b["size"] - min_set_difference_size(b, a),
    )
    max_overlap = least(a["most"], b["most"], *overlap_bounds)
    split_blocks = partial(_block_by_rare_trigram, bar=exact_threshold)
    candidates = generate_candidate_pairs(
        split_blocks(entries), split_blocks, block_size
    ).filter(
        is_smaller
        & _meets_min_ratio(
            max_overlap, a["size"] + b["size"], exact_threshold / (1 + exact_threshold)
        )
    )
    # Two long texts can share hundreds of blocks, so fetch and compare them only after blocking.
    similarity = jaccard(trigrams_of(a["text"]), trigrams_of(b["text"]))
    matches = texts.text_pairs(candidates).filter(similarity >= threshold)
    return texts.row_pairs(matches, similarity, key, lit(1.0))


def _block_by_rare_trigram(entries: DataFrame, bar: Fraction) -> DataFrame:
    """Block entries by each trigram in ``rest`` that could be the rarest one shared with a match.

    ``bar`` is the Jaccard threshold. Frequencies are computed per block. ``most`` is the maximum
    overlap an entry can reach after skipping the rarer trigrams. The smaller set of a pair must
    share a larger fraction of its trigrams, so only a subset of the probe entries is ``indexed``.
    """
    grams = entries.select("block", "item", explode("rest").alias("gram"))
    frequencies = grams.groupBy("gram", "block").count()
    # Pack the count above the 32-bit hash, because integers sort much faster than structs.
    sort_key = shiftleft("count", 32) + pmod("gram", 2**32)
    sorted_grams = (
        join_groups(grams, materialize(frequencies), ["gram", "block"])
        .groupBy("item", "block")
        .agg(sort_array(collect_list(sort_key)).alias("rest"))
    )
    with_sorted_grams = materialize(
        entries.drop("rest").join(sorted_grams, ["item", "block"])
    )
    rest = col("rest")
    position = col("passed")
    size = col("size")
    max_overlap = col("shared") + array_size(rest) - position
    # The trailing null creates a block for pairs that share no further trigrams.
    exploded_grams = posexplode(array_append(rest, lit(None).cast("bigint")))
    return (
        with_sorted_grams.select("*", exploded_grams.alias("passed", "gram"))
        .filter(_meets_min_ratio(max_overlap, size, bar))
        .select(
            *_SET_ENTRY_COLUMNS,
            xxhash64("block", "gram").alias("block"),
            F.slice(rest, position + 2, size).alias("rest"),
            (col("shared") + 1).alias("shared"),
            max_overlap.alias("most"),
            _meets_min_ratio(max_overlap, size, 2 * bar / (1 + bar)).alias("indexed"),
            (
                (col("shared") + 1 < _MAX_PREFIX_DEPTH)
                & (position + 1 < array_size(rest))
            ).alias("divisible"),
        )
    )


def _meets_min_ratio(count: Column, total: Column, min_ratio: Fraction) -> Column:
    """Check that ``count >= min_ratio * total``, using integer arithmetic to avoid rounding."""
    return (
        count.cast("bigint") * min_ratio.denominator
        >= total.cast("bigint") * min_ratio.numerator
    )
