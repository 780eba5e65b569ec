"""Text statistics computed with built-in Spark expressions, without a shuffle."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lauter.functions.columns import let

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Must be a power of two, because each hashing pass doubles the window width.
_REPEAT_WINDOW = 8


def compute_text_statistics(text: Column) -> Column:
    """Return a Spark generator that adds these columns to a ``select``. Null text counts as empty.

    - ``n_words``: number of words, split on ASCII whitespace.
    - ``word_chars``: number of code points in those words.
    - ``n_symbols``: occurrences of ``# * $ % & | < >``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once.
    - ``n_distinct_words``, ``n_lines`` (non-blank), ``n_capitals`` and ``n_exclamations``.

    Spark cannot push a filter through a generator, so the statistics are computed once per text.
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return length(text) - length(regexp_replace(text, pattern, ""))

    def build_statistics(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(_window_hashes(words), _count_words_in_repeats),
            "n_distinct_words": size(array_distinct(words)),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_exclamations": count_matches("[!?]"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in columns.items())
        )

    words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return inline(zip_with(array(words), array(lines), build_statistics))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash per sliding window by combining adjacent words, then pairs, etc."""

    def double_window(width: int, parts: Column) -> Column:
        num_windows = greatest(size(parts) - width, lit(0))
        left = F.slice(parts, 1, num_windows)
        right = F.slice(parts, 1 + width, num_windows)
        return zip_with(left, right, lambda a, b: xxhash64(a, b))

    hashes, width = words, 1
    while width < _REPEAT_WINDOW:
        hashes, width = let(hashes, partial(double_window, width)), 2 * width
    return hashes


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. Their start offsets are then sorted so that words in
    overlapping windows are counted once.
    """

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            before = get(sorted_windows, i - 1)
            after = get(sorted_windows, i + 1)
            return (window["hash"] == before["hash"]) | (
                window["hash"] == after["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        return aggregate(
            gaps, lit(0), lambda acc, gap: acc + least(gap, lit(_REPEAT_WINDOW))
        )

    indexed = transform(windows, lambda x, i: struct(x.alias("hash"), i.alias("start")))
    has_repeats = size(array_distinct(windows)) < size(windows)
    return when(
        has_repeats, let(let(sort_array(indexed), find_repeat_starts), count_covered)
    ).otherwise(0)
