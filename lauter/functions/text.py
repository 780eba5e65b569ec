"""Text normalisation."""

import unicodedata
from itertools import chain
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    coalesce,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    translate,
    trim,
    try_divide,
    when,
)

from lauter.functions.columns import ColumnOrName, as_column, let

_LATIN_LETTERS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# ASCII replacements for Latin letters and punctuation that Unicode does not decompose.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "AE",
    "œ": "oe",
    "Œ": "OE",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "þ": "th",
    "Þ": "Th",
    "ı": "i",
    "\N{LEFT SINGLE QUOTATION MARK}": "'",
    "\N{RIGHT SINGLE QUOTATION MARK}": "'",
    "\N{LEFT DOUBLE QUOTATION MARK}": '"',
    "\N{RIGHT DOUBLE QUOTATION MARK}": '"',
    "\N{EN DASH}": "-",
    "\N{EM DASH}": "--",
    "\N{NO-BREAK SPACE}": " ",
}


_ONE_TO_MANY = {old: new for old, new in ASCII_REPLACEMENTS.items() if len(new) > 1}


def _build_one_to_one_map() -> dict[str, str]:
    """Build the single-character replacements, whose results ``_ONE_TO_MANY`` may expand."""
    mapping = {old: new for old, new in ASCII_REPLACEMENTS.items() if len(new) == 1}
    for letter in map(chr, chain(*_LATIN_LETTERS)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter:
            mapping[letter] = mapping.get(base, base)
    return mapping


_ONE_TO_ONE = _build_one_to_one_map()


def is_ascii(text: ColumnOrName) -> Column:
    """Return whether the text has no character above U+007F."""
    return F.length(text) == octet_length(text)


def fold_accents(text: ColumnOrName) -> Column:
    """Fold Latin letters and typographic punctuation to ASCII: ``Weißbräu`` → ``Weissbrau``.

    Preserves case, padding and other scripts. Handles both composed and decomposed accents.
    """
    text = as_column(text)
    # translate() drops characters with no replacement, which strips the combining marks.
    from_chars = "".join(_ONE_TO_ONE)
    to_chars = "".join(_ONE_TO_ONE.values())
    folded = translate(text, from_chars + _COMBINING_MARKS, to_chars)
    for old, new in _ONE_TO_MANY.items():
        folded = replace(folded, lit(old), lit(new))
    return when(is_ascii(text), text).otherwise(folded)


def is_filled(text: ColumnOrName) -> Column:
    """Return whether the text is non-null and non-empty after trimming spaces."""
    return as_column(text).isNotNull() & (trim(text) != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(as_column(text), lit(""))


def shape_of(text: ColumnOrName) -> Column:
    """Mask ASCII digits as ``9`` and ASCII letters as ``A``: ``KH9 0SB`` → ``AA9 9AA``."""
    return translate(
        text, ascii_letters + digits, "A" * len(ascii_letters) + "9" * len(digits)
    )


def split_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens, in order. Null gives an empty array."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(r"[\p{L}\p{N}]+"), 0)


def extract_char_ngrams(text: ColumnOrName, length: int) -> Column:
    """Return the distinct character n-grams of ``length`` code points, without padding."""
    return array_distinct(
        regexp_extract_all(text, lit(f"(?s)(?=({'.' * length}))."), 1)
    )


def trigrams_of(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams."""
    return extract_char_ngrams(text, 3)


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements; null if both are empty."""

    def compute_similarity(arrays: Column) -> Column:
        total_size = array_size(arrays[0]) + array_size(arrays[1])
        intersection_size = array_size(array_intersect(arrays[0], arrays[1]))
        return let(intersection_size, lambda size: try_divide(size, total_size - size))

    return let(array(left, right), compute_similarity)
