"""Word shingle sets for the Jaccard similarity join."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lauter.llm.segments import Ragged, Words, ngram_hashes, translate, window_hashes

_LOWERCASE_TABLE = bytes(range(256)).lower()
_WORD_BYTE_MASK = bytes(chr(byte) not in string.whitespace for byte in range(256))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated 64-bit hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words produces one shingle of all its words. A text with no words produces none.
    """
    text = Ragged.of_bytes(texts)
    lowercased = Ragged(translate(text.values, _LOWERCASE_TABLE), text.bounds)
    word_hashes = Words.of_kinds(lowercased, _WORD_BYTE_MASK).hashes()
    for row_hashes, shingles in zip(word_hashes, ngram_hashes(word_hashes, width)):
        if 0 < len(row_hashes) < width:
            shingles = window_hashes(row_hashes, len(row_hashes))
        ordered = np.sort(shingles.view(np.int64))
        yield np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
