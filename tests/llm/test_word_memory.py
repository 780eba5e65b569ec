"""Tests for token id cache correctness and retention of frequent words."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lauter.llm.segments import Ragged, Words
from lauter.llm.word_memory import WordCache


class ByteTokenizer:
    """Fake tokenizer that uses byte values as token ids and counts cache misses per word."""

    def __init__(self, most_words):
        self.asked = Counter()
        self._memory = WordCache(self._encode_words, most_words)

    def encode(self, texts):
        text_bytes = Ragged.of_bytes(pa.array(texts, pa.string()))
        ids = self._memory.token_ids(
            Words.starting_at(text_bytes, text_bytes.values == ord(" "))
        )
        return [row.tolist() for row in ids]

    def _encode_words(self, words):
        self.asked.update(words.to_pylist())
        packed = [
            np.array(list(word), np.int32).tobytes() for word in words.to_pylist()
        ]
        return pa.array(packed, pa.large_binary())


@settings(max_examples=200)
@given(st.integers(1, 6), st.lists(st.lists(st.text("ab é", max_size=20), max_size=4)))
def test_collisions_and_full_cache_preserve_token_ids(most_words, batches):
    tokenizer = ByteTokenizer(most_words)
    for texts in batches:
        assert tokenizer.encode(texts) == [list(text.encode()) for text in texts]


def test_frequent_word_is_rarely_evicted():
    tokenizer = ByteTokenizer(most_words=10)
    for i in range(1000):
        tokenizer.encode([f" the {i}"])
    assert tokenizer.asked[b" the"] < 50


def test_oversized_word_is_not_cached():
    tokenizer = ByteTokenizer(most_words=1000)
    long_word = "x" * 500
    for _ in range(3):
        tokenizer.encode([f"{long_word} the"])
    assert tokenizer.asked == {long_word.encode(): 3, b" the": 1}
