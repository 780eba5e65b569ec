"""Tokenize text with a ``tokenizers`` definition, encoding each distinct word only once."""

import json
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lauter.llm.segments import Ragged, Words
from lauter.llm.word_memory import WordCache

_SPACES = b" \n"
_PUNCTUATION = ",.:;!?"
_WORDS_PER_CALL = 128

# Code points below this value take at most two bytes in UTF-8.
_THREE_BYTE_CHARACTERS = 0x800

# Tokenizer calls dominate the cost. Caching this many words takes about 130 MB per worker.
_MAX_CACHED_WORDS = 2_000_000


class SharedTokenizer:
    """A broadcast tokenizer that caches encoded words in each worker process.

    A byte-level tokenizer always splits where whitespace follows a non-whitespace character, and
    between a letter and punctuation, so pre-splitting there does not change the ids. Other
    tokenizers receive whole texts. Truncation and padding settings are ignored, and no special
    tokens are added.
    """

    def __init__(self, spark: SparkSession, definition: str) -> None:
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encoder_cls = (
            _WordEncoder if _splits_into_words(json.loads(definition)) else _TextEncoder
        )
        self._shared = spark.sparkContext.broadcast({"encoder": encoder_cls(tokenizer)})

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text. Null texts produce empty rows."""
        state = self._shared.value
        if "memory" not in state:
            state["memory"] = WordCache(state["encoder"].encode, _MAX_CACHED_WORDS)
        text = Ragged.of_bytes(texts)
        words = Words.starting_at(text, state["encoder"].word_starts(text.values))
        return state["memory"].token_ids(words)


class _TextEncoder:
    """Encodes each text as a single word, which is correct for any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes before which the text can safely be split."""
        return np.zeros(len(data), bool)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as 32-bit integers."""
        ids = [_ids(self._tokenizer, word).tobytes() for word in words.to_pylist()]
        return pa.array(ids, pa.large_binary())


class _WordEncoder(_TextEncoder):
    """Splits texts into words for a byte-level tokenizer and encodes them in batches."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [
            c
            for c in map(chr, range(_THREE_BYTE_CHARACTERS))
            if len(split(f"a{c}")) == 1
        ]
        self._plain_word = rf"\A [{''.join(letters)}]+\z"
        self._ends_letter = _endings(letters)
        self._ends_space = _endings(
            filter(str.isspace, map(chr, range(sys.maxunicode + 1)))
        )
        self._is_stop = _endings(_PUNCTUATION)[0]
        self._token_bytes = _token_bytes(tokenizer)

    def word_starts(self, data: np.ndarray) -> np.ndarray:
        start_mask = np.zeros(len(data), bool)
        spaces = np.flatnonzero((data[2:] == _SPACES[0]) | (data[2:] == _SPACES[1])) + 2
        prev_bytes = data[spaces - 1]
        start_mask[spaces] = ~self._ends_space[data[spaces - 2], prev_bytes]
        punctuation = spaces[self._is_stop[prev_bytes]] - 1
        start_mask[punctuation] = self._ends_letter[
            data[punctuation - 2], data[punctuation - 1]
        ]
        return start_mask

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them into batches where it is safe.

        Words with leading but no trailing whitespace can be joined without their tokens merging.
        """
        text = Ragged.of_bytes(words)
        data, ends = text.values, text.bounds[1:]
        has_leading_space = np.isin(data[text.bounds[:-1]], list(_SPACES))
        joinable = has_leading_space & ~self._ends_space[data[ends - 2], data[ends - 1]]
        is_alpha = pc.match_substring_regex(
            words.cast(pa.large_string()), self._plain_word
        )
        is_alpha = is_alpha.to_numpy(zero_copy_only=False)
        groups = [
            np.flatnonzero(mask) for mask in (is_alpha, joinable & ~is_alpha, ~joinable)
        ]
        encoded = [
            self._encode_joined(words.take(groups[0]), self._unsplitting()),
            self._encode_joined(words.take(groups[1]), self._tokenizer),
            super().encode(words.take(groups[2])),
        ]
        return pa.concat_arrays(encoded).take(np.argsort(np.concatenate(groups)))

    def _unsplitting(self) -> Tokenizer:
        """Return the same model without regex splitting, which alphabetic words do not need."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _encode_joined(self, words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
        """Encode concatenated words and recover word boundaries from the tokens' byte lengths.

        Falls back to encoding each word separately if a token spans two words.
        """
        text = Ragged.of_bytes(words)
        batch_bounds = [*text.bounds[:-1:_WORDS_PER_CALL], len(text.values)]
        batches = [
            _ids(tokenizer, text.values[a:b].tobytes())
            for a, b in pairwise(batch_bounds)
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *batches])
        token_offsets = np.append(0, np.cumsum(self._token_bytes[ids]))
        bounds = np.searchsorted(token_offsets, text.bounds)
        if not np.array_equal(token_offsets[bounds], text.bounds):
            return super().encode(words)
        return Ragged(ids.view(np.uint8), bounds * ids.itemsize).to_binary()


def _ids(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _splits_into_words(definition: dict) -> bool:
    """Return whether every token is an unmodified byte span of the input within a single word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and "merges" in model
        and not any(map(model.get, unsupported))
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(map(_is_split_safe_token, definition.get("added_tokens", ())))
    )


def _is_split_safe_token(token: dict) -> bool:
    """Return whether an added token can neither span a split nor match inside a run of letters."""
    content = token["content"]
    spans_split = any(
        character.isspace() or character in _PUNCTUATION for character in content
    )
    return not (token["lstrip"] or token["rstrip"] or spans_split or content.isalpha())


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length per token id. Byte-level vocabularies use one character per byte."""
    sizes = {token_id: len(token) for token, token_id in tokenizer.get_vocab().items()}
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int32)


def _endings(characters: Iterable[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that can end one of ``characters`` in UTF-8."""
    table = np.zeros((256, 256), bool)
    for character in characters:
        *prefix, last_byte = character.encode()
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table
