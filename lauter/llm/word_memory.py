"""A per-worker cache of token ids keyed by word, backed by fixed-size flat arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.segments import Ragged, Words, hash_values, spell

# Average capacity reserved per word: word bytes, token id bytes and hash table slots.
_WORD_BYTES, _ID_BYTES, _SLOTS = 14, 20, 4

_MAX_WORD_BYTES = 64


class WordCache:
    """A cache that avoids re-encoding repeated words, using about 66 bytes per word.

    Each hash maps to one entry, and a hit requires an exact word match, so a collision causes a
    cache miss but never a wrong id. When the cache is full, entries without a hit are evicted.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array], most_words: int) -> None:
        """``encode`` maps binary words to their token ids, packed as 32-bit integers."""
        self._encode = encode
        self._words = _BinaryStore(most_words, most_words * _WORD_BYTES)
        self._ids = _BinaryStore(most_words, most_words * _ID_BYTES)
        self._entries = np.zeros(most_words * _SLOTS, np.int32)
        self._reused = np.zeros(most_words + 1, bool)

    def token_ids(self, words: Words) -> Ragged:
        """Return the token ids for each text, encoding only the uncached words."""
        slots = self._slots(words.distinct)
        entries = self._entries[slots]
        is_hit = pc.equal(self._words.take(entries), words.distinct).to_numpy(
            zero_copy_only=False
        )
        misses = words.distinct.filter(~is_hit)
        encoded = self._encode(misses)
        packed_ids = pa.concat_arrays([self._ids.take(entries[is_hit]), encoded])
        indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )

        self._reused[entries[is_hit]] = True
        cacheable = pc.binary_length(misses).to_numpy() <= _MAX_WORD_BYTES
        if not self._add(
            misses.filter(cacheable),
            encoded.filter(cacheable),
            slots[~is_hit][cacheable],
        ):
            self._make_room()

        token_bytes = spell(words.codes, packed_ids.take(indices))
        return Ragged(token_bytes.values.view(np.int32), token_bytes.bounds // 4)

    def _slots(self, words: pa.Array) -> np.ndarray:
        return (hash_values(words) % np.uint64(len(self._entries))).view(np.int64)

    def _add(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> bool:
        """Insert words up to the remaining capacity and return whether all were inserted."""
        count = min(self._words.room_for(words), self._ids.room_for(ids))
        self._entries[slots[:count]] = self._words.append(words[:count])
        self._ids.append(ids[:count])
        return count == len(words)

    def _make_room(self) -> None:
        """Evict at least half of the entries.

        The oldest reused entries are retained, since frequent words tend to be inserted first.
        """
        retained_indices = np.flatnonzero(self._reused)[: self._words.count // 2]
        words = self._words.take(retained_indices)
        ids = self._ids.take(retained_indices)
        self._words.count = self._ids.count = 0
        self._entries[:] = 0
        self._reused[:] = False
        self._add(words, ids, self._slots(words))


class _BinaryStore:
    """Binary values indexed from 1 to ``count``. Index 0 is an empty sentinel matching no word."""

    def __init__(self, max_values: int, max_bytes: int) -> None:
        self._bytes = np.zeros(max_bytes, np.uint8)
        self._bounds = np.zeros(max_values + 2, np.int64)
        self.count = 0

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return a copy of the values at the given indices."""
        return (
            Ragged(self._bytes, self._bounds[: self.count + 2])
            .to_binary()
            .take(indices)
        )

    def room_for(self, values: pa.Array) -> int:
        """Return how many leading values fit in the remaining capacity."""
        free_bytes = len(self._bytes) - self._bounds[self.count + 1]
        max_count = np.searchsorted(
            Ragged.of_bytes(values).bounds[1:], free_bytes, "right"
        )
        return min(int(max_count), len(self._bounds) - self.count - 2)

    def append(self, values: pa.Array) -> np.ndarray:
        """Append values and return their indices. The caller must ensure they fit."""
        batch = Ragged.of_bytes(values)
        start = self._bounds[self.count + 1]
        indices = self.count + 1 + np.arange(len(values))
        self._bytes[start : start + len(batch.values)] = batch.values
        self._bounds[indices + 1] = start + batch.bounds[1:]
        self.count += len(values)
        return indices
