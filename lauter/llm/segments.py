"""Vectorized word segmentation that avoids creating a Python object per word occurrence."""

import gc
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's intermediate arrays take about 20 times as much memory as the input text.
_CHUNK_SIZE = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Build a ragged byte array from strings or binary values. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sizes(self) -> np.ndarray:
        """Return the length of each row."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def firsts(self) -> np.ndarray:
        """Return the start offset of each non-empty row."""
        return self.bounds[:-1][self.sizes() > 0]

    def without(self, positions: np.ndarray) -> "Ragged":
        """Return a copy without the values at ``positions``, which must be in ascending order."""
        bounds = self.bounds - np.searchsorted(positions, self.bounds)
        return Ragged(np.delete(self.values, positions), bounds)

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert rows of bytes to an Arrow binary array without copying."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: ``codes`` holds each text as indexes into ``distinct``."""

    distinct: pa.Array
    codes: Ragged

    @classmethod
    def starting_at(cls, text: Ragged, start_mask: np.ndarray) -> "Words":
        """Split before each byte where ``start_mask`` is true. No bytes are dropped."""
        positions = _find_split_offsets(text, start_mask)
        offsets = np.append(positions, len(text.values))
        return cls._encoded(
            text.values, offsets, np.searchsorted(positions, text.bounds)
        )

    @classmethod
    def of_kinds(cls, text: Ragged, class_table: bytes) -> "Words":
        """Split into runs of bytes with the same class in ``class_table``, dropping class 0."""
        classes = translate(text.values, class_table)
        positions = _find_split_offsets(text, classes != np.roll(classes, 1))
        is_word = classes[positions] != 0
        offsets = np.append(
            0, np.cumsum(np.diff(positions, append=len(classes))[is_word])
        )
        bounds = np.searchsorted(positions[is_word], text.bounds)
        return cls._encoded(text.values[classes != 0], offsets, bounds)

    @classmethod
    def _encoded(
        cls, data: np.ndarray, offsets: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        encoded = Ragged(data, offsets).to_binary().dictionary_encode()
        return cls(encoded.dictionary, Ragged(encoded.indices.to_numpy(), bounds))

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes of each text."""
        return Ragged(hash_values(self.distinct)[self.codes.values], self.codes.bounds)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks with about ``size`` bytes or list elements in ``column``."""
    for batch in batches:
        values = batch[column]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        sizes = length_fn(values).fill_null(0).to_numpy()
        chunk_ids = (np.cumsum(sizes) - sizes) // size
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
    _release_memory()


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def spell(codes: Ragged, table: pa.Array) -> Ragged:
    """Decode each row by looking up its codes in ``table`` and concatenating the bytes."""
    parts = Ragged.of_bytes(table.take(codes.values))
    return Ragged(parts.values, parts.bounds[codes.bounds])


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    value_list = values.to_numpy(zero_copy_only=False).tolist()
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, value_list), np.uint64, len(value_list)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` hashes into a single hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined += hashes[offset : offset + num_windows]
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined


def ngram_hashes(words: Ragged, width: int) -> Ragged:
    """Hash each text's n-grams of ``width`` words. Shorter texts produce empty rows."""
    combined = window_hashes(words.values, width)
    row_indexes = words.owners()
    within_one_text = row_indexes[: len(combined)] == row_indexes[width - 1 :]
    sizes = np.maximum(words.sizes() - width + 1, 0)
    return Ragged(combined[within_one_text], np.append(0, np.cumsum(sizes)))


def _release_memory() -> None:
    """Release unused memory so a reused worker does not hold its peak allocation while idle."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _find_split_offsets(text: Ragged, start_mask: np.ndarray) -> np.ndarray:
    start_mask = start_mask.copy()
    start_mask[text.firsts()] = True
    return np.flatnonzero(start_mask)
