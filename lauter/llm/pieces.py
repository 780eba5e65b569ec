"""SentencePiece encoding and decoding, reusing Viterbi scores across common word prefixes.

Pieces never span words, so each task splits its texts at word boundary markers, encodes each
distinct word once and reuses the ids for its other occurrences. No shuffle is needed. The
SentencePiece library supplies only the vocabulary and the model's text normalisation.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col

from lauter.llm.piece_model import WORD_BOUNDARY_MARKER, PieceModel
from lauter.llm.segments import Ragged, Words, chunks, spell
from lauter.llm.word_memory import WordCache
from lauter.sources.files import Location

# Caching the token ids of this many words takes about 33 MB per worker.
_MAX_CACHED_WORDS = 500_000

# Keep chunks small: the Viterbi search allocates Python objects for every uncached word.
_CHUNK_BYTES = 512 << 10


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    The ids match the SentencePiece library's output. ``round_trip`` indicates whether they decode
    to exactly the input text. It is false if normalisation changes the text, or if the text
    contains the word boundary marker U+2581, which decodes to a space.

    Null texts are treated as empty and have no ids. Texts and words are never truncated. Each input
    row produces one output row, even if it is a duplicate or has a null id. Other columns are
    ignored.
    """
    model_broadcast = _broadcast_model(documents.sparkSession, model_path)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, cache = _get_worker_model(model_broadcast)
        for chunk in chunks(batches, size=_CHUNK_BYTES):
            texts = chunk["text"].fill_null("")
            ids = _encode(model, cache, texts)
            round_trip = pc.equal(_decode(model, ids), texts)
            columns = [chunk["doc_id"], ids.to_arrow(), ids.sizes(), round_trip]
            yield pa.record_batch(columns, ["doc_id", "ids", "n_tokens", "round_trip"])

    input_df = documents.select(col("doc_id").cast("long"), "text")
    return input_df.mapInArrow(
        encode_partition,
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean",
    )


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string. Control pieces and null elements are skipped,
    and byte pieces that form invalid UTF-8 decode to U+FFFD. An out-of-vocabulary id fails the job.
    """
    model_broadcast = _broadcast_model(encoded_df.sparkSession, model_path)

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _get_worker_model(model_broadcast)
        for chunk in chunks(batches, "ids"):
            offsets = chunk["ids"].offsets.to_numpy()
            ids = Ragged(chunk["ids"].flatten().to_numpy(), offsets - offsets[0])
            yield pa.record_batch(
                [chunk["doc_id"], _decode(model, ids)], ["doc_id", "text"]
            )

    ids = coalesce(array_compact("ids"), array()).cast("array<int>").alias("ids")
    input_df = encoded_df.select(col("doc_id").cast("long"), ids)
    return input_df.mapInArrow(decode_partition, "doc_id long, text string")


def _broadcast_model(spark: SparkSession, model_path: str) -> Broadcast:
    model_bytes = Location(spark, model_path).read_bytes()
    PieceModel(model_bytes)
    return spark.sparkContext.broadcast({"file": model_bytes})


def _get_worker_model(model_broadcast: Broadcast) -> tuple[PieceModel, WordCache]:
    """Return the model and word cache, created lazily in the worker's copy of the broadcast."""
    state = model_broadcast.value
    if "model" not in state:
        model = PieceModel(state["file"])
        cache = WordCache(partial(_encode_words, model), _MAX_CACHED_WORDS)
        state.update(model=model, memory=cache)
    return state["model"], state["memory"]


def _encode_words(model: PieceModel, words: pa.Array) -> pa.Array:
    word_list = words.to_numpy(zero_copy_only=False).tolist()
    return pa.array(
        map(model.encode_words(word_list).get, word_list), pa.large_binary()
    )


def _encode(model: PieceModel, cache: WordCache, texts: pa.Array) -> Ragged:
    normalized = [model.normalize(text) for text in texts.cast(pa.binary()).to_pylist()]
    text = Ragged.of_bytes(pa.array(normalized, pa.large_binary()))
    words = Words.starting_at(
        text, _find_word_starts(text.values, model.lines_stand_alone)
    )
    ids = cache.token_ids(words)

    is_unknown = ids.values == model.unknown_id
    is_repeated_unknown = is_unknown & np.roll(is_unknown, 1)
    is_repeated_unknown[ids.firsts()] = False
    return ids.without(np.flatnonzero(is_repeated_unknown))


def _find_word_starts(data: np.ndarray, split_lines: bool) -> np.ndarray:
    """Flag the start of each run of boundary markers and, optionally, both sides of newlines."""
    first, second, third = WORD_BOUNDARY_MARKER.encode()
    is_marker = (
        (data == first) & (np.roll(data, -1) == second) & (np.roll(data, -2) == third)
    )
    is_start = is_marker & ~np.roll(is_marker, 3)
    if split_lines:
        is_newline = data == ord("\n")
        is_start |= is_newline | np.roll(is_newline, 1)
    return is_start


def _decode(model: PieceModel, ids: Ragged) -> pa.Array:
    dummy_prefix = " " if model.marks_first_word else ""
    decoded = (
        text.tobytes().decode(errors="replace") for text in spell(ids, model.spellings)
    )
    return pa.array([text.removeprefix(dummy_prefix) for text in decoded], pa.string())
