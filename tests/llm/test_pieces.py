"""Tests for encoding against the SentencePiece library and for round-trip decoding."""

import random
import struct
from pathlib import Path
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lauter.llm.inputs import PIECE_MODEL, load_corpus_table, resolve_tokenizer_path
from lauter.llm.piece_model import PieceModel
from lauter.llm.pieces import decode_pieces, encode_pieces
from lauter.llm.queries import sentencepiece_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import values


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def model(path):
    return PieceModel(Path(path).read_bytes())


def make_unigram_model_file(scores: dict[str, float], piece_type: int = 1) -> bytes:
    """Serialize a minimal model: the ``<unk>`` piece followed by pieces of ``piece_type``."""

    def serialize_piece(text: str, score: float, piece_type: int) -> bytes:
        text_field = bytes([10, len(text.encode())]) + text.encode()
        message = text_field + struct.pack("<BfBB", 21, score, 24, piece_type)
        return bytes([10, len(message)]) + message

    return serialize_piece("<unk>", 0, 2) + b"".join(
        serialize_piece(*entry, piece_type) for entry in scores.items()
    )


def test_sample_document_token_ids_match_sentencepiece(spark, data_root, library):
    data_dir = f"{data_root}/sf0.001"
    texts = values(load_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [(doc_id, library.encode(text), True) for doc_id, text in texts]
    assert (
        values(sentencepiece_ids(spark, data_dir), "doc_id", "ids", "round_trip")
        == expected
    )


def test_edge_case_rows_round_trip(spark, path, library):
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    rows.append((99, " ".join(generate_words(1, 500_000))))
    encoded_df = encode_pieces(
        add_conflicting_columns(make_documents_df(spark, rows).coalesce(2), "ids"), path
    )
    expected_ids = [library.encode(text or "") for _, text in rows]
    assert values(encoded_df) == [
        (row[0], ids, len(ids), True) for row, ids in zip(rows, expected_ids)
    ]
    assert values(decode_pieces(encoded_df, path)) == [
        (n, text or "") for n, text in rows
    ]


def test_literal_word_boundary_marker_is_flagged_as_round_trip_failure(
    spark, path, library
):
    encoded_df = encode_pieces(make_documents_df(spark, [(1, "a▁b")]), path)
    assert values(encoded_df, "ids", "round_trip") == [(library.encode("a b"), False)]


def test_decodes_control_pieces_nulls_and_invalid_utf8(spark, path, library):
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        (1, None),
        (2, []),
        (3, [1, *library.encode("Hi"), None, 2]),
        (4, [lead_byte_id]),
    ]
    decoded_df = decode_pieces(
        table(spark, rows, "doc_id long, ids array<int>").coalesce(1), path
    )
    assert values(decoded_df) == [(1, ""), (2, ""), (3, "Hi"), (4, "\ufffd")]


def test_empty_input_returns_no_rows(spark, path):
    assert (
        decode_pieces(encode_pieces(make_documents_df(spark, []), path), path).collect()
        == []
    )


@settings(max_examples=200)
@given(st.lists(st.text("aeinst=-é語🍺", min_size=1, max_size=24), min_size=1))
def test_word_segmentation_matches_bpe_merges(model, library, words):
    encoded = model.encode_words(list({f"▁{word}".encode() for word in words}))
    for word in words:
        assert list(
            memoryview(encoded[f"▁{word}".encode()]).cast("i")
        ) == library.encode(word)


def test_scores_each_trie_node_once(model):
    words = ["▁brewer", "▁ale", "▁brewing", "▁brew", "▁brewery"]
    with mock.patch.object(
        model, "_best_step", wraps=model._best_step
    ) as best_step_spy:
        model.encode_words([word.encode() for word in words])
    assert best_step_spy.call_count == len(
        {word[: n + 1] for word in words for n in range(len(word))}
    )


def test_unigram_model_selects_most_likely_segmentation(spark, tmp_path):
    rng = random.Random(0)
    pieces = "▁ a b c ab bc ca abc bca ▁a ▁ab ▁c cab".split()
    model_path = tmp_path / "unigram.model"
    model_path.write_bytes(
        make_unigram_model_file({piece: -rng.uniform(1, 6) for piece in pieces})
    )
    texts = ["".join(rng.choices("abcabc ?\n", k=20)) for _ in range(200)]
    encoded_df = encode_pieces(
        make_documents_df(spark, enumerate(texts)).coalesce(1), str(model_path)
    )
    expected = SentencePieceProcessor(model_file=str(model_path)).encode(texts)
    assert values(encoded_df, "doc_id", "ids") == list(enumerate(expected))


@pytest.mark.parametrize(("piece", "kind"), [("a▁b", 1), ("<mask>", 4)])
def test_rejects_models_incompatible_with_per_word_encoding(piece, kind):
    with pytest.raises(ValueError, match="pieces"):
        PieceModel(make_unigram_model_file({piece: -1.0}, kind))
