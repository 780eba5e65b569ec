"""Load a SentencePiece vocabulary and segment words with Viterbi search."""

import math
import struct
from collections.abc import Iterator
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from sentencepiece import SentencePieceProcessor

WORD_BOUNDARY_MARKER = "▁"

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_PIECES_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM_MODEL, _BPE_MODEL = 1, 2
_USER_DEFINED_PIECE, _UNUSED_PIECE = 4, 5

# SentencePiece's score penalty and decoded text for out-of-vocabulary characters.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " ⁇ "

_MAX_CACHED_PAIRS = 300_000

# The best segmentation of a prefix, as (forward score, last piece).
_Step = tuple[float, str]


class PieceModel:
    """A unigram or BPE model. Rejects other model types and user-defined or multi-word pieces."""

    def __init__(self, model_file: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model_file)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        self.marks_first_word = processor.normalize("a").startswith(
            WORD_BOUNDARY_MARKER
        )
        self._merges = _read_model_type(model_file) == _BPE_MODEL
        self._scores: dict[str, float] = {}
        self._piece_ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        self._borders: dict[str, int] = {}

        decoded_pieces = []
        for piece_id in range(processor.piece_size()):
            piece, packed_id = processor.id_to_piece(piece_id), struct.pack(
                "i", piece_id
            )
            if processor.is_byte(piece_id):
                decoded_pieces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[decoded_pieces[-1][0]] = packed_id
            elif processor.is_unknown(piece_id):
                decoded_pieces.append(_UNKNOWN_TEXT.encode())
            elif processor.is_control(piece_id):
                decoded_pieces.append(b"")
            else:
                decoded_pieces.append(piece.replace(WORD_BOUNDARY_MARKER, " ").encode())
                self._scores[piece], self._piece_ids[piece] = (
                    processor.get_score(piece_id),
                    packed_id,
                )
        self.spellings = pa.array(decoded_pieces, pa.large_binary())

        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self._scores
        ):
            raise ValueError("the model has pieces that span words")
        self.lines_stand_alone = not any("\n" in p and len(p) > 1 for p in self._scores)
        self._endings = {
            piece[start:] for piece in self._scores for start in range(len(piece))
        }
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY

    def encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map distinct words, including boundary markers, to token ids packed as 32-bit integers.

        Processing the words in sorted order is a depth-first traversal of their trie. ``path``
        holds the forward score of every node from the root to the current leaf. Each word reuses
        the scores of its common prefix with the previous word, so each trie node is scored once.
        """
        path: list[_Step] = [(0.0, "")]
        encoded, prev_word = {}, ""
        for word_bytes in sorted(words):
            word = word_bytes.decode()
            del path[len(commonprefix((prev_word, word))) + 1 :]
            while len(path) <= len(word):
                path.append(self._best_step(word, path))
            encoded[word_bytes], prev_word = self._trace_back(path), word
        return encoded

    def _best_step(self, word: str, path: list[_Step]) -> _Step:
        """Compute the Viterbi step for the next character, preferring the longer piece on ties."""
        end = len(path)
        best = (-math.inf, word[end - 1])
        for start in range(end - 1, -1, -1):
            piece = word[start:end]
            score = self._scores.get(piece)
            if score is None:
                if start == end - 1:
                    score = self._unknown_score
                elif piece in self._endings:
                    continue
                else:
                    break
            prefix_score, last_piece = path[start]
            if prefix_score + score >= best[0] and self._may_follow(last_piece, piece):
                best = (prefix_score + score, piece)
        return best

    def _may_follow(self, left: str, right: str) -> bool:
        """Check whether two pieces can be adjacent. Always true for unigram models.

        BPE scores are merge ranks. A word's BPE encoding is the only sequence in which re-encoding
        the text of any two adjacent pieces yields the same two pieces.
        """
        if not self._merges:
            return True
        text = left + right
        split_index = self._borders.get(text)
        if split_index is None:
            if len(self._borders) > _MAX_CACHED_PAIRS:
                self._borders.clear()
            *leading, last = self._merged(text)
            split_index = self._borders[text] = (
                len(text) - len(last) if len(leading) <= 1 else -1
            )
        return split_index == len(left)

    def _merged(self, text: str) -> list[str]:
        pieces = list(text)
        while True:
            scores = [self._scores.get(a + b, -math.inf) for a, b in pairwise(pieces)]
            best_score = max(scores, default=-math.inf)
            if best_score == -math.inf:
                return pieces
            index = scores.index(best_score)
            pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]

    def _trace_back(self, path: list[_Step]) -> bytes:
        ids, end = [], len(path) - 1
        while end:
            piece = path[end][1]
            ids.append(self._piece_ids.get(piece) or self._fallback(piece))
            end -= len(piece)
        return b"".join(reversed(ids))

    def _fallback(self, character: str) -> bytes:
        if self._byte_ids:
            return b"".join(self._byte_ids[byte] for byte in character.encode())
        return struct.pack("i", self.unknown_id)


def _read_model_type(model_file: bytes) -> int:
    """Parse and validate the model type, which the SentencePiece library does not expose."""
    model_type = _UNIGRAM_MODEL
    for field_number, payload in _iter_protobuf_fields(model_file):
        if field_number == _TRAINER_FIELD:
            model_type = dict(_iter_protobuf_fields(payload)).get(
                _TYPE_FIELD, model_type
            )
        elif field_number == _PIECES_FIELD:
            if dict(_iter_protobuf_fields(payload)).get(_TYPE_FIELD) in (
                _USER_DEFINED_PIECE,
                _UNUSED_PIECE,
            ):
                raise ValueError("the model has user-defined or unused pieces")
    if model_type not in (_UNIGRAM_MODEL, _BPE_MODEL):
        raise ValueError("the model is neither unigram nor BPE")
    return model_type


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
