"""SentencePiece encoding and decoding, with a Viterbi search that reuses common word prefixes.

Texts are split into words at boundaries that no piece can span, with each word keeping its leading
space marker. Visiting the distinct words in sorted order is a depth-first traversal of their trie,
so the forward scores of a prefix stay on a stack for all the words that share it.

A unigram model scores each piece by its log-probability. A BPE model has no probabilities, but its
output is the unique segmentation in which every adjacent pair of pieces re-encodes to the same pair
(Berglund and van der Merwe, 2023). Allowing only such transitions gives exactly the model's ids.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, partial
from math import inf
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ebbtide.llm.arrays import (
    as_binaries,
    as_structs,
    bytes_of,
    lengths_to_offsets,
    flatten_lists,
)
from ebbtide.llm.batches import SMALL_SLICE_SIZE, computed, kept_by_worker
from ebbtide.llm.corpus import text_or_empty
from ebbtide.llm.word_memory import WordCache

WORD_MARK, UNKNOWN_TEXT = "\u2581", " \u2047 "
# Protobuf field numbers of trainer_spec and its model_type, followed by the model_type values.
_TRAINER_FIELD, _KIND_FIELD = 2, 3
_UNIGRAM, _BPE = 1, 2
# Unigram log-probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10.0
_PAIR_CACHE_SIZE = 2**16


def _parse_protobuf_fields(message: bytes) -> dict[int, int | bytes]:
    """Parse a protobuf message and return the last value for each field number."""
    fields, pos = {}, 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            fields[field_number] = read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            fields[field_number], pos = message[pos : pos + size], pos + size
    return fields


@dataclass(frozen=True)
class PieceModel:
    """A lossless unigram or BPE model, with byte fallback and no normalisation."""

    content: bytes = field(repr=False)
    is_bpe: bool

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        content = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=content)
        model_type = _parse_protobuf_fields(
            _parse_protobuf_fields(content).get(_TRAINER_FIELD, b"")
        ).get(_KIND_FIELD, _UNIGRAM)
        probe = "A  \ufb01\t "
        is_lossless = (
            processor.decode(processor.encode(probe + "\U0010fffd"))
            == probe + "\U0010fffd"
        )
        if model_type not in (_UNIGRAM, _BPE) or not is_lossless:
            raise ValueError(f"{path} is not a lossless unigram or BPE model")
        return cls(content, model_type == _BPE)

    def encode(self, texts: pa.Array) -> pa.Array:
        return _get_codec(self).encode(texts)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        return _get_codec(self).decode(token_ids)

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        token_ids = self.encode(texts)
        return as_structs(
            token_ids=token_ids, round_trip=pc.equal(self.decode(token_ids), texts)
        )


class _Segmenter:
    """Segments words into pieces. ``scores`` is keyed by piece, with word markers as spaces."""

    def __init__(self, scores: dict[str, float], is_bpe: bool) -> None:
        self._scores, self._is_bpe = scores, is_bpe
        self._endings = {
            piece[start:] for piece in scores for start in range(len(piece))
        }
        self._unknown = min(scores.values()) - _UNKNOWN_PENALTY
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._survive_merging)

    def _survive_merging(self, left: str, right: str) -> bool:
        """Check whether BPE encodes ``left + right`` as exactly these pieces. ``left`` may be empty."""
        text, scores = left + right, self._scores
        ends = list(range(1, len(text) + 2))
        starts = list(range(-1, len(text)))
        pairs = ((start, text[start : start + 2]) for start in range(len(text) - 1))
        queue = [
            (-scores[pair], start, start + 2) for start, pair in pairs if pair in scores
        ]
        heapq.heapify(queue)
        while queue:
            _, start, end = heapq.heappop(queue)
            if not ends[start] or ends[ends[start]] != end:
                continue
            if start < len(left) < end:
                return False
            ends[ends[start]], ends[start], starts[end] = 0, end, start
            for pair_start, pair_end in ((starts[start], end), (start, ends[end])):
                if (
                    pair_start >= 0
                    and pair_end <= len(text)
                    and text[pair_start:pair_end] in scores
                ):
                    heapq.heappush(
                        queue,
                        (-scores[text[pair_start:pair_end]], pair_start, pair_end),
                    )
        return ends[len(left)] == len(text) and (not left or ends[0] == len(left))

    def _candidates(self, word: str, end: int) -> list[str]:
        """Return the character just before ``end``, followed by all longer pieces ending there."""
        candidates, start = [word[end - 1]], end - 2
        while start >= 0 and (suffix := word[start:end]) in self._endings:
            if suffix in self._scores:
                candidates.append(suffix)
            start -= 1
        return candidates

    def _best_step(
        self, pieces: list[str], path: list[tuple[float, str]]
    ) -> tuple[float, str]:
        """Compute a prefix's forward score and last piece from those of all shorter prefixes."""
        if self._is_bpe:
            for piece in pieces[:0:-1]:
                if self._may_follow(path[-len(piece)][1], piece):
                    return 0.0, piece
            return 0.0, pieces[0]
        best = -inf, ""
        for piece in reversed(pieces):
            score = path[-len(piece)][0] + self._scores.get(piece, self._unknown)
            if score > best[0]:
                best = score, piece
        return best

    def segment(self, words: list[str]) -> Iterator[tuple[int, list[str]]]:
        """Yield each word's index in ``words`` together with its pieces."""
        path, previous = [(0.0, "")], ""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            del path[len(commonprefix((previous, word))) + 1 :]
            for end in range(len(path), len(word) + 1):
                path.append(self._best_step(self._candidates(word, end), path))
            pieces, end, previous = [], len(word), word
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield index, pieces[::-1]


class _Codec:
    def __init__(self, model: PieceModel) -> None:
        processor = SentencePieceProcessor(model_proto=model.content)
        scores = {}
        surfaces = []
        self._packed_ids = {}
        self._byte_ids = {}
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id).replace(WORD_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes([byte := int(piece[1:-1], 16)]))
                self._byte_ids[byte] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    UNKNOWN_TEXT.encode() if processor.is_unknown(piece_id) else b""
                )
            else:
                surfaces.append(piece.encode())
                scores[piece] = processor.get_score(piece_id)
                self._packed_ids[piece] = array("i", [piece_id]).tobytes()
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown_id = processor.unk_id()
        self._marks_first_word = processor.normalize("a") == WORD_MARK + "a"
        self._segmenter = _Segmenter(scores, model.is_bpe)
        self._memory = WordCache(self._encode_words)

        # Splitting between two bytes is safe unless they are in one character or adjacent in a piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, scores):
            self._separable[list(piece_bytes[:-1]), list(piece_bytes[1:])] = False

    def _ids_of(self, piece: str) -> bytes:
        packed_id = self._packed_ids.get(piece)
        return (
            packed_id or array("i", map(self._byte_ids.get, piece.encode())).tobytes()
        )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = [b""] * len(words)
        word_strings = [word.decode(errors="replace") for word in words]
        for index, pieces in self._segmenter.segment(word_strings):
            encoded[index] = b"".join(map(self._ids_of, pieces))
        return encoded

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = bytes_of(texts)
        if self._marks_first_word:
            non_empty = np.diff(offsets) > 0
            data = np.insert(data, offsets[:-1][non_empty], ord(" "))
            offsets = offsets + lengths_to_offsets(non_empty)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return self._memory.encode(data, offsets, self._separable.ravel()[byte_pairs])

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        data, byte_offsets = bytes_of(self._surfaces.take(ids))
        dummy_prefix = b" " if self._marks_first_word else b""
        raw_texts = as_binaries(data, byte_offsets[offsets]).to_pylist()
        return pa.array(
            [
                text.removeprefix(dummy_prefix).decode(errors="replace")
                for text in raw_texts
            ]
        )


_get_codec = partial(kept_by_worker, _Codec)


def encode_pieces(
    documents: DataFrame, model: PieceModel, verify: bool = False
) -> DataFrame:
    """Encode the full ``text`` of each row into a ``token_ids`` column, without a shuffle.

    If ``verify`` is set, the ids are decoded in the same pass, and ``round_trip`` records whether
    the result matches the original text.

    The ids match the SentencePiece library's, with one exception that keeps decoding lossless: a
    literal U+2581 is encoded as bytes, whereas the library would turn it into a space. Ties between
    unigram segmentations are broken in favour of the longer last piece.

    Null and empty texts produce no ids. Each input row produces one output row, including
    duplicates. Other columns pass through unread, except that any with the same name as an output
    column is overwritten.
    """
    text = text_or_empty()
    compute_column = partial(computed, documents.sparkSession, size=SMALL_SLICE_SIZE)
    if not verify:
        return documents.withColumn(
            "token_ids", compute_column(model.encode, text, "array<int>")
        )
    result_type = "struct<token_ids: array<int>, round_trip: boolean>"
    result = compute_column(model.encode_and_verify, text, result_type)
    return documents.withColumns(
        {name: result[name] for name in ("token_ids", "round_trip")}
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, output_col: str = "text"
) -> DataFrame:
    """Decode ``token_ids`` to text in ``output_col``, replacing that column if it exists.

    A null array decodes to an empty string. Control ids are skipped, null and unknown ids decode to
    U+2047 surrounded by spaces, and invalid UTF-8 bytes become U+FFFD.
    """
    ids = F.col("token_ids").cast("array<int>")
    return df.withColumn(
        output_col, computed(df.sparkSession, model.decode, ids, "string")
    )
