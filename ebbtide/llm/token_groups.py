"""Task-local alignment of two tokenizers' output into groups at shared byte boundaries."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from ebbtide.llm.arrays import (
    as_binaries,
    as_lists,
    as_structs,
    bytes_of,
    lengths_to_offsets,
    owners,
    reduce_per_row,
    ranges,
    run_offsets,
    flatten_lists,
)
from ebbtide.llm.batches import kept_by_worker
from ebbtide.llm.pieces import WORD_MARK, PieceModel
from ebbtide.llm.vocabularies import JsonTokenizer
from ebbtide.llm.word_memory import WordCache

TOKEN_GROUPS_TYPE = "array<struct<a_ids: array<int>, b_ids: array<int>>>"
# A pair of token ids is packed into one integer as ``a_id << ID_BITS | b_id``.
ID_BITS = 21

# Separators that follow a serialised id: within a side, after side A, and after a group.
_SEPARATORS = ",|;"
# Appended to a model, this protocol buffer sets ``normalizer_spec.add_dummy_prefix`` to false.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum ``values`` by key, returning the sorted distinct keys and their totals."""
    order = np.argsort(keys)
    offsets = run_offsets(sorted_keys := keys[order])
    return sorted_keys[offsets[:-1]], reduce_per_row(np.add, values[order], offsets)


class GroupedTokens(NamedTuple):
    """One tokenizer's token ids and their group offsets."""

    ids: np.ndarray
    by_group: np.ndarray

    def tallied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group index, token id and count for each distinct id in each group."""
        keys, counts = np.unique(
            owners(self.by_group) << ID_BITS | self.ids, return_counts=True
        )
        return keys >> ID_BITS, keys & 2**ID_BITS - 1, counts


class TokenAlignment(NamedTuple):
    """Aligned token groups from both tokenizers, with offsets delimiting each text's groups."""

    a: GroupedTokens
    b: GroupedTokens
    by_text: np.ndarray

    def groups(self) -> pa.Array:
        """Return one ``TOKEN_GROUPS_TYPE`` value per text."""
        return as_lists(
            as_structs(a_ids=as_lists(*self.a), b_ids=as_lists(*self.b)), self.by_text
        )

    def notation(self) -> list[bytes]:
        """Serialise each text's groups as decimal ids in the format ``a1,a2|b1;a3|b2,b3``."""
        a, b = self.a, self.b
        # A token's output position is its own index plus the other side's preceding token count.
        labels = np.empty(len(a.ids) + len(b.ids), np.int32)
        other_offsets = b.by_group[:-1]
        for separator_index, side in enumerate((a, b), 1):
            side_labels = side.ids * len(_SEPARATORS)
            side_labels[side.by_group[1:] - 1] += separator_index
            labels[
                ranges(side.by_group[:-1] + other_offsets, np.diff(side.by_group))
            ] = side_labels
            other_offsets = a.by_group[1:]
        size = 1 << int(labels.max(initial=0) // len(_SEPARATORS)).bit_length()
        data, byte_offsets = bytes_of(kept_by_worker(_labels, size).take(labels))
        texts = as_binaries(data, byte_offsets[(a.by_group + b.by_group)[self.by_text]])
        return [text[:-1] for text in texts.to_pylist()]

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct id pairs, their link counts, and per-text offsets.

        Ids are counted before pairing: two ids that occur m and n times in a group produce one
        entry with m * n links. This keeps long groups with few distinct ids cheap.
        """
        (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
            self.a.tallied(),
            self.b.tallied(),
        )
        b_ids_per_group = np.bincount(b_groups)
        fanout = b_ids_per_group[a_groups]
        b_indices = ranges(lengths_to_offsets(b_ids_per_group)[a_groups], fanout)
        key_prefixes = (owners(self.by_text)[a_groups] << ID_BITS | a_ids) << ID_BITS
        keys, link_counts = summed(
            np.repeat(key_prefixes, fanout) | b_ids[b_indices],
            np.repeat(a_counts, fanout) * b_counts[b_indices],
        )
        offsets = np.searchsorted(keys, np.arange(len(self.by_text)) << 2 * ID_BITS)
        return keys & 4**ID_BITS - 1, link_counts, offsets


def _labels(size: int) -> pa.Array:
    labels = (
        f"{token_id}{separator}"
        for token_id in range(size)
        for separator in _SEPARATORS
    )
    return pa.array(labels, pa.large_binary())


class _SentencePieceEncoder:
    """A SentencePiece encoder with a per-word cache. Texts must include their leading space."""

    def __init__(self, model: PieceModel) -> None:
        self._library = SentencePieceProcessor(
            model_proto=model.content + _NO_DUMMY_PREFIX_PROTO
        )
        self.spellings = pa.array(
            map(self._spell, range(len(self._library))), pa.large_binary()
        )
        self._memory = WordCache(self._encode_words)
        # Text can be split between two bytes unless they are in one character or adjacent in a piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        data, offsets = bytes_of(self.spellings)
        in_same_piece = np.diff(owners(offsets)) == 0
        self._separable[data[:-1][in_same_piece], data[1:][in_same_piece]] = False

    def _spell(self, token_id: int) -> bytes:
        piece = self._library.id_to_piece(token_id).replace(WORD_MARK, " ")
        return (
            bytes.fromhex(piece[3:5])
            if self._library.is_byte(token_id)
            else piece.encode()
        )

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        encoded = self._library.encode(words, num_threads=1)
        return (array("i", ids).tobytes() for ids in encoded)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = bytes_of(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        return self._memory.encode(data, offsets, self._separable.ravel()[byte_pairs])


def _tokens_match_text(
    token_ids: pa.Array, vocabulary: pa.Array, texts: pa.Array
) -> pa.Array:
    """Check whether each token list decodes to exactly the bytes of its text."""
    ids, offsets = flatten_lists(token_ids)
    data, byte_offsets = bytes_of(vocabulary.take(ids))
    return pc.equal(as_binaries(data, byte_offsets[offsets]), texts)


@dataclass(frozen=True)
class TokenizerPair:
    """A byte-level tokenizer and a SentencePiece model. Both receive space-prefixed text."""

    a: JsonTokenizer
    b: PieceModel

    def align(self, texts: pa.Array) -> TokenAlignment:
        """Encode each text with both tokenizers and group the tokens at shared byte boundaries.

        Texts that are null, empty or fail to round-trip through either tokenizer get no tokens.
        """
        data, offsets = bytes_of(texts)
        prefixed_offsets = offsets + np.arange(len(offsets))
        prefixed_texts = as_binaries(
            np.insert(data, offsets[:-1], ord(" ")), prefixed_offsets
        )
        piece_encoder = kept_by_worker(_SentencePieceEncoder, self.b)
        encoded = self.a.encode(prefixed_texts), piece_encoder.encode(prefixed_texts)
        vocabularies = (
            kept_by_worker(JsonTokenizer.spellings, self.a),
            piece_encoder.spellings,
        )
        if max(map(len, vocabularies)) > 2**ID_BITS:
            raise ValueError(f"a vocabulary can have at most {2**ID_BITS} ids")
        is_exact = pa.array(np.diff(offsets) > 0)
        for token_ids, vocabulary in zip(encoded, vocabularies, strict=True):
            is_exact = pc.and_(
                is_exact, _tokens_match_text(token_ids, vocabulary, prefixed_texts)
            )

        ids = [token_ids.filter(is_exact).flatten().to_numpy() for token_ids in encoded]
        token_lengths = (
            pc.binary_length(vocabulary).to_numpy() for vocabulary in vocabularies
        )
        token_offsets = [
            lengths_to_offsets(lengths[side_ids])
            for lengths, side_ids in zip(token_lengths, ids, strict=True)
        ]
        text_offsets = lengths_to_offsets(
            np.diff(prefixed_offsets) * is_exact.to_numpy(zero_copy_only=False)
        )
        boundary_counts = np.zeros(text_offsets[-1] + 1, np.uint8)
        for side_offsets in token_offsets:
            boundary_counts[side_offsets] += 1
        a, b = (
            GroupedTokens(side_ids, np.flatnonzero(boundary_counts[side_offsets] == 2))
            for side_ids, side_offsets in zip(ids, token_offsets)
        )
        return TokenAlignment(
            a, b, np.searchsorted(token_offsets[0][a.by_group], text_offsets)
        )
