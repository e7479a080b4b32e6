"""Unicode word tokenization and feature hashing for taggers."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from ebbtide.llm.arrays import (
    GOLDEN,
    as_binaries,
    as_lists,
    as_structs,
    lengths_to_offsets,
    owners,
    reduce_per_row,
    ranges,
    mix64,
)

FEATURE_BITS = 18
# Matches a passage of up to a few hundred characters that starts and ends with a word.
PASSAGE_PATTERN = r"(?s)\S.{0,319}\S{0,64}"

# Letters occur only in the first four planes of Unicode.
_CODE_POINT_LIMIT = 0x40000
_WORD_BOUNDARY = ord(" ")


@cache
def _build_letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: lowercase form (0 unless a letter or mark) and is-letter."""
    lowercase = np.zeros(sys.maxunicode + 1, "<u4")
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    characters = map(chr, range(_CODE_POINT_LIMIT))
    word_chars = [char for char in characters if unicodedata.category(char)[0] in "LM"]
    code_points = list(map(ord, word_chars))
    lowercase[code_points] = [ord(char.lower()[0]) for char in word_chars]
    is_letter[code_points] = list(map(str.isalpha, word_chars))
    return lowercase, is_letter


@dataclass(frozen=True)
class WordBatch:
    """The words (runs of letters and combining marks) of a batch, grouped by text via ``offsets``.

    ``starts`` and ``ends`` are code point offsets within each word's text. ``codes`` index a
    lowercase vocabulary, stored as code points in ``letters`` with entry offsets in ``bounds``.
    """

    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        lowercase, is_letter = _build_letter_tables()
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        strings = [content.decode(errors="replace") for content in contents]
        text_starts = lengths_to_offsets([len(string) + 1 for string in strings])
        code_points = lowercase[
            np.frombuffer(" ".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        ]

        in_word = code_points > 0
        starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        encoded = as_binaries(
            code_points[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        _, bounds, letters = encoded.dictionary.buffers()
        bounds = (
            np.frombuffer(bounds, np.int64, len(encoded.dictionary) + 1)
            // code_points.itemsize
        )
        letters = np.frombuffer(letters or b"", code_points.dtype, bounds[-1])

        codes = encoded.indices.to_numpy()
        has_letter = reduce_per_row(np.logical_or, is_letter[letters], bounds)[codes]
        starts = starts[has_letter]
        ends = ends[has_letter]
        offsets = np.searchsorted(starts, text_starts)
        shifts = np.repeat(text_starts[:-1], np.diff(offsets))
        return cls(
            offsets, starts - shifts, ends - shifts, codes[has_letter], letters, bounds
        )

    @property
    def vocabulary_size(self) -> int:
        return len(self.bounds) - 1

    def vocabulary(self) -> list[str]:
        joined = self.letters.tobytes().decode("utf-32-le")
        return [joined[start:end] for start, end in pairwise(self.bounds.tolist())]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        positions = ranges(1, np.diff(self.bounds)).view(np.uint64)
        return reduce_per_row(
            np.add, mix64(positions * GOLDEN + self.letters), self.bounds
        )

    def spans(
        self, start_indices: np.ndarray, stop_indices: np.ndarray, **fields: np.ndarray
    ) -> pa.Array:
        """Convert word index ranges to per-text spans with ``start``, ``end`` and extra fields."""
        spans = as_structs(
            start=self.starts[start_indices], end=self.ends[stop_indices - 1], **fields
        )
        return as_lists(spans, np.searchsorted(start_indices, self.offsets))


@dataclass(frozen=True)
class FeatureConfig:
    """The character n-gram, prefix and suffix lengths, and the lexicons, used for word features.

    A lexicon is an array of word hashes. Word identity and a bias feature are always included.
    """

    ngrams: tuple[int, ...] = ()
    prefixes: tuple[int, ...] = ()
    suffixes: tuple[int, ...] = ()
    lexicons: tuple[np.ndarray, ...] = ()

    def of(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of vocabulary indices and features hashed to ``FEATURE_BITS``."""
        word_ids = np.arange(words.vocabulary_size)
        hashes = words.hashes()
        memberships = [
            word_ids,
            *(word_ids[np.isin(hashes, lexicon)] for lexicon in self.lexicons),
        ]
        features = [(word_ids, hashes)]
        features += [
            (codes, np.full(len(codes), key, np.uint64))
            for key, codes in enumerate(memberships)
        ]

        # Pad each word with boundary markers so that affixes are just n-grams at fixed positions.
        lengths = np.diff(words.bounds) + 2
        offsets = lengths_to_offsets(lengths)
        padded = np.insert(
            words.letters, np.repeat(words.bounds, 2)[1:-1], _WORD_BOUNDARY
        )
        char_to_word = owners(offsets)
        ngram_hashes = np.zeros(len(padded) + 1, np.uint64)
        affix_sizes = (length + 1 for length in self.prefixes + self.suffixes)
        for size in range(1, max([0, *self.ngrams, *affix_sizes]) + 1):
            ngram_hashes = ngram_hashes[:-1] * GOLDEN + padded[size - 1 :] + (1 << 32)
            eligible_ids = word_ids[lengths >= size]
            if size in self.ngrams:
                in_word = char_to_word[: len(ngram_hashes)] == char_to_word[size - 1 :]
                features.append(
                    (char_to_word[: len(ngram_hashes)][in_word], ngram_hashes[in_word])
                )
            if size - 1 in self.prefixes:
                features.append((eligible_ids, ngram_hashes[offsets[eligible_ids]]))
            if size - 1 in self.suffixes:
                features.append(
                    (eligible_ids, ngram_hashes[offsets[eligible_ids + 1] - size])
                )
        buckets = [
            (mix64(keys) >> (64 - FEATURE_BITS)).view(np.int64) for _, keys in features
        ]
        return np.concatenate([codes for codes, _ in features]), np.concatenate(buckets)
