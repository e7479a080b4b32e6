"""Word shingle sets. Text is split on ASCII whitespace, and only A-Z is lowercased."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ebbtide.llm.arrays import (
    GOLDEN,
    as_binaries,
    bytes_of,
    changes,
    lengths_to_offsets,
    owners,
    reduce_per_row,
    ranges,
    mix64,
    flatten_lists,
)


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text in a batch, delimited by ``offsets``.

    Within the batch, two shingles share a code if and only if they are equal. ``hashes`` maps each
    code to its shingle's 64-bit hash, which is stable across tasks.
    """

    codes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    unvalidated_texts = as_binaries(*bytes_of(texts)).view(pa.large_string())
    words, offsets = flatten_lists(
        pc.ascii_split_whitespace(pc.ascii_lower(unvalidated_texts))
    )
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[offsets],
    )


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct ``width``-word shingles of each text.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    words, offsets = _words(texts)
    vocabulary = words.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.array([0, *map(xxhash.xxh3_64_intdigest, vocabulary)], np.uint64)
    word_ids = np.append(words.indices.to_numpy() + 1, np.zeros(width, np.int32))

    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    text_ends = np.repeat(offsets[1:], shingle_counts)
    codes = word_ids[starts].astype(np.int64)
    hashes = word_hashes
    for step in range(1, width):
        next_word_ids = np.where(starts + step < text_ends, word_ids[starts + step], 0)
        ngrams = pa.array(codes << 32 | next_word_ids).dictionary_encode()
        codes = ngrams.indices.to_numpy().astype(np.int64)
        packed_pairs = ngrams.dictionary.to_numpy()
        hashes = mix64(
            hashes[packed_pairs >> 32] * GOLDEN + word_hashes[packed_pairs & 0xFFFFFFFF]
        )

    keys = np.sort(owners(lengths_to_offsets(shingle_counts)) << 32 | codes)
    keys = keys[changes(keys)]
    sizes = np.bincount(keys >> 32, minlength=len(texts))
    return ShingleSets(keys & 0xFFFFFFFF, lengths_to_offsets(sizes), hashes)


def intersection_and_union_sizes(
    texts: pa.Array, other_texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact intersection and union sizes of the shingle sets of each text pair."""
    interleaved_indices = np.arange(2 * len(texts)).reshape(2, -1).T.ravel()
    shingles = shingle_sets(
        pa.concat_arrays([texts, other_texts]).take(interleaved_indices), width
    )
    pair_offsets = shingles.offsets[::2]
    is_first = changes(np.sort(owners(pair_offsets) << 32 | shingles.codes))
    union_sizes = reduce_per_row(np.add, is_first.astype(np.int64), pair_offsets)
    return np.diff(pair_offsets) - union_sizes, union_sizes
