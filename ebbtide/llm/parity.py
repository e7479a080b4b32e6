"""XOR parity bitmaps, where each set element flips one bit (Sandes, Teodoro and Melo, 2020).

Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size
of their sets' symmetric difference. Unlike an estimate, this bound always holds. Bitmap size scales
with set size, so the bound stays equally tight for large sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ebbtide.llm.arrays import (
    as_binaries,
    bytes_of,
    lengths_to_offsets,
    owners,
    reduce_per_row,
    ranges,
)

# The total size is rounded up to a power of two so a longer bitmap can be folded onto a shorter one.
BITS_PER_ELEMENT = 2


def parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build one bitmap for each set of 64-bit element hashes."""
    min_words = np.maximum(np.diff(offsets) * BITS_PER_ELEMENT / 64, 1)
    lengths = 2 ** np.ceil(np.log2(min_words)).astype(np.int64)
    bitmap_offsets = lengths_to_offsets(lengths)
    set_indices = owners(offsets)
    words = np.zeros(bitmap_offsets[-1], np.uint64)
    word_indices = bitmap_offsets[set_indices] + (
        (hashes >> 6).view(np.int64) & (lengths - 1)[set_indices]
    )
    np.bitwise_xor.at(words, word_indices, np.uint64(1) << (hashes & 63))
    return as_binaries(words, bitmap_offsets)


def symmetric_difference_lower_bounds(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a lower bound on the symmetric difference size of the sets behind each bitmap pair."""
    sides = [
        (data.view(np.uint64), byte_offsets // 8)
        for data, byte_offsets in map(bytes_of, (left, right))
    ]
    lengths = np.minimum(*(np.diff(offsets) for _, offsets in sides))
    folded_offsets = lengths_to_offsets(lengths)
    folded = np.zeros(folded_offsets[-1], np.uint64)
    for words, offsets in sides:
        pair_indices = owners(offsets)
        word_indices = ranges(0, np.diff(offsets))
        np.bitwise_xor.at(
            folded,
            folded_offsets[pair_indices] + (word_indices & (lengths - 1)[pair_indices]),
            words,
        )
    return reduce_per_row(
        np.add, np.bitwise_count(folded).astype(np.int64), folded_offsets
    )
