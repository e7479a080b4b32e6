"""Word-level tokenization cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ebbtide.llm.arrays import as_binaries, as_lists, bytes_of

TOKEN_ID_DTYPE = np.dtype("<i4")
# A worker clears its cache once the cached words and their token ids exceed this size.
CACHE_CAPACITY_BYTES = 56 * 2**20


class WordCache:
    """Cache for ``encode``, which maps UTF-8 words to token ids packed as ``TOKEN_ID_DTYPE``."""

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode = encode
        self._words = self._packed = pa.array([], pa.large_binary())

    def _ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct ``words``, encoding any cache misses.

        Cached words are looked up in ``words`` because it is the smaller set.
        """
        if self._words.nbytes + self._packed.nbytes > CACHE_CAPACITY_BYTES:
            self._words = self._packed = pa.array([], pa.large_binary())
        matches = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        packed = pa.array(
            self._encode(misses.to_numpy(False).tolist()), pa.large_binary()
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._packed = pa.concat_arrays([self._packed, packed])
        # The allocator would otherwise retain the old buffers, which are too small to reuse.
        pa.default_memory_pool().release_unused()
        return self._packed.take(cache_indices)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> pa.Array:
        """Return each text's token ids. ``split_mask[i]`` marks a word start at byte ``i + 1``."""
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1], is_word_start[offsets] = split_mask, True
        word_offsets = np.flatnonzero(is_word_start)
        words = as_binaries(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = bytes_of(
            self._ids(words.dictionary).take(words.indices)
        )
        token_offsets = (
            byte_offsets[np.searchsorted(word_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize
        )
        return as_lists(id_bytes.view(TOKEN_ID_DTYPE), token_offsets)
