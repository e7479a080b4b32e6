"""Suffix array, longest common prefix (LCP) array and substring search for one shard of bytes."""

from __future__ import annotations

import numpy as np

from ebbtide.llm.arrays import changes

# A suffix's rank, its lookahead rank and its position pack into one integer, which sorts fastest.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1

_INITIAL_DEPTH = 5
_LANE_LENGTH = 128


def uint64_windows(text: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position, including the end, as a little-endian uint64."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    return np.ndarray(len(text) + 1, "<u8", padded, strides=(1,))


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling (Larsson and Sadakane, 2007).

    Suffixes that share their first ``depth`` bytes form a group, ranked by its position in sorted
    order. Sorting a group by the ranks ``depth`` bytes ahead doubles the depth. A suffix in a
    singleton group is in its final position, and is skipped in later rounds.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    symbols = np.concatenate(
        [text.astype(np.int64) + 1, np.zeros(_INITIAL_DEPTH, np.int64)]
    )
    keys = np.zeros(size, np.int64)
    for shift in range(_INITIAL_DEPTH):
        keys = keys * 257 + symbols[shift : shift + size]

    suffix_array = np.empty(size, np.int64)
    suffix_ranks = np.zeros(size + 1, np.int32)
    active = suffixes = np.arange(size)
    depth = _INITIAL_DEPTH
    while len(active):
        packed = np.sort(keys << POSITION_BITS | suffixes)
        suffixes = packed & MAX_SHARD_BYTES
        is_first = changes(packed >> POSITION_BITS)
        ranks = np.maximum.accumulate(active * is_first) + 1
        suffix_array[active], suffix_ranks[suffixes] = suffixes, ranks
        tied = np.flatnonzero(~(is_first & np.append(is_first[1:], True)))
        active, suffixes = active[tied], suffixes[tied]
        keys = ranks[tied] << POSITION_BITS | suffix_ranks[suffixes + depth]
        depth *= 2
    return suffix_array


def _match_lengths(
    windows: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    known_lcp: np.ndarray,
    limits: np.ndarray,
) -> np.ndarray:
    """Return the LCP length of each position pair, up to ``limits``, resuming at ``known_lcp``."""
    lcp = known_lcp.copy()
    active = np.flatnonzero(lcp < limits)
    while len(active):
        offsets = lcp[active]
        diff_bits = (
            windows[left_starts[active] + offsets]
            ^ windows[right_starts[active] + offsets]
        )
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        lcp[active] = offsets = offsets + matched_bytes
        active = active[(matched_bytes == 8) & (offsets < limits[active])]
    return np.minimum(lcp, limits)


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, up to ``limit``.

    Following Kasai et al. (2001), the LCP drops by at most one from one text position to the next,
    so the comparison resumes there. The scan is vectorised across fixed-length lanes of the text.
    """
    size, windows = len(text), uint64_windows(text)
    predecessors = np.full(size, size)
    permuted_lcp = np.empty(size, np.int64)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    lane_lcp = np.zeros(size // _LANE_LENGTH + 1, np.int64)
    for step in range(min(_LANE_LENGTH, size)):
        starts = np.arange(step, size, _LANE_LENGTH)
        prev_starts = predecessors[step::_LANE_LENGTH].copy()
        limits = np.minimum(size - np.maximum(starts, prev_starts), limit)
        known_lcp = np.maximum(lane_lcp[: len(starts)] - 1, 0)
        permuted_lcp[step::_LANE_LENGTH] = lane_lcp = _match_lengths(
            windows, starts, prev_starts, known_lcp, limits
        )
    return permuted_lcp[suffix_array]


def contains(
    text: np.ndarray,
    suffixes: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> np.ndarray:
    """Check whether the ``length`` bytes at each start in ``patterns`` prefix any of ``suffixes``.

    ``suffixes`` holds positions in ``text``, in suffix order and at least ``length`` bytes from its
    end. The binary searches are vectorised, and each skips the prefix that its pattern shares with
    both bounds.
    """
    combined = np.concatenate([text, patterns])
    windows = uint64_windows(combined)
    starts = starts + len(text)
    bounds = np.tile([[0], [len(suffixes)]], len(starts))
    bound_lcp = np.zeros_like(bounds)
    found = np.zeros(len(starts), bool)
    while len(active := np.flatnonzero((bounds[0] < bounds[1]) & ~found)):
        mid = bounds[:, active].sum(axis=0) // 2
        pattern_starts = starts[active]
        suffix_starts = suffixes[mid]
        known_lcp = bound_lcp[:, active].min(axis=0)
        limits = np.full(len(active), length)
        lcp = _match_lengths(windows, pattern_starts, suffix_starts, known_lcp, limits)
        found[active] = lcp == length
        compare_offsets = np.minimum(lcp, length - 1)
        side = (
            combined[pattern_starts + compare_offsets]
            < combined[suffix_starts + compare_offsets]
        ).astype(np.int64)
        bounds[side, active], bound_lcp[side, active] = mid + 1 - side, lcp
    return found
