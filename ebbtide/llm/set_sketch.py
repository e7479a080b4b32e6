"""SetSketch (Ertl, 2021): registers that hold truncated logarithms of minima.

Each element generates an exponentially distributed value per register, and each register stores
``floor(1 - log_BASE(minimum value))``. The sketch of a union is the register-wise maximum. The
collision probability of a register is at least the Jaccard similarity of the two sets, so registers
can be used for LSH banding.
"""

from __future__ import annotations

import numpy as np

from ebbtide.llm.arrays import GOLDEN, owners, mix64

# With these parameters, 16 bits cover sets of up to 10^18 elements; distinct minima rarely collide.
BASE, RATE, TOP_VALUE = 1.001, 20.0, 2**16 - 1
REGISTER_DTYPE = np.dtype("<u2")

_POINTS_PER_BATCH = 2**19
_SEARCH_STEPS = 24


def _to_register_values(points: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(1 - np.log(points) / np.log(BASE)), 0, TOP_VALUE).astype(
        REGISTER_DTYPE
    )


def sketch(hashes: np.ndarray, offsets: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit element hashes (all zeros for an empty set).

    Each element generates ascending points with exponential spacing, each for a random register. It
    stops once it exceeds all of its set's minima, so a large set costs about one point per element.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = owners(offsets)
    rng_states = hashes
    last_points = np.zeros(len(hashes))
    num_draws = 1
    while len(set_ids):
        strides = np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN
        bits = mix64(rng_states + strides)
        gaps = np.log(((bits >> 24) + 0.5) / 2**40) / (-RATE * num_registers)
        gaps[0] += last_points
        points = np.cumsum(gaps, axis=0) if num_draws > 1 else gaps
        register_ids = ((bits & 0xFFFFFF) * num_registers >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + register_ids).ravel(),
            points.ravel(),
        )

        active = points[-1] < minima.max(axis=1)[set_ids]
        set_ids = set_ids[active]
        rng_states = rng_states[active] + strides[-1]
        last_points = points[-1, active]
        num_draws = min(2 * num_draws, _POINTS_PER_BATCH // (len(set_ids) + 1) + 1)
    return _to_register_values(minima)


def merge(sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Merge sketches pairwise, returning the sketch of each union."""
    return np.maximum(sketches, other_sketches)


class JointLikelihood:
    """Likelihood of the Jaccard similarity, given pairs of sketches and their known set sizes.

    Counts greater and smaller registers as well as equal ones. This is more precise than the
    MinHash estimator (the fraction of equal registers), especially for sets of different sizes.
    """

    def __init__(
        self,
        sketches: np.ndarray,
        other_sketches: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ) -> None:
        num_higher = (sketches > other_sketches).sum(axis=1)
        num_lower = (sketches < other_sketches).sum(axis=1)
        self._counts = np.stack(
            [num_higher, num_lower, sketches.shape[1] - num_higher - num_lower]
        )
        self._shares = np.stack([sizes, other_sizes]) / (sizes + other_sizes)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        exclusive_fractions = self._shares - self._shares[::-1] * similarity
        prob_higher = -np.log1p(-exclusive_fractions * (BASE - 1) / BASE) / np.log(BASE)
        probabilities = np.vstack([prob_higher, 1 - prob_higher.sum(axis=0)])
        return (self._counts * np.log(np.maximum(probabilities, 1e-300))).sum(axis=0)

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, bisecting on the concave likelihood's slope."""
        high = self._shares.min(axis=0) / self._shares.max(axis=0)
        low = np.zeros_like(high)
        for _ in range(_SEARCH_STEPS):
            mid, delta = (low + high) / 2, (high - low) / 64
            is_increasing = self.log_at(mid + delta) > self.log_at(mid - delta)
            low = np.where(is_increasing, mid - delta, low)
            high = np.where(is_increasing, high, mid + delta)
        return (low + high) / 2
