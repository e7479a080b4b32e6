"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa

from ebbtide.llm.arrays import lengths_to_offsets, ranges
from ebbtide.llm.words import FEATURE_BITS, FeatureConfig, WordBatch

# A text and its (start, end, label) spans. Words outside all spans have label 0.
Example = tuple[str, Sequence[tuple[int, int, int]]]

EPOCHS = 3
MIN_UPDATES = 60
EXAMPLES_PER_UPDATE = 200
LEARNING_RATE = 0.3
# Maximum cached mini-batches. Preprocessed examples take 100x the memory of their text.
KEPT_LESSONS = 64
# Maximum cells (words times labels) per lattice, at about 50 bytes per cell.
LATTICE_CELLS = 3 * 2**19


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / (weights @ np.ones((weights.shape[-1], 1), weights.dtype))


class Lattice:
    """The forward-backward algorithm over a batch of variable-length sequences.

    ``scores`` has a row per word and a column per label, and ``offsets`` divides it into sequences.
    """

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._offsets = offsets
        self._own = np.exp(scores - np.maximum.reduce(scores.T.copy())[:, None])
        self._moves = np.exp(transitions - transitions.max()).astype(scores.dtype)

        # Pack words in time-major order, longest sequence first, so each time step is one slice.
        # The backward pass is a forward pass over the reversed sequences, so both share the loop.
        lengths = np.diff(offsets)
        positions = ranges(0, lengths)
        step_offsets = lengths_to_offsets(np.bincount(positions))
        length_ranks = np.repeat(np.argsort(np.argsort(-lengths)), lengths)
        forward_idx = step_offsets[positions] + length_ranks
        backward_idx = (
            step_offsets[np.repeat(lengths, lengths) - 1 - positions] + length_ranks
        )

        emissions = np.empty((2, *scores.shape), scores.dtype)
        emissions[0, forward_idx] = emissions[1, backward_idx] = self._own
        incoming = np.ones_like(emissions)
        exp_transitions = np.stack([self._moves, self._moves.T])
        outgoing = emissions
        for start, stop in pairwise(step_offsets[1:].tolist()):
            message = outgoing[:, : stop - start] @ exp_transitions
            incoming[:, start:stop] = message = message / message[..., :1]
            outgoing = message * emissions[:, start:stop]
        self._from_left = incoming[0].take(forward_idx, 0)
        self._from_right = incoming[1].take(backward_idx, 0)

    def marginals(self) -> np.ndarray:
        """Return each word's marginal label probabilities, given its whole sequence."""
        return _normalise(self._from_left * self._own * self._from_right)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        next_idx = non_first_word_indices(self._offsets)
        left = (self._from_left * self._own)[next_idx - 1]
        right = (self._own * self._from_right)[next_idx]
        totals = ((left @ self._moves) * right).sum(axis=1, keepdims=True)
        return self._moves * ((left / totals).T @ right)


def first_word_indices(offsets: np.ndarray) -> np.ndarray:
    return offsets[:-1][np.diff(offsets) > 0]


def non_first_word_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all words except the first of each sequence."""
    return ranges(offsets[:-1] + 1, np.maximum(np.diff(offsets) - 1, 0))


@dataclass(frozen=True)
class Tagger:
    """A CRF model with per-label hashed feature weights, transition weights and start weights."""

    features: FeatureConfig
    weights: np.ndarray
    transitions: np.ndarray
    openings: np.ndarray

    def _scores(
        self, word_ids: np.ndarray, feature_ids: np.ndarray, size: int
    ) -> np.ndarray:
        """Compute per-label emission scores for ``size`` words from (word, feature) pairs."""
        scores = [
            np.bincount(word_ids, weights[feature_ids], size)
            for weights in self.weights
        ]
        return np.stack(scores, axis=1, dtype=np.float32)

    def lattice(
        self, words: WordBatch, found: tuple[np.ndarray, np.ndarray]
    ) -> Lattice:
        scores = self._scores(*found, words.vocabulary_size).take(words.codes, 0)
        scores[first_word_indices(words.offsets)] += self.openings
        return Lattice(scores, self.transitions, words.offsets)

    def segments(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the marginals and relative text offsets for each bounded-size segment of words.

        When a text crosses a segment boundary, the rest of it is summarised by a single message at
        that boundary. A backward pass precomputes messages from the right, so the result is exact.
        """
        (word_ids, feature_ids), size = self.features.of(words), max(
            LATTICE_CELLS // len(self.weights), 1
        )
        if len(words.codes) <= size:
            yield self.lattice(
                words, (word_ids, feature_ids)
            ).marginals(), words.offsets
            return
        starts = range(0, len(words.codes), size)
        exp_transitions = np.exp(self.transitions, dtype=np.float64)
        is_first_word = np.isin(np.arange(len(words.codes)), words.offsets)
        forward, backward = (
            defaultdict(lambda: np.ones(len(exp_transitions))) for _ in range(2)
        )

        def compute_segment(start: int) -> tuple[np.ndarray, np.ndarray]:
            vocab, inverse = np.unique(
                words.codes[start : start + size], return_inverse=True
            )
            in_vocab = np.isin(word_ids, vocab)
            scores = self._scores(
                np.searchsorted(vocab, word_ids[in_vocab]),
                feature_ids[in_vocab],
                len(vocab),
            )[inverse]
            scores[is_first_word[start : start + size]] += self.openings
            scores[0] += np.log(forward[start])
            scores[-1] += np.log(backward[start])
            offsets = np.clip(words.offsets - start, 0, len(scores))
            return Lattice(scores, self.transitions, offsets).marginals(), offsets

        for start in (start for start in reversed(starts) if not is_first_word[start]):
            backward[start - size] = exp_transitions @ compute_segment(start)[0][0]
        for start in starts:
            marginals, offsets = compute_segment(start)
            if start + size in starts and not is_first_word[start + size]:
                forward[start + size] = (
                    marginals[-1] / backward[start] @ exp_transitions
                )
            yield marginals, offsets

    def marginals(self, words: WordBatch) -> np.ndarray:
        """Return each word's marginal label probabilities. Each distinct word is scored once."""
        return np.concatenate([marginals for marginals, _ in self.segments(words)])


class _TrainingBatch:
    """A mini-batch of examples, preprocessed for computing the log-likelihood gradient.

    The weight gradient is sparse: it covers only ``slots``, the features present in the batch.
    """

    def __init__(
        self, examples: Sequence[Example], num_labels: int, features: FeatureConfig
    ) -> None:
        self._words = words = WordBatch.of(
            pa.array([text for text, _ in examples], pa.string())
        )
        self._found = features.of(words)
        self.slots, self._places = np.unique(self._found[1], return_inverse=True)
        targets = np.zeros(len(words.codes), np.int64)
        for (_, spans), (first, stop) in zip(
            examples, pairwise(words.offsets), strict=True
        ):
            for start, end, label in spans:
                overlaps = (words.ends[first:stop] > start) & (
                    words.starts[first:stop] < end
                )
                targets[first:stop][overlaps] = label
        self._truth = targets
        next_idx = non_first_word_indices(words.offsets)
        self.transitions = np.zeros((num_labels, num_labels), np.float32)
        np.add.at(self.transitions, (targets[next_idx - 1], targets[next_idx]), 1)

    def gradients(self, tagger: Tagger) -> tuple[np.ndarray, ...]:
        words, (word_ids, _) = self._words, self._found
        lattice = tagger.lattice(words, self._found)
        errors = -lattice.marginals().T
        errors[self._truth, np.arange(len(self._truth))] += 1
        word_errors = [
            np.bincount(words.codes, error, words.vocabulary_size) for error in errors
        ]
        weight_grads = [
            np.bincount(self._places, error[word_ids], len(self.slots))
            for error in word_errors
        ]
        transition_grads = self.transitions - lattice.expected_transitions()
        start_grads = errors[:, first_word_indices(words.offsets)].sum(axis=1)
        return np.stack(weight_grads, dtype=np.float32), transition_grads, start_grads


def fit_tagger(
    examples: Sequence[Example], num_labels: int, features: FeatureConfig
) -> Tagger:
    """Fit a tagger by maximum likelihood with AdaGrad. Examples should already be shuffled."""
    batches = list(batched(examples, EXAMPLES_PER_UPDATE))
    get_batch = lru_cache(KEPT_LESSONS)(
        lambda i: _TrainingBatch(batches[i], num_labels, features)
    )
    # Initialise from label frequencies, so unseen words get the most common label.
    batch_counts = (get_batch(i).transitions for i in range(len(batches)))
    transition_counts = sum(batch_counts, np.ones((num_labels, num_labels), np.float32))
    weights = np.zeros((num_labels, 2**FEATURE_BITS), np.float32)
    log_priors = np.log(_normalise(transition_counts.sum(axis=0)))
    tagger = Tagger(features, weights, np.tile(log_priors, (num_labels, 1)), log_priors)
    parameters = tagger.weights, tagger.transitions, tagger.openings
    # Start the accumulators at 1, so a feature seen once with a small error gets no full step.
    accumulators = [np.ones_like(param) for param in parameters]
    for step in range(max(EPOCHS * len(batches), MIN_UPDATES) if batches else 0):
        batch = get_batch(step % len(batches))
        indices = (np.s_[:, batch.slots], ..., ...)
        gradients = batch.gradients(tagger)
        for param, acc, idx, grad in zip(
            parameters, accumulators, indices, gradients, strict=True
        ):
            acc[idx] += grad**2
            param[idx] += LEARNING_RATE * grad / np.sqrt(acc[idx])
    return tagger
