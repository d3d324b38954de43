"""Forward-backward algorithm for a hidden Markov model, vectorized across sequences.

Forward variables are rescaled at every step (Rabiner 1989) to prevent underflow on long sequences.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

# Self-transition probability before training. Sticky states capture languages and topics.
INITIAL_SELF_TRANSITION_PROB = 0.9
# Pseudocount that shrinks each symbol's state distribution toward the overall distribution.
SHRINKAGE = 1.0
# Longer sequences are too rare to batch together, so each is vectorized across its own spans.
LOCKSTEP_SYMBOLS = 2**15
CACHE_BLOCK_ROWS = 2**11


class PackedSequences:
    """Sequences packed in time-major order: all first symbols, then all second symbols, and so on.

    Sequences are sorted by descending length, so those that continue are a prefix of each step.
    """

    def __init__(self, sequences: list[np.ndarray]) -> None:
        lengths = np.array([len(sequence) for sequence in sequences])
        self._starts = np.cumsum(lengths) - lengths
        timesteps = np.arange(lengths.sum()) - np.repeat(self._starts, lengths)
        offsets = np.append(0, np.cumsum(np.bincount(timesteps)))
        self._places = offsets[timesteps] + np.repeat(
            np.argsort(np.argsort(-lengths)), lengths
        )
        self.symbols = np.empty(len(timesteps), dtype=np.intp)
        self.symbols[self._places] = np.concatenate(sequences)
        self.steps = [slice(*bounds) for bounds in pairwise(offsets.tolist())]

    def sum_by_sequence(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self._places], self._starts)


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Probabilities ``initial[state]``, ``transitions[from, to]``, ``emissions[symbol, state]``."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def random(cls, masses: np.ndarray, states: int, seed: int) -> HiddenMarkovModel:
        """Create an initial model, splitting each symbol's mass randomly across the states."""
        state_probs = np.random.default_rng(seed).dirichlet(
            np.ones(states), len(masses)
        )
        transitions = (
            INITIAL_SELF_TRANSITION_PROB * np.eye(states)
            + (1 - INITIAL_SELF_TRANSITION_PROB) / states
        )
        return cls(
            np.full(states, 1 / states),
            transitions,
            _normalise(masses[:, None] * state_probs, 0),
        )

    @property
    def size(self) -> int:
        """Number of model parameters, which is also the length of the expected counts vector."""
        return self.initial.size + self.transitions.size + self.emissions.size

    def log10_likelihoods(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return the exact log10 likelihood of each non-empty sequence, over all state paths."""
        is_long = np.array([len(sequence) > LOCKSTEP_SYMBOLS for sequence in sequences])
        scores = np.empty(len(sequences))
        scores[is_long] = [
            self._score_by_spans(sequences[i]) for i in np.flatnonzero(is_long)
        ]
        if not is_long.all():
            packed = PackedSequences([sequences[i] for i in np.flatnonzero(~is_long)])
            scores[~is_long] = packed.sum_by_sequence(
                np.log10(self._forward(packed)[1])
            )
        return scores

    def expected_counts(self, sequences: list[np.ndarray]) -> np.ndarray:
        """Return the expected initial, transition and emission counts as one vector (E-step)."""
        counts = np.zeros(self.size)
        self.add_expected_counts(sequences, counts.reshape(-1, len(self.initial)))
        return counts

    def add_expected_counts(
        self, sequences: list[np.ndarray], counts: np.ndarray
    ) -> None:
        """Add expected counts to ``counts`` (one column per state). Unused symbols add no cost."""
        packed = PackedSequences(sequences)
        states = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts, [1, 1 + states]
        )
        posterior, scales = self._forward(packed)
        weighted_beta = posterior[:0]
        transitions_t = self.transitions.T.copy()
        transition_weights = np.zeros_like(self.transitions)
        for step in reversed(packed.steps):
            emission_probs = self.emissions.take(packed.symbols[step], axis=0)
            emission_probs *= _repeat_columns(1 / scales[step], states)
            active_posterior = posterior[step][: len(weighted_beta)]
            transition_weights += active_posterior.T.dot(weighted_beta)
            beta = weighted_beta.dot(transitions_t)
            active_posterior *= beta
            emission_probs[: len(weighted_beta)] *= beta
            weighted_beta = emission_probs
        initial_counts += posterior[packed.steps[0]].sum(axis=0)
        transition_counts += transition_weights * self.transitions
        scatter_add_rows(emission_counts, packed.symbols, posterior)

    def re_estimated(self, counts: np.ndarray, masses: np.ndarray) -> HiddenMarkovModel:
        """Re-estimate the model from summed counts (M-step), preserving each symbol's mass."""
        states = len(self.initial)
        initial_counts, transition_counts, emission_counts = np.split(
            counts.reshape(-1, states), [1, 1 + states]
        )
        state_probs = _normalise(
            emission_counts
            + SHRINKAGE * _normalise(emission_counts.sum(axis=0) + SHRINKAGE, 0),
            1,
        )
        return HiddenMarkovModel(
            _normalise(initial_counts[0] + SHRINKAGE / states, 0),
            _normalise(transition_counts + SHRINKAGE / states, 1),
            _normalise(masses[:, None] * state_probs, 0),
        )

    def _forward(self, packed: PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        """Return the filtered state probabilities and the scales P(symbol | preceding symbols)."""
        filtered = self.emissions.take(packed.symbols, axis=0)
        scales = np.empty(len(filtered))
        ones = np.ones_like(self.initial)
        predicted = self.initial[None]
        for step in packed.steps:
            alpha = filtered[step]
            alpha *= predicted[: len(alpha)]
            alpha *= _repeat_columns(
                1 / np.dot(alpha, ones, out=scales[step]), len(ones)
            )
            predicted = alpha.dot(self.transitions)
        return filtered, scales

    def _score_by_spans(self, sequence: np.ndarray) -> float:
        """Run the forward algorithm over n symbols in O(sqrt(n)) vectorized steps and memory.

        A span's starting state is unknown, so it is evaluated from every state. This gives one
        transfer matrix per span, and these are applied to the forward variables in order.
        """
        span_length = math.isqrt(len(sequence))
        transfer_matrices = np.tile(
            np.eye(len(self.initial)), (math.ceil(len(sequence) / span_length), 1, 1)
        )
        score = 0.0
        for step in range(span_length):
            emission_probs = self.emissions.take(sequence[step::span_length], axis=0)
            unscaled = (
                transfer_matrices[: len(emission_probs)] * emission_probs[:, None]
            ) @ self.transitions
            scales = unscaled.sum(axis=(1, 2), keepdims=True)
            transfer_matrices[: len(emission_probs)] = unscaled / scales
            score += np.log10(scales).sum()
        predicted = self.initial
        for transfer_matrix in transfer_matrices:
            predicted = predicted @ transfer_matrix
            score += np.log10(predicted.sum())
            predicted /= predicted.sum()
        return score


def scatter_add_rows(totals: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Add ``rows`` in place to the contiguous array ``totals`` at ``indices``, which may repeat."""
    width = totals.shape[1]
    column_offsets = np.tile(np.arange(width), min(len(rows), CACHE_BLOCK_ROWS))
    for block in cache_block_slices(len(rows)):
        offsets = np.repeat(indices[block] * width, width)
        offsets += column_offsets[: len(offsets)]
        np.add.at(
            totals.reshape(-1),
            offsets,
            rows[block].astype(totals.dtype, copy=False).ravel(),
        )


def cache_block_slices(rows: int) -> list[slice]:
    """Return slices that split a matrix into row blocks small enough to fit in the CPU cache."""
    return [
        slice(start, start + CACHE_BLOCK_ROWS)
        for start in range(0, rows, CACHE_BLOCK_ROWS)
    ]


def _repeat_columns(values: np.ndarray, width: int) -> np.ndarray:
    """Repeat each value across ``width`` columns; faster than broadcasting for short rows."""
    return values.repeat(width).reshape(-1, width)


def _normalise(values: np.ndarray, axis: int) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)
