"""A hidden Markov model over integer symbols, with likelihood scoring and Baum-Welch expected counts.

Sequences are processed as a batch, one time step at a time, so each step is a single matrix product.
"""

from dataclasses import dataclass

import numpy as np

from matweave.llm.batches import lengths_to_offsets, lengths_to_parent_indices

# Smoothing pseudo-counts: per symbol (split across states in proportion to their counts) and per transition.
_SYMBOL_PRIOR, _TRANSITION_PRIOR = 1.0, 0.01


class _PackedSequences:
    """Sequences packed in time-major order, longest first. ``steps[t]`` slices all symbols at time step t."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        rank = np.empty(len(lengths), np.int64)
        rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        positions = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        self.places = step_offsets[positions] + np.repeat(rank, lengths)
        self.symbols = np.empty_like(symbols)
        self.symbols[self.places] = symbols
        self.steps = list(
            map(slice, step_offsets[:-1].tolist(), step_offsets[1:].tolist())
        )


@dataclass(frozen=True)
class HiddenMarkovModel:
    """A discrete HMM in which ``emissions[:, state]`` and ``transitions[state]`` each sum to 1.

    Counts are stacked in one matrix: an emission row per symbol, then a transition row per state,
    then a row of initial state counts.
    """

    emissions: np.ndarray
    transitions: np.ndarray
    initial: np.ndarray

    @classmethod
    def random(
        cls, frequencies: np.ndarray, n_states: int, persistence: float, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize a model whose emissions are random perturbations of the symbol frequencies.

        A state persists with probability ``persistence``; otherwise the next state is drawn uniformly.
        """
        emissions = frequencies[:, None] * np.random.default_rng(seed).exponential(
            size=(len(frequencies), n_states)
        )
        transitions = persistence * np.eye(n_states) + (1 - persistence) / n_states
        return cls(
            emissions / emissions.sum(axis=0),
            transitions,
            np.full(n_states, 1 / n_states),
        )

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate smoothed model parameters from expected counts (the M-step)."""
        n_states = counts.shape[1]
        emission_counts = counts[: -n_states - 1]
        transitions = counts[-n_states - 1 :] + _TRANSITION_PRIOR
        state_counts = emission_counts.sum(axis=0) + 1
        prior_weights = np.minimum(emission_counts.sum(axis=1, keepdims=True) + 0.1, 1)
        emissions = (
            emission_counts
            + _SYMBOL_PRIOR * prior_weights * state_counts / state_counts.sum()
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(emissions / emissions.sum(axis=0), transitions[:-1], transitions[-1])

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute each sequence's exact log10 likelihood over all state paths with the scaled forward algorithm."""
        packed = _PackedSequences(symbols, lengths)
        scales = np.empty(len(symbols))
        ones = np.ones(len(self.initial))
        predicted = np.broadcast_to(self.initial, (len(lengths), len(self.initial)))
        for step in packed.steps:
            forward = self.emissions.take(packed.symbols[step], axis=0)
            forward *= predicted[: len(forward)]
            forward /= np.dot(forward, ones, out=scales[step])[:, None]
            predicted = forward.dot(self.transitions)
        return np.bincount(
            lengths_to_parent_indices(lengths),
            np.log10(scales)[packed.places],
            len(lengths),
        )

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Run forward-backward (the E-step) and return the count matrix and the total log10 likelihood."""
        packed = _PackedSequences(symbols, lengths)
        n_states = len(self.initial)
        transitions = self.transitions.astype(np.float32)
        ones = np.ones(n_states, np.float32)
        evidence = self.emissions.astype(np.float32).take(packed.symbols, axis=0)
        posterior = np.empty_like(evidence)
        scales = np.empty(len(symbols), np.float32)
        predicted = np.broadcast_to(
            self.initial.astype(np.float32), (len(lengths), n_states)
        )
        for step in packed.steps:
            predicted = predicted[: step.stop - step.start]
            evidence[step] /= np.dot(
                predicted * evidence[step], ones, out=scales[step]
            )[:, None]
            predicted = np.multiply(predicted, evidence[step], out=posterior[step]).dot(
                transitions
            )

        transition_sums = np.zeros((n_states, n_states))
        next_evidence = np.empty((0, n_states), np.float32)
        for step in reversed(packed.steps):
            continuing = slice(step.start, step.start + len(next_evidence))
            transition_sums += posterior[continuing].T.dot(next_evidence)
            backward = next_evidence.dot(transitions.T)
            posterior[continuing] *= backward
            evidence[continuing] *= backward
            next_evidence = evidence[step]

        symbol_ids = packed.symbols.astype(np.intp)
        emission_counts = [
            np.bincount(symbol_ids, state_probs, len(self.emissions))
            for state_probs in posterior.T
        ]
        initial_counts = posterior[packed.steps[0]].sum(axis=0)
        counts = np.vstack(
            [
                np.stack(emission_counts, axis=1),
                transition_sums * self.transitions,
                initial_counts,
            ]
        )
        return counts, np.log10(scales).sum(dtype=np.float64)
