"""A second-order factorization machine for binary classification.

The log odds are ``bias + sum_i w_i x_i + sum_{i<j} <v_i, v_j> x_i x_j``. Each interaction weight is
the dot product of two latent vectors, so all pairwise interactions can be computed in time linear
in the number of features.
"""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields
from functools import partial
from itertools import cycle
from typing import BinaryIO

import numpy as np

from matweave.llm.batches import lengths_to_parent_indices

# Minimum number of batches needed to hold one out for tuning the penalty.
MIN_BATCHES = 5

_LEARNING_RATE = 0.1
_MOMENTUM = 0.9
_SMOOTHING = 0.99
# Features are updated in chunks that fit the CPU cache. Batches with multiple chunks use a thread pool.
_FEATURES_AT_ONCE, _THREADS = 12_000, 4


@dataclass(frozen=True)
class Examples:
    """A batch of sparse rows, with labels in [0, 1].

    ``features`` holds the batch's distinct feature ids. ``values`` is stored in row order, and
    ``positions`` gives each value's index into ``features``.
    """

    features: np.ndarray
    lengths: np.ndarray
    positions: np.ndarray
    values: np.ndarray
    labels: np.ndarray

    @classmethod
    def of(
        cls,
        lengths: np.ndarray,
        features: np.ndarray,
        values: np.ndarray,
        labels: np.ndarray,
    ) -> "Examples":
        unique_features, positions = np.unique(features, return_inverse=True)
        return cls(unique_features, lengths, positions.astype(np.int32), values, labels)

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.labels), terms.dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            terms, (self.lengths.cumsum() - self.lengths)[is_nonempty]
        )
        return sums


@dataclass(frozen=True)
class StoredBatches(Sequence[Examples]):
    """A file-backed sequence of batches, loaded on demand to avoid holding them all in memory."""

    file: BinaryIO
    starts: list[int]

    @classmethod
    def of(cls, batches: Iterable[Examples], file: BinaryIO) -> "StoredBatches":
        offsets = []
        for batch in batches:
            offsets.append(file.tell())
            # Avoid pickle: ``np.add.at`` is many times slower on arrays whose dtype has been unpickled.
            for field in fields(Examples):
                np.save(file, getattr(batch, field.name))
        return cls(file, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, at: int | slice) -> "Examples | StoredBatches":
        if isinstance(at, slice):
            return StoredBatches(self.file, self.starts[at])
        self.file.seek(self.starts[at])
        return Examples(*(np.load(self.file) for _ in fields(Examples)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, rows: np.ndarray, features: np.ndarray, values: np.ndarray, n_rows: int
    ):
        """Predict the probability of label 1 for each of ``n_rows`` sparse rows."""
        log_odds = self.bias + np.bincount(
            rows, self.weights[features] * values, n_rows
        )
        for factor in self.factors.T:
            terms = factor[features] * values.astype(np.float64)
            log_odds += (
                np.bincount(rows, terms, n_rows) ** 2
                - np.bincount(rows, terms**2, n_rows)
            ) / 2
        return _sigmoid(log_odds)

    def log_losses(self, batch: Examples) -> np.ndarray:
        features = batch.features[batch.positions]
        probs = self.probabilities(
            lengths_to_parent_indices(batch.lengths),
            features,
            batch.values,
            len(batch.labels),
        )
        # Labels are noisy, so clip to keep a few confident errors from dominating model selection.
        probs = probs.clip(0.01, 0.99)
        return -batch.labels * np.log(probs) - (1 - batch.labels) * np.log1p(-probs)

    def gradients(self, batch: Examples, map_fn: Callable = map) -> list[np.ndarray]:
        """Return the mean log loss gradients for the bias and for the weights and factors of the batch's features."""
        indices = batch.positions.astype(np.intp)
        x = batch.values
        weights = self.weights[batch.features]
        factors = self.factors.take(batch.features, axis=0)

        def sum_by_feature(row_weights: np.ndarray, values: np.ndarray) -> np.ndarray:
            totals = np.zeros(len(weights), values.dtype)
            np.add.at(totals, indices, row_weights.repeat(batch.lengths) * values)
            return totals

        x_squared = x * x
        squared_norms = np.einsum("ij,ij->i", factors, factors)
        factor_sums = np.array(
            list(
                map_fn(
                    lambda factor: batch.row_sums(factor.take(indices) * x), factors.T
                )
            )
        )
        interactions = (
            (factor_sums**2).sum(axis=0)
            - batch.row_sums(squared_norms.take(indices) * x_squared)
        ) / 2
        log_odds = self.bias + batch.row_sums(weights.take(indices) * x) + interactions
        errors = (_sigmoid(log_odds) - batch.labels) / len(batch.labels)
        factor_grad = np.array(
            list(
                map_fn(
                    lambda factor_sum: sum_by_feature(errors * factor_sum, x),
                    factor_sums,
                )
            )
        ).T
        factor_grad -= sum_by_feature(errors, x_squared)[:, None] * factors
        return [errors.sum(keepdims=True), sum_by_feature(errors, x), factor_grad]


def _adam_step(
    state: Sequence[np.ndarray], at: np.ndarray, gradient: np.ndarray, rate: float
) -> None:
    """Apply an in-place Adam update to rows ``at`` of the parameters and their first and second moment estimates."""
    params, first_moment, second_moment = (array.take(at, axis=0) for array in state)
    first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
    second_moment += (1 - _SMOOTHING) * (gradient**2 + 1e-12 - second_moment)
    params -= rate * first_moment / np.sqrt(second_moment)
    for array, rows in zip(state, (params, first_moment, second_moment), strict=True):
        array[at] = rows


@dataclass(frozen=True)
class AdamTrainer:
    """Trains with Adam for ``steps`` batches, with an L1 penalty on weights and an L2 penalty on factors.

    Penalties are divided by the square root of the number of examples, to scale with the sampling
    noise they must outweigh. ``factor_penalties`` lists candidates, strongest first. Each step reads
    and updates only the features in its batch, and unseen features stay at zero.
    """

    rank: int = 8
    steps: int = 800
    weight_penalty: float = 0.005
    factor_penalties: Sequence[float] = (2.0, 0.1)
    seed: int = 42

    def _descend(
        self, batches: Sequence[Examples], n_features: int, factor_penalty: float
    ):
        batch_counts = np.zeros(n_features, np.float32)
        for batch in batches:
            batch_counts[batch.features] += 1
        factors = np.zeros((n_features, self.rank), np.float32)
        factors[batch_counts > 0] = np.random.default_rng(self.seed).normal(
            0, 0.03, (np.count_nonzero(batch_counts), self.rank)
        )
        params = [np.zeros(1, np.float32), np.zeros(n_features, np.float32), factors]
        model = FactorizationMachine(*params)
        bias_state, weight_state, factor_state = (
            (param, *np.zeros((2, *param.shape), np.float32)) for param in params
        )
        sqrt_n_examples = sum(len(batch.labels) for batch in batches) ** 0.5

        def update_chunk(
            features: np.ndarray,
            weight_grad: np.ndarray,
            factor_grad: np.ndarray,
            rate: float,
        ) -> None:
            idx = features.astype(np.intp)
            # Spread each feature's per-epoch penalty over the batches that contain it.
            scale = len(batches) / sqrt_n_examples / batch_counts[idx]
            _adam_step(
                weight_state,
                idx,
                self.weight_penalty * scale * np.sign(model.weights[idx]) + weight_grad,
                rate,
            )
            _adam_step(
                factor_state,
                idx,
                factor_penalty * scale[:, None] * factors.take(idx, axis=0)
                + factor_grad,
                rate,
            )

        with ThreadPoolExecutor(_THREADS) as pool:
            # Cycle over indices, since cycling over the batches would cache them all in memory.
            for step, batch_idx in zip(
                range(1, self.steps + 1), cycle(range(len(batches))), strict=False
            ):
                batch = batches[batch_idx]
                n_chunks = 1 + len(batch.features) // _FEATURES_AT_ONCE
                map_fn = pool.map if n_chunks > 1 else map
                bias_grad, *feature_grads = model.gradients(batch, map_fn)
                rate = _LEARNING_RATE * (1 - step / self.steps)
                rate *= (1 - _SMOOTHING**step) ** 0.5 / (1 - _MOMENTUM**step)
                _adam_step(bias_state, np.arange(1), bias_grad, rate)
                chunks = (
                    np.array_split(array, n_chunks)
                    for array in (batch.features, *feature_grads)
                )
                list(map_fn(partial(update_chunk, rate=rate), *chunks))
        return model

    def fit(self, batches: Sequence[Examples], n_features: int) -> FactorizationMachine:
        """Select the factor penalty, then train on all batches. With no examples, the model predicts 0.5.

        Interaction terms overfit easily, so a weaker penalty is selected only if it performs
        significantly better on a validation set of one fifth of the batches.
        """
        best_penalty = self.factor_penalties[0]
        best_losses = None
        n_validation = len(batches) // MIN_BATCHES
        for penalty in self.factor_penalties if n_validation else ():
            candidate = self._descend(batches[n_validation:], n_features, penalty)
            losses = np.concatenate(
                [candidate.log_losses(batch) for batch in batches[:n_validation]]
            )
            del candidate
            if (
                best_losses is None
                or (gains := best_losses - losses).mean()
                > 2 * gains.std() / len(gains) ** 0.5
            ):
                best_penalty, best_losses = penalty, losses
        return self._descend(batches, n_features, best_penalty)
