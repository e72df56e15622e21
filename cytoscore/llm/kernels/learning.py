"""Sparse feature matrices and gradient descent for small models trained on sampled data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np

from cytoscore.llm.kernels.batches import (
    lengths_to_offsets,
    parent_indices,
    ranges,
    segment_sums,
)

SEED = 42
ENTRIES_PER_BATCH = 2**15


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix. Duplicate column entries within a row are summed."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> SparseRows:
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        entries = ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching entries to bound memory regardless of row length."""
        product = np.zeros((len(self), weights.shape[1]), weights.dtype)
        for start in range(0, len(self.columns), ENTRIES_PER_BATCH):
            stop = min(start + ENTRIES_PER_BATCH, len(self.columns))
            start_row = np.searchsorted(self.offsets, start, "right") - 1
            stop_row = np.searchsorted(self.offsets, stop)
            terms = weights.take(self.columns[start:stop], axis=0)
            terms *= self.values[start:stop, None]
            offsets = self.offsets[start_row : stop_row + 1].clip(start, stop) - start
            product[start_row:stop_row] += segment_sums(terms, offsets)
        return product

    def gradient(self, errors: np.ndarray, n_features: int) -> np.ndarray:
        """Return ``X.T @ errors``, where X is this matrix and ``errors`` has a row per sample."""
        terms = errors.T[:, parent_indices(self.offsets)] * self.values
        sums = [
            np.bincount(self.columns, output_terms, n_features)
            for output_terms in terms
        ]
        return np.array(sums, errors.dtype).T


class Adam:
    """Adam optimiser (Kingma and Ba) with linear learning rate decay. Updates arrays in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._taken = 0

    def step(self, gradients: Iterable[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= (1 - 0.999**self._taken) ** 0.5 / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), grad in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def softmax(margins: np.ndarray) -> np.ndarray:
    exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
    return exp_margins / exp_margins.sum(axis=1, keepdims=True)


def fit_logistic(
    features: SparseRows,
    targets: np.ndarray,
    n_features: int,
    activation: Callable[[np.ndarray], np.ndarray],
    penalty: float,
    steps: int = 200,
    batch_size: int = 256,
) -> np.ndarray:
    """Fit L2-regularised logistic regression and return weights of shape (n_features, n_outputs).

    Use ``sigmoid`` for independent binary classifiers or ``softmax`` for a multinomial classifier.
    """
    active_columns, columns = np.unique(features.columns, return_inverse=True)
    features = replace(features, columns=columns)
    active_weights = np.zeros((len(active_columns), targets.shape[1]), np.float32)
    optimiser = Adam([active_weights], 0.1, steps)
    rng = np.random.default_rng(SEED)
    for _ in range(steps):
        batch_indices = rng.integers(len(features), size=batch_size)
        batch = features.take(batch_indices)
        errors = (
            activation(batch.times(active_weights)) - targets[batch_indices]
        ) / batch_size
        optimiser.step(
            [batch.gradient(errors, len(active_columns)) + penalty * active_weights]
        )
    weights = np.zeros((n_features, targets.shape[1]), np.float32)
    weights[active_columns] = active_weights
    return weights
