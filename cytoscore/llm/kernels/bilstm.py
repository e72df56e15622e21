"""A bidirectional LSTM for batched binary sequence labelling."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from cytoscore.llm.kernels.batches import lengths_to_offsets, ranges
from cytoscore.llm.kernels.learning import SEED, Adam, SparseRows, sigmoid

EMBEDDING_DIM = 16
HIDDEN_DIM = 16


class ForwardCache(NamedTuple):
    """Forward-pass activations cached for backpropagation. Axis 0 is the LSTM direction.

    Elements are packed in time-major order, longest sequence first within each time step.
    ``order`` maps them to their input rows, and ``steps`` holds the offset of each time step.
    """

    embedded: np.ndarray
    order: np.ndarray
    steps: list[int]
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray
    margins: np.ndarray


class SequenceLabeller:
    """A dense tanh layer over sparse features, followed by a BiLSTM and a logistic output.

    A skip connection links the dense layer to the output. An element's own features therefore
    still contribute when the hidden state drifts on sequences far longer than those in training.
    """

    def __init__(self, n_features: int) -> None:
        rng = np.random.default_rng(SEED)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[1] ** -0.5, shape).astype(np.float32)

        # Zero-initialise the embeddings so that features unseen in training have no effect.
        self.embedding = np.zeros((n_features, EMBEDDING_DIM), np.float32)
        # Gate order is input, forget, output, candidate. The forget gate bias is initialised to 1.
        self.from_input = init_weights(2, EMBEDDING_DIM, 4 * HIDDEN_DIM)
        self.from_hidden = init_weights(2, HIDDEN_DIM, 4 * HIDDEN_DIM)
        self.bias = np.tile(np.float32([0, 1, 0, 0]).repeat(HIDDEN_DIM), (2, 1, 1))
        self.readout = init_weights(2, HIDDEN_DIM, 1)
        self.shortcut = init_weights(1, EMBEDDING_DIM)[0]

    @property
    def parameters(self) -> list[np.ndarray]:
        lstm_params = self.from_input, self.from_hidden, self.bias
        return [self.embedding, *lstm_params, self.readout, self.shortcut]

    def forward(self, features: SparseRows, offsets: np.ndarray) -> ForwardCache:
        """Run a batched, bidirectional forward pass over the sequences delimited by ``offsets``."""
        order, steps = _time_major_order(offsets)
        embedded = np.tanh(features.times(self.embedding))
        gates = embedded[order] @ self.from_input + self.bias
        cells, hidden = np.zeros((2, 2, len(features), HIDDEN_DIM), gates.dtype)
        for curr, prev in _step_slices(steps):
            if curr.start:
                gates[:, curr] += hidden[:, prev] @ self.from_hidden
            sigmoid_gates = gates[:, curr, :-HIDDEN_DIM]
            candidate = gates[:, curr, -HIDDEN_DIM:]
            sigmoid_gates[...], candidate[...] = sigmoid(sigmoid_gates), np.tanh(
                candidate
            )
            cells[:, curr] = sigmoid_gates[..., :HIDDEN_DIM] * candidate
            if curr.start:
                cells[:, curr] += (
                    sigmoid_gates[..., HIDDEN_DIM:-HIDDEN_DIM] * cells[:, prev]
                )
            hidden[:, curr] = sigmoid_gates[..., -HIDDEN_DIM:] * np.tanh(cells[:, curr])
        logits = np.bincount(
            order.ravel(), (hidden @ self.readout).ravel(), len(features)
        )
        logits = logits + embedded @ self.shortcut
        return ForwardCache(embedded, order, steps, gates, cells, hidden, logits)

    def gradients(
        self, features: SparseRows, offsets: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        """Compute mean log loss gradients by backpropagation through time, in ``parameters`` order."""
        embedded, order, steps, gates, cells, hidden, logits = self.forward(
            features, offsets
        )
        d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(gates.dtype)
        errors = d_logits[order, None]
        prev_cells, prev_hidden = np.zeros((2, *cells.shape), gates.dtype)
        for curr, prev in _step_slices(steps)[1:]:
            prev_cells[:, curr], prev_hidden[:, curr] = cells[:, prev], hidden[:, prev]

        in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
        tanh_cells = np.tanh(cells)
        d_hidden_d_cell = out_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * in_gate * (1 - in_gate),
            prev_cells * forget_gate * (1 - forget_gate),
        ]
        local_grads += [
            tanh_cells * out_gate * (1 - out_gate),
            in_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_hidden = errors @ self.readout.mT
        d_cells = np.zeros_like(cells)
        for curr, prev in reversed(_step_slices(steps)):
            d_cell = d_cells[:, curr] + d_hidden[:, curr] * d_hidden_d_cell[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_hidden[:, curr], d_cell], 2
            )
            if curr.start:
                d_cells[:, prev] = d_cell * forget_gate[:, curr]
                d_hidden[:, prev] += d_gates[:, curr] @ self.from_hidden.mT

        d_embedded = np.outer(d_logits, self.shortcut)
        for rows, d_input in zip(order, d_gates @ self.from_input.mT, strict=True):
            d_embedded[rows] += d_input
        return [
            features.gradient(d_embedded * (1 - embedded**2), len(self.embedding)),
            embedded[order].mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1, keepdims=True),
            hidden.mT @ errors,
            d_logits @ embedded,
        ]

    def fit(
        self,
        features: SparseRows,
        offsets: np.ndarray,
        labels: np.ndarray,
        steps: int = 300,
        batch_size: int = 48,
    ) -> None:
        """Train on random mini-batches of sequences. All sequences must be non-empty."""
        optimiser = Adam(self.parameters, 0.03, steps)
        rng = np.random.default_rng(SEED)
        lengths = np.diff(offsets)
        for _ in range(steps):
            batch_indices = rng.integers(len(lengths), size=batch_size)
            rows = ranges(offsets[batch_indices], lengths[batch_indices])
            batch = (
                features.take(rows),
                lengths_to_offsets(lengths[batch_indices]),
                labels[rows],
            )
            optimiser.step(self.gradients(*batch))


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[longest_first]
    ends = offsets[longest_first + 1]
    rows = ranges(starts, ends - starts)
    time_steps = rows - starts.repeat(ends - starts)
    bidirectional_rows = np.array([rows, ends.repeat(ends - starts) - 1 - time_steps])
    order = bidirectional_rows[:, np.argsort(time_steps, kind="stable")]
    return order, lengths_to_offsets(np.bincount(time_steps)).tolist()


def _step_slices(steps: list[int]) -> list[tuple[slice, slice]]:
    """Return (current, previous) slices per time step. The first step has no valid predecessor."""
    return [
        (slice(start, end), slice(prev_start, prev_start + end - start))
        for prev_start, start, end in zip([0, *steps], steps, steps[1:], strict=False)
    ]
