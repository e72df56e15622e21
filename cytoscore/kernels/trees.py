"""Vectorized leaf lookup for scoring a batch of records with a forest.

Each leaf is defined by one interval per feature. A per-feature lookup table maps a value to a
bitmask of the leaves whose interval contains it, and ANDing the masks of all features leaves one
bit set per tree. This replaces node-by-node traversal with a few array operations (see Lucchese
et al., "QuickScorer", SIGIR 2015).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Compare probabilities at this precision so that summation order does not affect tie-breaking.
SCORE_DECIMALS = 9

WORD_BITS = 64

# Table size is quadratic in the number of leaves, so a forest is split across several tables.
WORDS_PER_TABLE = 256

# Look up records in chunks of this size so that their bitmasks stay in the CPU cache.
RECORDS_PER_LOOKUP = 128


class Leaves(NamedTuple):
    """A forest's leaves, ordered by tree. Each matches records with ``above < value <= up_to``."""

    tree: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    share: np.ndarray


class ForestLookup:
    """Leaf lookup tables for a forest. Build once per task and reuse across batches."""

    def __init__(self, leaves: Leaves) -> None:
        _, tree_offsets, leaf_counts = np.unique(
            leaves.tree, return_index=True, return_counts=True
        )
        # Every tree starts a new word, so a record sets at most one bit per word.
        bit_idx = (
            np.arange(len(leaves.tree)) - np.repeat(tree_offsets, leaf_counts)
        ) % WORD_BITS
        table_idx, word_idx = np.divmod(np.cumsum(bit_idx == 0) - 1, WORDS_PER_TABLE)
        self._n_trees = len(leaf_counts)
        self._tables = [
            _LeafBitmaskTable(
                Leaves(*(field[mask] for field in leaves)),
                word_idx[mask],
                bit_idx[mask],
            )
            for mask in (table_idx == index for index in range(table_idx[-1] + 1))
        ]

    def total_share(self, records: np.ndarray) -> np.ndarray:
        """Sum the probabilities (``share``) of the leaves that each record reaches."""
        return sum(table.total_share(records) for table in self._tables)

    def mean_share(self, records: np.ndarray) -> np.ndarray:
        return self.total_share(records) / self._n_trees

    def greedy_flip(
        self, records: np.ndarray, initial_scores: np.ndarray, baseline: Sequence[float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Greedily set features to ``baseline`` values until the score falls below 0.5.

        Each step changes the feature that yields the lowest score. ``initial_scores`` holds the
        scores of the unchanged records. Returns the changed feature indices per record, in order
        and padded with -1, and the final scores.
        """
        records = records.copy()
        scores = initial_scores.copy()
        baseline = np.asarray(baseline)
        changed_features = np.full(records.shape, -1)
        is_unchanged = np.ones(records.shape, bool)
        for step in range(records.shape[1]):
            active_rows = np.flatnonzero(scores >= 0.5)
            row_idx, feature_idx = np.nonzero(is_unchanged[active_rows])
            candidates = records[active_rows[row_idx]]
            candidates[np.arange(len(row_idx)), feature_idx] = baseline[feature_idx]
            candidate_scores = np.full((len(active_rows), records.shape[1]), np.inf)
            candidate_scores[row_idx, feature_idx] = self.mean_share(candidates)
            best_features = candidate_scores.round(SCORE_DECIMALS).argmin(axis=1)
            records[active_rows, best_features] = baseline[best_features]
            is_unchanged[active_rows, best_features] = False
            changed_features[active_rows, step] = best_features
            scores[active_rows] = candidate_scores[
                np.arange(len(active_rows)), best_features
            ]
        return changed_features, scores


class _LeafBitmaskTable:
    def __init__(
        self, leaves: Leaves, word_idx: np.ndarray, bit_idx: np.ndarray
    ) -> None:
        # The extra column holds a zero probability for words with no bit set.
        self._shares = np.zeros((word_idx[-1] + 1, WORD_BITS + 1))
        self._shares[word_idx, bit_idx] = leaves.share
        self._edges, self._masks = [], []
        leaf_bits = np.uint64(1) << bit_idx.astype(np.uint64)
        for lower, upper in zip(leaves.above.T, leaves.up_to.T, strict=True):
            edges = np.unique([lower, upper])
            toggles = np.zeros((len(edges) + 1, len(self._shares)), np.uint64)
            for bound in (lower, np.maximum(lower, upper)):
                np.bitwise_xor.at(
                    toggles, (np.searchsorted(edges, bound) + 1, word_idx), leaf_bits
                )
            self._edges.append(edges)
            self._masks.append(np.bitwise_xor.accumulate(toggles))

    def total_share(self, records: np.ndarray) -> np.ndarray:
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(self._edges, records.T)]
        )
        word_offsets = np.arange(0, self._shares.size, WORD_BITS + 1)
        total = np.empty(len(records))
        for start in range(0, len(records), RECORDS_PER_LOOKUP):
            chunk = slice(start, start + RECORDS_PER_LOOKUP)
            leaf_mask = self._masks[0][bins[0, chunk]]
            for masks, bin_idx in zip(self._masks[1:], bins[1:, chunk], strict=True):
                leaf_mask &= masks[bin_idx]
            bit_idx = np.bitwise_count(leaf_mask - np.uint64(1))
            total[chunk] = self._shares.take(word_offsets + bit_idx).sum(axis=1)
        return total
