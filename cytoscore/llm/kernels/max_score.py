"""MaxScore top-k search (Turtle and Flood, 1995) on a shard's inverted index of signed weights."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import (
    lengths_to_offsets,
    parent_indices,
    run_offsets,
)

# Number of candidates per requested result that are fully scored early to set a pruning threshold.
CANDIDATES_PER_RESULT = 8


class ShardIndex:
    """Inverted index with posting lists sorted by row and min/max weight bounds for each term."""

    def __init__(self, vectors: pa.Table) -> None:
        self.size = len(vectors)
        offsets, terms, weights = _flatten_vectors(vectors)
        term_order = np.argsort(terms, kind="stable")
        starts = run_offsets(terms[term_order])
        self._starts = starts.tolist()
        self._terms = terms[term_order[starts[:-1]]]
        self._rows = parent_indices(offsets)[term_order]
        self._weights = weights[term_order]
        self._keys = parent_indices(starts) * self.size + self._rows
        self._lowest = np.minimum.reduceat(self._weights, starts[:-1]).clip(max=0)
        self._highest = np.maximum.reduceat(self._weights, starts[:-1]).clip(min=0)
        self.postings_read = 0

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k rows and their exact scores, breaking ties by lowest row index."""
        list_ids, weights, remaining_bounds = self._by_bound(terms, weights)
        scores = np.zeros(self.size, np.int64)

        # Select seed candidates using the terms that account for most of the upper bound. Their
        # exact scores give a lower bound on the k-th best score.
        split = int(np.count_nonzero(remaining_bounds > remaining_bounds[0] // 3))
        self._traverse(list_ids[:split], weights[:split], scores)
        n_seeds = min(self.size, k * CANDIDATES_PER_RESULT)
        seeds = np.sort(np.argpartition(scores, -n_seeds)[-n_seeds:])
        seed_scores = scores[seeds] + weights[split:] @ self._probe(
            list_ids[split:, None], seeds
        )
        threshold = np.sort(seed_scores)[-min(k, n_seeds)]

        # A term is essential if a row could reach the threshold without any of the preceding terms.
        n_essential = max(
            split, int(np.count_nonzero(remaining_bounds[:-1] >= threshold))
        )
        self._traverse(list_ids[split:n_essential], weights[split:n_essential], scores)
        rows = np.flatnonzero(scores >= threshold - remaining_bounds[n_essential])
        scores = scores[rows]
        for i in range(n_essential, len(list_ids)):
            scores += weights[i] * self._probe(list_ids[i], rows)
            competitive = np.flatnonzero(scores >= threshold - remaining_bounds[i + 1])
            rows = rows[competitive]
            scores = scores[competitive]
        top_k = np.argsort(-scores, kind="stable")[:k]
        return rows[top_k], scores[top_k]

    def _by_bound(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Sort the query terms by descending score upper bound.

        Return their posting list ids, their weights and the suffix sums of their bounds.
        """
        list_ids = np.searchsorted(self._terms, terms)
        is_indexed = list_ids < np.searchsorted(self._terms, terms, "right")
        list_ids = list_ids[is_indexed]
        weights = weights[is_indexed]
        min_weights = self._lowest[list_ids]
        max_weights = self._highest[list_ids]
        if (
            np.abs(weights.astype(float)) @ (max_weights.astype(float) - min_weights)
            >= 2**62
        ):
            raise OverflowError("weights are too large for scores of 64 bits")
        bounds = np.maximum(weights * min_weights, weights * max_weights)
        order = np.argsort(-bounds, kind="stable")
        return (
            list_ids[order],
            weights[order],
            bounds.sum() - lengths_to_offsets(bounds[order]),
        )

    def _traverse(
        self, list_ids: np.ndarray, weights: np.ndarray, scores: np.ndarray
    ) -> None:
        for list_id, weight in zip(list_ids.tolist(), weights.tolist(), strict=True):
            start = self._starts[list_id]
            end = self._starts[list_id + 1]
            rows = slice(None) if end - start == self.size else self._rows[start:end]
            scores[rows] += weight * self._weights[start:end]
            self.postings_read += end - start

    def _probe(self, list_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Look up row weights in the given posting lists, returning 0 for missing postings."""
        keys = list_ids * self.size + rows
        self.postings_read += keys.size
        if len(self._keys) == len(self._terms) * self.size:
            return self._weights[keys]
        positions = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(self._keys[positions] == keys, self._weights[positions], 0)


def search_shard(
    queries: pa.Table, vectors: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return the top-k matches in one shard for each query, as (query_id, id, score) rows."""
    results = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(vectors):
        vectors = vectors.sort_by("id")
        index = ShardIndex(vectors)
        ids = vectors["id"].to_numpy()
        offsets, terms, weights = _flatten_vectors(queries)
        for query_id, (start, end) in zip(
            queries["id"].to_numpy(), pairwise(offsets), strict=True
        ):
            rows, scores = index.top(
                terms[start:end], weights[start:end], k + exclude_self
            )
            hits = np.array([np.full(len(rows), query_id), ids[rows], scores])
            results.append(
                (hits[:, hits[1] != query_id] if exclude_self else hits)[:, :k]
            )
    return pa.table(list(np.concatenate(results, axis=1)), ["query_id", "id", "score"])


def _flatten_vectors(vectors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    offsets = lengths_to_offsets(terms.value_lengths().to_numpy())
    return offsets, terms.flatten().to_numpy(), weights.flatten().to_numpy()
