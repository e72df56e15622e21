"""SimHash fingerprints and a hierarchical Gray-order index for Hamming distance search.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries Over MapReduce" (EDBT 2015).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

from cytoscore.llm.kernels.batches import rebatch_by_group

FANOUT = 4
QUERY_BATCH_SIZE = 512
BYTES_AT_ONCE = 2**18
WHITE_SPACE = re.compile(rb"\s")


def fingerprints(texts: pa.Array, shingle_words: int, seed: int) -> tuple[np.ndarray]:
    """Compute each text's 64-bit SimHash. A bit is set if over half of the shingle hashes set it."""
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        bit_counts, n_shingles = 0, 0
        for shingles in _iter_shingle_batches(text or b"", shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(seed)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(0, np.uint32)
            )
            n_shingles += len(hashes)
        majority_bits[row] = bit_counts > n_shingles // 2
    return (np.packbits(majority_bits).view(np.int64),)


def _iter_shingle_batches(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    """Yield word shingles in bounded batches. Fewer than ``width`` words form a single shingle."""
    words: list[bytes] = []
    start, is_short_text = 0, True
    while start < len(text):
        separator = WHITE_SPACE.search(text, start + BYTES_AT_ONCE)
        end = separator.end() if separator else len(text)
        words = (
            words[max(0, len(words) - width + 1) :] + text[start:end].lower().split()
        )
        is_short_text &= len(words) < width
        yield map(b" ".join, zip(*[words[i:] for i in range(width)], strict=False))
        start = end
    if is_short_text and words:
        yield iter([b" ".join(words)])


@dataclass(frozen=True)
class TreeLevel:
    """The nodes of one level. Each covers consecutive fingerprints from a range of buckets."""

    width: int
    mask: np.ndarray
    pattern: np.ndarray
    first_bucket: np.ndarray


class GrayIndex:
    """A tree index over fingerprints sorted by bucket and then by Gray rank.

    Neighbours in Gray order share many bits. A node's mask selects the bits common to all its
    fingerprints, excluding those covered by an ancestor, so each bit is compared once on any
    root-to-leaf path.
    """

    def __init__(self, buckets: np.ndarray, codes: np.ndarray) -> None:
        self._buckets, self._codes = buckets, codes
        self._levels: list[TreeLevel] = []
        width, shared = 1, ~np.zeros_like(codes)
        while True:
            is_root = width >= len(codes)
            parent_shared = (
                np.zeros(1, np.uint64) if is_root else self._shared_bits(width * FANOUT)
            )
            mask = shared & ~parent_shared.repeat(FANOUT)[: len(shared)]
            self._levels.insert(
                0, TreeLevel(width, mask, codes[::width] & mask, buckets[::width])
            )
            if is_root:
                return
            width, shared = width * FANOUT, parent_shared

    def later_neighbours(
        self, queries: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query position with later positions in its bucket within ``max_distance`` bits.

        A subtree is pruned once the accumulated Hamming distance exceeds ``max_distance``.
        """
        nodes = np.zeros_like(queries)
        distances = np.zeros(len(queries), np.uint8)
        for level in self._levels:
            queries = queries.repeat(FANOUT)
            distances = distances.repeat(FANOUT)
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            is_later = (nodes < len(level.mask)) & (
                (nodes + 1) * level.width > queries + 1
            )
            queries = queries[is_later]
            nodes = nodes[is_later]
            distances = distances[is_later]
            diff_bits = (self._codes[queries] & level.mask[nodes]) ^ level.pattern[
                nodes
            ]
            distances += np.bitwise_count(diff_bits)
            is_match = distances <= max_distance
            is_match &= level.first_bucket[nodes] <= self._buckets[queries]
            queries = queries[is_match]
            nodes = nodes[is_match]
            distances = distances[is_match]
        return queries, nodes

    def _shared_bits(self, width: int) -> np.ndarray:
        starts = np.arange(0, len(self._codes), width)
        shared_ones = np.bitwise_and.reduceat(self._codes, starts)
        return shared_ones | ~np.bitwise_or.reduceat(self._codes, starts)


def spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning forest edges linking near-duplicates in sorted (bucket, fingerprint) rows."""
    for batch in rebatch_by_group(batches, "bucket"):
        signed_codes = batch["fingerprint"].to_numpy()
        index = GrayIndex(batch["bucket"].to_numpy(), signed_codes.view(np.uint64))
        unique_codes, node_ids = np.unique(signed_codes, return_inverse=True)
        roots = np.arange(len(unique_codes))
        for start in range(0, len(signed_codes), QUERY_BATCH_SIZE):
            queries = np.arange(start, min(start + QUERY_BATCH_SIZE, len(signed_codes)))
            left, right = index.later_neighbours(queries, max_distance)
            roots = _union_pairs(roots, node_ids[left], node_ids[right])
        children = np.flatnonzero(roots != np.arange(len(unique_codes)))
        yield pa.record_batch(
            {"node": unique_codes[children], "parent": unique_codes[roots[children]]}
        )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the given pairs with union-find and return the smallest ID in each node's component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
