"""Build suffix arrays with merge sort, comparing suffixes by binary search over prefix hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.anchors import WINDOW_COUNT_BITS
from cytoscore.llm.kernels.batches import (
    SLICE_SIZE,
    parent_indices,
    run_offsets,
    slice_by_budget,
    rebatch_by_group,
)
from cytoscore.llm.kernels.polynomial import BASES, PolynomialHash
from cytoscore.llm.kernels.words import text_bytes

LcpFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Suffixes:
    """Suffixes of the strings in ``data``. Methods are vectorized over pairs of suffix indices."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def hashed_extension(self, base: int) -> LcpFunction:
        """Return a hash-based longest common prefix (LCP) function, O(log n) per pair."""
        hasher = PolynomialHash(len(self.data), base)
        prefix_hashes = hasher.prefixes(self.data)

        def compute_lcp(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            starts = np.array([self.starts[left], self.starts[right]])
            high = np.minimum(self.lengths[left], self.lengths[right])
            low = np.zeros_like(high)
            while (low < high).any():
                mid = (low + high + 1) // 2
                is_equal = np.equal(
                    *hasher.substrings(prefix_hashes, starts, starts + mid)
                )
                low = np.where(is_equal, mid, low)
                high = np.where(is_equal, high, mid - 1)
            return low

        return compute_lcp

    def exact_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair by comparing byte by byte."""
        max_lcp = np.minimum(self.lengths[left], self.lengths[right])
        left = self.starts[left]
        right = self.starts[right]
        lcp = np.zeros_like(max_lcp)
        active, offset = np.flatnonzero(max_lcp), 0
        while len(active):
            active = active[
                self.data[left[active] + offset] == self.data[right[active] + offset]
            ]
            lcp[active] = offset = offset + 1
            active = active[max_lcp[active] > offset]
        return lcp

    def compare(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Compare each pair on the first byte after its common prefix.

        Returns a negative, zero or positive value per pair. End of string sorts first.
        """
        pair = np.array([left, right])
        next_bytes = self.data.take(self.starts[pair] + lcp, mode="clip").astype(
            np.int16
        )
        return np.subtract(*np.where(lcp < self.lengths[pair], next_bytes, -1))


def build_suffix_array(
    suffixes: Suffixes, group_offsets: np.ndarray, bases: Sequence[int] = BASES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, sorted within each group, and its LCP array.

    The order is verified by comparing adjacent suffixes byte by byte. If a hash collision
    corrupted it, the sort is retried with the next base, finally falling back to exact comparison.
    """
    non_first = np.setdiff1d(
        np.arange(group_offsets[-1]), group_offsets, assume_unique=True
    )
    for base in (*bases, None):
        lcp_fn = suffixes.hashed_extension(base) if base else suffixes.exact_extension
        order = _merge_sort(suffixes, group_offsets, lcp_fn)
        lcp = np.zeros(len(order), np.int64)
        lcp[non_first] = suffixes.exact_extension(
            order[non_first - 1], order[non_first]
        )
        if (
            suffixes.compare(order[non_first - 1], order[non_first], lcp[non_first])
            <= 0
        ).all():
            break
    return order, lcp


def _merge_sort(
    suffixes: Suffixes, group_offsets: np.ndarray, lcp_fn: LcpFunction
) -> np.ndarray:
    """Sort all groups at once, bottom-up, by binary searching for each suffix in its sibling run."""
    group_ids = parent_indices(group_offsets)
    group_start = group_offsets[group_ids]
    group_end = group_offsets[group_ids + 1]
    order = np.arange(group_offsets[-1])
    position, width = order - group_start, 1
    while width <= position.max(initial=0):
        run = position // width
        sibling_start = np.minimum(group_start + (run ^ 1) * width, group_end)
        low = sibling_start.copy()
        high = np.minimum(sibling_start + width, group_end)
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            pair = order[mid], order[active]
            # Keep the sort stable: on a tie, the suffix from the left run goes first.
            precedes = suffixes.compare(*pair, lcp_fn(*pair)) < run[active] % 2
            low[active[precedes]], high[active[~precedes]] = (
                mid[precedes] + 1,
                mid[~precedes],
            )
        merged_position = (run & ~1) * width + position % width + low - sibling_start
        order = order[np.argsort(group_start + merged_position, kind="stable")]
        width *= 2
    return order


def unique_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ranges of windows that occur exactly once. Segments must be sorted by anchor."""
    for batch in rebatch_by_group(batches, "anchor"):
        group_offsets = run_offsets(batch["anchor"].to_numpy())
        for group_slice in slice_by_budget(
            2 * length * np.diff(group_offsets), 2 * SLICE_SIZE
        ):
            segments = batch[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            edges = np.diff(
                _unique_window_mask(segments, length),
                axis=1,
                prepend=False,
                append=False,
            )
            rows, positions = np.nonzero(edges)
            rows = rows[::2]
            starts = positions[::2]
            ends = positions[1::2]
            first_window = (
                segments["windows"].to_numpy()[rows] >> WINDOW_COUNT_BITS
            ) + starts
            doc_keys = segments.select(["id", "text_hash"]).take(rows)
            yield doc_keys.append_column(
                "windows", pa.array(first_window << WINDOW_COUNT_BITS | ends - starts)
            )


def _unique_window_mask(segments: pa.RecordBatch, length: int) -> np.ndarray:
    """Return a boolean mask of the unique windows in each segment.

    Two windows are equal if they match both forward and backward from their anchor. In each
    direction, matching windows form a contiguous range of that direction's suffix array.
    """
    data, offsets = text_bytes(segments["bytes"])
    group_offsets = run_offsets(segments["anchor"].to_numpy())
    lead = segments["lead"].to_numpy()
    anchor_pos = offsets[:-1] + lead
    trail = offsets[1:] - anchor_pos
    forward_index = build_suffix_array(Suffixes(data, anchor_pos, trail), group_offsets)
    backward_index = build_suffix_array(
        Suffixes(data[::-1].copy(), len(data) - anchor_pos, lead), group_offsets
    )

    copies = segments["copies"].to_numpy()
    is_unique = np.zeros((len(segments), lead.max() + 1), bool)
    for n_before in range(lead.max() + 1):
        rows = np.flatnonzero((lead >= n_before) & (trail >= length - n_before))
        forward_ids = _prefix_group_ids(*forward_index, length - n_before)
        backward_ids = _prefix_group_ids(*backward_index, n_before)
        _, content_ids = np.unique(
            forward_ids[rows] << WINDOW_COUNT_BITS | backward_ids[rows],
            return_inverse=True,
        )
        is_unique[rows, lead[rows] - n_before] = (
            np.bincount(content_ids, copies[rows])[content_ids] == 1
        )
    return is_unique


def _prefix_group_ids(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return an id per suffix, shared by suffixes whose first ``prefix_length`` bytes match."""
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(lcp < prefix_length)
    return group_ids
