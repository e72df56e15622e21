"""Assign an anchor to each sliding window of a text, so identical windows share an anchor.

A window's anchor is its minimizer: the n-gram with the lowest hash, taking the leftmost on a tie.
Adjacent windows usually share an anchor. A segment is a run of such windows, or the bytes it spans.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cytoscore.llm.kernels.batches import (
    SLICE_SIZE,
    ranges,
    run_offsets,
    slice_by_budget,
)
from cytoscore.llm.kernels.polynomial import PolynomialHash, top_bits
from cytoscore.llm.kernels.words import binary_array, text_bytes

WINDOWS_AT_ONCE = 2**15
# A window range is packed into one long: start position in the high bits, count in the low bits.
WINDOW_COUNT_BITS = 32


class Segments(NamedTuple):
    """Runs of windows. ``first`` and ``anchor_at`` are byte offsets into the concatenated texts."""

    row: np.ndarray
    first: np.ndarray
    n_windows: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray

    def take(self, selection: np.ndarray | slice) -> Segments:
        return Segments(*(field[selection] for field in self))


def find_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Iterator[Segments]:
    """Yield the segments of all texts in batches. Each segment depends only on its own text."""
    block_size = WINDOWS_AT_ONCE + length - 1
    hasher = PolynomialHash(block_size)
    for chunk in slice_by_budget(np.diff(offsets), SLICE_SIZE):
        start, stop = offsets[chunk.start], offsets[chunk.stop]
        block_runs = [
            _find_anchor_runs(
                data[pos : min(pos + block_size, stop)], pos, length, gram, hasher
            )
            for pos in range(start, stop - length + 1, WINDOWS_AT_ONCE)
        ]
        if not block_runs:
            continue
        runs = np.concatenate(block_runs, axis=1)
        starts, anchor_pos, anchor = runs[:, run_offsets(runs[1])[:-1]]
        # Windows were computed over the concatenated texts, so drop any that cross a text boundary.
        row = np.searchsorted(offsets, anchor_pos, "right") - 1
        ends = np.minimum(np.append(starts[1:], stop), offsets[row + 1] - length + 1)
        starts = np.maximum(starts, offsets[row])
        yield Segments(row, starts, ends - starts, anchor_pos, anchor).take(
            ends > starts
        )


def _find_anchor_runs(
    block: np.ndarray, offset: int, length: int, gram: int, hasher: PolynomialHash
) -> np.ndarray:
    """Return a three-row array of each run's start position, anchor position and anchor hash."""
    n_grams = len(block) - gram + 1
    hashes = hasher.substrings(
        hasher.prefixes(block), slice(n_grams), slice(gram, None)
    )
    minimizers = top_bits(hashes, WINDOW_COUNT_BITS) << np.uint64(
        WINDOW_COUNT_BITS
    ) | np.arange(n_grams, dtype=np.uint64)
    covered = 1
    while step := min(covered, length - gram + 1 - covered):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered += step
    starts = run_offsets(minimizers)[:-1]
    anchor_pos = minimizers[starts].astype(np.uint32).astype(np.int64)
    return np.array(
        [starts + offset, anchor_pos + offset, hashes[anchor_pos].view(np.int64)]
    )


def list_anchors(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Map (id, text_hash, bytes) rows to one (id, text_hash, windows, anchor) row per segment."""
    for batch in batches:
        data, offsets = text_bytes(batch["bytes"])
        for segments in find_segments(data, offsets, length, gram):
            yield pa.record_batch(
                _segment_location_columns(
                    batch, segments, segments.first - offsets[segments.row]
                )
            )


def cut_segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[pa.RecordBatch]:
    """Split ``bytes``, which starts at offset ``origin`` in its document, into segments.

    Segments whose windows are already listed in ``settled`` are skipped.
    """
    for batch in batches:
        data, offsets = text_bytes(batch["bytes"])
        shifts = batch["origin"].to_numpy() - offsets[:-1]
        settled = np.append(
            np.sort(_window_ranges(batch["settled"], offsets)[0]), len(data)
        )
        for segments in find_segments(data, offsets, length, gram):
            segments = segments.take(
                settled[np.searchsorted(settled, segments.first)] != segments.first
            )
            for chunk_slice in slice_by_budget(segments.n_windows + length, SLICE_SIZE):
                chunk = segments.take(chunk_slice)
                sizes = chunk.n_windows + length - 1
                content_columns = {
                    "lead": chunk.anchor_at - chunk.first,
                    "copies": batch["copies"].take(chunk.row),
                    "bytes": binary_array(data[ranges(chunk.first, sizes)], sizes).cast(
                        pa.binary()
                    ),
                }
                location_columns = _segment_location_columns(
                    batch, chunk, chunk.first + shifts[chunk.row]
                )
                yield pa.record_batch(location_columns | content_columns)


def cut_repeats(texts: pa.Array, unique_windows: pa.Array, length: int) -> Sequence:
    """Remove duplicate spans, meaning the bytes covered by any window not in ``unique_windows``.

    Returns each text's original size, number of bytes removed, removed spans and remaining text.
    The remaining text is null if nothing is removed.
    """
    data, offsets = text_bytes(texts)
    starts, counts = _window_ranges(unique_windows, offsets)
    # No window starts in the tail of a text, so tails are treated as unique and act as separators.
    tails = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    gap_ends = np.sort(np.concatenate([starts, tails]))
    gap_starts = np.sort(np.concatenate([starts + counts, offsets]))[:-1]
    is_gap = gap_starts < gap_ends
    gap_starts = gap_starts[is_gap]
    span_ends = gap_ends[is_gap] + length - 1
    rows = np.searchsorted(offsets, gap_starts, "right") - 1

    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    unmerged_spans = np.array(
        [rows, gap_starts - offsets[rows], span_ends - offsets[rows]]
    )
    for row, start, end in unmerged_spans.T.tolist():
        if spans[row] and start <= spans[row][-1][1]:
            start, _ = spans[row].pop()
        spans[row].append((start, end))
    remaining_texts = [
        _remove_spans(data[start:end], removed) if removed else None
        for (start, end), removed in zip(pairwise(offsets), spans, strict=True)
    ]
    n_removed = [sum(end - start for start, end in removed) for removed in spans]
    return np.diff(offsets), n_removed, spans, remaining_texts


def _remove_spans(text: np.ndarray, spans: list[tuple[int, int]]) -> bytes:
    span_pairs = pairwise([(0, 0), *spans, (len(text), len(text))])
    return b"".join(text[start:end] for (_, start), (end, _) in span_pairs)


def _segment_location_columns(
    batch: pa.RecordBatch, segments: Segments, starts: np.ndarray
) -> dict:
    return {
        "id": batch["id"].take(segments.row),
        "text_hash": batch["text_hash"].take(segments.row),
        "windows": starts << WINDOW_COUNT_BITS | segments.n_windows,
        "anchor": segments.anchor,
    }


def _window_ranges(
    packed: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack per-text window ranges into offsets in the concatenated texts and window counts."""
    starts, counts = np.divmod(packed.flatten().to_numpy(), 2**WINDOW_COUNT_BITS)
    return (
        starts
        + np.repeat(offsets[:-1], packed.value_lengths().fill_null(0).to_numpy()),
        counts,
    )
