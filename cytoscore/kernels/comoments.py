"""Co-moments (centred sums of products) for every pair of columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cytoscore.kernels.arrays import to_matrix

PAIR_SUMS_DDL = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "sum_aa double, sum_bb double, sum_ab double"
)


def compute_pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a task's batches into one row per pair of column indices ``a < b``.

    The task's first row is subtracted from all rows, so a constant column yields exact zeros.
    """
    n, offset, mean, comoments = 0, None, 0.0, 0.0
    for batch in batches:
        values = to_matrix(batch.columns)
        if offset is None:
            offset = values[0].copy()
        values -= offset
        batch_mean = values.mean(axis=0)
        values -= batch_mean
        delta = batch_mean - mean
        weight = len(values) / (n + len(values))
        comoments = comoments + values.T @ values + np.outer(delta, delta) * n * weight
        mean = mean + delta * weight
        n += len(values)
    if n:
        a, b = np.triu_indices(len(offset), k=1)
        mean = offset + mean
        yield pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": np.full(len(a), n),
                "mean_a": mean[a],
                "mean_b": mean[b],
                "sum_aa": comoments[a, a],
                "sum_bb": comoments[b, b],
                "sum_ab": comoments[a, b],
            }
        )
