"""Small helpers for Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert numeric columns to a column-major float64 matrix of shape (rows, columns)."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    ).T


def first_row_per_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch on its first column, keeping the first occurrence."""
    for batch in batches:
        _, first_indices = np.unique(
            batch.column(0).to_numpy(zero_copy_only=False), return_index=True
        )
        yield batch.take(first_indices)
