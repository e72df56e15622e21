"""Pack training rows into dense blocks and run logistic regression passes over them.

A block holds one batch's rows for one part, such as a fold or a lab, as raw doubles with the label
in the last column. Packing once avoids converting Spark rows on every subsequent pass.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cytoscore.kernels.arrays import to_matrix
from cytoscore.kernels.newton import design_matrix, loss_terms, minimise

# Each pass returns one vector per problem, in long format so that Spark can sum across tasks.
VECTOR_DDL = "problem bigint, position bigint, value double"

# Approximate number of rows each task uses for a warm-start fit.
WARM_START_ROWS = 20_000


class FitProblem(NamedTuple):
    """Configuration for one model fit: input parts, feature columns, scaling and penalty."""

    parts: frozenset
    columns: list[int]
    centers: np.ndarray
    spreads: np.ndarray
    inverse_penalty: float


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack (part, features..., label) rows into (part, n_rows, block) rows."""
    for batch in batches:
        parts = batch.column(0).dictionary_encode()
        codes = parts.indices.to_numpy()
        columns = to_matrix(batch.columns[1:]).T
        blocks = [
            columns[:, codes == code].tobytes() for code in range(len(parts.dictionary))
        ]
        yield pa.record_batch(
            {"part": parts.dictionary, "n_rows": np.bincount(codes), "block": blocks}
        )


def sum_loss_terms(
    problems: Mapping[int, FitProblem],
    coefficients: Mapping[int, np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum each problem's ``loss_terms`` at its coefficients over all of a task's blocks."""
    sums = defaultdict(float)
    for problem_id, design, labels in _iter_design_matrices(problems, batches):
        sums[problem_id] += loss_terms(design, labels, coefficients[problem_id])
    yield from (
        _vector_to_batch(problem_id, terms) for problem_id, terms in sums.items()
    )


def first_guesses(
    problems: Mapping[int, FitProblem], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit each problem on a task's first rows; yield count-weighted coefficients, then the count.

    The weighted mean is close to the optimum, so this warm start saves about half the full passes.
    """
    pending = dict(problems)
    buffers = defaultdict(list)

    def fit_warm_start(problem_id: int) -> pa.RecordBatch:
        design, labels = map(np.concatenate, zip(*buffers.pop(problem_id), strict=True))
        solution = minimise(design, labels, pending.pop(problem_id).inverse_penalty)
        return _vector_to_batch(
            problem_id, np.append(solution.coefficients, 1) * len(labels)
        )

    for problem_id, design, labels in _iter_design_matrices(pending, batches):
        if labels.min() < labels.max():
            buffers[problem_id].append((design, labels))
            if sum(len(labels) for _, labels in buffers[problem_id]) >= WARM_START_ROWS:
                yield fit_warm_start(problem_id)
    yield from map(fit_warm_start, list(buffers))


def _iter_design_matrices(
    problems: Mapping[int, FitProblem], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (problem id, design matrix, labels) per block for each remaining problem using it."""
    problem_ids_by_part = defaultdict(list)
    for problem_id, problem in problems.items():
        for part in problem.parts:
            problem_ids_by_part[part].append(problem_id)
    for batch in batches:
        for part, n_rows, block in zip(*batch.columns, strict=True):
            columns = np.frombuffer(block.as_buffer()).reshape(-1, n_rows.as_py())
            for problem_id in problem_ids_by_part[part.as_py()]:
                if problem := problems.get(problem_id):
                    values = columns[problem.columns].T
                    design = design_matrix(values, problem.centers, problem.spreads)
                    yield problem_id, design, columns[-1]


def _vector_to_batch(problem_id: int, vector: np.ndarray) -> pa.RecordBatch:
    positions = np.arange(len(vector))
    return pa.record_batch(
        {
            "problem": np.full_like(positions, problem_id),
            "position": positions,
            "value": vector,
        }
    )
