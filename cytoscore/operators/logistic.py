"""Fit multiple standardized binary logistic regression models in a few shared passes over the data.

Spark ML's L-BFGS needs about a hundred passes per model on these strongly correlated features.
With a few dozen features the Hessian is small, so Newton's method is a better choice: tasks sum
gradients and Hessians, the solver converges to the exact minimum in about five passes, and all
models in a cross-validation or regularization search share those passes.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.features import select_for_arrow
from cytoscore.kernels import blocks
from cytoscore.kernels.newton import NewtonSearch
from cytoscore.models.linear import LinearModel
from cytoscore.operators.scaling import Moments, moments_by_part
from cytoscore.sources.workspace import cached, session_setting
from cytoscore.spec import TableSpec

ROWS_PER_TASK = 500_000

# Collect up to this many partial vectors directly; above that, aggregate them in Spark first.
MAX_COLLECTED_VECTORS = 256

# Each block is a single multi-megabyte row, so Spark's rows-per-batch limit does not help.
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 2**20


@dataclass(frozen=True)
class Candidate:
    """A model configuration: the features and data parts to train on (all parts by default).

    Fitting minimizes ``inverse_penalty * sum(log loss) + sum(weights^2) / 2``, with features
    standardized separately for each candidate.
    """

    features: Sequence[str]
    inverse_penalty: float = 1.0
    parts: Collection[Hashable] | None = None


@dataclass(frozen=True)
class LogisticFit:
    candidate: Candidate
    model: LinearModel
    n_rows: int
    objective: float


@dataclass(frozen=True)
class LogisticTrainer:
    """Fits models on cached training data. Create an instance with ``logistic_trainer``."""

    spec: TableSpec
    packed: DataFrame
    n_tasks: int
    moments: Mapping[Hashable, Moments]

    def fit(self, candidates: Sequence[Candidate]) -> list[LogisticFit]:
        """Fit all candidates together, scaling each using only its own training rows."""
        problems = dict(enumerate(map(self._problem, candidates)))
        row_counts = [
            sum(self.moments[part].n for part in p.parts) for p in problems.values()
        ]
        solvers = {
            idx: NewtonSearch(
                initial_guess, row_counts[idx], problems[idx].inverse_penalty
            )
            for idx, initial_guess in self._starts(problems).items()
        }
        while trial_coefs := {
            idx: s.coefficients for idx, s in solvers.items() if not s.done
        }:
            active_problems = {idx: problems[idx] for idx in trial_coefs}
            partition_fn = partial(blocks.sum_loss_terms, active_problems, trial_coefs)
            loss_terms = self._sum_over_tasks(partition_fn, len(active_problems))
            for idx in active_problems:
                solvers[idx].advance(loss_terms[idx])
        models = [
            self._model(problems[idx], s.coefficients) for idx, s in solvers.items()
        ]
        objectives = [solver.objective for solver in solvers.values()]
        return list(map(LogisticFit, candidates, models, row_counts, objectives))

    def _problem(self, candidate: Candidate) -> blocks.FitProblem:
        parts = frozenset(self.moments)
        if candidate.parts is not None:
            parts = parts.intersection(candidate.parts)
        moments = (
            Moments.pooled([self.moments[part] for part in parts]) if parts else None
        )
        if moments is None or not moments.varies[-1]:
            raise ValueError("a logistic model needs training rows of both classes")
        columns = [self.spec.features.index(name) for name in candidate.features]
        centers = moments.centers[columns]
        scales = moments.spreads[columns]
        if not np.isfinite([moments.mean[columns], scales]).all():
            raise ValueError(
                "training rows must hold finite features of a finite variance"
            )
        return blocks.FitProblem(
            parts, columns, centers, scales, candidate.inverse_penalty
        )

    def _starts(
        self, problems: Mapping[int, blocks.FitProblem]
    ) -> dict[int, np.ndarray]:
        guess_sums = self._sum_over_tasks(
            partial(blocks.first_guesses, problems), len(problems)
        )
        zeros = {
            idx: np.zeros(len(problem.columns) + 1) for idx, problem in problems.items()
        }
        return zeros | {
            idx: total[:-1] / total[-1] for idx, total in guess_sums.items()
        }

    def _sum_over_tasks(
        self, partition_fn: Callable, n_problems: int
    ) -> dict[int, np.ndarray]:
        vectors = self.packed.mapInArrow(partition_fn, blocks.VECTOR_DDL)
        if self.n_tasks * n_problems > MAX_COLLECTED_VECTORS:
            vectors = vectors.groupBy("problem", "position").sum("value")
        with session_setting(
            vectors.sparkSession, ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES
        ):
            problem, position, value = (
                column.to_numpy() for column in vectors.toArrow().columns
            )
        return {
            int(idx): np.bincount(position[problem == idx], value[problem == idx])
            for idx in np.unique(problem)
        }

    def _model(
        self, problem: blocks.FitProblem, coefficients: np.ndarray
    ) -> LinearModel:
        return LinearModel(
            tuple(self.spec.features[idx] for idx in problem.columns),
            self.spec.class_names,
            centers=tuple(problem.centers.tolist()),
            spreads=tuple(problem.spreads.tolist()),
            weights=tuple(coefficients[:-1].tolist()),
            intercept=float(coefficients[-1]),
        )


@contextmanager
def logistic_trainer(
    rows: DataFrame, spec: TableSpec, part_column: str | None = None
) -> Iterator[LogisticTrainer]:
    """Cache the training data and yield a reusable trainer. The input is scanned twice.

    ``part_column`` is a non-null, low-cardinality column, such as a fold ID, that candidates use
    to select their training rows.
    """
    spec.require_two_classes()
    rows = rows.withColumn(
        "_part", F.lit(0) if part_column is None else F.col(part_column)
    )
    columns = [*spec.features, spec.label_column]
    moments = moments_by_part(rows, columns, F.col("_part"))
    numeric_df = select_for_arrow(rows, "_part", *columns)
    # Spark coalesces partitions by locality rather than size, which can cause heavy skew.
    # Only coalesce when a single task could handle all the rows.
    if sum(stats.n for stats in moments.values()) <= ROWS_PER_TASK:
        numeric_df = numeric_df.coalesce(
            rows.sparkSession.sparkContext.defaultParallelism
        )
    _, part_type = numeric_df.dtypes[0]
    packed_df = numeric_df.mapInArrow(
        blocks.pack, f"part {part_type}, n_rows bigint, block binary"
    )
    with cached(packed_df):
        yield LogisticTrainer(
            spec, packed_df, packed_df.rdd.getNumPartitions(), moments
        )


def fit_candidates(
    rows: DataFrame,
    spec: TableSpec,
    candidates: Sequence[Candidate],
    part_column: str | None = None,
) -> list[LogisticFit]:
    """Fit one batch of candidates. See ``logistic_trainer``."""
    with logistic_trainer(rows, spec, part_column) as trainer:
        return trainer.fit(candidates)


def fit_logistic(
    train: DataFrame, spec: TableSpec, inverse_penalty: float = 1.0
) -> LogisticFit:
    """Fit a scaler and a regularized logistic regression model on all rows of ``train``."""
    return fit_candidates(train, spec, [Candidate(spec.features, inverse_penalty)])[0]
