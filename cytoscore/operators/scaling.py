"""Standardize features to z-scores using statistics from the training set only."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.features import double_sql, quoted
from cytoscore.operators.profiling import summarize_features
from cytoscore.operators.splitting import Split


@dataclass(frozen=True)
class Moments:
    """Row count and per-column minimum, maximum, mean and population variance."""

    n: int
    lowest: np.ndarray
    highest: np.ndarray
    mean: np.ndarray
    variance: np.ndarray

    @property
    def varies(self) -> np.ndarray:
        """Mask of non-constant columns. Checks min and max, as variance can have rounding error."""
        return (self.lowest < self.highest) & (self.variance > 0)

    @property
    def centers(self) -> np.ndarray:
        return np.where(self.varies, self.mean, self.lowest)

    @property
    def spreads(self) -> np.ndarray:
        """The population standard deviation, or 1 for a constant column."""
        return np.where(self.varies, np.sqrt(self.variance), 1.0)

    @classmethod
    def pooled(cls, parts: Sequence[Moments]) -> Moments:
        """Combine the moments of several disjoint sets of rows."""
        row_counts = [part.n for part in parts]
        mean = np.average([part.mean for part in parts], axis=0, weights=row_counts)
        variance_terms = [part.variance + (part.mean - mean) ** 2 for part in parts]
        return cls(
            sum(row_counts),
            np.min([part.lowest for part in parts], axis=0),
            np.max([part.highest for part in parts], axis=0),
            mean,
            np.average(variance_terms, axis=0, weights=row_counts),
        )


def moments_by_part(
    rows: DataFrame, columns: Sequence[str], part: Column
) -> dict[Hashable, Moments]:
    """Compute moments for each value of the low-cardinality ``part`` column in a single pass."""
    summary = summarize_features(rows.withColumn("_part", part), columns, ["_part"])
    stat_names = ["lowest", "highest", "average", "std_pop"]
    stats_by_part = defaultdict(lambda: np.empty((len(stat_names), len(columns))))
    for key, n, idx, *values in summary.select(
        "_part", "n", "feature_no", *stat_names
    ).collect():
        stats_by_part[key, n][:, idx] = values
    return {
        key: Moments(n, min_values, max_values, mean, std**2)
        for (key, n), (min_values, max_values, mean, std) in stats_by_part.items()
    }


def standardize(split: Split) -> DataFrame:
    """Add ``z``, an array of z-scores in model feature order, to both training and test rows."""
    if not split.n_train:
        raise ValueError("there are no training rows to take the scaling from")
    features = split.spec.features
    (moments,) = moments_by_part(split.train, features, F.lit(0)).values()
    z_score_exprs = [
        f"({quoted(name)} - {double_sql(center)}) / {double_sql(scale)}"
        for name, center, scale in zip(
            features, moments.centers, moments.spreads, strict=True
        )
    ]
    return split.rows.withColumn("z", F.expr(f"array({', '.join(z_score_exprs)})"))
