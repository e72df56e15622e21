"""Metric expressions shared by the profiles and the evaluation reports."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytoscore.functions.classes import probability
from cytoscore.spec import TableSpec

# A model is overfitting if training accuracy exceeds test accuracy by at least this much.
OVERFIT_GAP_THRESHOLD = 0.05


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share(condition: Column) -> Column:
    """Aggregate to the fraction of rows where ``condition`` is true, ignoring nulls."""
    return F.avg(condition.cast("double"))


def zero_if_constant(deviation: Column, min_value: Column, max_value: Column) -> Column:
    """Zero the deviation of a constant column to remove rounding error, preserving nulls."""
    return deviation * (min_value < max_value).cast("int")


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def log_loss(spec: TableSpec) -> Column:
    """Return the negative natural log of the probability predicted for a row's true class."""
    probabilities = F.array(*[probability(name) for name in spec.class_names])
    return -F.log(
        F.greatest(
            F.get(probabilities, F.col(spec.label_column)), F.lit(sys.float_info.min)
        )
    )


def overfit_verdict(gap: Column) -> Column:
    """Classify the signed accuracy gap (training minus test) as 'healthy' or 'warning'."""
    return F.when(gap < OVERFIT_GAP_THRESHOLD, "healthy").when(
        gap >= OVERFIT_GAP_THRESHOLD, "warning"
    )
