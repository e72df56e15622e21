"""Column expressions for class labels and predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from cytoscore.functions.features import quoted, string_array
from cytoscore.spec import TableSpec


def decode_labels(label: Column | str, class_names: Sequence[str]) -> Column:
    """Map a label code to its class name, or to null if the code is null or unknown."""
    return F.get(
        string_array(class_names), F.col(label) if isinstance(label, str) else label
    )


def actual_class_name(spec: TableSpec) -> Column:
    """Return the ground-truth class name of a labelled row."""
    return decode_labels(spec.label_column, spec.class_names)


def probability_name(class_name: str) -> str:
    """Return the name of the predicted probability column for a class."""
    return f"p_{class_name}"


def probability(class_name: str) -> Column:
    return F.col(quoted(probability_name(class_name)))


def is_critical(spec: TableSpec) -> Column:
    """Check whether the ground-truth label is the critical class."""
    return F.col(spec.label_column) == spec.critical_label


def needs_review(critical_label: int) -> Column:
    """Check whether the prediction is the critical class."""
    return F.col("prediction") == critical_label


def is_correct(spec: TableSpec) -> Column:
    """Check whether the prediction matches the label; null for unlabelled rows."""
    return F.col("prediction") == F.col(spec.label_column)


def outcome(spec: TableSpec) -> Column:
    """Return 'CORRECT' or 'WRONG' for a scored row; null for unlabelled rows."""
    return F.when(is_correct(spec), "CORRECT").when(~is_correct(spec), "WRONG")
