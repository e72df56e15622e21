"""Common interface for fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import decode_labels, probability, probability_name


class Classifier(Protocol):
    features: tuple[str, ...]
    class_names: tuple[str, ...]

    def score(self, records: DataFrame) -> DataFrame:
        """Score records. Feature columns are resolved by name and should hold finite numbers.

        Adds ``p_<class>`` for every class, plus the most likely class's label (``prediction``),
        name (``predicted``) and probability (``confidence``). Ties go to the lower label.
        Other columns pass through; a missing feature column raises an error. Records with null or
        non-finite values do not fail the job, but their scores are undefined.
        """


def with_scores(
    records: DataFrame,
    class_names: Sequence[str],
    probabilities: Sequence[Column],
    prediction: Column | None = None,
) -> DataFrame:
    """Add the output columns of ``Classifier.score``, given one probability per class."""
    class_probabilities = F.array(*[probability(name) for name in class_names])
    if prediction is None:
        prediction = (
            F.array_position(class_probabilities, F.array_max(class_probabilities)) - 1
        )
    probability_columns = dict(
        zip(map(probability_name, class_names), probabilities, strict=True)
    )
    return (
        records.withColumns(probability_columns)
        .withColumn("prediction", prediction.cast("int"))
        .withColumns(
            {
                "predicted": decode_labels("prediction", class_names),
                "confidence": F.get(class_probabilities, F.col("prediction")),
            }
        )
    )
