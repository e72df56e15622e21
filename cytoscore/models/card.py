"""Metrics and feature statistics saved with a model, so consumers do not need the training data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cytoscore.sources.tables import create_literal_table


@dataclass(frozen=True)
class FeatureRange:
    lowest: float
    highest: float
    average: float


@dataclass(frozen=True)
class ModelCard:
    """Test metrics and feature statistics for a model.

    ``confusion[actual][predicted]`` counts test rows; ``ranges`` cover the full dataset.
    """

    n_train: int
    accuracy: float
    confusion: list[list[int]]
    importances: dict[str, float]
    ranges: dict[str, FeatureRange]

    @property
    def n_test(self) -> int:
        return sum(map(sum, self.confusion))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, with the test metrics repeated on each row."""
        metrics = (
            self.n_test,
            [n for row in self.confusion for n in row],
            self.accuracy,
        )
        rows = [
            (
                name,
                stats.lowest,
                stats.highest,
                stats.average,
                self.importances[name],
                *metrics,
            )
            for name, stats in self.ranges.items()
        ]
        return create_literal_table(
            spark,
            rows,
            "feature string, lowest double, highest double, average double, importance double, "
            "n_test bigint, confusion array<bigint>, accuracy double",
        )
