"""Binary logistic regression model with built-in feature scaling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.features import double_sql, quoted, require_columns
from cytoscore.functions.metrics import sigmoid
from cytoscore.models.classifier import with_scores
from cytoscore.sources.schemas import SAVED_LINEAR
from cytoscore.sources.tables import create_literal_table, read_table

# Schema for storing all parameters of a linear model in a single row.
PARAMETER_DDL = "centers array<double>, spreads array<double>, weights array<double>, intercept double"


@dataclass(frozen=True)
class LinearModel:
    """Linear classifier with margin = intercept + sum of weight * (value - center) / spread.

    Weights are in z-score units. Predicts class 1 if the margin is positive, otherwise class 0.
    """

    features: tuple[str, ...]
    class_names: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]
    weights: tuple[float, ...]
    intercept: float

    def __post_init__(self) -> None:
        if (
            not len(self.features)
            == len(self.centers)
            == len(self.spreads)
            == len(self.weights)
        ):
            raise ValueError(
                "a linear model needs one center, spread and weight per feature"
            )
        values = (*self.centers, *self.spreads, *self.weights, self.intercept)
        if any(value is None or not math.isfinite(value) for value in values):
            raise ValueError("a linear model must consist of finite numbers")
        if min(self.spreads) <= 0:
            raise ValueError("a linear model's spreads must be positive")

    @property
    def terms(self) -> list[tuple[str, float, float, float]]:
        """Name, center, spread and weight of each feature."""
        return list(
            zip(self.features, self.centers, self.spreads, self.weights, strict=True)
        )

    @property
    def weight_of(self) -> Mapping[str, float]:
        return dict(zip(self.features, self.weights, strict=True))

    @property
    def parameters(self) -> tuple:
        """Model parameters in ``PARAMETER_DDL`` column order."""
        return self.centers, self.spreads, self.weights, self.intercept

    def score(self, records: DataFrame) -> DataFrame:
        """Score records as in ``Classifier.score``, and also add a ``margin`` column."""
        require_columns(records, self.features, "the table to score")
        return _score_margin(records, self.margin(), self.class_names)

    def margin(self) -> Column:
        """Build a single margin expression, folding each feature's constants to keep it short."""
        terms = " + ".join(
            f"({quoted(name)} - {double_sql(center)}) * {double_sql(weight / spread)}"
            for name, center, spread, weight in self.terms
        )
        return F.expr(f"{double_sql(self.intercept)} + ({terms})")

    def contributions(self) -> Column:
        """Return each feature's contribution to the margin, as an array in feature order."""
        terms = ", ".join(
            f"{double_sql(weight)} * ({quoted(name)} - {double_sql(center)}) / {double_sql(spread)}"
            for name, center, spread, weight in self.terms
        )
        return F.expr(f"array({terms})")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, using the ``SAVED_LINEAR`` schema."""
        rows = [(i, *term, self.intercept) for i, term in enumerate(self.terms)]
        return create_literal_table(spark, rows, SAVED_LINEAR.ddl)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[str],
        class_names: Sequence[str],
    ) -> LinearModel:
        """Load a saved model, which must contain exactly ``features`` in the same order."""
        table = read_table(spark, path, SAVED_LINEAR)
        rows = table.orderBy("feature_no").limit(len(features) + 1).collect()
        saved_features = [row.feature for row in rows]
        if saved_features != list(features):
            missing = [name for name in features if name not in saved_features]
            reason = (
                f"lacks {', '.join(missing)}"
                if missing
                else "has extra or reordered features"
            )
            raise ValueError(f"the linear model at {path} {reason}")
        return cls(
            tuple(features),
            tuple(class_names),
            centers=tuple(row.center for row in rows),
            spreads=tuple(row.spread for row in rows),
            weights=tuple(row.weight for row in rows),
            intercept=rows[0].intercept,
        )


def to_raw_units(models: DataFrame) -> DataFrame:
    """Convert each row's ``PARAMETER_DDL`` columns to ``slopes`` and an ``offset`` in raw units.

    Three array lookups per feature would make the generated scoring method too large for the JVM
    to JIT-compile, and therefore many times slower than with one lookup.
    """
    slopes = F.zip_with("weights", "spreads", lambda weight, spread: weight / spread)
    centering_terms = F.zip_with(
        "slopes", "centers", lambda slope, center: slope * center
    )
    offset = F.aggregate(
        centering_terms, F.col("intercept"), lambda acc, term: acc - term
    )
    converted = models.withColumn("slopes", slopes).withColumn("offset", offset)
    return converted.drop("centers", "spreads", "weights", "intercept")


def score_with_joined_model(
    records: DataFrame, features: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Score each record using the ``to_raw_units`` model columns already joined to it.

    A single expression handles any number of models, such as one per fold or one per lab.
    """
    terms = " + ".join(
        f"get(slopes, {i}) * {quoted(name)}" for i, name in enumerate(features)
    )
    return _score_margin(records, F.expr(f"`offset` + ({terms})"), class_names)


def _score_margin(
    records: DataFrame, margin: Column, class_names: Sequence[str]
) -> DataFrame:
    margin_column = F.col("margin")
    return with_scores(
        records.withColumn("margin", margin),
        class_names,
        [sigmoid(-margin_column), sigmoid(margin_column)],
        prediction=margin_column > 0,
    )
