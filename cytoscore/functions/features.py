"""Column expressions for features.

Expressions that span every feature are built as one SQL string. This takes a single JVM call,
whereas the Column API would make several per feature.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling spaces, dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(number: float) -> str:
    """Format a double as a SQL expression without losing precision."""
    return f"double('{float(number)!r}')"


def require_columns(
    df: DataFrame, names: Iterable[str], description: str = "the table"
) -> None:
    """Raise ``ValueError`` listing any required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"{description} lacks required columns: {', '.join(missing)}")


def select_for_arrow(df: DataFrame, *names: str) -> DataFrame:
    """Select columns for an Arrow function that reads them by position.

    Arrow functions cannot take names containing dots, so non-identifier names are aliased. Others
    are unchanged, because each aliased column in a wide predicate can double the optimizer's work.
    """
    return df.selectExpr(
        *[
            (
                quoted(name)
                if name.isidentifier()
                else f"{quoted(name)} AS _column_{index}"
            )
            for index, name in enumerate(names)
        ]
    )


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def all_finite(features: Sequence[str]) -> Column:
    """Check whether all feature columns are finite. The result is never null."""
    return F.expr(" AND ".join(_is_finite_sql(name) for name in features))


def all_elements_finite(values: Column) -> Column:
    """Check whether an array is non-empty with only finite elements. The result is never null."""
    # Without a match, array_contains returns false only if no element is null. array_max returns
    # NaN if any element is NaN.
    is_bounded = ~F.array_contains(values, float("-inf")) & (
        F.array_max(values) < float("inf")
    )
    return F.coalesce(is_bounded, F.lit(False))


def count_non_finite(features: Sequence[str]) -> Column:
    """Count the feature columns that are null, NaN or infinite."""
    return F.expr(" + ".join(f"int(NOT {_is_finite_sql(name)})" for name in features))


def non_finite_feature_names(features: Sequence[str]) -> Column:
    """Return the names of the feature columns that are null, NaN or infinite, in model order."""
    invalid_names = F.zip_with(
        feature_array(features),
        string_array(features),
        lambda value, name: F.when(~is_finite(value), name),
    )
    return F.array_compact(invalid_names)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array, in model order."""
    return F.expr(f"array({', '.join(map(quoted, features))})")


def double_array(numbers: Iterable[float]) -> Column:
    """Build a literal array of doubles."""
    return F.expr(f"array({', '.join(map(double_sql, numbers))})")


def string_array(names: Iterable[str]) -> Column:
    """Build a literal array of strings."""
    return F.lit(list(names))


def feature_name(features: Sequence[str]) -> Column:
    """Map the zero-based ``feature_no`` column to a ``feature`` name column."""
    return F.get(string_array(features), F.col("feature_no")).alias("feature")


def unpivot_features(features: Sequence[str]) -> Column:
    """Explode the feature columns into one ``(feature_no, value)`` row per feature.

    Grouping by position keeps generated code small regardless of table width, and partial
    aggregation combines the extra rows before any shuffle.
    """
    return F.posexplode(feature_array(features)).alias("feature_no", "value")


def _is_finite_sql(name: str) -> str:
    return (
        f"({quoted(name)} IS NOT NULL AND abs(double({quoted(name)})) < double('inf'))"
    )
