"""Parse and validate unlabeled input into the scoring schema: one finite column per feature.

Input arrives as ordered arrays, name-value pairs or form fields. All functions are row-wise
and support both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.features import (
    all_elements_finite,
    all_finite,
    feature_array,
    non_finite_feature_names,
    quoted,
    string_array,
)

PAIR_FIELDS = ("feature", "reading")


def parse_feature_arrays(
    df: DataFrame, array_column: str, features: Sequence[str]
) -> DataFrame:
    """Expand an array in model feature order into feature columns and add a ``fault`` column.

    ``fault`` is 'bad_length' if the array is null or has the wrong length, 'bad_value' if an
    element is null, NaN or infinite, and null for valid rows.
    """
    quoted_column = quoted(array_column)
    # Validate the array rather than the expanded columns. A single predicate over all of them
    # would make the optimizer infer a constraint for every subset of the columns.
    error_code = F.when(
        ~F.array_size(quoted_column).eqNullSafe(len(features)), "bad_length"
    ).when(~all_elements_finite(F.col(quoted_column)), "bad_value")
    return _expand_array_to_columns(
        df.withColumn("fault", error_code), array_column, features
    )


def parse_feature_pairs(
    df: DataFrame, pairs_column: str, features: Sequence[str]
) -> DataFrame:
    """Expand ``(feature, reading)`` pairs into feature columns, with null for missing features.

    Names must match exactly and unknown names are ignored. For duplicates, the last pair is used.
    """
    reversed_pairs = F.reverse(quoted(pairs_column))
    # Pass both arrays as arguments so they are built once per row, not per feature in a lambda.
    names, readings = (
        F.array_repeat(reversed_pairs[field], len(features)) for field in PAIR_FIELDS
    )
    positions = F.zip_with(names, string_array(features), F.array_position).cast(
        "array<int>"
    )
    ordered_values = F.zip_with(
        readings, positions, lambda values, pos: F.get(values, pos - 1)
    )
    return _expand_array_to_columns(
        df.withColumn(pairs_column, ordered_values), pairs_column, features
    )


def validate_feature_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``fault`` column set to 'bad_value' for rows with a non-finite feature."""
    return df.withColumn("fault", F.when(~all_finite(features), "bad_value"))


def get_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated_df.filter("fault IS NULL").drop("fault")


def get_rejected_records(
    validated_df: DataFrame, id_column: str, features: Sequence[str]
) -> DataFrame:
    """Return each invalid record's ID, its ``fault`` as ``status``, and any ``bad_features``."""
    status = F.col("fault").alias("status")
    return validated_df.filter("fault IS NOT NULL").select(
        id_column, status, bad_features(features)
    )


def bad_features(features: Sequence[str]) -> Column:
    """Return the non-finite feature names if ``fault`` is 'bad_value', otherwise null."""
    return F.when(
        F.col("fault") == "bad_value", non_finite_feature_names(features)
    ).alias("bad_features")


def align_features(
    records: DataFrame, id_column: str, features: Sequence[str]
) -> DataFrame:
    """Return each record's ``missing`` features and, if there are none, its ``measurements``."""
    return records.select(
        id_column,
        non_finite_feature_names(features).alias("missing"),
        F.when(all_finite(features), feature_array(features)).alias("measurements"),
    )


def _expand_array_to_columns(
    df: DataFrame, array_column: str, features: Sequence[str]
) -> DataFrame:
    quoted_column = quoted(array_column)
    exprs = [
        f"get({quoted_column}, {idx}) AS {quoted(name)}"
        for idx, name in enumerate(features)
    ]
    return df.selectExpr("*", *exprs).drop(array_column)
