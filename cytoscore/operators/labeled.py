"""Extract valid samples from a raw labelled table and select subsets of rows and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import actual_class_name
from cytoscore.functions.features import (
    all_finite,
    count_non_finite,
    feature_array,
    is_finite,
    quoted,
    require_columns,
)
from cytoscore.operators.keys import deduplicate_by_id, filter_by_ids
from cytoscore.operators.ordering import get_top_n_rows
from cytoscore.spec import TableSpec


def has_known_label(spec: TableSpec) -> Column:
    label = F.col(spec.label_column)
    return label.isNotNull() & label.isin(spec.labels)


def is_valid_row(spec: TableSpec) -> Column:
    """Return whether a row has a known label and only finite features. The result is never null."""
    return has_known_label(spec) & all_finite(spec.features)


def select_valid_rows(
    raw_df: DataFrame, spec: TableSpec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the id, label, ``extra_columns`` and features (cast to double) from valid rows.

    Duplicates are not removed.
    """
    require_columns(
        raw_df, [spec.id_column, spec.label_column, *spec.features, *extra_columns]
    )
    source_types = dict(raw_df.dtypes)

    def cast_if_needed(name: str, dtype: str) -> str:
        return (
            quoted(name)
            if source_types[name] == dtype
            else f"{dtype}({quoted(name)}) AS {quoted(name)}"
        )

    return raw_df.filter(is_valid_row(spec)).selectExpr(
        quoted(spec.id_column),
        cast_if_needed(spec.label_column, "int"),
        *map(quoted, extra_columns),
        *[cast_if_needed(name, "double") for name in spec.features],
    )


def build_labeled_table(
    raw_df: DataFrame, spec: TableSpec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows deduplicated by id, the input to all profiling and training."""
    return deduplicate_by_id(
        select_valid_rows(raw_df, spec, extra_columns), spec.id_column
    )


def with_validation_status(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``bad_measurements``, ``class_name`` and a ``status`` explaining why a row is invalid."""
    status = (
        F.when(~has_known_label(spec), "bad_label")
        .when(F.col("bad_measurements") > 0, "bad_measurement")
        .otherwise("ok")
    )
    with_counts_df = raw_df.withColumn(
        "bad_measurements", count_non_finite(spec.features)
    )
    return with_counts_df.withColumns(
        {"status": status, "class_name": actual_class_name(spec)}
    )


def select_feature_subset(samples_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the id, the feature subset in ``spec`` and a readable ``class_name``."""
    return samples_df.select(
        spec.id_column,
        *map(quoted, spec.features),
        actual_class_name(spec).alias("class_name"),
    )


def filter_class(df: DataFrame, spec: TableSpec, name_or_code: str | int) -> DataFrame:
    """Filter to a single class. On a raw table, the predicate is pushed down to the file scan."""
    return df.filter(F.col(spec.label_column) == spec.label_of(name_or_code))


def lookup_samples_by_id(
    raw_df: DataFrame, spec: TableSpec, ids_df: DataFrame
) -> DataFrame:
    """Return a ``found`` flag, class name and finite measurements for each distinct id."""
    measurements = F.transform(
        feature_array(spec.features), lambda x: F.when(is_finite(x), x)
    )
    matched_df = filter_by_ids(raw_df, ids_df, spec.id_column).select(
        spec.id_column,
        actual_class_name(spec).alias("class_name"),
        measurements.alias("measurements"),
    )
    joined_df = (
        ids_df.select(spec.id_column)
        .distinct()
        .join(matched_df, spec.id_column, "left")
    )
    return joined_df.select(
        spec.id_column,
        F.col("measurements").isNotNull().alias("found"),
        "class_name",
        "measurements",
    )


def get_rows_at_positions(
    df: DataFrame, spec: TableSpec, positions: Sequence[int]
) -> DataFrame:
    """Return the samples at the given zero-based positions in ascending id order, with ``row_no``.

    Intended for a few positions near the start. The input may contain duplicates, and the full
    table is never shuffled. Top-k queries over the ids find the highest id needed, usually in one
    pass, and only rows up to that id are fetched.
    """
    key = F.col(spec.id_column)
    n_rows = max(positions) + 1
    lowest_ids = []
    while len(lowest_ids) < n_rows:
        remaining_df = df.filter(
            key > lowest_ids[-1] if lowest_ids else key.isNotNull()
        )
        batch_ids = [
            value
            for (value,) in remaining_df.select(key)
            .orderBy(key)
            .limit(2 * n_rows)
            .collect()
        ]
        lowest_ids += dict.fromkeys(batch_ids)
        if len(batch_ids) < 2 * n_rows:
            break
    candidates_df = (
        df.filter(key <= lowest_ids[:n_rows][-1]) if lowest_ids else df.limit(0)
    )
    top_n_df = get_top_n_rows(
        deduplicate_by_id(candidates_df, spec.id_column),
        [spec.id_column],
        n_rows,
        "row_no",
    )
    indexed_df = top_n_df.withColumn("row_no", F.col("row_no") - 1)
    return indexed_df.filter(F.col("row_no").isin(list(positions)))


def get_class_exemplars(valid_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the valid row with the lowest id in each class as an example.

    Duplicates do not affect the result.
    """
    key = quoted(spec.id_column)
    features = list(map(quoted, spec.features))
    agg_exprs = [
        F.expr(f"min_by({name}, {key}) AS {name}") for name in (key, *features)
    ]
    exemplars_df = valid_df.groupBy(spec.label_column).agg(*agg_exprs)
    return exemplars_df.select(
        actual_class_name(spec).alias("class_name"), key, *features
    )
