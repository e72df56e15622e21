"""Fit one logistic regression model per group, for any number of groups of any size.

Each small group is fitted within a single task. Large groups stay distributed across the cluster
and share Newton iterations over the data. Both strategies converge to the same minimum.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Mapping
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoscore.functions.classes import is_correct
from cytoscore.functions.features import quoted, select_for_arrow
from cytoscore.functions.metrics import share
from cytoscore.kernels.arrays import to_matrix
from cytoscore.kernels.newton import design_matrix, minimise
from cytoscore.models.linear import PARAMETER_DDL, to_raw_units, score_with_joined_model
from cytoscore.operators.keys import BYTES_PER_ID, join_on_skewed_key
from cytoscore.operators.logistic import ROWS_PER_TASK, Candidate, fit_candidates
from cytoscore.operators.splitting import Split
from cytoscore.sources.tables import create_literal_table
from cytoscore.sources.workspace import cached, checkpoint_rows

# About 5 MB with 30 features.
MAX_ROWS_PER_TASK = 20_000

# Fit large groups in batches to limit the data sent to and collected from executors per iteration.
GROUPS_PER_BATCH = 512


def fit_group_models(
    split: Split, group_column: str, max_rows_per_task: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Scale features, then fit and evaluate a model for each non-null value of ``group_column``.

    Returns ``n_train``, ``n_test``, ``objective``, the model's ``PARAMETER_DDL`` columns and
    ``test_accuracy``. Only the counts are populated for groups missing a class in training.
    """
    spec, is_train = split.spec, ~F.col("is_test")
    spec.require_two_classes()
    training_label = F.when(is_train, F.col(spec.label_column))
    group_stats_df = checkpoint_rows(
        split.rows.where(F.col(group_column).isNotNull())
        # Aliasing creates a new attribute, avoiding ambiguous column references in later joins.
        .groupBy(F.col(group_column).alias(group_column)).agg(
            F.count_if(is_train).alias("n_train"),
            F.count_if("is_test").alias("n_test"),
            (F.min(training_label) < F.max(training_label)).alias("trainable"),
        )
    )
    is_small = F.col("n_train") <= max_rows_per_task
    small_groups_df = group_stats_df.where(F.col("trainable") & is_small).select(
        group_column
    )
    large_groups_df = group_stats_df.where(F.col("trainable") & ~is_small).select(
        group_column, "n_train"
    )
    batches = map(dict, batched(large_groups_df.toLocalIterator(), GROUPS_PER_BATCH))
    large_model_dfs = [
        _fit_large_groups(split, group_column, group_sizes) for group_sizes in batches
    ]
    models_df = checkpoint_rows(
        reduce(
            DataFrame.union,
            large_model_dfs,
            _fit_small_groups(split, group_column, small_groups_df),
        )
    )

    model_bytes = 8 * len(spec.features) + 3 * BYTES_PER_ID
    joined_df = join_on_skewed_key(
        split.test, to_raw_units(models_df), group_column, spec.id_column, model_bytes
    )
    accuracy_df = (
        score_with_joined_model(joined_df, spec.features, spec.class_names)
        .groupBy(group_column)
        .agg(share(is_correct(spec)).alias("test_accuracy"))
    )
    return (
        group_stats_df.drop("trainable")
        .join(models_df, group_column, "left")
        .join(accuracy_df, group_column, "left")
    )


def repartition_by_salted_group(
    split: Split,
    group_column: str,
    group_sizes: Mapping[Hashable, int],
    piece_rows: int = ROWS_PER_TASK // 4,
) -> DataFrame:
    """Repartition the given groups' training rows so each task processes only a few groups.

    Each group is salted into buckets of about ``piece_rows`` rows, and each bucket is assigned to
    one partition. Sorting keeps a group's rows contiguous so they pack into a few large blocks.
    """
    salt_counts = {
        key: math.ceil(size / piece_rows) for key, size in group_sizes.items()
    }
    n_salts = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )[F.col(group_column)]
    salt = F.pmod(F.xxhash64(split.spec.id_column), n_salts)
    parallelism = split.rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(sum(group_sizes.values()) / piece_rows),
        min(parallelism, len(group_sizes)),
    )
    train_df = split.train.where(F.col(group_column).isin(list(group_sizes)))
    return train_df.repartition(
        n_partitions, F.col(group_column), salt
    ).sortWithinPartitions(group_column)


def _model_ddl(split: Split, group_column: str) -> str:
    key_type = split.rows.schema[group_column].dataType.simpleString()
    return f"{quoted(group_column)} {key_type}, objective double, {PARAMETER_DDL}"


def _fit_small_groups(split: Split, group_column: str, keys_df: DataFrame) -> DataFrame:
    spec = split.spec
    inverse_penalty = split.settings.inverse_penalty
    schema = StructType.fromDDL(_model_ddl(split, group_column))
    arrow_schema = to_arrow_schema(schema)

    def fit_group(table: pa.Table) -> pa.Table:
        key, labels, *feature_columns = table.columns
        values = to_matrix(feature_columns)
        has_variance = np.ptp(values, axis=0) > 0
        means = np.where(has_variance, values.mean(axis=0), values[0])
        scales = np.where(has_variance, values.std(axis=0), 1.0)
        design = design_matrix(values, means, scales)
        solution = minimise(design, labels.to_numpy(), inverse_penalty)
        *weights, intercept = solution.coefficients
        row = (key[0].as_py(), solution.objective, means, scales, weights, intercept)
        return pa.table([[value] for value in row], schema=arrow_schema)

    train_df = join_on_skewed_key(
        split.train, keys_df, group_column, spec.id_column, BYTES_PER_ID
    )
    arrow_input_df = select_for_arrow(
        train_df, group_column, spec.label_column, *spec.features
    )
    return arrow_input_df.groupBy(arrow_input_df.columns[0]).applyInArrow(
        fit_group, schema
    )


def _fit_large_groups(
    split: Split, group_column: str, group_sizes: Mapping[Hashable, int]
) -> DataFrame:
    spec = split.spec
    inverse_penalty = split.settings.inverse_penalty
    candidates = [
        Candidate(spec.features, inverse_penalty, [key]) for key in group_sizes
    ]
    with cached(
        repartition_by_salted_group(split, group_column, group_sizes)
    ) as train_df:
        fits = fit_candidates(train_df, spec, candidates, group_column)
    rows = [
        (key, fit.objective, *fit.model.parameters)
        for key, fit in zip(group_sizes, fits, strict=True)
    ]
    return checkpoint_rows(
        create_literal_table(
            split.rows.sparkSession, rows, _model_ddl(split, group_column)
        )
    )
