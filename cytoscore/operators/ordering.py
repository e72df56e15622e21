"""Running totals and row numbers for groups that are too large for one task.

A window partitioned by class, feature or lab would send a whole group to one task. Instead, each
group is split into ordered range buckets. The window runs within each bucket, and the totals of
preceding buckets are joined in from a small offsets table. Rows are shuffled once and never cached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

RANGE_BUCKETS_PER_PARTITION = 2
SAMPLED_ROWS_PER_BUCKET = 16
SAMPLE_SEED = 0


def add_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sum_columns: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Add an inclusive ``running_<column>`` and a per-group ``total_<column>`` for ``sum_columns``.

    The ``order`` columns sort ascending and together must be unique within a group. Nulls are
    treated as ordinary values. ``slices`` is a bucket expression that must be evenly distributed
    and non-decreasing in sort order. If omitted, it is derived with ``assign_range_bucket``, which
    evaluates ``df`` two more times.
    """
    if slices is None:
        slices = assign_range_bucket(sample_for_range_bounds(df), [*groups, *order])
    can_reuse_shuffle = set(df.columns) <= {*groups, *order, *sum_columns}
    df = df.withColumn("_key", F.struct(*groups, slices.alias("_slice")))
    if can_reuse_shuffle:
        # The window and the offsets read the same columns, so Spark reuses the shuffle for both.
        df = df.repartition("_key")

    bucket_window = Window.partitionBy("_key").orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = {
        f"running_{name}": F.sum(name).over(running_window) for name in sum_columns
    }
    running_sums = {
        name: F.col(name) + local_sum for name, local_sum in local_sums.items()
    }
    return (
        df.join(_compute_bucket_offsets(df, groups, order, sum_columns), "_key")
        .withColumns(running_sums)
        .drop("_key")
    )


def add_row_numbers(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    name: str,
    slices: Column | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. See ``add_running_totals``."""
    ones_df = df.withColumn("_one", F.lit(1))
    numbered_df = add_running_totals(ones_df, groups, order, ["_one"], slices)
    return numbered_df.withColumnRenamed("running__one", name).drop(
        "_one", "total__one"
    )


def sample_for_range_bounds(df: DataFrame) -> DataFrame:
    """Draw a random sample large enough for ``assign_range_bucket``, regardless of input size."""
    sample_size = SAMPLED_ROWS_PER_BUCKET * _get_num_range_buckets(df.sparkSession)
    return df.sample(min(1.0, sample_size / max(df.count(), 1)), SAMPLE_SEED)


def assign_range_bucket(sample_df: DataFrame, columns: Sequence[str]) -> Column:
    """Return each row's range bucket, using bounds that split the sample evenly by ``columns``.

    The bounds are literals, so a recomputed partition gets the same buckets. The sample affects
    only bucket balance, never results, so it can be drawn before an expensive step such as scoring.
    """
    keys = sample_df.select(F.struct(*columns).alias("key"))
    n_buckets = _get_num_range_buckets(sample_df.sparkSession)
    sampled_keys = keys.orderBy(F.xxhash64("key")).limit(
        SAMPLED_ROWS_PER_BUCKET * n_buckets
    )
    sorted_keys = [
        key for (key,) in sampled_keys.orderBy("key").select(F.to_json("key")).collect()
    ]
    bound_keys = sorted_keys[:: max(1, len(sorted_keys) // n_buckets)]
    bounds = F.from_json(
        F.lit(f"[{','.join(bound_keys)}]"), ArrayType(keys.schema["key"].dataType)
    )
    steps = [2**power for power in range(len(bound_keys).bit_length(), -1, -1)]

    def advance_binary_search(position: Column, step: Column) -> Column:
        reaches_bound = F.get(bounds, position + step - 1) <= F.struct(*columns)
        return F.when(reaches_bound, position + step).otherwise(position)

    return F.aggregate(F.lit(steps), F.lit(0), advance_binary_search)


def get_top_n_rows(
    df: DataFrame, order: Sequence[Column | str], n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Each task emits at most ``n`` rows."""
    return df.orderBy(*order).limit(n).withColumn(name, global_row_number(*order))


def global_row_number(*order: Column | str) -> Column:
    """Return a global 1-based row number. Use only on small results, e.g. one row per feature."""
    return F.row_number().over(Window.orderBy(*order))


def _get_num_range_buckets(spark: SparkSession) -> int:
    return RANGE_BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def _compute_bucket_offsets(
    bucketed_df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Compute each bucket's starting offsets and the totals of its group."""
    group_window = Window.partitionBy(*[F.col("_key")[name] for name in groups])
    preceding_window = group_window.orderBy("_first").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_totals = bucketed_df.groupBy("_key").agg(
        F.min(F.struct(*groups, *order, *sum_columns)).alias("_first"),
        *[F.sum(name).alias(name) for name in sum_columns],
    )
    return bucket_totals.select(
        "_key",
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in sum_columns
        ],
        *[
            F.sum(name).over(group_window).alias(f"total_{name}")
            for name in sum_columns
        ],
    )
