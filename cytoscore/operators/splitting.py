"""Exact, deterministic, stratified train/test splits and cross-validation folds.

Samples are ranked within each class by the MD5 hash of the seed and sample id, and those with the
lowest hashes form the test set. The result depends only on the seed and the set of samples.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import reduce
from itertools import accumulate, pairwise
from operator import or_, sub

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import is_critical
from cytoscore.functions.features import feature_name, string_array, unpivot_features
from cytoscore.functions.metrics import zero_if_constant
from cytoscore.operators.ordering import add_row_numbers
from cytoscore.sources.workspace import cached, scale_shuffle_partitions
from cytoscore.spec import DEFAULT_SETTINGS, Settings, TableSpec

# The ``fold`` value assigned to test rows.
TEST_FOLD = -1

HASH_DIGITS = 32
HASH_UPPER_BOUND = "g"
DIGITS_PER_PASS = 3
ROWS_PER_RANGE_BUCKET = 1_000_000


@dataclass(frozen=True)
class Split:
    """Samples flagged with ``is_test``, plus the train/test sizes and hash cutoff per label."""

    rows: DataFrame
    spec: TableSpec
    settings: Settings
    train_sizes: tuple[int, ...]
    test_sizes: tuple[int, ...]
    cutoffs: tuple[str, ...]

    def is_test(self) -> Column:
        """Compute test set membership from a sample's id and label, without a join."""
        return _is_below_cutoff(
            _draw(self.spec, self.settings), self.cutoffs, self.spec
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("NOT is_test")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("is_test")

    @property
    def n_train(self) -> int:
        return sum(self.train_sizes)

    @property
    def n_test(self) -> int:
        return sum(self.test_sizes)

    def with_features(self, features: Sequence[str]) -> Split:
        """Return the same split with its spec restricted to the given features."""
        return replace(self, spec=self.spec.with_features(features))

    def holding_out(self, fold: int) -> Split:
        """Split the training rows, using ``fold`` as the test set. Requires assigned folds."""
        # Folds were assigned round-robin, one class after another.
        class_bounds = pairwise(accumulate(self.train_sizes, initial=0))
        n_folds = self.settings.folds
        test_sizes = tuple(
            len(range(start + (fold - start) % n_folds, end, n_folds))
            for start, end in class_bounds
        )
        rows = self.train.withColumn("is_test", F.col("fold") == fold)
        train_sizes = tuple(map(sub, self.train_sizes, test_sizes))
        return replace(
            self, rows=rows, train_sizes=train_sizes, test_sizes=test_sizes, cutoffs=()
        )

    def require_training_rows(self, min_per_class: int) -> None:
        for name, size in zip(self.spec.class_names, self.train_sizes, strict=True):
            if size < min_per_class:
                raise ValueError(
                    f"class '{name}' has {size} training rows, but needs at least {min_per_class}"
                )


def stratified_split(
    samples: DataFrame, spec: TableSpec, settings: Settings = DEFAULT_SETTINGS
) -> Split:
    """Split samples with an exact test set size, preserving the class proportions.

    The samples are never sorted or shuffled. A few counting passes find each class's hash cutoff,
    and ``is_test`` flags the rows below it. The samples are scanned once per pass.
    """
    hashed_df = add_split_hashes(samples, spec, settings)
    hashes_df = hashed_df.select(
        F.col(spec.label_column).alias("label"), F.col("_draw").alias("draw")
    )
    buckets = _count_buckets(hashes_df, dict.fromkeys(spec.labels, ""), DIGITS_PER_PASS)
    class_sizes = [sum(buckets[label].values()) for label in spec.labels]
    test_sizes = allocate_test_counts(class_sizes, settings.test_fraction)
    cutoff_by_label = _find_cutoffs(hashes_df, buckets, dict(enumerate(test_sizes)))
    cutoffs = tuple(cutoff_by_label[label] for label in spec.labels)
    rows = hashed_df.withColumn(
        "is_test", _is_below_cutoff(F.col("_draw"), cutoffs, spec)
    ).drop("_draw")
    return Split(
        rows,
        spec,
        settings,
        tuple(map(sub, class_sizes, test_sizes)),
        test_sizes,
        cutoffs,
    )


def add_split_hashes(
    samples: DataFrame, spec: TableSpec, settings: Settings
) -> DataFrame:
    """Add the split hash column. Caching the result avoids rehashing on later reads."""
    return samples.withColumn("_draw", _draw(spec, settings))


def stratified_folds(split: Split) -> Split:
    """Run ``assign_folds``, raising if there are too few rows for every class in every fold."""
    split.require_training_rows(split.settings.folds)
    return assign_folds(split)


def assign_folds(split: Split) -> Split:
    """Add a ``fold`` column, assigning training rows round-robin in order of class, then hash.

    Fold sizes therefore differ by at most one, overall and within each class.
    """
    spec, n_folds = split.spec, split.settings.folds
    n_buckets = max(16**2, (split.n_train + split.n_test) / ROWS_PER_RANGE_BUCKET)
    ranked_df = add_row_numbers(
        split.rows.withColumn("_draw", _draw(spec, split.settings)),
        groups=[spec.label_column],
        order=["_draw", spec.id_column],
        name="_rank",
        slices=F.substring("_draw", 1, math.ceil(math.log(n_buckets, 16))),
    )
    # Skip each class's test rows, which rank first, and resume after the previous class's last fold.
    offsets = [
        (sum(split.train_sizes[:label]) - split.test_sizes[label] - 1) % n_folds
        for label in spec.labels
    ]
    position = F.col("_rank") + F.get(F.lit(offsets), spec.label_column)
    fold = F.when(F.col("is_test"), TEST_FOLD).otherwise(position % n_folds).cast("int")
    return replace(
        split, rows=ranked_df.withColumn("fold", fold).drop("_draw", "_rank")
    )


@contextmanager
def held_out(
    samples: DataFrame,
    spec: TableSpec,
    settings: Settings = DEFAULT_SETTINGS,
    size_hint: int | None = None,
) -> Iterator[Split]:
    """Yield a ``stratified_split`` that stays cached until the context exits.

    A cache retains the partitioning of the upstream shuffle, so that shuffle and those inside the
    context are sized to the sample count. The samples are counted unless a ``size_hint`` is given,
    such as the raw table's row count. The hint affects only partitioning.
    """
    n_rows = samples.count() if size_hint is None else size_hint
    hashed_df = add_split_hashes(samples, spec, settings)
    with scale_shuffle_partitions(samples.sparkSession, n_rows), cached(hashed_df):
        yield stratified_split(samples, spec, settings)


@contextmanager
def held_out_with_folds(
    samples: DataFrame,
    spec: TableSpec,
    settings: Settings = DEFAULT_SETTINGS,
    size_hint: int | None = None,
) -> Iterator[Split]:
    """Like ``held_out``, with ``stratified_folds``. Unpersists the split once folds are cached."""
    with ExitStack() as stack:
        with held_out(samples, spec, settings, size_hint) as split:
            cv_split = stratified_folds(split)
            stack.enter_context(cached(cv_split.rows)).count()
        yield cv_split


def allocate_test_counts(
    class_sizes: list[int], test_fraction: float
) -> tuple[int, ...]:
    """Allocate ``ceil(n * test_fraction)`` rows by largest remainder; ties go to the lower label."""
    total = sum(class_sizes)
    n_test = math.ceil(total * Fraction(str(test_fraction)))
    quotas = [divmod(size * n_test, max(total, 1)) for size in class_sizes]
    by_remainder = sorted(range(len(class_sizes)), key=lambda label: -quotas[label][1])
    rounded_up = by_remainder[: n_test - sum(base_count for base_count, _ in quotas)]
    return tuple(
        base_count + (label in rounded_up)
        for label, (base_count, _) in enumerate(quotas)
    )


def compute_split_balance(cv_split: Split) -> DataFrame:
    """Compute size, class balance, feature mean and population stddev per fold and test set."""
    spec, fold = cv_split.spec, F.col("fold")
    aggregations = {
        "n": F.count("*"),
        f"n_{spec.critical_name}": F.count_if(is_critical(spec)),
        "average": F.avg("value"),
        "std": zero_if_constant(F.stddev_pop("value"), F.min("value"), F.max("value")),
    }
    summary_df = (
        cv_split.rows.select(fold, spec.label_column, unpivot_features(spec.features))
        .groupBy(fold, "feature_no")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    subset = F.when(fold == TEST_FOLD, "test").otherwise(F.concat(F.lit("fold_"), fold))
    return summary_df.select(
        subset.alias("subset"), feature_name(spec.features), *aggregations
    )


def find_patient_overlap(split: Split, patient_column: str) -> DataFrame:
    """Find patients with samples in both the training and test sets, a source of data leakage.

    ``n_same_class`` counts a patient's test samples whose class they also have in training.
    """
    per_class_df = (
        split.rows.filter(F.col(patient_column).isNotNull())
        .groupBy(patient_column, split.spec.label_column)
        .agg(
            F.count_if(~F.col("is_test")).alias("train"),
            F.count_if("is_test").alias("test"),
        )
    )
    per_patient_df = per_class_df.groupBy(patient_column).agg(
        F.sum("train").alias("n_train"),
        F.sum("test").alias("n_test"),
        F.sum(F.when(F.col("train") > 0, F.col("test")).otherwise(0)).alias(
            "n_same_class"
        ),
    )
    return per_patient_df.filter("n_train > 0 AND n_test > 0")


def _draw(spec: TableSpec, settings: Settings) -> Column:
    return F.md5(
        F.concat(F.lit(f"{settings.seed}:"), F.col(spec.id_column).cast("string"))
    )


def _is_below_cutoff(
    split_hash: Column, cutoffs: Sequence[str], spec: TableSpec
) -> Column:
    return split_hash < F.get(string_array(cutoffs), F.col(spec.label_column))


def _count_buckets(
    hashes_df: DataFrame, prefixes: Mapping[int, str], digits: int
) -> dict[int, dict[str, int]]:
    """Count the hashes matching each label's prefix, bucketed by their first ``digits`` digits."""
    prefix_filters = [
        (F.col("label") == label) & F.col("draw").startswith(prefix)
        for label, prefix in prefixes.items()
    ]
    grouped = hashes_df.filter(reduce(or_, prefix_filters)).groupBy(
        "label", F.substring("draw", 1, digits)
    )
    buckets = defaultdict(dict)
    for label, bucket, size in sorted(grouped.count().collect()):
        buckets[label][bucket] = size
    return buckets


def _find_cutoffs(
    hashes_df: DataFrame,
    buckets: Mapping[int, Mapping[str, int]],
    target_counts: Mapping[int, int],
) -> dict[int, str]:
    """Find a cutoff per label with exactly the target number of bucketed hashes below it.

    If a cutoff falls inside a bucket, only that bucket is recounted with a longer prefix.
    No pass returns more than ``16 ** DIGITS_PER_PASS`` counts per label.
    """
    cutoffs, remaining_counts = {}, {}
    for label, remaining in target_counts.items():
        cutoffs[label] = HASH_UPPER_BOUND
        for bucket, size in buckets[label].items():
            if remaining < size:
                cutoffs[label] = bucket
                break
            remaining -= size
        if remaining:
            remaining_counts[label] = remaining
    if not remaining_counts:
        return cutoffs
    prefixes = {label: cutoffs[label] for label in remaining_counts}
    digits = max(map(len, prefixes.values()))
    if digits >= HASH_DIGITS:
        raise ValueError("cannot split samples whose ids repeat; drop the copies first")
    use_full_hash = all(
        buckets[label][prefix] <= 16**DIGITS_PER_PASS
        for label, prefix in prefixes.items()
    )
    sub_buckets = _count_buckets(
        hashes_df, prefixes, HASH_DIGITS if use_full_hash else digits + DIGITS_PER_PASS
    )
    return cutoffs | _find_cutoffs(hashes_df, sub_buckets, remaining_counts)
