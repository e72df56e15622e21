import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cytoscore.operators import splitting
from cytoscore.operators.scaling import standardize
from cytoscore.spec import Settings
from tests.compare import assert_same_rows
from tests.tables import TOY_SPEC, make_toy_table


def samples(spark, n_malignant, n_benign):
    labels = [0] * n_malignant + [1] * n_benign
    return make_toy_table(
        spark, [(label, float(i), 0.1) for i, label in enumerate(labels)]
    )


def collect_holdout_ids(split):
    return {row.id for row in split.test.collect()}


@given(st.lists(st.integers(0, 10**12), min_size=2, max_size=6))
def test_holdout_counts_are_proportional_to_class_sizes(class_sizes):
    test_counts = splitting.allocate_test_counts(class_sizes, 0.2)
    total = sum(class_sizes)
    assert sum(test_counts) == -(-total // 5)
    for class_size, test_count in zip(class_sizes, test_counts, strict=True):
        assert 0 <= test_count <= class_size
        assert abs(test_count * total - class_size * sum(test_counts)) < max(total, 1)


def test_allocation_breaks_ties_by_lowest_label():
    assert splitting.allocate_test_counts([7, 7], 0.2) == (2, 1)


def test_split_and_fold_sizes_are_exact(spark):
    split = splitting.stratified_split(samples(spark, 212, 357), TOY_SPEC)
    cv_split = splitting.stratified_folds(split)
    assert (cv_split.train_sizes, cv_split.test_sizes) == ((170, 285), (42, 72))
    expected = [(fold, label, (34, 57)[label]) for fold in range(5) for label in (0, 1)]
    expected += [(splitting.TEST_FOLD, 0, 42), (splitting.TEST_FOLD, 1, 72)]
    assert_same_rows(cv_split.rows.groupBy("fold", "label").count(), expected)


@pytest.mark.parametrize("digits_per_pass", [1, splitting.DIGITS_PER_PASS])
def test_holdout_contains_lowest_hashes_per_class(spark, monkeypatch, digits_per_pass):
    # With one digit per pass, this table needs as many passes as a very large table does by default.
    monkeypatch.setattr(splitting, "DIGITS_PER_PASS", digits_per_pass)
    df = samples(spark, 1000, 9000).repartition(7)
    split = splitting.stratified_split(
        df, TOY_SPEC, Settings(seed=5, test_fraction=0.3)
    )

    def take_by_hash(ids, count):
        return sorted(
            ids, key=lambda key: hashlib.md5(f"5:{key}".encode()).hexdigest()
        )[:count]

    assert collect_holdout_ids(split) == {
        *take_by_hash(range(1000), 300),
        *take_by_hash(range(1000, 10_000), 2700),
    }


@pytest.mark.parametrize(
    "sizes, expected", [((0, 0), set()), ((0, 1), {0}), ((1, 1), {0})]
)
def test_split_handles_empty_and_tiny_tables(spark, sizes, expected):
    assert (
        collect_holdout_ids(
            splitting.stratified_split(samples(spark, *sizes), TOY_SPEC)
        )
        == expected
    )


def test_duplicate_ids_at_split_boundary_are_rejected(spark):
    with pytest.raises(ValueError, match="ids repeat"):
        splitting.stratified_split(
            samples(spark, 10, 0).withColumn("id", F.lit(1)), TOY_SPEC
        )


def test_folds_require_minimum_rows_per_class(spark):
    with pytest.raises(
        ValueError, match="'malignant' has 4 training rows, but needs at least 5"
    ):
        splitting.stratified_folds(
            splitting.stratified_split(samples(spark, 5, 50), TOY_SPEC)
        )


def test_split_balance_handles_fewer_rows_than_folds(spark):
    cv_split = splitting.assign_folds(
        splitting.stratified_split(samples(spark, 1, 2), TOY_SPEC)
    )
    sizes_df = (
        splitting.compute_split_balance(cv_split)
        .select("subset", "n", "n_malignant")
        .distinct()
    )
    assert_same_rows(sizes_df, [("test", 1, 0), ("fold_0", 1, 1), ("fold_1", 1, 0)])


def test_holdout_rows_do_not_leak_into_scaling(spark):
    split = splitting.stratified_split(samples(spark, 10, 10), TOY_SPEC)
    altered_df = split.rows.withColumn("x", F.expr("if(is_test, 1e9, x)")).drop(
        "is_test"
    )
    scaled_df, altered_scaled_df = (
        standardize(data_split).filter("NOT is_test").select("id", "z")
        for data_split in (split, splitting.stratified_split(altered_df, TOY_SPEC))
    )
    assert_same_rows(altered_scaled_df, scaled_df.collect())
    moments_df = scaled_df.selectExpr("avg(z[0])", "stddev_pop(z[0])", "max(abs(z[1]))")
    assert_same_rows(moments_df, [(0.0, 1.0, 0.0)])


def test_cached_data_is_unpersisted_on_error(spark):
    df = samples(spark, 2, 2)
    with pytest.raises(ValueError), splitting.held_out_with_folds(df, TOY_SPEC):
        pass
    assert not df.storageLevel.useMemory
