from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoscore.operators.keys import (
    MAX_BROADCAST_BYTES,
    deduplicate_by_id,
    join_on_skewed_key,
    filter_by_ids,
)
from cytoscore.operators.labeled import get_rows_at_positions
from cytoscore.operators.ordering import (
    get_top_n_rows,
    add_row_numbers,
    add_running_totals,
    assign_range_bucket,
    sample_for_range_bounds,
)
from cytoscore.sources.tables import create_literal_table
from tests.compare import assert_same_rows
from tests.tables import TOY_SPEC

PARAMETRIZE_BROADCAST = pytest.mark.parametrize("max_bytes", [MAX_BROADCAST_BYTES, 0])


def test_deduplication_preserves_values(spark):
    rows = [(1, -0.0, [None])] * 50 + [(2, None, [])]
    deduplicated = deduplicate_by_id(
        create_literal_table(spark, rows, "id int, x double, v array<int>"), "id"
    ).collect()
    assert sorted(str(tuple(row)) for row in deduplicated) == [
        "(1, -0.0, [None])",
        "(2, None, [])",
    ]


@PARAMETRIZE_BROADCAST
def test_filter_by_ids_ignores_duplicates_on_both_sides(spark, max_bytes):
    df = create_literal_table(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "id int, text string"
    )
    ids_df = create_literal_table(spark, [(1,), (1,), (3,), (9,)], "id int")
    assert_same_rows(filter_by_ids(df, ids_df, "id", max_bytes), [(1, "a"), (3, None)])


@PARAMETRIZE_BROADCAST
def test_skewed_join_returns_each_matching_row_once(spark, max_bytes):
    rows = [(7, row_id) for row_id in range(300)] + [(8, 300), (9, 301), (None, 302)]
    lab_names = {7: "hot", 8: "cold"}
    joined_df = join_on_skewed_key(
        create_literal_table(spark, rows, "lab int, id int"),
        create_literal_table(spark, lab_names.items(), "lab int, name string"),
        key="lab",
        id_column="id",
        lookup_row_bytes=16,
        max_bytes=max_bytes,
    )
    assert_same_rows(
        joined_df,
        [(lab, row_id, lab_names[lab]) for lab, row_id in rows if lab in lab_names],
    )


def test_running_totals_accumulate_across_range_buckets(spark, many_tasks):
    amounts = np.random.default_rng(1).integers(0, 9, 600).tolist()
    groups = {"hot": amounts[:400], None: amounts[400:599], "single": amounts[599:]}
    rows = [
        (name, i, n) for name, values in groups.items() for i, n in enumerate(values)
    ]
    df = create_literal_table(
        spark, rows, "name string, position int, n int"
    ).repartition(5)
    expected = [
        (name, i, n, running_total, sum(values))
        for name, values in groups.items()
        for i, (n, running_total) in enumerate(
            zip(values, accumulate(values), strict=True)
        )
    ]
    totals_df = add_running_totals(df, ["name"], ["position"], ["n"])
    assert_same_rows(totals_df.select(*df.columns, "running_n", "total_n"), expected)


@pytest.mark.parametrize("known_slices", [False, True])
def test_row_numbers_have_no_gaps(spark, many_tasks, known_slices):
    bucket_col = F.floor(F.col("id") / 40) if known_slices else None
    numbered_df = add_row_numbers(
        spark.range(0, 900, 3), [], ["id"], "place", bucket_col
    )
    assert_same_rows(numbered_df, [(3 * i, i + 1) for i in range(300)])


def test_top_n_returns_all_rows_when_n_exceeds_row_count(spark):
    assert_same_rows(
        get_top_n_rows(spark.range(2), [F.desc("id")], 5, "place"), [(1, 1), (0, 2)]
    )


def test_range_buckets_split_equal_scores_by_tie_breaker(spark):
    df = spark.range(20_000).selectExpr(
        "int(null) AS lab", "0.5D AS p", "TIMESTAMP_NTZ '2025-01-01' AS at", "id"
    )
    bucket_col = assign_range_bucket(sample_for_range_bounds(df), df.columns)
    assert max(size for _, size in df.groupBy(bucket_col).count().collect()) < 3000


def test_row_numbers_are_independent_of_range_bounds_sample(spark, many_tasks):
    df = spark.range(300).selectExpr("id % 2 AS lab", "id")
    for sample_df in (df.limit(0), df.filter("id > 290")):
        numbered_df = add_row_numbers(
            df, ["lab"], ["id"], "n", assign_range_bucket(sample_df, df.columns)
        )
        assert_same_rows(numbered_df, [(i % 2, i, i // 2 + 1) for i in range(300)])


def test_row_positions_ignore_duplicate_and_null_ids(spark):
    df = create_literal_table(spark, zip([3] * 50 + [None, 9, 5, 5, 7]), "id int")
    assert_same_rows(get_rows_at_positions(df, TOY_SPEC, [0, 2, 4]), [(3, 0), (7, 2)])
    assert get_rows_at_positions(df.limit(0), TOY_SPEC, [0]).isEmpty()
