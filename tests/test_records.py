"""Tests for reading tables and separating valid records from malformed ones."""

import pyarrow as pa
import pytest

from cytoscore.operators import labeled, records
from cytoscore.sources.schemas import SCORE_REQUESTS
from cytoscore.sources.tables import create_literal_table, read_table
from tests.compare import assert_same_rows
from tests.tables import INF, NAN, TOY_SPEC, write_part_file, make_toy_table

FEATURES = ("a", "b c")


def test_read_table_reports_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no score_requests table"):
        read_table(spark, tmp_path / "absent", SCORE_REQUESTS)
    write_part_file(pa.table({"request_id": [1]}), tmp_path, 0)
    with pytest.raises(ValueError, match="lacks required columns: measurements"):
        read_table(spark, tmp_path, SCORE_REQUESTS)


def test_read_table_null_fills_optional_columns_and_drops_undeclared_columns(
    spark, tmp_path
):
    write_part_file(
        pa.table({"extra": ["x"], "measurements": [[1.0]], "request_id": [1]}),
        tmp_path,
        0,
    )
    assert_same_rows(
        read_table(spark, tmp_path, SCORE_REQUESTS), [(1, [1.0], None, None, None)]
    )


def test_bad_label_takes_precedence_over_bad_measurements(spark):
    raw_df = make_toy_table(
        spark, [(0, 0.0, -1e300), (1, NAN, None), (None, INF, 1.0), (2, 1.0, 1.0)]
    )
    status_df = labeled.with_validation_status(raw_df, TOY_SPEC).select(
        "id", "status", "bad_measurements"
    )
    expected = [
        (0, "ok", 0),
        (1, "bad_measurement", 2),
        (2, "bad_label", 1),
        (3, "bad_label", 0),
    ]
    assert_same_rows(status_df, expected)
    assert_same_rows(
        labeled.build_labeled_table(raw_df.union(raw_df), TOY_SPEC),
        [(0, 0, 0.0, -1e300)],
    )


def test_build_labeled_table_rejects_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks required columns: label, x"):
        labeled.build_labeled_table(
            make_toy_table(spark, []).drop("x", "label"), TOY_SPEC
        )


def test_lookup_distinguishes_missing_ids_from_invalid_samples(spark):
    raw_df = make_toy_table(spark, [(1, 1.0, 2.0), (9, None, INF)])
    ids_df = create_literal_table(spark, [(0,), (0,), (1,), (5,)], "id bigint")
    expected = [
        (0, True, "benign", [1.0, 2.0]),
        (1, True, None, [None, None]),
        (5, False, None, None),
    ]
    assert_same_rows(labeled.lookup_samples_by_id(raw_df, TOY_SPEC, ids_df), expected)


def test_class_filter_accepts_name_or_code_and_exemplars_use_first_row(spark):
    df = make_toy_table(spark, [(1, 9.0, 8.0), (0, 7.0, 6.0), (1, 1.0, 1.0)])
    for target_class in ("malignant", 0):
        assert_same_rows(
            labeled.filter_class(df, TOY_SPEC, target_class), [(1, 0, 7.0, 6.0)]
        )
    expected = [("benign", 0, 9.0, 8.0), ("malignant", 1, 7.0, 6.0)]
    assert_same_rows(labeled.get_class_exemplars(df, TOY_SPEC), expected)


def test_feature_arrays_are_not_padded_truncated_or_imputed(spark):
    arrays = [[1.0, -2.0], None, [], [1.0], [1.0, 2.0, NAN], [None, 2.0], [-INF, NAN]]
    df = create_literal_table(spark, enumerate(arrays), "id int, v array<double>")
    parsed_df = records.parse_feature_arrays(df, "v", FEATURES)
    assert_same_rows(records.get_valid_records(parsed_df), [(0, 1.0, -2.0)])
    expected = [(row_id, "bad_length", None) for row_id in (1, 2, 3, 4)]
    expected += [(5, "bad_value", ["a"]), (6, "bad_value", ["a", "b c"])]
    assert_same_rows(records.get_rejected_records(parsed_df, "id", FEATURES), expected)


def test_feature_pairs_match_names_exactly_and_keep_last_value(spark):
    cases = [
        ([("b c", 2.0), None, (None, 5.0), ("extra", NAN), ("a", 1.0)], [], [1.0, 2.0]),
        ([("a", NAN), ("b c", 2.0), ("a", 3.0)], [], [3.0, 2.0]),
        ([("a", 1.0), ("b c", 2.0), ("a", None)], ["a"], None),
        ([("A", 1.0), ("b c ", 2.0)], ["a", "b c"], None),
        ([], ["a", "b c"], None),
        (None, ["a", "b c"], None),
    ]
    df = create_literal_table(
        spark,
        [(row_id, case[0]) for row_id, case in enumerate(cases)],
        "id int, pairs array<struct<feature:string,reading:double>>",
    )
    aligned_df = records.align_features(
        records.parse_feature_pairs(df, "pairs", FEATURES), "id", FEATURES
    )
    assert_same_rows(
        aligned_df, [(row_id, *case[1:]) for row_id, case in enumerate(cases)]
    )
