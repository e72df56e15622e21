"""Tests for batch job outputs, idempotent reruns and recovery after interruption."""

from dataclasses import replace
from datetime import datetime
from unittest.mock import Mock

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cytoscore.models.bundles import ModelBundle, save_bundle
from cytoscore.models.linear import LinearModel
from cytoscore.plans import confirm, ingest, score
from cytoscore.queries import monitoring
from cytoscore.queries.inputs import QueryInputs
from cytoscore.spec import MEAN_MEASUREMENTS
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import fail_before_metadata_write
from tests.tables import cut, write_part_file


@pytest.fixture(scope="module")
def biopsies(rough_dir):
    return f"{rough_dir}/biopsies.parquet"


@pytest.fixture(scope="module")
def samples(rough_dir):
    return brute_force.split_samples(rough_dir)


def test_ingest_rerun_does_not_duplicate_or_modify_samples(
    spark, small_dir, rough_dir, biopsies, tmp_path
):
    ingest.load_labeled_table(spark, f"{small_dir}/biopsies.parquet", tmp_path)
    ingest.load_labeled_table(spark, biopsies, tmp_path)
    with pytest.raises(ValueError, match="replaced while it is read"):
        ingest.load_labeled_table(spark, f"file://{tmp_path}/labeled/", tmp_path)
    valid_df, quarantined_df = (
        pd.read_parquet(tmp_path / name) for name in ("labeled", "quarantine")
    )
    assert set(valid_df["status"]) == {"ok"}
    assert set(quarantined_df["status"]) == {"bad_label", "bad_measurement"}
    expected_df = brute_force.read(rough_dir, "biopsies")
    combined_df = pd.concat([valid_df, quarantined_df]).sort_values(
        "sample_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(
        combined_df[expected_df.columns], expected_df, check_exact=True
    )


def test_scoring_requires_a_model_and_can_be_rerun_with_either_format(
    spark, rough_dir, tmp_path
):
    requests_path = f"{rough_dir}/score_requests.parquet"
    with pytest.raises(FileNotFoundError):
        score.score_requests_to_table(
            spark, requests_path, tmp_path / "model", tmp_path
        )
    save_bundle(
        spark,
        ModelBundle(QueryInputs(spark, rough_dir).linear_model),
        tmp_path / "model",
    )
    for model_path in (f"{rough_dir}/saved_forest.parquet", tmp_path / "model"):
        outputs = score.score_requests_to_table(
            spark, requests_path, model_path, tmp_path
        )
    ids = [row.request_id for df in outputs.values() for row in df.collect()]
    assert sorted(ids) == list(
        brute_force.read(rough_dir, "score_requests")["request_id"]
    )


def test_invalid_entries_are_quarantined_with_reason(spark, rough_dir, tmp_path):
    validated_df = QueryInputs(spark, rough_dir).checked_entries()
    score.quarantine_invalid_records(
        validated_df, "entry_id", MEAN_MEASUREMENTS, tmp_path
    )
    entries_df = brute_force.read(rough_dir, "form_entries").set_index("entry_id")
    invalid_mask = ~entries_df[list(MEAN_MEASUREMENTS)].abs().lt(float("inf"))
    invalid_rows = invalid_mask[invalid_mask.any(axis=1)]
    expected = [
        (entry_id, "bad_value", list(row.index[row]))
        for entry_id, row in invalid_rows.iterrows()
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path / score.QUARANTINE)), expected)


def test_merge_resumes_after_failure_and_skips_committed_batches(
    spark, rough_dir, tmp_path
):
    table_names = ("score_requests", "confirmations", "saved_linear")
    paths = [*(f"{rough_dir}/{name}.parquet" for name in table_names), tmp_path]
    with fail_before_metadata_write(call_no=3):
        confirm.merge_confirmed_diagnoses(spark, *paths)
    assert list(confirm.get_case_table(spark, tmp_path).progress()) == [
        "2025-01-01",
        "2025-04-01",
    ]
    outcomes_df = confirm.merge_confirmed_diagnoses(spark, *paths)
    assert_matches_sql(outcomes_df, monitoring.CASE_OUTCOMES_SQL, rough_dir)
    versions = set(tmp_path.iterdir())
    confirm.merge_confirmed_diagnoses(spark, *paths)
    assert set(tmp_path.iterdir()) == versions


def test_late_requests_match_pending_confirmations_when_batch_is_reprocessed(
    spark, rough_dir, tmp_path
):
    static_paths = [
        f"{rough_dir}/{name}.parquet" for name in ("confirmations", "saved_linear")
    ]
    paths = [tmp_path / "requests", *static_paths, tmp_path / "cases"]
    for part_index, part in enumerate(
        cut(pq.read_table(f"{rough_dir}/score_requests.parquet"), 2)
    ):
        write_part_file(part, paths[0], part_index)
        outcomes_df = confirm.merge_confirmed_diagnoses(spark, *paths, period="year")
    assert_matches_sql(outcomes_df, monitoring.CASE_OUTCOMES_SQL, rough_dir)


def test_equal_sized_input_files_are_each_merged_exactly_once(
    spark, rough_dir, tmp_path, monkeypatch
):
    input_dirs = tmp_path / "requests", tmp_path / "confirmations"
    timestamp = datetime(2025, 2, 1)

    def run_merge():
        paths = *input_dirs, f"{rough_dir}/saved_linear.parquet", tmp_path / "cases"
        return confirm.merge_confirmed_diagnoses(spark, *paths).toPandas()

    def write_confirmations(diagnosis):
        diagnosis_columns = {
            "diagnosis": diagnosis,
            "confirmed_at": timestamp,
            "received_at": timestamp,
        }
        ids = {"confirmation_id": range(200 * diagnosis, 200 * diagnosis + 151)}
        df = pd.DataFrame({**ids, "request_id": range(151), **diagnosis_columns})
        write_part_file(
            pa.table(
                _cast_timestamps_to_microseconds(df.astype({"diagnosis": "int32"}))
            ),
            input_dirs[1],
            0,
        )

    input_dirs[1].mkdir()
    for part_index, ids in enumerate([range(50), range(50, 100), range(100, 151)]):
        columns = {
            "request_id": ids,
            "measurements": [[1.0] * 30] * len(ids),
            "received_at": timestamp,
        }
        write_part_file(
            pa.table(_cast_timestamps_to_microseconds(pd.DataFrame(columns))),
            input_dirs[0],
            part_index,
        )
        assert len(run_merge()) == ids.stop
    write_confirmations(0)
    assert list(run_merge()["actual"]) == ["malignant"] * 151
    # The corrections overwrite the original confirmations file in place.
    write_confirmations(1)
    assert list(run_merge()["actual"]) == ["benign"] * 151
    monkeypatch.setattr(
        LinearModel, "score", Mock(side_effect=AssertionError("scored again"))
    )
    assert len(run_merge()) == 151


def _cast_timestamps_to_microseconds(df):
    return df.astype({name: "datetime64[us]" for name in df if name.endswith("_at")})


def test_newer_model_does_not_overwrite_prediction_for_duplicate_request(
    spark, rough_dir, tmp_path
):
    model = QueryInputs(spark, rough_dir).linear_model
    paths = [
        tmp_path / "requests",
        f"{rough_dir}/confirmations.parquet",
        tmp_path / "model",
    ]
    for part_index, model_version in enumerate(
        [model, replace(model, intercept=1000.0)]
    ):
        save_bundle(spark, ModelBundle(model_version), paths[2])
        write_part_file(
            pq.read_table(f"{rough_dir}/score_requests.parquet"), paths[0], part_index
        )
        outcomes_df = confirm.merge_confirmed_diagnoses(
            spark, *paths, tmp_path / "cases", "year"
        )
    assert_matches_sql(outcomes_df, monitoring.CASE_OUTCOMES_SQL, rough_dir)
