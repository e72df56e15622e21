"""Tests that streams match batch results despite out-of-order data, a crash and restarts."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cytoscore.models.bundles import ModelBundle, load_bundle, save_bundle
from cytoscore.plans.score import QUARANTINE, SCORES
from cytoscore.queries import streams
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.workspace import session_setting
from cytoscore.streaming import monitors, runner, serving
from cytoscore.streaming.runner import TriggerConfig, read_appended
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.faults import stopping_before, fail_before_metadata_write
from tests.tables import SMALL_FOREST_SETTINGS, TOY_MODEL, cut, write_part_file


@pytest.fixture
def replay(rough_dir, tmp_path):
    """Replay each source in three parts, injecting a mid-batch failure into the second run."""

    def run(source_names, start_query, injected_failure):
        parts = {
            name: cut(pq.read_table(f"{rough_dir}/{name}.parquet"), 3)
            for name in source_names
        }

        def ingest_part(part_index):
            for name in source_names:
                write_part_file(parts[name][part_index], tmp_path / name, part_index)
            start_query(
                *(str(tmp_path / name) for name in source_names)
            ).awaitTermination()

        ingest_part(0)
        with injected_failure:
            ingest_part(1)
        ingest_part(2)

    return run


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def table(rough_dir):
    return lambda name: f"{rough_dir}/{name}.parquet"


def fail_before_quarantine_write():
    return stopping_before(runner, "write_table", call_no=2)


def read_served_ids(spark, output_dir):
    output_dfs = (
        read_appended(spark, output_dir, name) for name in (SCORES, QUARANTINE)
    )
    return sorted(row[0] for df in output_dfs for row in df.collect())


def test_each_request_is_scored_or_quarantined_exactly_once(
    spark, rough_dir, replay, table, out
):
    def start_query(source):
        return serving.score_request_stream(spark, source, table("saved_linear"), out)

    replay(["score_requests"], start_query, fail_before_quarantine_write())
    scores_df = (
        read_appended(spark, out, SCORES)
        .where("model_version = 1")
        .drop("model_version")
    )
    assert_matches_sql(scores_df, streams.FLAGGED_REQUEST_SCORES_SQL, rough_dir)
    assert read_served_ids(spark, out) == list(
        brute_force.read(rough_dir, "score_requests").request_id
    )


def test_form_stream_pins_bundle_version_across_restarts(
    spark, rough_dir, replay, table, out, tmp_path
):
    model_dir = tmp_path / "model"

    def start_query(source):
        query = serving.serve_form_entries(
            spark, source, table("biopsies"), model_dir, out, SMALL_FOREST_SETTINGS
        )
        save_bundle(spark, ModelBundle(TOY_MODEL), model_dir)
        return query

    replay(["form_entries"], start_query, fail_before_quarantine_write())
    columns = ["entry_id", "predicted", "p_malignant"]
    batch_scores_df = load_bundle(spark, model_dir, version=1).model.score(
        QueryInputs(spark, rough_dir).entries()
    )
    scores_df = read_appended(spark, out, SCORES)
    assert_same_rows(
        scores_df.select(columns), batch_scores_df.select(columns).collect()
    )
    assert read_served_ids(spark, out) == list(
        brute_force.read(rough_dir, "form_entries").entry_id
    )


def test_stale_edit_does_not_overwrite_newer_edit(spark, rough_dir, replay, table, out):
    def start_query(source):
        baseline_path = table("biopsies")
        model_path = table("saved_linear")
        return serving.score_scenario_stream(
            spark, source, baseline_path, model_path, out
        )

    replay(["scenario_edits"], start_query, fail_before_metadata_write())
    columns = ["scenario_id", "n_overrides", "predicted", "p_malignant"]
    scenarios_df = serving.get_scenario_table(spark, out).read().select(columns)
    assert_matches_sql(scenarios_df, streams.CURRENT_SCENARIOS_SQL, rough_dir)


def test_feature_profile_counts_each_sample_once(spark, rough_dir, replay, out):
    def start_query(source):
        return monitors.track_feature_profile(spark, source, out)

    replay(["biopsies"], start_query, fail_before_metadata_write())
    profile_df = monitors.get_profile_table(spark, out).read()
    assert_matches_sql(profile_df, streams.CLASS_PROFILE_SQL, rough_dir)


def test_late_entries_update_daily_aggregates(spark, rough_dir, replay, table, out):
    def start_query(source):
        return monitors.track_daily_flags(spark, source, table("saved_forest"), out)

    replay(["form_entries"], start_query, fail_before_metadata_write())
    daily_flags_df = monitors.get_daily_flags_table(spark, out).read()
    assert_matches_sql(daily_flags_df, streams.DAILY_FLAGS_SQL, rough_dir)


def test_corrections_update_confusion_matrix(spark, rough_dir, replay, table, out):
    def start_query(*sources):
        return monitors.track_confusion_matrix(
            spark, *sources, table("saved_linear"), out
        )

    replay(
        ["score_requests", "confirmations"],
        start_query,
        fail_before_metadata_write(call_no=2),
    )
    matrix_df = monitors.get_confusion_matrix_table(spark, out).read()
    assert_matches_sql(matrix_df, streams.LIVE_CONFUSION_MATRIX_SQL, rough_dir)


def test_long_running_confusion_matrix_recovers_from_crash_and_prunes_versions(
    spark, rough_dir, table, out, tmp_path
):
    source_names = ["score_requests", "confirmations"]
    for name in source_names:
        for part_index, part in enumerate(cut(pq.read_table(table(name)), 40)):
            write_part_file(part, tmp_path / name, part_index)

    def run_query():
        paths = [
            *(str(tmp_path / name) for name in source_names),
            table("saved_linear"),
            out,
        ]
        with session_setting(spark, "spark.sql.shuffle.partitions", 1):
            query = monitors.track_confusion_matrix(
                spark, *paths, TriggerConfig(None, 1, retention=2)
            )
        query.awaitTermination()
        return query

    # Fail after a micro-batch commits its cases, but before it commits its confusion matrix.
    with fail_before_metadata_write(call_no=44):
        run_query()
    assert run_query().lastProgress.batchId == 39
    matrix_df = monitors.get_confusion_matrix_table(spark, out).read()
    assert_matches_sql(matrix_df, streams.LIVE_CONFUSION_MATRIX_SQL, rough_dir)
    assert len(list(Path(out, "confusion_matrix").iterdir())) <= 5
    assert len(list(Path(out, "confirmed_cases").iterdir())) <= 12


def test_duplicates_after_retraining_do_not_change_confusion_matrix(
    spark, rough_dir, table, out, tmp_path
):
    model = QueryInputs(spark, rough_dir).linear_model
    paths = [
        str(tmp_path / "requests"),
        table("confirmations"),
        tmp_path / "model",
        out,
    ]
    for part_index, current_model in enumerate(
        [model, replace(model, intercept=1000.0)]
    ):
        save_bundle(spark, ModelBundle(current_model), tmp_path / "model")
        write_part_file(
            pq.read_table(table("score_requests")), tmp_path / "requests", part_index
        )
        monitors.track_confusion_matrix(spark, *paths).awaitTermination()
    matrix_df = monitors.get_confusion_matrix_table(spark, out).read()
    assert_matches_sql(matrix_df, streams.LIVE_CONFUSION_MATRIX_SQL, rough_dir)


def test_model_upgrade_is_opt_in_and_preserves_existing_scores(
    spark, rough_dir, table, out, tmp_path
):
    source = tmp_path / "incoming"
    model_dir = tmp_path / "model"
    initial_model = replace(
        QueryInputs(spark, rough_dir).linear_model, class_names=("urgent", "routine")
    )
    parts = cut(pq.read_table(table("score_requests")), 3)

    def score_part(part_index, **options):
        write_part_file(parts[part_index], source, part_index)
        serving.score_request_stream(
            spark, str(source), model_dir, out, **options
        ).awaitTermination()
        return (
            read_appended(spark, out, SCORES)
            .toPandas()
            .set_index("request_id")
            .sort_index()
        )

    save_bundle(spark, ModelBundle(initial_model), model_dir)
    score_part(0)
    save_bundle(
        spark,
        ModelBundle(replace(initial_model, intercept=1e6), critical_label=1),
        model_dir,
    )
    scores_before = score_part(1)
    assert set(scores_before["model_version"]) == {1}
    assert list(scores_before["needs_review"]) == list(
        scores_before["predicted"] == "urgent"
    )

    # Simulate a crash after the last micro-batch was written, but before its checkpoint commit.
    for name in ("1", ".1.crc"):
        Path(out, runner.CHECKPOINT_FOLDER, "commits", name).unlink(missing_ok=True)
    scores_after = score_part(2, adopt_newest=True)
    assert scores_after.loc[scores_before.index, scores_before.columns].equals(
        scores_before
    )
    new_scores = scores_after.drop(scores_before.index)[
        ["model_version", "predicted", "p_routine", "needs_review"]
    ]
    assert set(new_scores.itertuples(index=False)) == {(2, "routine", 1.0, True)}
    assert read_served_ids(spark, out) == list(
        brute_force.read(rough_dir, "score_requests").request_id
    )


def test_request_stream_drops_features_before_python_and_state_store(
    spark, table, out, capsys
):
    query = serving.score_request_stream(
        spark, table("score_requests"), table("saved_linear"), out
    )
    query.awaitTermination()
    query.explain()
    downstream_plan, python_input = capsys.readouterr().out.split("MapInArrow")
    assert "StreamingDeduplicate" in downstream_plan
    assert "mean_radius" not in downstream_plan + python_input.splitlines()[0]


def test_processing_time_query_stays_active_and_preserves_session_conf(
    spark, table, out
):
    trigger = TriggerConfig(interval="100 milliseconds", files_per_batch=2)
    conf_before = spark.conf.getAll
    query = serving.score_request_stream(
        spark, table("score_requests"), table("saved_linear"), out, trigger
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        (state_operator,) = query.recentProgress[0].stateOperators
    finally:
        query.stop()
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)
    assert len(list(Path(out, SCORES).iterdir())) == 2
    assert spark.conf.getAll == conf_before


def test_stream_accepts_empty_source_but_rejects_missing_path_or_wrong_schema(
    spark, table, out, tmp_path
):
    def start_query(source):
        return serving.score_request_stream(
            spark, str(source), table("saved_linear"), out
        )

    with pytest.raises(FileNotFoundError, match="no score_requests folder"):
        start_query(tmp_path / "incoming")
    with pytest.raises(
        ValueError, match="lacks required columns: request_id, measurements"
    ):
        start_query(table("form_entries"))
    (tmp_path / "incoming").mkdir()
    start_query(tmp_path / "incoming").awaitTermination()


def test_file_with_old_modification_time_is_processed(
    spark, rough_dir, table, out, tmp_path
):
    source = tmp_path / "incoming"
    for part_index, part in enumerate(cut(pq.read_table(table("score_requests")), 2)):
        write_part_file(part, source, part_index)
        if part_index:
            os.utime(source / f"part-{part_index}.parquet", (1e9, 1e9))
        query = serving.score_request_stream(
            spark, str(source), table("saved_linear"), out
        )
        query.awaitTermination()
    assert read_served_ids(spark, out) == list(
        brute_force.read(rough_dir, "score_requests").request_id
    )
