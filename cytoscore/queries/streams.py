"""Run each streaming job until all available input is processed, and return its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.plans.score import QUARANTINE, SCORES
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.files import join_path
from cytoscore.sources.schemas import (
    BIOPSIES,
    CONFIRMATIONS,
    FORM_ENTRIES,
    SAVED_FOREST,
    SAVED_LINEAR,
    SCENARIO_EDITS,
    SCORE_REQUESTS,
)
from cytoscore.sources.workspace import make_unique_path
from cytoscore.streaming import monitors, serving
from cytoscore.streaming.runner import read_appended


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear score and review flag for each valid request in the stream."""
    paths = map(QueryInputs(spark, data_dir).path, (SCORE_REQUESTS, SAVED_LINEAR))
    out_dir = make_unique_path(spark, "request-stream")
    serving.score_request_stream(spark, *paths, out_dir).awaitTermination()
    return read_appended(spark, out_dir, SCORES).drop("model_version")


FLAGGED_REQUEST_SCORES_SQL = f"""
    WITH {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")}
    SELECT request_id, predicted, confidence, p_malignant, predicted = 'malignant' AS needs_review
    FROM linear"""


def serve_form_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each form entry's status and its score from a newly trained compact forest."""
    paths = map(QueryInputs(spark, data_dir).path, (FORM_ENTRIES, BIOPSIES))
    base_dir = make_unique_path(spark, "form")
    model_dir = join_path(base_dir, "model")
    out_dir = join_path(base_dir, "outputs")
    serving.serve_form_entries(spark, *paths, model_dir, out_dir).awaitTermination()
    scores = read_appended(spark, out_dir, SCORES).select(
        "entry_id", "status", "p_malignant", "predicted", "confidence", "needs_review"
    )
    quarantined = read_appended(spark, out_dir, QUARANTINE).select(
        "entry_id", F.lit("invalid").alias("status")
    )
    return scores.unionByName(quarantined, allowMissingColumns=True)


def stream_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each scenario's latest prediction from a stream of out-of-order edits."""
    paths = map(
        QueryInputs(spark, data_dir).path, (SCENARIO_EDITS, BIOPSIES, SAVED_LINEAR)
    )
    out_dir = make_unique_path(spark, "scenario-stream")
    serving.score_scenario_stream(spark, *paths, out_dir).awaitTermination()
    latest_scores = serving.get_scenario_table(spark, out_dir).read()
    return latest_scores.select(
        "scenario_id", "n_overrides", "predicted", "p_malignant"
    )


CURRENT_SCENARIOS_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.scenarios(30)}, {sql.build_linear_scores_cte("scenarios", "scenario_id")}
    SELECT scenario_id, n_overrides, predicted, p_malignant FROM linear"""


def stream_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update class counts and feature ranges as labelled samples arrive."""
    source_path = QueryInputs(spark, data_dir).path(BIOPSIES)
    out_dir = make_unique_path(spark, "profile-stream")
    monitors.track_feature_profile(spark, source_path, out_dir).awaitTermination()
    return monitors.get_profile_table(spark, out_dir).read()


CLASS_PROFILE_SQL = f"""
    WITH {sql.SAMPLE_VALUES}
    SELECT class_name, feature, count(*) AS n, min(x) AS lowest, max(x) AS highest,
        avg(x) AS average, stddev_samp(x) AS std
    FROM sample_values GROUP BY class_name, feature"""


def stream_daily_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count form entries and review flags per lab and day."""
    paths = map(QueryInputs(spark, data_dir).path, (FORM_ENTRIES, SAVED_FOREST))
    out_dir = make_unique_path(spark, "flag-stream")
    monitors.track_daily_flags(spark, *paths, out_dir).awaitTermination()
    return monitors.get_daily_flags_table(spark, out_dir).read()


DAILY_FLAGS_SQL = f"""
    WITH RECURSIVE {sql.ENTRIES}, {sql.build_forest_scores_cte("entries", "entry_id")}
    SELECT lab_id, submitted_at::DATE AS entry_date, count(*) AS n_entries,
        count(*) FILTER (predicted IS NULL) AS n_invalid,
        count(*) FILTER (predicted = 'malignant') AS n_flagged
    FROM (SELECT DISTINCT entry_id, lab_id, submitted_at FROM form_entries)
    LEFT JOIN (SELECT entry_id, predicted FROM forest) USING (entry_id)
    GROUP BY lab_id, entry_date"""


def stream_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live confusion matrix of scored requests against their confirmed diagnoses."""
    paths = map(
        QueryInputs(spark, data_dir).path, (SCORE_REQUESTS, CONFIRMATIONS, SAVED_LINEAR)
    )
    out_dir = make_unique_path(spark, "matrix-stream")
    monitors.track_confusion_matrix(spark, *paths, out_dir).awaitTermination()
    return monitors.get_confusion_matrix_table(spark, out_dir).read()


LIVE_CONFUSION_MATRIX_SQL = f"""
    WITH {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")}, {sql.LATEST_LABELS},
    {sql.CLASS_PAIRS}
    SELECT actual, predicted, count(request_id) AS n
    FROM class_pairs
    LEFT JOIN (SELECT * FROM linear JOIN truths USING (request_id)) USING (actual, predicted)
    GROUP BY actual, predicted"""
