"""Score requests, named records, form entries and scenarios with the saved models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.features import count_non_finite, feature_array
from cytoscore.functions.formatting import percent
from cytoscore.models.classifier import Classifier
from cytoscore.operators import records, scenarios, scoring
from cytoscore.operators.labeled import select_valid_rows
from cytoscore.operators.profiling import collect_feature_ranges
from cytoscore.plans import score
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources import schemas
from cytoscore.sources.workspace import make_unique_path
from cytoscore.spec import BIOPSY_SPEC, FORM_SPEC, MEAN_MEASUREMENTS


def score_requests_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and linear score from the written score and quarantine tables."""
    paths = map(
        QueryInputs(spark, data_dir).path,
        (schemas.SCORE_REQUESTS, schemas.SAVED_LINEAR),
    )
    outputs = score.score_requests_to_table(
        spark, *paths, make_unique_path(spark, "scores")
    )
    scores = outputs[score.SCORES].withColumn("status", F.lit("scored"))
    quarantined = outputs[score.QUARANTINE].select("request_id", "status")
    return quarantined.unionByName(scores, allowMissingColumns=True)


REQUEST_SCORES_SQL = f"""
    WITH {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")}
    SELECT request_id, status, predicted, confidence, p_malignant, p_benign
    FROM checked_requests LEFT JOIN linear USING (request_id)"""


def score_named_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score name-value records with the linear model. Scores are null if a feature is missing."""
    inputs = QueryInputs(spark, data_dir)
    model = inputs.linear_model
    parsed = records.parse_feature_pairs(
        inputs.table(schemas.NAMED_RECORDS), "readings", model.features
    )
    with_missing_count = parsed.withColumn(
        "n_missing", count_non_finite(model.features)
    )
    score_columns = [
        F.when(F.col("n_missing") == 0, F.col(name)).alias(name)
        for name in ("predicted", "confidence", "p_malignant")
    ]
    scored = scoring.score_records(with_missing_count, model, "record_id")
    return scored.select("record_id", "n_missing", *score_columns)


NAMED_RECORD_SCORES_SQL = f"""
    WITH {sql.ALIGNED_RECORDS},
    whole AS (SELECT record_id, v FROM aligned WHERE len(missing) = 0),
    {sql.build_linear_scores_cte("whole", "record_id")}
    SELECT record_id, len(missing)::INT AS n_missing, predicted, confidence, p_malignant
    FROM aligned LEFT JOIN linear USING (record_id)"""


def score_form_entries(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Score valid form entries with the saved forest and quarantine the invalid ones."""
    inputs = QueryInputs(spark, data_dir)
    forest = inputs.forest
    rejects_path = rejects_dir or make_unique_path(spark, "rejected-entries")
    entries = score.quarantine_invalid_records(
        inputs.checked_entries(), "entry_id", forest.features, rejects_path
    )
    confidence = percent(F.col("confidence")).alias("confidence_pct")
    scored = forest.score(entries)
    return scored.select("entry_id", "predicted", "p_malignant", "p_benign", confidence)


FORM_ENTRY_SCORES_SQL = f"""
    WITH RECURSIVE {sql.ENTRIES}, {sql.build_forest_scores_cte("entries", "entry_id")}
    SELECT entry_id, predicted, p_malignant, 1 - p_malignant AS p_benign,
        round_even(confidence * 1000, 0) / 10 AS confidence_pct
    FROM forest"""


def audit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the samples selected for audit and mark each prediction as correct or wrong."""
    inputs = QueryInputs(spark, data_dir)
    audit = scoring.audit_predictions(
        inputs.biopsies,
        BIOPSY_SPEC,
        inputs.linear_model,
        inputs.table(schemas.AUDIT_PICKS),
    )
    return audit.select(
        "sample_id", "actual", "predicted", "confidence", "p_malignant", "outcome"
    )


AUDIT_PREDICTIONS_SQL = f"""
    WITH {sql.SAMPLES}, {sql.build_linear_scores_cte("samples", "sample_id")}
    SELECT sample_id, class_name AS actual, predicted, confidence, p_malignant,
        if(predicted = class_name, 'CORRECT', 'WRONG') AS outcome
    FROM linear WHERE sample_id IN (SELECT sample_id FROM audit_picks)"""


def what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each scenario's overrides to the feature means and score it with the linear model."""
    inputs = QueryInputs(spark, data_dir)
    return _score_scenarios(inputs, inputs.linear_model)


WHAT_IF_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.scenarios(30)}, {sql.build_linear_scores_cte("scenarios", "scenario_id")}
    SELECT scenario_id, n_overrides, in_range, predicted, confidence, p_malignant FROM linear"""


def form_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the what-if scenarios with the saved forest, using the form's ten features."""
    inputs = QueryInputs(spark, data_dir)
    return _score_scenarios(inputs, inputs.forest)


FORM_WHAT_IF_SQL = f"""
    WITH RECURSIVE {sql.SAMPLE_VALUES}, {sql.scenarios(10)},
    {sql.build_forest_scores_cte("scenarios", "scenario_id")}
    SELECT scenario_id, n_overrides, in_range, predicted, confidence, p_malignant FROM forest"""


def score_presets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the form presets (one sample per class and the feature means) with the saved forest."""
    inputs = QueryInputs(spark, data_dir)
    scored = inputs.forest.score(
        scenarios.presets(inputs.biopsies, BIOPSY_SPEC, MEAN_MEASUREMENTS)
    )
    measurements = feature_array(MEAN_MEASUREMENTS).alias("measurements")
    return scored.select(
        "preset", "sample_id", measurements, "predicted", "confidence", "p_malignant"
    )


PRESET_SCORES_SQL = f"""
    WITH RECURSIVE {sql.SAMPLE_VALUES},
    presets AS (SELECT * FROM (
        SELECT class_name AS preset, min(sample_id) AS sample_id, arg_min(v[:10], sample_id) AS v
        FROM samples GROUP BY class_name
        UNION ALL
        SELECT 'average', NULL, list(average ORDER BY feature_no)[:10] FROM ranges)),
    {sql.build_forest_scores_cte("presets", "preset")}
    SELECT preset, sample_id, v AS measurements, predicted, confidence, p_malignant FROM forest"""


def flag_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each lab's review queue of entries predicted malignant, highest probability first."""
    inputs = QueryInputs(spark, data_dir)
    scored, scored_sample = map(
        inputs.forest.score, (inputs.entries(), inputs.few_entries())
    )
    tie_breakers = ["submitted_at", "entry_id"]
    queues = scoring.flag_for_review(
        scored, BIOPSY_SPEC, "lab_id", tie_breakers, scored_sample
    )
    return queues.select("entry_id", "lab_id", "p_malignant", "queue_place")


FOLLOW_UP_QUEUES_SQL = f"""
    WITH RECURSIVE {sql.ENTRIES}, {sql.build_forest_scores_cte("entries", "entry_id")}
    SELECT entry_id, lab_id, p_malignant, row_number() OVER (
        PARTITION BY lab_id ORDER BY round(p_malignant, 9) DESC, submitted_at, entry_id
    ) AS queue_place
    FROM forest WHERE predicted = 'malignant'"""


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find form values outside the labelled table's ranges, where predictions are unreliable."""
    inputs = QueryInputs(spark, data_dir)
    # Skip deduplication: only the min and max are used, and duplicates do not affect them.
    ranges = collect_feature_ranges(
        select_valid_rows(inputs.biopsies, BIOPSY_SPEC), FORM_SPEC
    )
    return scenarios.range_check(inputs.table(schemas.FORM_ENTRIES), "entry_id", ranges)


RANGE_CHECK_SQL = f"""
    WITH {sql.SAMPLE_VALUES},
    readings AS (
        SELECT entry_id, unnest([{sql.MEAN_COLUMNS}]) AS reading, unnest(range(10)) AS feature_no
        FROM form_entries)
    SELECT DISTINCT entry_id, feature, reading, if(reading < lowest, 'below', 'above') AS side,
        if(reading < lowest, lowest, highest) AS bound
    FROM readings JOIN ranges USING (feature_no)
    WHERE isfinite(reading) AND reading NOT BETWEEN lowest AND highest"""


def uncertain_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 requests closest to the decision boundary, for manual review."""
    most_uncertain = scoring.find_uncertain_cases(
        QueryInputs(spark, data_dir).scored_requests(), "request_id"
    )
    return most_uncertain.select("request_id", "place", "predicted", "p_malignant")


UNCERTAIN_CASES_SQL = f"""
    WITH {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")}
    SELECT request_id, row_number() OVER (ORDER BY abs(margin), request_id)::INT AS place,
        predicted, p_malignant
    FROM linear QUALIFY place <= 100"""


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests on which the full linear model and the compact forest disagree."""
    inputs = QueryInputs(spark, data_dir)
    models = {"linear": inputs.linear_model, "forest": inputs.forest}
    return scoring.find_model_disagreements(
        inputs.requests(), BIOPSY_SPEC, models, "request_id"
    )


MODEL_DISAGREEMENTS_SQL = f"""
    WITH RECURSIVE {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")},
    {sql.build_forest_scores_cte("requests", "request_id")}
    SELECT request_id, linear.predicted AS linear_class, forest.predicted AS forest_class,
        linear.p_malignant AS linear_p, forest.p_malignant AS forest_p
    FROM linear JOIN forest USING (request_id) WHERE linear.predicted <> forest.predicted"""


def _score_scenarios(inputs: QueryInputs, model: Classifier) -> DataFrame:
    ranges = collect_feature_ranges(
        inputs.samples(), BIOPSY_SPEC.with_features(model.features)
    )
    overrides = scenarios.latest_overrides(
        inputs.table(schemas.SCENARIO_EDITS), model.features
    )
    return scenarios.what_if(overrides, ranges, model).select(
        "scenario_id",
        "n_overrides",
        "in_range",
        "predicted",
        "confidence",
        "p_malignant",
    )
