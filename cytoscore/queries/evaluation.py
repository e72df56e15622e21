"""Evaluate the saved models against the full labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.formatting import round_half_even
from cytoscore.kernels.trees import SCORE_DECIMALS
from cytoscore.operators import evaluation, ranking
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import filter_class, select_valid_rows
from cytoscore.operators.scoring import score_models_wide, score_models_long
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.schemas import LABS
from cytoscore.spec import BIOPSY_SPEC

_LINEAR = f"{sql.SAMPLES}, {sql.build_linear_scores_cte('samples', 'sample_id')}"

_BOTH_MODELS = f"""{_LINEAR}, {sql.build_forest_scores_cte("samples", "sample_id")},
    scored AS (SELECT * FROM (
        SELECT 'linear' AS model_kind, class_name AS actual, predicted, -margin AS score FROM linear
        UNION ALL
        SELECT 'forest', class_name, predicted, round(p_malignant, 9) FROM forest))"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for both saved models, including zero counts."""
    inputs = QueryInputs(spark, data_dir)
    models = {"linear": inputs.linear_model, "forest": inputs.forest}
    scored_df = score_models_long(inputs.samples(), models)
    return evaluation.confusion_matrix(
        scored_df, BIOPSY_SPEC, {"model_kind": list(models)}
    )


CONFUSION_MATRIX_SQL = f"""
    WITH RECURSIVE {_BOTH_MODELS}, {sql.CLASS_PAIRS}
    SELECT model_kind, actual, predicted, count(score) AS n
    FROM (SELECT unnest(['linear', 'forest']) AS model_kind, * FROM class_pairs)
    LEFT JOIN scored USING (model_kind, actual, predicted) GROUP BY ALL"""


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's per-class precision, recall and F1, plus accuracy and averages."""
    scored_df = QueryInputs(spark, data_dir).scored_samples()
    return evaluation.append_report_averages(
        evaluation.classification_report(scored_df, BIOPSY_SPEC)
    )


CLASS_REPORT_SQL = f"""
    WITH {_LINEAR},
    classes AS (
        SELECT line, count(*) FILTER (class_name = line) AS support,
            count(*) FILTER (class_name = line AND predicted = line) AS correct,
            coalesce(correct / nullif(count(*) FILTER (predicted = line), 0), 0) AS p,
            coalesce(correct / nullif(support, 0), 0) AS r,
            coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
        FROM (SELECT *, unnest(['malignant', 'benign']) AS line FROM linear) GROUP BY line)
    SELECT line AS report_line, p AS "precision", r AS recall, f AS f1, support FROM classes
    UNION ALL
    SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
    UNION ALL
    SELECT 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
        weighted_avg(f, support), sum(support)::BIGINT
    FROM classes
    UNION ALL
    SELECT 'accuracy', hit, hit, hit, n
    FROM (SELECT sum(correct) / sum(support) AS hit, sum(support)::BIGINT AS n FROM classes)"""


def missed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return false negatives: malignant samples that the linear model classifies as benign."""
    inputs = QueryInputs(spark, data_dir)
    detail_columns = ["patient_id", "lab_id", "remark"]
    malignant_df = filter_class(
        inputs.biopsies, BIOPSY_SPEC, BIOPSY_SPEC.critical_label
    )
    scored_df = inputs.linear_model.score(
        select_valid_rows(malignant_df, BIOPSY_SPEC, detail_columns)
    )
    false_negatives_df = evaluation.filter_false_negatives(scored_df, BIOPSY_SPEC)
    return deduplicate_by_id(
        false_negatives_df.select("sample_id", *detail_columns, "p_malignant"),
        "sample_id",
    )


MISSED_CASES_SQL = f"""
    WITH {_LINEAR}
    SELECT sample_id, patient_id, lab_id, remark, p_malignant
    FROM linear WHERE class_name = 'malignant' AND predicted = 'benign'"""


def lab_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's accuracy, false negatives and false positives per lab."""
    inputs = QueryInputs(spark, data_dir)
    per_lab_df = evaluation.group_report(
        inputs.scored_samples("lab_id"), BIOPSY_SPEC, "lab_id"
    )
    joined_df = per_lab_df.join(inputs.table(LABS), "lab_id", "left")
    return joined_df.select("lab_id", "lab_name", *per_lab_df.columns[1:])


LAB_REPORT_SQL = f"""
    WITH {_LINEAR}
    SELECT lab_id, lab_name, count(*) AS n, count(*) FILTER (diagnosis = 0) AS n_malignant,
        count(*) FILTER (diagnosis = 0 AND predicted = 'benign') AS missed,
        count(*) FILTER (diagnosis = 1 AND predicted = 'malignant') AS false_alarms,
        avg((predicted = class_name)::INT) AS accuracy,
        if(n_malignant = 0, 0, 1 - missed / n_malignant) AS malignant_recall
    FROM linear LEFT JOIN labs USING (lab_id) GROUP BY lab_id, lab_name"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linear model's trade-off between false negatives and positives by threshold."""
    return ranking.sweep_thresholds(
        QueryInputs(spark, data_dir).scored_samples(), BIOPSY_SPEC
    )


THRESHOLD_SWEEP_SQL = f"""
    WITH {_LINEAR},
    trials AS (
        SELECT diagnosis, threshold_pct, p_malignant >= threshold_pct / 100 AS flagged
        FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM linear))
    SELECT threshold_pct, count(*) FILTER (diagnosis = 0 AND flagged) AS caught,
        count(*) FILTER (diagnosis = 0 AND NOT flagged) AS missed,
        count(*) FILTER (diagnosis = 1 AND flagged) AS false_alarms,
        count(*) FILTER (diagnosis = 1 AND NOT flagged) AS cleared,
        coalesce(caught / nullif(caught + missed, 0), 0) AS recall,
        coalesce(caught / nullif(caught + false_alarms, 0), 0) AS "precision"
    FROM trials GROUP BY threshold_pct"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both saved models on threshold-free metrics: exact ROC AUC and average precision."""
    inputs = QueryInputs(spark, data_dir)
    models = {"linear": inputs.linear_model, "forest": inputs.forest}
    score_columns = {
        "linear": -F.col("linear.margin"),
        "forest": round_half_even(F.col("forest.p_malignant"), SCORE_DECIMALS),
    }
    scored_df = score_models_wide(inputs.samples(), models)
    sample_df = score_models_wide(inputs.few_samples(), models)
    return ranking.evaluate_ranking_quality(
        scored_df, BIOPSY_SPEC, score_columns, sample_df
    )


RANKING_QUALITY_SQL = f"""
    WITH RECURSIVE {_BOTH_MODELS},
    ranked AS (
        SELECT model_kind, actual = 'malignant' AS malignant,
            rank() OVER (PARTITION BY model_kind ORDER BY score)
                + (count(*) OVER (PARTITION BY model_kind, score) - 1) / 2 AS midrank,
            avg((actual = 'malignant')::INT) OVER (
                PARTITION BY model_kind ORDER BY score DESC) AS share_above
        FROM scored)
    SELECT model_kind, count(*) FILTER (malignant) AS n_malignant,
        count(*) FILTER (NOT malignant) AS n_benign,
        (avg(midrank) FILTER (malignant) - (n_malignant + 1) / 2) / nullif(n_benign, 0) AS auc,
        if(n_benign > 0, avg(share_above) FILTER (malignant), NULL) AS average_precision
    FROM ranked GROUP BY model_kind"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model's confidence with its observed accuracy."""
    return evaluation.confidence_calibration(
        QueryInputs(spark, data_dir).scored_samples(), BIOPSY_SPEC
    )


def _build_calibration_sql(model: str) -> str:
    return f"""
    WITH RECURSIVE {_BOTH_MODELS},
    bands AS (
        SELECT predicted, unnest(range(10))::INT AS band
        FROM (SELECT unnest(['malignant', 'benign']) AS predicted))
    SELECT predicted, band, count(confidence) AS n, avg(confidence) AS mean_confidence,
        avg((predicted = class_name)::INT) AS accuracy
    FROM bands
    LEFT JOIN (SELECT *, least(9, floor((confidence - 0.5) * 20))::INT AS band FROM {model})
        USING (predicted, band)
    GROUP BY predicted, band"""


CONFIDENCE_CALIBRATION_SQL = _build_calibration_sql("linear")


def form_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of the saved forest, whose confidence is shown on the scoring form."""
    inputs = QueryInputs(spark, data_dir)
    return evaluation.confidence_calibration(
        inputs.forest.score(inputs.samples()), BIOPSY_SPEC
    )


FORM_CONFIDENCE_CALIBRATION_SQL = _build_calibration_sql("forest")


def metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the linear model's accuracy and recalls."""
    return evaluation.metric_intervals(
        QueryInputs(spark, data_dir).scored_samples(), BIOPSY_SPEC
    )
