"""Queries that explain the saved models and their individual predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytoscore.operators import explanation
from cytoscore.operators.labeled import (
    filter_class,
    build_labeled_table,
    select_valid_rows,
)
from cytoscore.operators.profiling import collect_feature_ranges
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.spec import BIOPSY_SPEC, DEFAULT_SETTINGS, FORM_SPEC


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five feature contributions toward each diagnosis for every request."""
    inputs = QueryInputs(spark, data_dir)
    return explanation.explain_scores(
        inputs.scored_requests(), inputs.linear_model
    ).select(
        "request_id",
        "margin",
        "predicted",
        "lowest_features",
        "lowest_contributions",
        "highest_features",
        "highest_contributions",
    )


EXPLAIN_SCORES_SQL = f"""
    WITH {sql.REQUESTS}, {sql.build_linear_scores_cte("requests", "request_id")},
    parts AS (
        SELECT *, weight * (x - center) / spread AS part
        FROM (SELECT *, unnest(v) AS x, unnest(range(30)) AS feature_no FROM linear)
        JOIN saved_linear USING (feature_no))
    SELECT request_id, margin, predicted,
        list(feature ORDER BY part, feature)[:5] AS lowest_features,
        list(part ORDER BY part, feature)[:5] AS lowest_contributions,
        list(feature ORDER BY part, feature)[26:] AS highest_features,
        list(part ORDER BY part, feature)[26:] AS highest_contributions
    FROM parts GROUP BY request_id, margin, predicted"""


def feature_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial dependence of the malignant probability over each feature's range."""
    inputs = QueryInputs(spark, data_dir)
    # Skip deduplication: only the min and max are used, and duplicates do not affect them.
    ranges = collect_feature_ranges(
        select_valid_rows(inputs.biopsies, BIOPSY_SPEC), BIOPSY_SPEC
    )
    scored = inputs.scored_samples()
    return explanation.response_curves(scored, BIOPSY_SPEC, inputs.linear_model, ranges)


RESPONSE_CURVES_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.build_linear_scores_cte("samples", "sample_id")},
    steps AS (
        SELECT feature, step_no, lowest + step_no * (highest - lowest) / 10 AS reading
        FROM (SELECT *, unnest(range(11))::INT AS step_no FROM ranges)),
    moved AS (
        SELECT feature, step_no, reading, margin + weight * (reading - x) / spread AS margin
        FROM sample_values JOIN margins USING (sample_id)
        JOIN steps USING (feature) JOIN saved_linear USING (feature))
    SELECT feature, step_no, reading, avg(1 / (1 + exp(margin))) AS mean_p_malignant,
        count(*) FILTER (margin <= 0) AS n_malignant
    FROM moved GROUP BY feature, step_no, reading"""


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's permutation importance for the linear model."""
    inputs = QueryInputs(spark, data_dir)
    return explanation.permutation_importance(
        inputs.samples(), BIOPSY_SPEC, inputs.linear_model, DEFAULT_SETTINGS.seed
    )


def changes_to_flip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the features that flip each flagged entry's forest prediction when set to benign means."""
    inputs = QueryInputs(spark, data_dir)
    benign = build_labeled_table(
        filter_class(inputs.biopsies, BIOPSY_SPEC, "benign"), BIOPSY_SPEC
    )
    benign_means = {
        name: stats.average
        for name, stats in collect_feature_ranges(benign, FORM_SPEC).items()
    }
    return explanation.changes_to_flip(
        inputs.entries(), "entry_id", inputs.forest, benign_means
    )
