"""Monitor the saved linear model in production using requests and their confirmed diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.formatting import month_text
from cytoscore.operators import monitoring
from cytoscore.plans import confirm
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.schemas import CONFIRMATIONS, SAVED_LINEAR, SCORE_REQUESTS
from cytoscore.sources.workspace import make_unique_path
from cytoscore.spec import BIOPSY_SPEC

_CASES = f"{sql.REQUESTS}, {sql.build_linear_scores_cte('requests', 'request_id')}, {sql.LATEST_LABELS}"


def merge_confirmed_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all requests and confirmations by quarter and return the predictions table."""
    paths = map(
        QueryInputs(spark, data_dir).path, (SCORE_REQUESTS, CONFIRMATIONS, SAVED_LINEAR)
    )
    return confirm.merge_confirmed_diagnoses(
        spark, *paths, make_unique_path(spark, "cases")
    )


CASE_OUTCOMES_SQL = f"""
    WITH {_CASES}
    SELECT request_id, predicted, confirmation_id, actual,
        CASE WHEN actual IS NULL THEN 'PENDING' WHEN actual = predicted THEN 'CORRECT'
            ELSE 'WRONG' END AS outcome
    FROM linear LEFT JOIN truths USING (request_id)"""


def monthly_live_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly accuracy and false negatives from the diagnoses confirmed so far."""
    inputs = QueryInputs(spark, data_dir)
    scored = _add_request_month(inputs.scored_requests())
    confirmations = inputs.table(CONFIRMATIONS)
    return monitoring.compute_live_accuracy(
        scored, confirmations, BIOPSY_SPEC, "request_month"
    )


MONTHLY_LIVE_ACCURACY_SQL = f"""
    WITH {_CASES}
    SELECT strftime(requested_at, '%Y-%m') AS request_month, count(*) AS n_scored,
        count(*) FILTER (predicted = 'malignant') AS n_flagged, count(actual) AS n_confirmed,
        count(*) FILTER (actual = 'malignant' AND predicted = 'benign') AS missed,
        avg((actual = predicted)::INT) AS accuracy
    FROM linear LEFT JOIN truths USING (request_id) GROUP BY request_month"""


def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature drift against the labelled table to help decide when to retrain."""
    inputs = QueryInputs(spark, data_dir)
    requests = _add_request_month(inputs.requests())
    return monitoring.compute_input_drift(
        requests, inputs.samples(), BIOPSY_SPEC, "request_month"
    )


INPUT_DRIFT_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.REQUESTS},
    incoming AS (
        SELECT strftime(requested_at, '%Y-%m') AS request_month, unnest(v) AS x,
            unnest(range(30)) AS feature_no
        FROM requests)
    SELECT request_month, feature, count(*) AS n, avg(x) AS average,
        (avg(x) - any_value(ranges.average)) / any_value(deviation) AS shift,
        count(*) FILTER (x NOT BETWEEN lowest AND highest) AS n_outside
    FROM incoming JOIN ranges USING (feature_no) GROUP BY request_month, feature"""


def _add_request_month(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request_month", month_text(F.col("requested_at")))
