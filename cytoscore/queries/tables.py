"""Load, reshape and inspect the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytoscore.functions.features import feature_array
from cytoscore.operators import labeled, profiling, records
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.plans import ingest
from cytoscore.plans.score import quarantine_invalid_records
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.schemas import AUDIT_PICKS, BIOPSIES, NAMED_RECORDS
from cytoscore.sources.workspace import make_unique_path
from cytoscore.spec import BIOPSY_SPEC, FORM_SPEC, MEASUREMENTS


def load_labeled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the biopsies and return each sample's status from the labelled and quarantine tables."""
    source_path = QueryInputs(spark, data_dir).path(BIOPSIES)
    out_dir = make_unique_path(spark, "ingest")
    outputs = ingest.load_labeled_table(spark, source_path, out_dir)
    all_samples = outputs["labeled"].unionByName(outputs["quarantine"])
    return all_samples.select("sample_id", "status", "bad_measurements", "class_name")


SAMPLE_STATUS_SQL = f"""
    WITH counted AS (
        SELECT DISTINCT sample_id, {sql.CLASS_NAME} AS class_name,
            (30 - len([x FOR x IN [{sql.ALL_COLUMNS}] IF isfinite(x)]))::INT AS bad_measurements
        FROM biopsies)
    SELECT sample_id,
        CASE WHEN class_name IS NULL THEN 'bad_label'
            WHEN bad_measurements > 0 THEN 'bad_measurement' ELSE 'ok' END AS status,
        bad_measurements, class_name
    FROM counted"""


def records_table(
    spark: SparkSession, data_dir: str, rejects_dir: str | None = None
) -> DataFrame:
    """Return valid requests with one column per model feature and quarantine the invalid ones."""
    parsed = QueryInputs(spark, data_dir).checked_requests()
    rejects_path = rejects_dir or make_unique_path(spark, "rejected-requests")
    valid_requests = quarantine_invalid_records(
        parsed, "request_id", MEASUREMENTS, rejects_path
    )
    return valid_requests.select("request_id", *MEASUREMENTS)


RECORDS_TABLE_SQL = f"""
    WITH {sql.REQUESTS}
    SELECT request_id, {", ".join(f"v[{i}] AS {name}" for i, name in enumerate(MEASUREMENTS, 1))}
    FROM requests"""


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align name-value pairs to the saved model's feature order, or list the missing features."""
    inputs = QueryInputs(spark, data_dir)
    features = inputs.linear_model.features
    parsed = records.parse_feature_pairs(
        inputs.table(NAMED_RECORDS), "readings", features
    )
    return records.align_features(
        deduplicate_by_id(parsed, "record_id"), "record_id", features
    )


ALIGN_FEATURES_SQL = f"""
    WITH {sql.ALIGNED_RECORDS}
    SELECT record_id, missing, if(len(missing) = 0, v, NULL) AS measurements FROM aligned"""


def narrow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid samples with only their ten mean features and class name."""
    return labeled.select_feature_subset(
        QueryInputs(spark, data_dir).samples(), FORM_SPEC
    )


NARROW_TABLE_SQL = f"""
    WITH {sql.SAMPLES} SELECT sample_id, {sql.MEAN_COLUMNS}, class_name FROM samples"""


def filter_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all malignant samples with their lab ID and feature values in model order."""
    malignant = labeled.filter_class(
        QueryInputs(spark, data_dir).biopsies, BIOPSY_SPEC, "malignant"
    )
    samples = labeled.build_labeled_table(malignant, BIOPSY_SPEC, ["lab_id"])
    return samples.select(
        "sample_id", "lab_id", feature_array(MEASUREMENTS).alias("measurements")
    )


MALIGNANT_SAMPLES_SQL = f"""
    WITH {sql.SAMPLES}
    SELECT sample_id, lab_id, v AS measurements FROM samples WHERE class_name = 'malignant'"""


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the features and label for each ID selected for audit, including invalid samples."""
    inputs = QueryInputs(spark, data_dir)
    return labeled.lookup_samples_by_id(
        inputs.biopsies, BIOPSY_SPEC, inputs.table(AUDIT_PICKS)
    )


LOOKUP_ROWS_SQL = f"""
    SELECT DISTINCT picks.sample_id, biopsies.sample_id IS NOT NULL AS found,
        {sql.CLASS_NAME} AS class_name,
        if(found, [if(isfinite(x), x, NULL) FOR x IN [{sql.ALL_COLUMNS}]], NULL) AS measurements
    FROM audit_picks picks LEFT JOIN biopsies ON picks.sample_id = biopsies.sample_id"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short (rounded) and long (exact) previews of the first samples by ID, unpivoted."""
    previews = [profiling.SHORT_PREVIEW, profiling.LONG_PREVIEW]
    valid_rows = labeled.select_valid_rows(
        QueryInputs(spark, data_dir).biopsies, BIOPSY_SPEC
    )
    return profiling.preview_rows(valid_rows, BIOPSY_SPEC, previews)


PREVIEW_ROWS_SQL = f"""
    WITH {sql.SAMPLE_VALUES},
    cells AS (
        SELECT *, (dense_rank() OVER (ORDER BY sample_id) - 1)::INT AS row_no FROM sample_values)
    SELECT 'short' AS preview, row_no, feature, sample_id, class_name,
        round_even(x * 100, 0) / 100 AS shown
    FROM cells WHERE row_no < 5 AND feature_no < 6
    UNION ALL
    SELECT 'long', row_no, feature, sample_id, class_name, x
    FROM cells WHERE row_no < 15 AND feature_no < 10"""


def class_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first valid sample of each class, with the form's features."""
    valid_rows = labeled.select_valid_rows(
        QueryInputs(spark, data_dir).biopsies, BIOPSY_SPEC
    )
    return labeled.get_class_exemplars(valid_rows, FORM_SPEC)


CLASS_EXEMPLARS_SQL = f"""
    WITH {sql.SAMPLES}
    SELECT class_name, sample_id, {sql.MEAN_COLUMNS} FROM samples
    QUALIFY sample_id = min(sample_id) OVER (PARTITION BY class_name)"""
