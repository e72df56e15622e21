"""Create and validate train/test splits of the labelled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytoscore.operators import splitting
from cytoscore.operators.scaling import standardize
from cytoscore.queries import common_sql as sql
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.workspace import checkpoint_rows, materialize
from cytoscore.spec import BIOPSY_SPEC


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to train or test in a deterministic, stratified 80/20 split."""
    return _split_ids(QueryInputs(spark, data_dir)).rows


STRATIFIED_SPLIT_SQL = f"""
    WITH {sql.SAMPLES}, {sql.SPLIT} SELECT sample_id, diagnosis, is_test FROM split"""


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training sample to one of five deterministic, stratified folds."""
    return splitting.stratified_folds(
        _split_ids(QueryInputs(spark, data_dir))
    ).train.drop("is_test")


STRATIFIED_FOLDS_SQL = f"WITH {sql.SAMPLES}, {sql.SPLIT} SELECT * FROM folds"


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores for all samples using only the training mean and standard deviation."""
    with QueryInputs(spark, data_dir).held_out() as split:
        return standardize(split).select("sample_id", "is_test", "z")


Z_SCORES_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.SPLIT},
    cells AS (SELECT * FROM sample_values JOIN split USING (sample_id)),
    scaling AS (
        SELECT feature_no, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
        FROM cells WHERE NOT is_test GROUP BY feature_no)
    SELECT sample_id, is_test, list((x - center) / spread ORDER BY feature_no) AS z
    FROM cells JOIN scaling USING (feature_no) GROUP BY sample_id, is_test"""


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts, class balance and feature statistics across the test set and folds."""
    with QueryInputs(spark, data_dir).held_out() as split:
        return checkpoint_rows(
            splitting.compute_split_balance(splitting.assign_folds(split))
        )


SPLIT_BALANCE_SQL = f"""
    WITH {sql.SAMPLE_VALUES}, {sql.SPLIT}
    SELECT coalesce('fold_' || fold, 'test') AS subset, feature, count(*) AS n,
        count(*) FILTER (diagnosis = 0) AS n_malignant, avg(x) AS average, stddev_pop(x) AS std
    FROM sample_values LEFT JOIN folds USING (sample_id, diagnosis) GROUP BY subset, feature"""


def split_patient_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with samples in both the training and test sets."""
    split = _split_ids(QueryInputs(spark, data_dir), "patient_id")
    return splitting.find_patient_overlap(split, "patient_id")


PATIENT_OVERLAP_SQL = f"""
    WITH {sql.SAMPLES}, {sql.SPLIT},
    marked AS (
        SELECT *, bool_or(NOT is_test) OVER (PARTITION BY patient_id, diagnosis) AS class_trained
        FROM split WHERE patient_id IS NOT NULL)
    SELECT patient_id, count(*) FILTER (NOT is_test) AS n_train,
        count(*) FILTER (is_test) AS n_test,
        count(*) FILTER (is_test AND class_trained) AS n_same_class
    FROM marked GROUP BY patient_id HAVING n_train > 0 AND n_test > 0"""


def _split_ids(inputs: QueryInputs, *keep: str) -> splitting.Split:
    """Build the split without the feature columns, scanning the table only once."""
    ids = inputs.samples(*keep).select("sample_id", "diagnosis", *keep)
    return splitting.stratified_split(materialize(ids), BIOPSY_SPEC)
