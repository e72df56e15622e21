"""Tests that per-task data size during model fitting stays bounded as the table grows."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cytoscore.operators import estimators, logistic
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.splitting import held_out
from cytoscore.queries.catalog import all_queries
from cytoscore.sources import workspace
from cytoscore.sources.schemas import BIOPSIES, NAMED_RECORDS
from cytoscore.sources.tables import table_path
from cytoscore.spec import DIAGNOSES, MEASUREMENTS, TableSpec

SPEC = TableSpec("id", "label", ("x", "y"), DIAGNOSES)


def samples(spark, n_rows, n_partitions):
    ids_df = spark.range(n_rows, numPartitions=n_partitions)
    return ids_df.selectExpr(
        "id", "int(id % 2) AS label", "sin(id) + id % 2 AS x", "cos(id) AS y"
    )


def skewed_df(spark):
    """Return a DataFrame with 16 adjacent partitions of 250 rows each and 48 empty partitions."""
    return samples(spark, 16_000, 64).filter("id < 4000")


def test_scaled_pipeline_limits_rows_per_partition(spark, monkeypatch):
    monkeypatch.setattr(estimators, "ROWS_PER_PARTITION", 600)
    monkeypatch.setattr(estimators, "_fit", lambda split, train, stages: train)
    with held_out(skewed_df(spark), SPEC) as split:
        counts_df = (
            estimators.fit_scaled_pipeline(split)
            .groupBy(F.spark_partition_id())
            .count()
        )
        sizes = [size for _, size in counts_df.collect()]
    assert sum(sizes) == split.n_train and max(sizes) <= 600


def test_logistic_fit_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(logistic, "ROWS_PER_TASK", 400)
    with logistic.logistic_trainer(skewed_df(spark), SPEC) as trainer:
        counts_df = trainer.packed.groupBy(F.spark_partition_id()).sum("n_rows")
        sizes = [size for _, size in counts_df.collect()]
        (distributed_fit,) = trainer.fit([logistic.Candidate(SPEC.features)])
    assert sum(sizes) == 4000 and max(sizes) <= 400
    monkeypatch.undo()
    coalesced_fit = logistic.fit_logistic(skewed_df(spark), SPEC)
    assert distributed_fit.model.weights == pytest.approx(
        coalesced_fit.model.weights, abs=1e-7
    )


def test_large_partition_is_sent_to_python_in_small_arrow_batches(spark):
    def measure_batch_sizes(batches):
        for i, batch in enumerate(batches):
            yield pa.record_batch(
                {"problem": [0], "position": [i], "value": [batch.nbytes / 1e6]}
            )

    with logistic.logistic_trainer(samples(spark, 10**6, 1), SPEC) as trainer:
        batch_sizes_mb = trainer._sum_over_tasks(measure_batch_sizes, 1)[0]
    assert batch_sizes_mb.sum() >= 24 and batch_sizes_mb.max() < 5


@pytest.fixture
def too_few_partitions(spark, monkeypatch):
    """Configure the session with two shuffle partitions and a target of 250 rows per partition."""
    monkeypatch.setattr(workspace, "ROWS_PER_SHUFFLE_PARTITION", 250)
    with workspace.session_setting(spark, "spark.sql.shuffle.partitions", 2):
        yield


@pytest.fixture(scope="module")
def made_up_dir(spark, tmp_path_factory):
    """Write 2,000 synthetic biopsies and matching named records, and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("tables"))
    feature_exprs = [
        f"sin(id * {i}) + id % 2 / 4 AS {name}"
        for i, name in enumerate(MEASUREMENTS, 1)
    ]
    biopsies_df = spark.range(2000).selectExpr(
        "id AS sample_id", "int(id % 2) AS diagnosis", *feature_exprs
    )
    biopsies_df.write.parquet(table_path(data_dir, BIOPSIES))
    pairs_sql = ", ".join(
        f"struct('{name}' AS feature, {name} AS reading)" for name in MEASUREMENTS
    )
    records_df = biopsies_df.selectExpr(
        "sample_id AS record_id", f"array({pairs_sql}) AS readings"
    )
    records_df.write.parquet(table_path(data_dir, NAMED_RECORDS))
    return data_dir


def count_rows_per_partition(df):
    return [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize(("n_rows", "n_tasks"), [(100, 2), (1000, 4), (4000, 16)])
def test_split_partition_count_scales_with_row_count(
    spark, too_few_partitions, n_rows, n_tasks
):
    shuffled_df = samples(spark, n_rows, 3).repartition(3)
    with held_out(build_labeled_table(shuffled_df, SPEC), SPEC) as split:
        sizes = count_rows_per_partition(split.rows)
    assert (sum(sizes), len(sizes)) == (n_rows, n_tasks) and max(sizes) <= 300
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


@pytest.mark.parametrize(
    "query",
    [
        "new_patient_accuracy",
        "out_of_fold_scores",
        "holdout_confusion_matrix",
        "tune_threshold",
        "influential_features",
    ],
)
def test_training_task_size_is_bounded_with_few_shuffle_partitions(
    spark, made_up_dir, too_few_partitions, monkeypatch, query
):
    sizes = []
    original_moments_by_part = logistic.moments_by_part

    def record_partition_sizes(df, *args):
        sizes.extend(count_rows_per_partition(df))
        return original_moments_by_part(df, *args)

    monkeypatch.setattr(logistic, "moments_by_part", record_partition_sizes)
    assert all_queries()[query](spark, made_up_dir).count()
    assert sum(sizes) == 1600 and max(sizes) <= 300
