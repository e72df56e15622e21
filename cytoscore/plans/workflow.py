"""End-to-end workflow for a labelled table with a caller-supplied spec."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.classes import actual_class_name, probability
from cytoscore.functions.features import quoted
from cytoscore.models.bundles import load_bundle
from cytoscore.operators import records
from cytoscore.operators.estimators import held_out_for_trees
from cytoscore.operators.labeled import has_known_label
from cytoscore.operators.scoring import score_or_reject
from cytoscore.operators.splitting import Split
from cytoscore.plans.explore import explore_dataset
from cytoscore.plans.score import write_scores_and_rejects
from cytoscore.plans.train import train_on_split
from cytoscore.sources.files import join_path
from cytoscore.sources.tables import read_labeled
from cytoscore.sources.workspace import side_by_side
from cytoscore.spec import BIOPSY_SPEC, DEFAULT_SETTINGS, Settings, TableSpec


def run_workflow(
    spark: SparkSession,
    table: str,
    model_dir: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    spec: TableSpec = BIOPSY_SPEC,
) -> dict[str, DataFrame]:
    """Profile, cross-validate, train, evaluate and save, then score every row with the bundle.

    Reports go to the ``profile`` and ``training`` subdirectories. Rows with finite features go to
    ``scores``, with the status 'train', 'test' or 'unlabeled', and the rest to ``quarantine``.
    A rerun replaces the bundle and all tables. Returns the tables keyed by path within ``out_dir``.
    """
    raw_df = read_labeled(spark, table, spec)
    with held_out_for_trees(raw_df, spec, settings) as split:
        profile_reports, training_reports = side_by_side(
            spark,
            lambda: explore_dataset(spark, table, join_path(out_dir, "profile"), spec),
            lambda: train_on_split(split, model_dir, join_path(out_dir, "training")),
        )
    return (
        {f"profile/{name}": report for name, report in profile_reports.items()}
        | {f"training/{name}": report for name, report in training_reports.items()}
        | write_scores_and_rejects(
            _validate_and_score_rows(raw_df, split, model_dir), out_dir
        )
    )


def _validate_and_score_rows(
    raw_df: DataFrame, split: Split, model_dir: str
) -> DataFrame:
    model = load_bundle(raw_df.sparkSession, model_dir).model
    spec = split.spec
    label = F.when(has_known_label(spec), F.col(spec.label_column).cast("int"))
    input_df = raw_df.select(
        spec.id_column, label.alias(spec.label_column), *map(quoted, model.features)
    )
    subset = F.when(split.is_test(), "test").otherwise("train")
    columns = [
        F.when(has_known_label(spec), subset).otherwise("unlabeled").alias("status"),
        actual_class_name(spec).alias("actual"),
        "predicted",
        F.array(*map(probability, model.class_names)).alias("probabilities"),
    ]
    validated_df = records.validate_feature_columns(input_df, model.features)
    return score_or_reject(validated_df, model, spec.id_column, columns)
