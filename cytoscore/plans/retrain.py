"""Retrain the logistic model with the requests that have a confirmed diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.models.bundles import ModelBundle, has_bundle, save_bundle
from cytoscore.operators import records
from cytoscore.operators.evaluation import accuracy
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.logistic import Candidate, fit_candidates
from cytoscore.operators.monitoring import get_confirmed_samples
from cytoscore.operators.scoring import score_models_long
from cytoscore.operators.splitting import held_out
from cytoscore.sources.schemas import BIOPSIES, CONFIRMATIONS, SCORE_REQUESTS
from cytoscore.sources.tables import read_table
from cytoscore.sources.workspace import cached, checkpoint_rows
from cytoscore.spec import BIOPSY_SPEC, DEFAULT_SETTINGS, Settings

# Training data sources for each model version.
VERSIONS = {"before": ["labeled"], "after": ["labeled", "confirmed"]}


def retrain_with_confirmations(
    spark: SparkSession,
    table: str,
    requests: str,
    confirmations: str,
    model_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit with and without the confirmed requests, compare on the same test set, and save.

    The retrained model replaces the bundle in ``model_dir``; the previous bundle stays active until
    the save completes. If no bundle exists yet, the baseline model (without confirmations) is saved
    first as a fallback version. Returns one row per ``model_version``.
    """
    spec = BIOPSY_SPEC
    requests_df = read_table(spark, requests, SCORE_REQUESTS)
    valid_df = records.get_valid_records(
        records.parse_feature_arrays(requests_df, "measurements", spec.features)
    )
    confirmed_df = get_confirmed_samples(
        deduplicate_by_id(valid_df, "request_id"),
        read_table(spark, confirmations, CONFIRMATIONS),
        spec,
    )
    raw_df = read_table(spark, table, BIOPSIES)
    samples = build_labeled_table(raw_df, spec)
    with held_out(samples, spec, settings, raw_df.count()) as split, cached(
        confirmed_df
    ):
        train_df = split.train.select(
            *confirmed_df.columns, F.lit("labeled").alias("source")
        ).union(confirmed_df.withColumn("source", F.lit("confirmed")))
        candidates = [
            Candidate(spec.features, settings.inverse_penalty, sources)
            for sources in VERSIONS.values()
        ]
        before, after = fit_candidates(train_df, spec, candidates, "source")
        scored_df = score_models_long(
            split.test, {"before": before.model, "after": after.model}
        )
        n_fit = F.when(F.col("model_kind") == "before", before.n_rows).otherwise(
            after.n_rows
        )
        comparison_df = checkpoint_rows(
            accuracy(scored_df, spec, ["model_kind"]).select(
                F.col("model_kind").alias("model_version"),
                n_fit.cast("bigint").alias("n_fit"),
                F.col("n").alias("n_test"),
                F.col("accuracy").alias("test_accuracy"),
                F.col("log_loss").alias("test_log_loss"),
            )
        )
    if not has_bundle(spark, model_dir):
        save_bundle(spark, ModelBundle(before.model), model_dir)
    save_bundle(spark, ModelBundle(after.model), model_dir)
    return comparison_df
