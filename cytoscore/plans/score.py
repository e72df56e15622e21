"""Batch scoring jobs. Malformed records are quarantined with a reason and never fail a job.

These jobs do no training. The saved model defines the required features, their order in input
arrays, and the class names. Each job writes every record once, to ``scores`` or ``quarantine``,
and returns both tables by name, read from storage. A rerun overwrites them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.classes import needs_review, probability
from cytoscore.functions.features import require_columns
from cytoscore.models.bundles import ModelBundle, has_bundle, load_bundle
from cytoscore.models.linear import LinearModel
from cytoscore.models.node_forest import NodeForest
from cytoscore.operators import records
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.scenarios import any_out_of_range
from cytoscore.operators.scoring import score_or_reject, split_scores_and_rejects
from cytoscore.sources.schemas import NAMED_RECORDS, SCORE_REQUESTS
from cytoscore.sources.tables import (
    read_with_inferred_schema,
    read_table,
    write_table,
    write_tables,
)
from cytoscore.sources.workspace import cached
from cytoscore.spec import DIAGNOSES, MEAN_MEASUREMENTS, MEASUREMENTS

log = logging.getLogger(__name__)

SCORES = "scores"
QUARANTINE = "quarantine"


def load_scoring_bundle(spark: SparkSession, path: str) -> ModelBundle:
    """Load the bundle at ``path``, or wrap a plain biopsy model table in an unversioned bundle."""
    if has_bundle(spark, path):
        return load_bundle(spark, path)
    if (
        "node_id"
        in read_with_inferred_schema(
            spark, path, "completely saved model bundle or model"
        ).columns
    ):
        return ModelBundle(NodeForest.load(spark, path, MEAN_MEASUREMENTS, DIAGNOSES))
    return ModelBundle(LinearModel.load(spark, path, MEASUREMENTS, DIAGNOSES))


def score_requests_to_table(
    spark: SparkSession, requests: str, model_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Score a table of requests, whose arrays must follow the model's feature order."""
    return score_arrays_to_table(
        read_table(spark, requests, SCORE_REQUESTS), model_path, out_dir
    )


def score_arrays_to_table(
    requests_df: DataFrame, model_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Score rows of ``request_id`` and ``measurements``. Arrays are never padded or truncated."""
    bundle = load_scoring_bundle(requests_df.sparkSession, model_path)
    validated_df = records.parse_feature_arrays(
        requests_df, "measurements", bundle.model.features
    )
    results_df = score_or_reject(
        validated_df, bundle.model, "request_id", _build_probability_columns(bundle)
    )
    return write_scores_and_rejects(results_df, out_dir)


def score_named_records_to_table(
    spark: SparkSession, named_records: str, model_path: str, out_dir: str
) -> dict[str, DataFrame]:
    """Score records of name-value pairs and quarantine those with missing features."""
    bundle = load_scoring_bundle(spark, model_path)
    features = bundle.model.features
    raw_df = read_table(spark, named_records, NAMED_RECORDS)
    validated_df = records.validate_feature_columns(
        records.parse_feature_pairs(raw_df, "readings", features), features
    )
    results_df = score_or_reject(
        validated_df, bundle.model, "record_id", _build_probability_columns(bundle)
    )
    return write_scores_and_rejects(results_df, out_dir)


def score_form_entries_to_table(
    spark: SparkSession, entries: str, model_dir: str, out_dir: str
) -> dict[str, DataFrame]:
    """Score form entries, check them against the bundle's ranges and flag those needing review."""
    bundle = load_bundle(spark, model_dir)
    features = bundle.model.features
    columns = [range_status(bundle), *build_prediction_columns(bundle)]
    raw_df = read_with_inferred_schema(spark, entries, "form_entries")
    require_columns(
        raw_df, ["entry_id", *features], f"the form_entries table at {entries}"
    )
    validated_df = records.validate_feature_columns(raw_df, features)
    return write_scores_and_rejects(
        score_or_reject(validated_df, bundle.model, "entry_id", columns), out_dir
    )


def build_prediction_columns(bundle: ModelBundle) -> list[Column | str]:
    """Return the predicted class, confidence, critical class probability and review flag columns."""
    return [
        "predicted",
        "confidence",
        probability(bundle.model.class_names[bundle.critical_label]),
        needs_review(bundle.critical_label).alias("needs_review"),
    ]


def range_status(bundle: ModelBundle) -> Column:
    """Return 'out_of_range' if any feature is outside the model card's ranges, otherwise 'ok'."""
    if bundle.card is None:
        raise ValueError("the bundle has no card to take the form's ranges from")
    is_out_of_range = any_out_of_range(bundle.card.ranges, bundle.model.features)
    return F.when(is_out_of_range, "out_of_range").otherwise("ok").alias("status")


def write_scores_and_rejects(
    results_df: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Write both tables from the narrow ``score_or_reject`` result, cached to compute it once."""
    with cached(results_df):
        scores_df, rejected_df = split_scores_and_rejects(results_df)
        return write_tables({SCORES: scores_df, QUARANTINE: rejected_df}, out_dir)


def quarantine_invalid_records(
    validated_df: DataFrame, id_column: str, features: Sequence[str], out_dir: str
) -> DataFrame:
    """Write rejected records and reasons to ``quarantine``; return deduplicated valid records."""
    rejected_df = records.get_rejected_records(validated_df, id_column, features)
    write_table(deduplicate_by_id(rejected_df, id_column), out_dir, QUARANTINE)
    log.info("Rejected records and their reasons are in %s/%s", out_dir, QUARANTINE)
    return deduplicate_by_id(records.get_valid_records(validated_df), id_column)


def _build_probability_columns(bundle: ModelBundle) -> list[Column | str]:
    return ["predicted", "confidence", *map(probability, bundle.model.class_names)]
