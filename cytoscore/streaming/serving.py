"""Streaming jobs that score requests, form entries and scenarios with a model loaded once.

Each job uses its pinned model version (see ``pins``), reads feature order and class names from it,
and records the version with each score as ``model_version``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytoscore.models.bundles import ModelBundle
from cytoscore.operators import records
from cytoscore.operators.scenarios import latest_overrides, what_if
from cytoscore.operators.scoring import score_or_reject, split_scores_and_rejects
from cytoscore.plans.compact import load_or_train_compact_forest
from cytoscore.plans.score import (
    QUARANTINE,
    SCORES,
    range_status,
    build_prediction_columns,
)
from cytoscore.sources.current_tables import RETENTION, KeyedTable
from cytoscore.sources.files import join_path
from cytoscore.sources.schemas import FORM_ENTRIES, SCENARIO_EDITS, SCORE_REQUESTS
from cytoscore.sources.tables import stream_table
from cytoscore.sources.workspace import cached
from cytoscore.spec import BIOPSY_SPEC, DEFAULT_SETTINGS, Settings
from cytoscore.streaming.pins import (
    has_pinned_bundle,
    get_or_pin_bundle,
    get_or_pin_ranges,
)
from cytoscore.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    append_batch,
    has_batch,
    start_stream,
)


def score_request_stream(
    spark: SparkSession,
    source: str,
    model_path: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    adopt_newest: bool = False,
) -> StreamingQuery:
    """Append each request once to ``scores``, or to ``quarantine`` if its array is malformed.

    Restarts reuse the pinned model version unless ``adopt_newest`` is set. Even then, a duplicate
    request keeps its original score.
    """
    requests_df = stream_table(spark, source, SCORE_REQUESTS, pace.files_per_batch)
    bundle = get_or_pin_bundle(spark, model_path, out_dir, adopt_newest)
    validated_df = records.parse_feature_arrays(
        requests_df, "measurements", bundle.model.features
    )
    columns = [*build_prediction_columns(bundle), _version(bundle)]
    return _start_scoring_stream(
        score_or_reject(validated_df, bundle.model, "request_id", columns),
        out_dir,
        pace,
    )


def serve_form_entries(
    spark: SparkSession,
    source: str,
    table: str,
    model_dir: str,
    out_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    pace: TriggerConfig = AVAILABLE_NOW,
    adopt_newest: bool = False,
) -> StreamingQuery:
    """Append each form entry once to ``scores``, or to ``quarantine`` if a value is not finite.

    The compact forest is loaded from ``model_dir``, or trained on ``table`` if it is missing.
    An entry's ``status`` is 'out_of_range' if a value is outside the ranges in the model card,
    and 'ok' otherwise. Out-of-range entries are still scored, without clamping.
    """
    entries_df = stream_table(spark, source, FORM_ENTRIES, pace.files_per_batch)
    if not has_pinned_bundle(spark, out_dir):
        load_or_train_compact_forest(spark, table, model_dir, settings)
    bundle = get_or_pin_bundle(spark, model_dir, out_dir, adopt_newest)
    validated_df = records.validate_feature_columns(entries_df, bundle.model.features)
    columns = [
        range_status(bundle),
        *build_prediction_columns(bundle),
        _version(bundle),
    ]
    return _start_scoring_stream(
        score_or_reject(validated_df, bundle.model, "entry_id", columns), out_dir, pace
    )


def score_scenario_stream(
    spark: SparkSession,
    source: str,
    table: str,
    model_path: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert predictions into the scenario table as edits arrive, possibly out of order.

    Scenarios use the feature means of ``table`` as their baseline. It is pinned like the model,
    so all output rows share the same baseline. Read the output with ``get_scenario_table``.
    """
    edits_df = stream_table(spark, source, SCENARIO_EDITS, pace.files_per_batch)
    bundle = get_or_pin_bundle(spark, model_path, out_dir)
    ranges = get_or_pin_ranges(spark, table, BIOPSY_SPEC, out_dir)
    overrides_df = latest_overrides(edits_df, bundle.model.features)
    scenarios_df = what_if(overrides_df, ranges, bundle.model).select(
        "scenario_id",
        "n_overrides",
        "in_range",
        *build_prediction_columns(bundle),
        _version(bundle),
    )
    output_table = get_scenario_table(spark, out_dir, pace.retention)
    return start_stream(
        scenarios_df,
        lambda batch_df, _: output_table.upsert(batch_df),
        out_dir,
        "update",
        pace,
    )


def get_scenario_table(
    spark: SparkSession, out_dir: str, retention: int = RETENTION
) -> KeyedTable:
    """Return the table holding the latest prediction for each scenario."""
    return KeyedTable(
        spark, join_path(out_dir, "scenarios"), ["scenario_id"], retention=retention
    )


def _start_scoring_stream(
    scored_df: DataFrame, out_dir: str, pace: TriggerConfig
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Scores are written last and commit the batch, so a replay with another model changes
        # neither table. A replayed batch must still be evaluated to add its ids to the state store.
        if has_batch(batch_df.sparkSession, out_dir, SCORES, batch_id):
            batch_df.write.format("noop").mode("append").save()
            return
        with cached(batch_df):
            scores_df, rejects_df = split_scores_and_rejects(batch_df)
            append_batch(rejects_df, out_dir, QUARANTINE, batch_id)
            append_batch(scores_df, out_dir, SCORES, batch_id)

    return start_stream(scored_df, write_batch, out_dir, "append", pace)


def _version(bundle: ModelBundle) -> Column:
    return F.lit(bundle.version).alias("model_version")
