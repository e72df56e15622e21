"""Streaming metrics: the feature profile, daily follow-up counts and a live confusion matrix."""

from __future__ import annotations

from collections import Counter
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cytoscore.functions.classes import actual_class_name, needs_review
from cytoscore.functions.features import all_finite
from cytoscore.operators import records
from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.monitoring import (
    build_case_events,
    merge_case_events,
    get_predicted_cases,
)
from cytoscore.operators.profiling import summarize_features
from cytoscore.sources.current_tables import RETENTION, KeyedTable, SnapshotTable
from cytoscore.sources.files import join_path
from cytoscore.sources.schemas import (
    BIOPSIES,
    CONFIRMATIONS,
    FORM_ENTRIES,
    SCORE_REQUESTS,
)
from cytoscore.sources.tables import create_literal_table, stream_table
from cytoscore.sources.workspace import cached
from cytoscore.spec import BIOPSY_SPEC, TableSpec
from cytoscore.streaming.pins import get_or_pin_bundle
from cytoscore.streaming.runner import AVAILABLE_NOW, TriggerConfig, start_stream


def track_feature_profile(
    spark: SparkSession, source: str, out_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Update the feature profile table as labelled samples arrive, counting each sample once."""
    spec = BIOPSY_SPEC
    samples_df = build_labeled_table(
        stream_table(spark, source, BIOPSIES, pace.files_per_batch), spec
    )
    profile_df = summarize_features(
        samples_df, spec.features, [spec.label_column]
    ).select(
        actual_class_name(spec).alias("class_name"),
        "feature",
        "n",
        "lowest",
        "highest",
        "average",
        "std",
    )
    output_table = get_profile_table(spark, out_dir, pace.retention)
    return start_stream(
        profile_df,
        lambda rows, _: output_table.replace(rows),
        out_dir,
        "complete",
        pace,
    )


def get_profile_table(
    spark: SparkSession, out_dir: str, retention: int = RETENTION
) -> SnapshotTable:
    """Return the table of count, min, max, mean and sample stddev per class and feature."""
    return SnapshotTable(spark, join_path(out_dir, "profile"), retention)


def track_daily_flags(
    spark: SparkSession,
    source: str,
    model_path: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain the daily flags table. Late entries count towards their submission date."""
    source_df = stream_table(spark, source, FORM_ENTRIES, pace.files_per_batch)
    bundle = get_or_pin_bundle(spark, model_path, out_dir)
    is_valid = all_finite(bundle.model.features)
    entries_df = bundle.model.score(source_df).select(
        "entry_id",
        "lab_id",
        F.col("submitted_at").cast("date").alias("entry_date"),
        (~is_valid).alias("invalid"),
        (is_valid & needs_review(bundle.critical_label)).alias("flagged"),
    )
    daily_counts_df = (
        deduplicate_by_id(entries_df, "entry_id")
        .groupBy("lab_id", "entry_date")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if("invalid").alias("n_invalid"),
            F.count_if("flagged").alias("n_flagged"),
        )
    )
    output_table = get_daily_flags_table(spark, out_dir, pace.retention)
    return start_stream(
        daily_counts_df,
        lambda rows, _: output_table.upsert(rows),
        out_dir,
        "update",
        pace,
    )


def get_daily_flags_table(
    spark: SparkSession, out_dir: str, retention: int = RETENTION
) -> KeyedTable:
    """Return the table of total, invalid and flagged entry counts per lab and day."""
    path = join_path(out_dir, "daily_flags")
    return KeyedTable(spark, path, ["lab_id", "entry_date"], retention=retention)


def track_confusion_matrix(
    spark: SparkSession,
    requests: str,
    confirmations: str,
    model_path: str,
    out_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Update the confusion matrix table as requests and confirmations arrive in any order.

    A stream-stream join cannot retract a match when a diagnosis is corrected. Instead, both streams
    are aggregated into one state row per request, and each micro-batch applies count deltas for its
    changed cases only. All predictions use the model version pinned on the first run.
    """
    requests_df = stream_table(spark, requests, SCORE_REQUESTS, pace.files_per_batch)
    confirmations_df = stream_table(
        spark, confirmations, CONFIRMATIONS, pace.files_per_batch
    )
    bundle = get_or_pin_bundle(spark, model_path, out_dir)
    model = bundle.model
    spec = bundle.spec("request_id", "diagnosis")
    valid_df = records.get_valid_records(
        records.parse_feature_arrays(requests_df, "measurements", model.features)
    )
    cases_df = get_predicted_cases(
        merge_case_events(
            build_case_events(model.score(valid_df), confirmations_df, spec)
        ),
        spec,
    )
    confirmed_df = cases_df.select(
        "request_id", _confusion_cell_index(spec).alias("cell")
    ).dropna()

    path = join_path(out_dir, "confirmed_cases")
    cases_table = KeyedTable(spark, path, ["request_id"], retention=pace.retention)
    matrix_table = get_confusion_matrix_table(spark, out_dir, pace.retention)

    def write_batch(updates_df: DataFrame, _: int) -> None:
        counts = _update_confusion_counts(cases_table, updates_df)
        class_pairs = product(spec.class_names, repeat=2)
        rows = [(*pair, counts[cell]) for cell, pair in enumerate(class_pairs)]
        ddl = "actual string, predicted string, n bigint"
        matrix_table.replace(create_literal_table(spark, rows, ddl).coalesce(1))

    return start_stream(confirmed_df, write_batch, out_dir, "update", pace)


def get_confusion_matrix_table(
    spark: SparkSession, out_dir: str, retention: int = RETENTION
) -> SnapshotTable:
    """Return the table of confirmed request counts by actual and predicted class."""
    return SnapshotTable(spark, join_path(out_dir, "confusion_matrix"), retention)


def _confusion_cell_index(spec: TableSpec) -> Column:
    """Return the row-major index of a case's confusion matrix cell."""
    return F.col(spec.label_column) * len(spec.class_names) + F.col("prediction")


def _update_confusion_counts(
    cases_table: KeyedTable, updates_df: DataFrame
) -> Counter[int]:
    """Decrement each updated case's previous cell count and increment its new one.

    Counts and cases are committed atomically, so replaying a batch is idempotent.
    """
    counts = Counter(dict(cases_table.progress().get("counts", [])))
    with cached(updates_df):
        deltas_df = updates_df.withColumn("step", F.lit(1))
        if cases_table.exists():
            deltas_df = deltas_df.unionByName(
                cases_table.lookup(updates_df).withColumn("step", F.lit(-1))
            )
        counts.update(dict(deltas_df.groupBy("cell").sum("step").collect()))
        cases_table.upsert(updates_df, {"counts": list(counts.items())})
    return counts
