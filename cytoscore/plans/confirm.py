"""Incrementally merge late-arriving confirmed diagnoses into a stored predictions table."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.classes import actual_class_name, outcome
from cytoscore.operators import records
from cytoscore.operators.monitoring import (
    build_case_events,
    merge_case_events,
    get_predicted_cases,
)
from cytoscore.plans.score import load_scoring_bundle
from cytoscore.sources.current_tables import LAYER_AGE_COLUMN, KeyedTable
from cytoscore.sources.deliveries import ProcessedFileLog
from cytoscore.sources.files import join_path
from cytoscore.sources.schemas import CONFIRMATIONS, SCORE_REQUESTS
from cytoscore.sources.workspace import cached
from cytoscore.spec import TableSpec

log = logging.getLogger(__name__)

PERIODS = ("year", "quarter", "month", "week")


def merge_confirmed_diagnoses(
    spark: SparkSession,
    requests: str,
    confirmations: str,
    model_path: str,
    out_dir: str,
    period: str = "quarter",
) -> DataFrame:
    """Upsert both feeds' new files into the table in ``out_dir``, one batch per arrival period.

    Files are logged as processed once all their batches are committed, and are never read again. A
    restart on the same new files skips the committed batches. Batches are idempotent, and a stored
    prediction is retained even if a newer model scores a duplicate of its request.
    Returns the result of ``read_case_outcomes``.
    """
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    bundle = load_scoring_bundle(spark, model_path)
    model = bundle.model
    spec = bundle.spec("request_id", "diagnosis")
    table = get_case_table(spark, out_dir)
    file_log = ProcessedFileLog(spark, join_path(out_dir, "_files"))
    new_requests = file_log.new_files(requests, SCORE_REQUESTS)
    new_confirmations = file_log.new_files(confirmations, CONFIRMATIONS)
    new_files = new_requests + new_confirmations
    if new_files or not table.exists():
        requests_df = file_log.read(new_requests, SCORE_REQUESTS)
        valid_df = records.get_valid_records(
            records.parse_feature_arrays(requests_df, "measurements", model.features)
        )
        confirmations_df = file_log.read(new_confirmations, CONFIRMATIONS)
        events_df = build_case_events(
            model.score(valid_df), confirmations_df, spec, keep=["received_at"]
        )
        _upsert_by_period(
            table,
            events_df,
            period,
            hashlib.sha256(repr(new_files).encode()).hexdigest(),
        )
        file_log.record(new_files)
    return read_case_outcomes(table, spec)


def get_case_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the merge-on-read table of each request's first prediction and latest diagnosis."""
    return KeyedTable(spark, path, ["request_id"], _aggregate_cases)


def read_case_outcomes(table: KeyedTable, spec: TableSpec) -> DataFrame:
    """Return each request's prediction, latest diagnosis and 'CORRECT', 'WRONG' or 'PENDING'."""
    return get_predicted_cases(table.read(), spec).select(
        "request_id",
        "predicted",
        "confirmation_id",
        actual_class_name(spec).alias("actual"),
        F.coalesce(outcome(spec), F.lit("PENDING")).alias("outcome"),
    )


def _upsert_by_period(
    table: KeyedTable, events_df: DataFrame, period: str, files_hash: str
) -> None:
    """Upsert one batch per period, skipping batches last committed from the same input files."""
    period_start = F.trunc(F.col("received_at").cast("date"), period).cast("string")
    events_df = events_df.withColumn(
        "batch", F.coalesce(period_start, F.lit("undated"))
    ).drop("received_at")
    progress = table.progress()
    idempotency_key = f"{period} {files_hash}"
    with cached(events_df):
        for (batch,) in sorted(events_df.select("batch").distinct().collect()):
            if progress.get(batch) != idempotency_key:
                progress[batch] = idempotency_key
                table.upsert(
                    merge_case_events(events_df.filter(F.col("batch") == batch)),
                    progress,
                )
                log.info("Applied batch %s", batch)
        if not table.exists():
            table.upsert(merge_case_events(events_df))


def _aggregate_cases(cases: DataFrame) -> DataFrame:
    first_prediction = F.max_by(
        "prediction", F.when(F.col("prediction").isNotNull(), F.col(LAYER_AGE_COLUMN))
    )
    return cases.groupBy("request_id").agg(
        first_prediction.alias("prediction"), F.max("truth").alias("truth")
    )
