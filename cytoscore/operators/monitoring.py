"""Monitor a deployed model: compare predictions with confirmed labels and detect input drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import decode_labels, is_correct, needs_review
from cytoscore.functions.features import feature_name, quoted, unpivot_features
from cytoscore.functions.metrics import share
from cytoscore.operators.evaluation import is_false_negative
from cytoscore.operators.labeled import has_known_label
from cytoscore.operators.profiling import summarize_features
from cytoscore.spec import TableSpec


def truths(
    confirmations: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return confirmations that have a known label, each packed into a ``truth`` struct.

    The maximum struct is the current ground truth: the latest ``confirmed_at``, with ties broken
    by the highest ``confirmation_id``.
    """
    truth = F.struct("confirmed_at", "confirmation_id", spec.label_column)
    labeled_df = confirmations.filter(has_known_label(spec))
    return labeled_df.select("request_id", *keep, truth.alias("truth"))


def build_case_events(
    scored_df: DataFrame,
    confirmations: DataFrame,
    spec: TableSpec,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union predictions and confirmations into events with either a ``prediction`` or ``truth``."""
    predictions = scored_df.select("request_id", *keep, "prediction")
    return predictions.unionByName(
        truths(confirmations, spec, keep), allowMissingColumns=True
    )


def merge_case_events(events: DataFrame) -> DataFrame:
    """Merge ``build_case_events`` output, or previously merged rows, into one row per request.

    The result is independent of event order, duplicates and batch boundaries. A confirmation that
    arrives before its request is kept as a row with a null prediction.
    """
    return events.groupBy("request_id").agg(
        F.max("prediction").alias("prediction"), F.max("truth").alias("truth")
    )


def get_predicted_cases(cases: DataFrame, spec: TableSpec) -> DataFrame:
    """Return merged cases that have a prediction as scored rows. The label may still be null."""
    predicted_class = decode_labels("prediction", spec.class_names).alias("predicted")
    predicted_df = cases.filter("prediction IS NOT NULL")
    return predicted_df.select("request_id", "prediction", predicted_class, "truth.*")


def get_latest_labels(confirmations: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest label for each confirmed request."""
    latest_label = F.max("truth")[spec.label_column].alias(spec.label_column)
    return truths(confirmations, spec).groupBy("request_id").agg(latest_label)


def get_confirmed_samples(
    requests: DataFrame, confirmations: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the label and features of confirmed requests as additional training rows."""
    labeled_df = requests.join(get_latest_labels(confirmations, spec), "request_id")
    return labeled_df.select(spec.label_column, *map(quoted, spec.features))


def compute_live_accuracy(
    scored_df: DataFrame, confirmations: DataFrame, spec: TableSpec, period: str
) -> DataFrame:
    """Compute scored, flagged, confirmed and false negative counts and accuracy per period."""
    joined_df = scored_df.join(
        get_latest_labels(confirmations, spec), "request_id", "left"
    )
    return joined_df.groupBy(period).agg(
        F.count("*").alias("n_scored"),
        F.count_if(needs_review(spec.critical_label)).alias("n_flagged"),
        F.count(spec.label_column).alias("n_confirmed"),
        F.count_if(is_false_negative(spec)).alias("missed"),
        share(is_correct(spec)).alias("accuracy"),
    )


def compute_input_drift(
    records: DataFrame, samples: DataFrame, spec: TableSpec, period: str
) -> DataFrame:
    """Measure input drift per period and feature, using the labeled samples as the baseline.

    ``shift`` is the change in the mean, in baseline standard deviations. ``n_outside`` counts
    values outside the baseline's min/max range.
    """
    scale = F.when(F.col("std_pop") > 0, F.col("std_pop")).otherwise(1.0)
    baseline_df = summarize_features(samples, spec.features).select(
        "feature_no",
        "lowest",
        "highest",
        F.col("average").alias("center"),
        scale.alias("spread"),
    )
    value = F.col("value")
    metrics = {
        "n": F.count("*"),
        "average": F.avg(value),
        "shift": F.try_divide(F.avg(value) - F.first("center"), F.first("spread")),
        "n_outside": F.count_if((value < F.col("lowest")) | (value > F.col("highest"))),
    }
    drift_df = (
        records.select(period, unpivot_features(spec.features))
        .join(F.broadcast(baseline_df), "feature_no", "left")  # one row per feature
        .groupBy(period, "feature_no")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return drift_df.select(period, feature_name(spec.features), *metrics)
