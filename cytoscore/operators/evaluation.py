"""Classification metrics for any DataFrame with labels and model scores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cytoscore.functions.classes import (
    actual_class_name,
    is_correct,
    is_critical,
    needs_review,
)
from cytoscore.functions.metrics import log_loss, overfit_verdict, ratio_or_zero, share
from cytoscore.models.classifier import Classifier
from cytoscore.operators.scoring import score_models_long
from cytoscore.operators.splitting import Split
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import TableSpec

REPORT_MEASURES = ("precision", "recall", "f1")


def accuracy(
    scored_df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compute row count, accuracy, mean log loss and false negatives (``missed``) per group."""
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n"),
        share(is_correct(spec)).alias("accuracy"),
        F.avg(log_loss(spec)).alias("log_loss"),
        F.count_if(is_false_negative(spec)).alias("missed"),
    )


def check_overfitting(
    scored_df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Compare train and test accuracy, reporting the ``gap`` and an overfitting ``verdict``."""
    is_test = F.col("is_test")
    correct = is_correct(spec)
    train_accuracy = share(F.when(~is_test, correct))
    test_accuracy = share(F.when(is_test, correct))
    return scored_df.groupBy(*by).agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        train_accuracy.alias("train_accuracy"),
        test_accuracy.alias("test_accuracy"),
        F.avg(F.when(is_test, log_loss(spec))).alias("test_log_loss"),
        (train_accuracy - test_accuracy).alias("gap"),
        overfit_verdict(train_accuracy - test_accuracy).alias("verdict"),
        F.count_if(is_test & is_false_negative(spec)).alias("false_negatives"),
    )


def compare_models(split: Split, models: Mapping[str, Classifier]) -> DataFrame:
    """Run ``check_overfitting`` for several models on the same split, grouped by ``model_kind``."""
    return check_overfitting(
        score_models_long(split.rows, models), split.spec, ["model_kind"]
    )


def accuracy_by_patient_overlap(
    scored_df: DataFrame, spec: TableSpec, patient_column: str
) -> DataFrame:
    """Compute test accuracy for ``patients`` 'seen' in training, 'new', or 'unknown' (null id).

    Higher accuracy on seen patients indicates that patient-level leakage inflates the test score.
    """
    is_test = F.col("is_test")
    patient_stats_df = scored_df.groupBy(patient_column).agg(
        F.max(~is_test).alias("seen"),
        F.count_if(is_test).alias("n_test"),
        F.count_if(is_test & is_correct(spec)).alias("n_correct"),
    )
    category = F.when(F.col(patient_column).isNull(), "unknown").when(
        F.col("seen"), "seen"
    )
    return (
        patient_stats_df.filter("n_test > 0")
        .groupBy(category.otherwise("new").alias("patients"))
        .agg(
            F.sum("n_test").alias("n_test"),
            (F.sum("n_correct") / F.sum("n_test")).alias("test_accuracy"),
        )
    )


def is_false_negative(spec: TableSpec) -> Column:
    """Return whether a critical-class row is predicted as another class, the high-risk error."""
    return is_critical(spec) & ~needs_review(spec.critical_label)


def filter_false_negatives(scored_df: DataFrame, spec: TableSpec) -> DataFrame:
    return scored_df.filter(is_false_negative(spec))


def confusion_matrix(
    scored_df: DataFrame, spec: TableSpec, by: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Return the count ``n`` for each ``actual`` and ``predicted`` class pair, including zeros.

    ``by`` maps additional string grouping columns to the values to build a matrix for.
    """
    dimensions = {
        **(by or {}),
        "actual": spec.class_names,
        "predicted": spec.class_names,
    }
    ddl = ", ".join(f"{name} string" for name in dimensions)
    grid_df = create_literal_table(
        scored_df.sparkSession, product(*dimensions.values()), ddl
    )
    predictions_df = scored_df.withColumn("actual", actual_class_name(spec)).select(
        *dimensions, "prediction"
    )
    padded_df = predictions_df.unionByName(grid_df, allowMissingColumns=True)
    return padded_df.groupBy(*dimensions).agg(F.count("prediction").alias("n"))


def classification_report(scored_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute support, precision, recall and F1 per class. A zero denominator yields 0."""
    label = F.col(spec.label_column)
    prediction = F.col("prediction")
    class_counts = [
        F.struct(
            F.lit(code).alias(spec.label_column),
            F.lit(name).alias("class_name"),
            F.count_if(label == code).alias("support"),
            F.count_if(prediction == code).alias("n_predicted"),
            F.count_if((label == code) & (prediction == code)).alias("n_correct"),
        )
        for code, name in enumerate(spec.class_names)
    ]
    counts_df = scored_df.agg(F.array(*class_counts).alias("classes")).select(
        F.inline("classes")
    )
    n_correct = F.col("n_correct")
    n_predicted = F.col("n_predicted")
    support = F.col("support")
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero(n_correct, n_predicted),
            "recall": ratio_or_zero(n_correct, support),
            "f1": ratio_or_zero(2 * n_correct, n_predicted + support),
        }
    )


def append_report_averages(report_df: DataFrame) -> DataFrame:
    """Append accuracy, macro average and weighted average rows to a ``classification_report``.

    Output rows are keyed by ``report_line``.
    """
    total_support = F.sum("support")
    aggregations = {
        "accuracy": lambda _: ratio_or_zero(F.sum("n_correct"), total_support),
        "macro avg": F.avg,
        "weighted avg": lambda metric: ratio_or_zero(
            F.sum(F.col(metric) * F.col("support")), total_support
        ),
    }
    averages = [
        F.struct(
            F.lit(row_label).alias("report_line"),
            *[agg_func(metric).alias(metric) for metric in REPORT_MEASURES],
            total_support.alias("support"),
        )
        for row_label, agg_func in aggregations.items()
    ]
    class_row = F.struct(
        F.col("class_name").alias("report_line"), *REPORT_MEASURES, "support"
    )
    report_rows = F.concat(F.collect_list(class_row), F.array(*averages))
    return report_df.agg(report_rows.alias("lines")).select(F.inline("lines"))


def group_report(scored_df: DataFrame, spec: TableSpec, group_column: str) -> DataFrame:
    """Compute accuracy, false negatives, false positives and critical-class recall per group."""
    n_critical = F.count_if(is_critical(spec))
    n_false_negatives = F.count_if(is_false_negative(spec))
    return scored_df.groupBy(group_column).agg(
        F.count("*").alias("n"),
        n_critical.alias(f"n_{spec.critical_name}"),
        n_false_negatives.alias("missed"),
        F.count_if(~is_critical(spec) & needs_review(spec.critical_label)).alias(
            "false_alarms"
        ),
        share(is_correct(spec)).alias("accuracy"),
        ratio_or_zero(n_critical - n_false_negatives, n_critical).alias(
            f"{spec.critical_name}_recall"
        ),
    )


def confidence_calibration(
    scored_df: DataFrame, spec: TableSpec, n_bins: int = 10
) -> DataFrame:
    """Compare mean confidence with accuracy per predicted class and confidence bin (0.5 to 1)."""
    spec.require_two_classes()
    bin_index = F.floor((F.col("confidence") - 0.5) * (2 * n_bins))
    binned_df = scored_df.select(
        "predicted",
        F.least(bin_index, F.lit(n_bins - 1)).cast("int").alias("band"),
        "confidence",
        is_correct(spec).alias("correct"),
    )
    grid_df = create_literal_table(
        scored_df.sparkSession,
        product(spec.class_names, range(n_bins)),
        "predicted string, band int",
    )
    return (
        binned_df.unionByName(grid_df, allowMissingColumns=True)
        .groupBy("predicted", "band")
        .agg(
            F.count("confidence").alias("n"),
            F.avg("confidence").alias("mean_confidence"),
            share(F.col("correct")).alias("accuracy"),
        )
    )


def metric_intervals(
    scored_df: DataFrame, spec: TableSpec, confidence_level: float = 0.95
) -> DataFrame:
    """Compute bootstrap confidence intervals for accuracy and per-class recall.

    The number of correct predictions in a bootstrap sample of n rows is binomially distributed, so
    no resampling is needed: the bounds are binomial quantiles, accurate to within one row.
    """
    metrics = F.array(
        F.lit("accuracy"), F.concat(actual_class_name(spec), F.lit("_recall"))
    )
    estimates_df = (
        scored_df.groupBy(spec.label_column)
        .agg(F.count("*").alias("n"), F.count_if(is_correct(spec)).alias("correct"))
        .withColumn("metric", F.explode(metrics))
        .groupBy("metric")
        .agg(F.sum("n").alias("n"), (F.sum("correct") / F.sum("n")).alias("estimate"))
    )
    z = NormalDist().inv_cdf((1 + confidence_level) / 2)
    return estimates_df.withColumns(
        {"low": _binomial_quantile(-z), "high": _binomial_quantile(z)}
    )


def _binomial_quantile(z: float) -> Column:
    """Approximate a binomial proportion's quantile using the Cornish-Fisher skewness correction."""
    n, p = F.col("n"), F.col("estimate")
    stddev = F.sqrt(n * p * (1 - p))
    successes = F.rint(n * p + z * stddev + (z * z - 1) * (1 - 2 * p) / 6)
    return F.when(
        stddev > 0, F.least(F.greatest(successes, F.lit(0)), n) / n
    ).otherwise(p)
