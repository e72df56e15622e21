import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cytoscore.operators import evaluation, ranking
from cytoscore.queries import evaluation as queries
from cytoscore.sources.tables import create_literal_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import TOY_MODEL, TOY_SPEC, make_toy_table


def scored(spark, labels_and_predictions):
    rows = [
        (label, prediction - 0.5, 0.0) for label, prediction in labels_and_predictions
    ]
    return TOY_MODEL.score(make_toy_table(spark, rows))


def binomial_quantile(n, p, level):
    if p in (0, 1):
        return p
    log_p, log_q = math.log(p), math.log(1 - p)
    log_pmf = [
        math.log(math.comb(n, k)) + k * log_p + (n - k) * log_q for k in range(n + 1)
    ]
    return np.searchsorted(np.exp(log_pmf).cumsum(), level) / n


def assert_binomial_bounds(row):
    for bound, level in ((row.low, 0.025), (row.high, 0.975)):
        expected = binomial_quantile(row.n, row.estimate, level)
        assert bound == pytest.approx(expected, abs=1.000001 / row.n)
    assert 0 <= row.low <= row.estimate <= row.high <= 1


@pytest.fixture
def all_called_benign(spark):
    return scored(spark, [(0, 1), (0, 1), (1, 1), (1, 1), (1, 1)])


def test_confusion_matrix_includes_zero_counts(all_called_benign):
    expected = [
        ("malignant", "malignant", 0),
        ("malignant", "benign", 2),
        ("benign", "malignant", 0),
        ("benign", "benign", 3),
    ]
    assert_same_rows(evaluation.confusion_matrix(all_called_benign, TOY_SPEC), expected)


def test_metrics_are_zero_for_class_with_no_predictions(all_called_benign):
    report_df = evaluation.append_report_averages(
        evaluation.classification_report(all_called_benign, TOY_SPEC)
    )
    expected = [
        ("malignant", 0.0, 0.0, 0.0, 2),
        ("benign", 0.6, 1.0, 0.75, 3),
        ("accuracy", 0.6, 0.6, 0.6, 5),
        ("macro avg", 0.3, 0.5, 0.375, 5),
        ("weighted avg", 0.36, 0.6, 0.45, 5),
    ]
    assert_same_rows(report_df, expected)


def test_false_negatives_depend_on_critical_label(all_called_benign):
    assert evaluation.filter_false_negatives(all_called_benign, TOY_SPEC).count() == 2
    assert evaluation.filter_false_negatives(
        all_called_benign, replace(TOY_SPEC, critical_label=1)
    ).isEmpty()


def test_reports_include_all_rows_for_empty_input(spark):
    empty_df = scored(spark, [])
    assert [
        row.n for row in evaluation.confusion_matrix(empty_df, TOY_SPEC).collect()
    ] == [0] * 4
    report_df = evaluation.append_report_averages(
        evaluation.classification_report(empty_df, TOY_SPEC)
    )
    assert [row[1:] for row in report_df.collect()] == [(0.0, 0.0, 0.0, 0)] * 5
    calibration_df = evaluation.confidence_calibration(empty_df, TOY_SPEC)
    assert [row[2:] for row in calibration_df.collect()] == [(0, None, None)] * 20
    sweep_df = ranking.sweep_thresholds(empty_df, TOY_SPEC)
    assert [row[1:] for row in sweep_df.collect()] == [(0,) * 6] * 99
    quality_df = ranking.evaluate_ranking_quality(
        empty_df, TOY_SPEC, {"toy": F.col("p_malignant")}
    )
    assert_same_rows(quality_df, [("toy", 0, 0, None, None)])


def test_probability_equal_to_threshold_is_flagged(spark):
    thresholds = [pct / 100 for pct in range(101)]
    probabilities = [*thresholds, *np.nextafter(thresholds[1:], 0)]
    scored_df = create_literal_table(
        spark, [(0, p) for p in probabilities], "label int, p_malignant double"
    )
    expected = [
        (pct, sum(p >= pct / 100 for p in probabilities)) for pct in range(1, 100)
    ]
    sweep_df = ranking.sweep_thresholds(scored_df, TOY_SPEC)
    assert_same_rows(sweep_df.select("threshold_pct", "caught"), expected)


def test_recall_thresholds_count_tied_rows(spark):
    probabilities = [0.9] * 8 + [0.4, 0.2]
    scored_df = create_literal_table(
        spark, [(0, p) for p in probabilities], "label int, p_malignant double"
    )
    expected = [(50, 5, 0.9), (80, 8, 0.9), (81, 9, 0.4), (99, 10, 0.2)]
    assert_same_rows(
        ranking.find_recall_thresholds(scored_df, TOY_SPEC, [50, 80, 81, 99]), expected
    )


@pytest.mark.parametrize(
    "right, wrong", [(1, 0), (0, 3), (1, 1), (199, 1), (2, 40), (450, 50)]
)
def test_intervals_are_binomial_quantiles(spark, right, wrong):
    scored_df = scored(spark, [(0, 0)] * right + [(0, 1)] * wrong)
    intervals = evaluation.metric_intervals(scored_df, TOY_SPEC).collect()
    assert sorted(row.metric for row in intervals) == ["accuracy", "malignant_recall"]
    assert_binomial_bounds(intervals[0])


def test_intervals_contain_exact_metrics_of_saved_model(spark, rough_dir):
    samples = brute_force.split_samples(rough_dir)
    model = brute_force.saved_linear(rough_dir)
    samples_by_metric = {
        "accuracy": samples,
        "benign_recall": samples.query("label == 1"),
        "malignant_recall": samples.query("label == 0"),
    }
    intervals = queries.metric_intervals(spark, rough_dir).collect()
    expected = [
        (name, len(rows), model.accuracy(rows))
        for name, rows in samples_by_metric.items()
    ]
    assert_same_rows([row[:3] for row in intervals], expected)
    for row in intervals:
        assert_binomial_bounds(row)
