"""Train models on the labelled table and evaluate them on held-out samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.classes import outcome
from cytoscore.models.classifier import Classifier
from cytoscore.models.linear import LinearModel
from cytoscore.operators import (
    estimators,
    evaluation,
    explanation,
    logistic,
    model_selection,
    ranking,
)
from cytoscore.operators.group_models import fit_group_models
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.splitting import Split, held_out
from cytoscore.plans.compact import compact_split
from cytoscore.queries.inputs import QueryInputs
from cytoscore.sources.schemas import BIOPSIES, STAIN_ASSAYS
from cytoscore.sources.workspace import checkpoint_rows, side_by_side, materialize
from cytoscore.spec import (
    ASSAY_SPEC,
    BIOPSY_SPEC,
    ERROR_MEASUREMENTS,
    MEAN_MEASUREMENTS,
    MEASUREMENTS,
    WORST_MEASUREMENTS,
)

FEATURE_SETS = {
    "mean": MEAN_MEASUREMENTS,
    "error": ERROR_MEASUREMENTS,
    "worst": WORST_MEASUREMENTS,
    "all": MEASUREMENTS,
}


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return its scaling parameters, weights and objective value."""
    with QueryInputs(spark, data_dir).held_out() as split:
        fit = logistic.fit_logistic(split.train, BIOPSY_SPEC)
    return explanation.coefficients(spark, fit.model).withColumns(
        {"n_train": F.lit(fit.n_rows).cast("bigint"), "objective": F.lit(fit.objective)}
    )


def influential_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom five features by logistic weight, and the class each favours."""
    with QueryInputs(spark, data_dir).held_out() as split:
        return explanation.influential_features(spark, _fit_logistic_model(split))


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's prediction and class probabilities for each test sample."""
    columns = ["p_malignant", "p_benign", "prediction AS predicted", "confidence"]
    return _score_test_set(QueryInputs(spark, data_dir), _fit_logistic_model, *columns)


def holdout_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return its classification report on the test set."""
    with QueryInputs(spark, data_dir).held_out() as split:
        report = evaluation.classification_report(
            _fit_logistic_model(split).score(split.test), BIOPSY_SPEC
        )
        return checkpoint_rows(report.drop("diagnosis"))


def holdout_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic model and return its confusion matrix on the test set."""
    with QueryInputs(spark, data_dir).held_out() as split:
        test_scores = _fit_logistic_model(split).score(split.test)
        return checkpoint_rows(evaluation.confusion_matrix(test_scores, BIOPSY_SPEC))


def overfit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the logistic model for overfitting by comparing training and test performance."""
    with QueryInputs(spark, data_dir).held_out() as split:
        scored = _fit_logistic_model(split).score(split.rows)
        return checkpoint_rows(evaluation.check_overfitting(scored, BIOPSY_SPEC))


def new_patient_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's accuracy on new patients and patients seen in training."""
    with QueryInputs(spark, data_dir).held_out("patient_id") as split:
        scored = _fit_logistic_model(split).score(split.rows)
        return checkpoint_rows(
            evaluation.accuracy_by_patient_overlap(scored, BIOPSY_SPEC, "patient_id")
        )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find thresholds for 90, 95 and 99% malignant recall in training and evaluate on the test set."""
    with QueryInputs(spark, data_dir).held_out() as split:
        scored = _fit_logistic_model(split).score(split.rows)
        return checkpoint_rows(ranking.tune_threshold(scored, BIOPSY_SPEC))


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's accuracy on each of five folds, with the mean and spread."""
    with QueryInputs(spark, data_dir).held_out_with_folds() as cv_split:
        return checkpoint_rows(model_selection.cross_validate(cv_split))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold prediction for each training sample."""
    with QueryInputs(spark, data_dir).held_out_with_folds() as cv_split:
        scored = model_selection.out_of_fold_scores(cv_split)
        columns = ["sample_id", "fold", "diagnosis", "p_malignant", "confidence"]
        return materialize(
            scored.select(*columns, outcome(BIOPSY_SPEC).alias("outcome"))
        )


def tune_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularization strengths for the logistic model by cross-validation."""
    with QueryInputs(spark, data_dir).held_out_with_folds() as cv_split:
        return checkpoint_rows(model_selection.tune_penalty(cv_split))


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check overfitting at increasing training set sizes to show whether more labels would help."""
    with QueryInputs(spark, data_dir).held_out_with_folds() as cv_split:
        curve = model_selection.learning_curve(cv_split).withColumnRenamed(
            "n_train", "n_fit"
        )
        return checkpoint_rows(curve.drop("n_test", "false_negatives"))


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each ten-feature subset with that of all thirty features."""
    with QueryInputs(spark, data_dir).held_out() as split:
        return checkpoint_rows(
            model_selection.compare_feature_sets(split, FEATURE_SETS)
        )


def select_compact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten form features by recursive feature elimination, dropping five per step."""
    with QueryInputs(spark, data_dir).held_out() as split:
        return model_selection.select_compact_features(split)


def per_lab_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one logistic model per lab and evaluate it on that lab's test samples."""
    with QueryInputs(spark, data_dir).held_out("lab_id") as split:
        models = fit_group_models(split, "lab_id")
        columns = [
            "n_train",
            "n_test",
            "objective",
            "intercept",
            "weights",
            "test_accuracy",
        ]
        return checkpoint_rows(models.select("lab_id", *columns))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on all features and score the test set."""
    columns = ["p_malignant", "prediction AS predicted"]
    return _score_test_set(
        QueryInputs(spark, data_dir), estimators.fit_forest, *columns
    )


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on all features and score the test set."""
    columns = ["p_malignant", "prediction AS predicted"]
    return _score_test_set(
        QueryInputs(spark, data_dir), estimators.fit_boosted_trees, *columns
    )


def ranked_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the form's ten features by their importance in the compact forest."""
    with compact_split(spark, QueryInputs(spark, data_dir).path(BIOPSIES)) as split:
        return explanation.ranked_importances(spark, estimators.fit_forest(split))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model and the forest on the same split, checking each for overfitting."""
    with estimators.held_out_for_trees(
        QueryInputs(spark, data_dir).biopsies, BIOPSY_SPEC
    ) as split:
        linear, forest = side_by_side(
            spark,
            lambda: _fit_logistic_model(split),
            lambda: estimators.fit_forest(split),
        )
        comparison = evaluation.compare_models(
            split, {"logistic": linear, "forest": forest}
        )
        return checkpoint_rows(comparison.drop("test_log_loss", "false_negatives"))


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a scaled pipeline on the three-class stain assays and report per-class test metrics."""
    assays = QueryInputs(spark, data_dir).table(STAIN_ASSAYS)
    with held_out(
        build_labeled_table(assays, ASSAY_SPEC), ASSAY_SPEC, size_hint=assays.count()
    ) as split:
        test_scores = estimators.fit_scaled_pipeline(split).score(split.test)
        return checkpoint_rows(
            evaluation.classification_report(test_scores, ASSAY_SPEC).drop("class_name")
        )


def _fit_logistic_model(split: Split) -> LinearModel:
    return logistic.fit_logistic(
        split.train, split.spec, split.settings.inverse_penalty
    ).model


def _score_test_set(
    inputs: QueryInputs, fit_model: Callable[[Split], Classifier], *columns: str
) -> DataFrame:
    with estimators.held_out_for_trees(inputs.biopsies, BIOPSY_SPEC) as split:
        test_scores = fit_model(split).score(split.test)
        return materialize(test_scores.selectExpr("sample_id", "diagnosis", *columns))
