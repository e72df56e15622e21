"""Test tree ensembles for accuracy and determinism, since they have no exact expected output."""

from dataclasses import replace

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from cytoscore.models.pipeline import PROBABILITY_VECTOR_COLUMN, with_feature_vector
from cytoscore.operators.estimators import fit_forest
from cytoscore.operators.splitting import held_out
from cytoscore.queries import streams, training
from cytoscore.queries.inputs import QueryInputs
from cytoscore.spec import BIOPSY_SPEC, DIAGNOSES, MEAN_MEASUREMENTS, TableSpec
from tests import brute_force
from tests.tables import SMALL_FOREST_SETTINGS


@pytest.fixture(scope="module")
def samples(medium_dir):
    return brute_force.split_samples(medium_dir)


@pytest.mark.parametrize("query", [training.fit_forest, training.fit_boosted_trees])
def test_ensembles_meet_test_accuracy_threshold(spark, medium_dir, samples, query):
    scores = query(spark, medium_dir).toPandas()
    assert sorted(scores["sample_id"]) == list(samples.query("is_test")["sample_id"])
    assert scores["p_malignant"].between(0, 1).all()
    assert (scores["predicted"] == (scores["p_malignant"] < 0.5)).all()
    assert (scores["predicted"] == scores["diagnosis"]).mean() >= 0.93


def test_forest_is_independent_of_partitioning_and_test_rows(spark, rough_dir):
    with held_out(
        QueryInputs(spark, rough_dir).samples(), BIOPSY_SPEC, SMALL_FOREST_SETTINGS
    ) as split:
        corrupted_area = F.when(F.col("is_test"), -1.0).otherwise(F.col("worst_area"))
        modified_split = replace(
            split,
            rows=split.rows.repartition(3).withColumn("worst_area", corrupted_area),
        )
        baseline_scores, modified_scores = (
            sorted(
                fit_forest(variant)
                .score(split.rows)
                .select("sample_id", "p_malignant")
                .collect()
            )
            for variant in (split, modified_split)
        )
    assert baseline_scores == modified_scores


def test_forest_scores_in_session_with_observed_metrics(spark, rough_dir):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    with held_out(
        QueryInputs(session, rough_dir).samples(), BIOPSY_SPEC, SMALL_FOREST_SETTINGS
    ) as split:
        assert len(fit_forest(split).score(split.test).collect()) == split.n_test


@pytest.mark.parametrize("n_rows", [4, 600])
def test_forest_lookup_scoring_matches_pipeline_probabilities(
    spark, final_plan, n_rows
):
    # With four rows, some trees get an empty bootstrap sample. Half-integer feature values
    # fall exactly on split thresholds.
    spec = TableSpec("id", "label", ("x", "y"), DIAGNOSES)
    labeled_df = spark.range(n_rows).selectExpr(
        "id", "int(id % 5 % 2) label", "id % 7 x", "id % 11 y"
    )
    unlabeled_df = spark.range(400).selectExpr(
        "id", "id % 17 / 2 - 1 AS x", "id % 23 / 2 AS y"
    )
    with held_out(labeled_df, spec) as split:
        forest = fit_forest(split)
    pipeline_predictions = forest.pipeline.transform(
        with_feature_vector(unlabeled_df, spec.features)
    ).collect()
    expected = {
        row.id: row[PROBABILITY_VECTOR_COLUMN][0] for row in pipeline_predictions
    }
    scores = forest.score(unlabeled_df).select("id", "p_malignant")
    assert dict(scores.collect()) == pytest.approx(expected, abs=1e-13)
    assert "total_leaf_share" in final_plan(scores)


def test_informative_features_rank_above_weak_features(spark, medium_dir):
    ranked = (
        training.ranked_importances(spark, medium_dir).toPandas().set_index("feature")
    )
    assert ranked["importance"].sum() == pytest.approx(1)
    assert list(ranked.sort_values("importance", ascending=False)["place"]) == list(
        range(1, 11)
    )
    strong_ranks = ranked["place"][["mean_concave_points", "mean_perimeter"]]
    weak_ranks = ranked["place"][
        ["mean_smoothness", "mean_symmetry", "mean_fractal_dimension"]
    ]
    assert strong_ranks.max() < weak_ranks.min()


def test_models_are_compared_on_same_split(spark, medium_dir, samples):
    train = samples.query("not is_test")
    test = samples.query("is_test")
    metrics_by_model = {
        row.model_kind: row
        for row in training.compare_models(spark, medium_dir).collect()
    }
    assert metrics_by_model["logistic"].test_accuracy == pytest.approx(
        brute_force.fit(train).accuracy(test)
    )
    assert metrics_by_model["forest"].test_accuracy >= 0.93
    for row in metrics_by_model.values():
        assert (row.n_train, row.n_test, row.verdict) == (
            len(train),
            len(test),
            "healthy",
        )
        assert row.gap == row.train_accuracy - row.test_accuracy


def test_served_predictions_agree_with_reference_forest(spark, medium_dir, samples):
    features = list(MEAN_MEASUREMENTS)
    entries = brute_force.read(medium_dir, "form_entries").set_index("entry_id")[
        features
    ]
    served = (
        streams.serve_form_entries(spark, medium_dir).toPandas().set_index("entry_id")
    )
    served = served.sort_index()
    assert list(served.index) == list(entries.index)

    is_finite = entries.abs().lt(float("inf")).all(axis=1)
    in_range = (
        entries.ge(samples[features].min()) & entries.le(samples[features].max())
    ).all(axis=1)
    assert served["status"].eq("ok").equals(in_range)
    assert served["status"].eq("out_of_range").equals(is_finite & ~in_range)
    assert served[~is_finite].drop(columns="status").isna().all(axis=None)
    assert (
        served["needs_review"][is_finite]
        .eq(served["p_malignant"][is_finite] >= 0.5)
        .all()
    )

    reference_forest = brute_force.ReferenceForest(
        brute_force.read(medium_dir, "saved_forest")
    )
    reference_probs = entries[in_range].apply(
        reference_forest.p_malignant, axis=1, raw=True
    )
    confident_probs = reference_probs[~reference_probs.between(0.1, 0.9)]
    assert (
        served["needs_review"][confident_probs.index].eq(confident_probs > 0.5).mean()
        >= 0.95
    )
