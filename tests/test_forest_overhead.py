"""Fitting or loading a forest must not leave the cluster idle while trees are copied."""

from unittest.mock import Mock

import pytest
from pyspark.ml import classification
from pyspark.ml.util import JavaMLWriter

from cytoscore.models.bundles import ModelBundle, load_bundle, save_bundle
from cytoscore.operators import estimators
from cytoscore.operators.splitting import stratified_split
from cytoscore.spec import DIAGNOSES, TableSpec
from tests.tables import SMALL_FOREST_SETTINGS

SPEC = TableSpec("id", "label", ("x", "y"), DIAGNOSES)


@pytest.fixture(scope="module")
def split(spark):
    columns = "id", "int(id % 2) AS label", "sin(id) + id % 2 AS x", "cos(id) AS y"
    return stratified_split(
        spark.range(300).selectExpr(*columns), SPEC, SMALL_FOREST_SETTINGS
    )


def scores(model, df):
    return dict(model.score(df).select("id", "p_malignant").collect())


def test_fitted_forest_loads_trees_lazily(split, monkeypatch):
    tree_model_spy = Mock(wraps=classification.DecisionTreeClassificationModel)
    monkeypatch.setattr(
        classification, "DecisionTreeClassificationModel", tree_model_spy
    )
    forest = estimators.fit_forest(split)
    lazy_results = scores(forest, split.rows), forest.importances()
    assert tree_model_spy.call_count == 0
    assert (
        len(forest.pipeline.stages[0].trees)
        == tree_model_spy.call_count
        == SMALL_FOREST_SETTINGS.forest_trees
    )

    eager_estimator_cls = classification.RandomForestClassifier
    monkeypatch.setattr(estimators, "LazyRandomForestClassifier", eager_estimator_cls)
    eager_forest = estimators.fit_forest(split)
    assert lazy_results == (
        scores(eager_forest, split.rows),
        eager_forest.importances(),
    )


def test_loaded_forest_scores_from_saved_nodes(spark, split, tmp_path, monkeypatch):
    forest = estimators.fit_forest(split)
    save_bundle(spark, ModelBundle(forest), str(tmp_path / "first"))
    expected = scores(forest, split.rows)
    fail_if_called = Mock(
        side_effect=AssertionError("the forest was restored or saved again")
    )
    with monkeypatch.context() as patch:
        patch.setattr(classification, "DecisionTreeClassificationModel", fail_if_called)
        patch.setattr(JavaMLWriter, "save", fail_if_called)
        loaded_bundle = load_bundle(spark, str(tmp_path / "first"))
        assert scores(loaded_bundle.model, split.rows) == expected

    assert loaded_bundle.model.importances() == pytest.approx(
        forest.importances(), abs=1e-15
    )
    save_bundle(spark, loaded_bundle, str(tmp_path / "second"))
    assert (
        scores(load_bundle(spark, str(tmp_path / "second")).model, split.rows)
        == expected
    )
