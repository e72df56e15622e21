"""Classifier wrapper for fitted Spark ML pipelines."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.functions.features import quoted, require_columns
from cytoscore.models.classifier import with_scores
from cytoscore.models.node_forest import NodeForest
from cytoscore.sources.files import join_path, list_names
from cytoscore.sources.workspace import ScratchSpace

# Pipeline input and output columns.
FEATURE_VECTOR_COLUMN = "_features"
PROBABILITY_VECTOR_COLUMN = "_probabilities"


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the feature vector column, replacing nulls with NaN since vectors cannot hold nulls."""
    features_sql = ", ".join(
        f"coalesce(double({quoted(name)}), double('nan'))" for name in features
    )
    return df.withColumn(
        FEATURE_VECTOR_COLUMN, array_to_vector(F.expr(f"array({features_sql})"))
    )


@dataclass(frozen=True)
class PipelineClassifier:
    """Classifier backed by a Spark ML random forest, boosted trees or scaled logistic regression.

    ``fitted`` is either the fitted pipeline or a callable that loads it on first use.
    """

    features: tuple[str, ...]
    class_names: tuple[str, ...]
    fitted: PipelineModel | Callable[[], PipelineModel]
    _lookups: dict[SparkSession, NodeForest] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @cached_property
    def pipeline(self) -> PipelineModel:
        return self.fitted() if callable(self.fitted) else self.fitted

    def score(self, df: DataFrame) -> DataFrame:
        """See ``Classifier.score``.

        Binary forests are scored with ``NodeForest``, which finds the same leaves several times
        faster than Spark ML's tree traversal.
        """
        require_columns(df, self.features, "the table to score")
        if self._lookups or self._is_two_class_forest():
            return self._node_forest(df.sparkSession).score(df)
        scored_df = self.pipeline.transform(with_feature_vector(df, self.features))
        scored_df = scored_df.withColumn(
            PROBABILITY_VECTOR_COLUMN, vector_to_array(PROBABILITY_VECTOR_COLUMN)
        )
        probabilities = [
            F.col(PROBABILITY_VECTOR_COLUMN)[i] for i in range(len(self.class_names))
        ]
        if len(probabilities) == 2:
            # Use exact complements so the more likely class always has a probability >= 0.5.
            probabilities[1] = 1 - probabilities[0]
        scored_df = with_scores(scored_df, self.class_names, probabilities)
        return scored_df.drop(*self._working_columns())

    def importances(self) -> dict[str, float]:
        """Return the normalized impurity-based feature importances of a tree ensemble."""
        importances = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        return dict(zip(self.features, importances, strict=True))

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().session(spark).save(path)

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        features: Sequence[str],
        class_names: Sequence[str],
    ) -> PipelineClassifier:
        """Load a saved pipeline.

        Binary forests are scored from their saved nodes, so their Spark ML model is loaded lazily.
        """
        names = tuple(features), tuple(class_names)
        load_pipeline = partial(PipelineModel.read().session(spark).load, path)
        forest_path = _find_forest_path(spark, path) if len(class_names) == 2 else None
        if forest_path is None:
            return cls(*names, load_pipeline())
        model = cls(*names, load_pipeline)
        model._lookups[spark] = NodeForest.from_table(
            _read_node_table(spark, forest_path), *names
        )
        return model

    def _is_two_class_forest(self) -> bool:
        is_forest = isinstance(self.pipeline.stages[0], RandomForestClassificationModel)
        return is_forest and len(self.class_names) == 2

    def _node_forest(self, spark: SparkSession) -> NodeForest:
        """Return the session's cached ``NodeForest``, building it if needed.

        The model is written to scratch space because Spark ML only exposes its nodes when saved.
        """
        if spark not in self._lookups:
            path = ScratchSpace(spark, "forest").new_path()
            self.pipeline.stages[0].write().session(spark).save(path)
            nodes_df = _read_node_table(spark, path)
            self._lookups[spark] = NodeForest.from_table(
                nodes_df, self.features, self.class_names
            )
        return self._lookups[spark]

    def _working_columns(self) -> list[str]:
        intermediate_columns = [
            stage.getOutputCol() for stage in self.pipeline.stages[:-1]
        ]
        return [FEATURE_VECTOR_COLUMN, *intermediate_columns, PROBABILITY_VECTOR_COLUMN]


def _find_forest_path(spark: SparkSession, pipeline_path: str) -> str | None:
    """Return the path of a pipeline's only stage if its name indicates a forest, else None."""
    stages_dir = join_path(pipeline_path, "stages")
    stages = list_names(spark, stages_dir)
    is_forest = len(stages) == 1 and "RandomForestClassifier" in stages[0]
    return join_path(stages_dir, stages[0]) if is_forest else None


def _read_node_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved Spark ML forest into the ``SAVED_FOREST`` schema.

    Spark ML numbers parents before their children, so the node id serves as a proxy for depth.
    """
    nodes_df = spark.read.parquet(join_path(path, "data")).select(
        "treeID", "nodeData.*"
    )
    id_offset = "shiftleft(bigint(treeID), 32)"
    return nodes_df.selectExpr(
        f"{id_offset} + id AS node_id",
        "treeID AS tree_no",
        "id AS node_depth",
        "split.featureIndex AS feature_no",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0) AS threshold",
        f"{id_offset} + greatest(leftChild, id) AS left_id",
        f"{id_offset} + greatest(rightChild, id) AS right_id",
        "try_divide(impurityStats[0], impurityStats[0] + impurityStats[1]) AS malignant_share",
    ).filter(
        "malignant_share IS NOT NULL"
    )  # Exclude trees with an empty bootstrap sample.
