"""Train Spark ML models: random forests, boosted trees and the scaled multinomial pipeline."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from cytoscore.functions.features import quoted
from cytoscore.models.pipeline import (
    FEATURE_VECTOR_COLUMN,
    PROBABILITY_VECTOR_COLUMN,
    PipelineClassifier,
    with_feature_vector,
)
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.splitting import Split, held_out, add_split_hashes
from cytoscore.sources.workspace import cached, session_setting
from cytoscore.spec import DEFAULT_SETTINGS, Settings, TableSpec

ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8

MAX_ITERATIONS = 5000
TOLERANCE = 1e-10


class LazyRandomForestModel(RandomForestClassificationModel):
    """Random forest model that loads its trees into Python only on access.

    PySpark discovers a model's params by reading every attribute that is not a plain property.
    That would fetch every tree and its params, which takes seconds while the cluster is idle.
    """

    @property
    def trees(self) -> list[DecisionTreeClassificationModel]:
        return super().trees


class LazyRandomForestClassifier(RandomForestClassifier):
    """Random forest estimator that returns a ``LazyRandomForestModel``."""

    def _create_model(self, java_model: object) -> LazyRandomForestModel:
        return LazyRandomForestModel(java_model)


@contextmanager
def held_out_for_trees(
    raw: DataFrame,
    spec: TableSpec,
    settings: Settings = DEFAULT_SETTINGS,
    features: Sequence[str] | None = None,
) -> Iterator[Split]:
    """Yield a ``held_out`` split of a raw table's samples, optionally limited to ``features``.

    The deduplication shuffle uses the partition count that ``repartition_deterministically`` will
    request, estimated from the raw row count. The cached data then already has that partitioning,
    so Spark can skip a second shuffle and sort.
    """
    subset_spec = spec.with_features(features or spec.features)
    columns = spec.id_column, spec.label_column, *map(quoted, subset_spec.features)
    samples_df = build_labeled_table(raw, spec).select(*columns)
    n_rows = raw.count()
    n_partitions = choose_partition_count(n_rows * (1 - settings.test_fraction))
    with ExitStack() as stack:
        with session_setting(
            raw.sparkSession, "spark.sql.shuffle.partitions", n_partitions
        ):
            stack.enter_context(cached(add_split_hashes(samples_df, spec, settings)))
        yield stack.enter_context(held_out(samples_df, subset_spec, settings, n_rows))


def choose_partition_count(n_rows: float) -> int:
    """Return a power-of-two partition count that caps rows per task, regardless of cluster size."""
    return 2 ** math.ceil(math.log2(max(n_rows / ROWS_PER_PARTITION, MIN_PARTITIONS)))


def repartition_deterministically(split: Split) -> DataFrame:
    """Repartition and sort the training rows by id so their layout depends only on the data.

    Spark seeds its sampling per partition, so a seed only reproduces the same trees if partition
    contents and row order are identical, including when a lost partition is recomputed.
    """
    key = split.spec.id_column
    return split.train.repartition(
        choose_partition_count(split.n_train), key
    ).sortWithinPartitions(key)


def fit_forest(split: Split) -> PipelineClassifier:
    """Fit a random forest on unscaled training rows using Gini impurity and bootstrap sampling."""
    settings = split.settings
    forest = LazyRandomForestClassifier(
        **_column_params(split),
        numTrees=settings.forest_trees,
        maxDepth=settings.forest_depth,
        maxBins=settings.tree_bins,
        # Round the square root down; Spark's built-in "sqrt" strategy rounds up.
        featureSubsetStrategy=str(math.isqrt(len(split.spec.features))),
        cacheNodeIds=True,
        seed=settings.seed,
    )
    return _fit(split, repartition_deterministically(split), [forest])


def fit_boosted_trees(split: Split) -> PipelineClassifier:
    """Fit a fixed number of gradient-boosted trees on unscaled training rows."""
    split.spec.require_two_classes()
    settings = split.settings
    gbt = GBTClassifier(
        maxIter=settings.boosting_trees,
        maxDepth=settings.boosting_depth,
        stepSize=settings.boosting_rate,
        maxBins=settings.tree_bins,
        seed=settings.seed,
    )
    # The GBTClassifier constructor does not accept all of the output column params.
    for name, column in _column_params(split).items():
        gbt.set(gbt.getParam(name), column)
    return _fit(split, repartition_deterministically(split), [gbt])


def fit_scaled_pipeline(split: Split) -> PipelineClassifier:
    """Fit a scaler and a binary or multinomial logistic regression as a single pipeline.

    Minimises the same objective as ``fit_logistic``, with one weight vector per class in the
    multinomial case. Spark averages the loss and scales by the sample standard deviation;
    ``regParam`` is adjusted to compensate for both.
    """
    n = split.n_train
    split.require_training_rows(1)
    scaler = StandardScaler(
        inputCol=FEATURE_VECTOR_COLUMN, outputCol="_z_scores", withMean=True
    )
    logistic = LogisticRegression(
        **_column_params(split, scaler.getOutputCol()),
        regParam=(n - 1) / (split.settings.inverse_penalty * n * n),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    # Coalescing can produce skewed partitions, so repartition if the data exceeds one task's limit.
    is_small = n <= ROWS_PER_PARTITION
    train_df = (
        split.train.coalesce(MIN_PARTITIONS)
        if is_small
        else repartition_deterministically(split)
    )
    return _fit(split, train_df, [scaler, logistic])


def _column_params(
    split: Split, features: str = FEATURE_VECTOR_COLUMN
) -> dict[str, str]:
    return {
        "labelCol": split.spec.label_column,
        "featuresCol": features,
        "probabilityCol": PROBABILITY_VECTOR_COLUMN,
        "rawPredictionCol": "",
        "predictionCol": "",
    }


def _fit(split: Split, train: DataFrame, stages: list[Estimator]) -> PipelineClassifier:
    spec = split.spec
    split.require_training_rows(1)
    # Providing the class count as metadata saves Spark ML a pass over the data.
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(spec.class_names)}}
    assembled_df = with_feature_vector(train, spec.features).select(
        spec.label_column, FEATURE_VECTOR_COLUMN
    )
    model = Pipeline(stages=stages).fit(
        assembled_df.withMetadata(spec.label_column, label_metadata)
    )
    # A forest's training summary references the session, which cannot always be serialized for
    # scoring tasks. Copying the model drops the summary.
    return PipelineClassifier(spec.features, spec.class_names, model.copy())
