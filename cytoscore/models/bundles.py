"""Save and load models together with the metadata needed to use them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import SparkSession

from cytoscore.models.card import FeatureRange, ModelCard
from cytoscore.models.linear import LinearModel
from cytoscore.models.node_forest import NodeForest
from cytoscore.models.pipeline import PipelineClassifier
from cytoscore.sources.files import join_path
from cytoscore.sources.versions import Version, VersionedFolder
from cytoscore.spec import TableSpec

SavableModel = LinearModel | NodeForest | PipelineClassifier

MODEL_FOLDER = "model"
MODEL_TYPES = {
    "linear": LinearModel,
    "nodes": NodeForest,
    "pipeline": PipelineClassifier,
}


@dataclass(frozen=True)
class ModelBundle:
    """A model, including its feature order and class names, with an optional model card.

    ``critical_label`` is the class that is flagged for follow-up.
    """

    model: SavableModel
    card: ModelCard | None = None
    version: int | None = None
    critical_label: int = 0

    def spec(self, id_column: str, label_column: str) -> TableSpec:
        """Build the model's ``TableSpec`` for the given id and label columns."""
        names = self.model.features, self.model.class_names
        return TableSpec(id_column, label_column, *names, self.critical_label)


def save_bundle(spark: SparkSession, bundle: ModelBundle, path: str) -> ModelBundle:
    """Publish the bundle to ``path``. The previous version is served until the save completes."""
    model = bundle.model
    metadata = {
        "model_type": next(
            name for name, cls in MODEL_TYPES.items() if isinstance(model, cls)
        ),
        "feature_names": model.features,
        "class_names": model.class_names,
        "critical_label": bundle.critical_label,
        "card": bundle.card and asdict(bundle.card),
    }
    saved = VersionedFolder(spark, path).publish(
        lambda folder: model.save(spark, join_path(folder, MODEL_FOLDER)), metadata
    )
    return replace(bundle, version=saved.number)


def has_bundle(spark: SparkSession, path: str) -> bool:
    """Return whether a bundle exists at ``path``, ignoring incomplete saves."""
    return VersionedFolder(spark, path).current() is not None


def load_bundle(
    spark: SparkSession, path: str, version: int | None = None
) -> ModelBundle:
    """Load the current or given version of a bundle, using only its saved files."""
    saved = _resolve_version(spark, path, version)
    model = MODEL_TYPES[saved.note["model_type"]].load(
        spark,
        join_path(saved.path, MODEL_FOLDER),
        tuple(saved.note["feature_names"]),
        tuple(saved.note["class_names"]),
    )
    return ModelBundle(
        model,
        _parse_card(saved.note),
        saved.number,
        saved.note.get("critical_label", 0),
    )


def load_card(spark: SparkSession, path: str) -> ModelCard:
    """Load the current bundle's card, with ranges in feature order, without loading the model."""
    metadata = _resolve_version(spark, path, None).note
    card = _parse_card(metadata)
    features = metadata["feature_names"]
    if card is None or not card.ranges.keys() & card.importances.keys() >= set(
        features
    ):
        raise ValueError(
            f"the bundle at {path} has no card with the figures of all its features"
        )
    return replace(card, ranges={name: card.ranges[name] for name in features})


def load_or_train(
    spark: SparkSession,
    path: str,
    features: Sequence[str],
    train: Callable[[], ModelBundle],
) -> tuple[ModelBundle, bool]:
    """Load the bundle, or train and save one if none exists. Return (bundle, was_trained)."""
    if not has_bundle(spark, path):
        return save_bundle(spark, train(), path), True
    bundle = load_bundle(spark, path)
    if bundle.model.features != tuple(features):
        raise ValueError(
            f"the bundle at {path} takes {list(bundle.model.features)}, not {list(features)}"
        )
    return bundle, False


def _resolve_version(spark: SparkSession, path: str, version: int | None) -> Version:
    versions = VersionedFolder(spark, path)
    saved = versions.current() if version is None else versions.get(version)
    if saved is None:
        raise FileNotFoundError(
            f"no completely saved model bundle at {path}; train one first"
        )
    return saved


def _parse_card(metadata: dict) -> ModelCard | None:
    card = metadata["card"]
    if card is None:
        return None
    ranges = {name: FeatureRange(**bounds) for name, bounds in card["ranges"].items()}
    return ModelCard(**{**card, "ranges": ranges})
