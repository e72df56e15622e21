"""Pin a stream's model version and feature ranges in its output folder for reuse on restart."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import SparkSession

from cytoscore.models.bundles import ModelBundle, load_bundle, save_bundle
from cytoscore.models.card import FeatureRange
from cytoscore.operators.labeled import build_labeled_table
from cytoscore.operators.profiling import collect_feature_ranges
from cytoscore.plans.score import load_scoring_bundle
from cytoscore.sources import files
from cytoscore.sources.tables import read_labeled
from cytoscore.sources.versions import VersionedFolder
from cytoscore.spec import TableSpec


def get_or_pin_bundle(
    spark: SparkSession, model_path: str, out_dir: str, pin_latest: bool = False
) -> ModelBundle:
    """Return the model bundle pinned for ``out_dir``, ignoring later saves to ``model_path``.

    The latest version is pinned on the first run or when ``pin_latest`` is set. A plain model table
    is unversioned and might be overwritten, so it is copied into a bundle first.
    """
    pins = _model_pins(spark, out_dir)
    if not pin_latest and (pin := pins.current()):
        return load_bundle(spark, pin.note["path"], pin.note["version"])
    bundle = load_scoring_bundle(spark, model_path)
    if bundle.version is None:
        model_path = files.join_path(out_dir, "_model")
        bundle = save_bundle(spark, bundle, model_path)
    pins.publish(lambda _: None, {"path": str(model_path), "version": bundle.version})
    return bundle


def has_pinned_bundle(spark: SparkSession, out_dir: str) -> bool:
    return _model_pins(spark, out_dir).current() is not None


def get_or_pin_ranges(
    spark: SparkSession, table_path: str, spec: TableSpec, out_dir: str
) -> dict[str, FeatureRange]:
    """Return the feature ranges pinned on the first run, even if the table has grown since."""
    pin_path = files.join_path(out_dir, "_ranges.json")
    pin = files.read_metadata(spark, pin_path)
    if pin is not None:
        return {name: FeatureRange(**fields) for name, fields in pin.items()}
    ranges = collect_feature_ranges(
        build_labeled_table(read_labeled(spark, table_path, spec), spec), spec
    )
    files.write_note(
        spark,
        pin_path,
        {name: asdict(feature_range) for name, feature_range in ranges.items()},
    )
    return ranges


def _model_pins(spark: SparkSession, out_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, files.join_path(out_dir, "_model_pins"))
