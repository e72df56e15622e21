"""Tests for model bundles, keyed and snapshot tables, and the shared folder."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pandas as pd
import pytest

from cytoscore.models.bundles import (
    ModelBundle,
    load_bundle,
    load_or_train,
    save_bundle,
)
from cytoscore.models.card import FeatureRange, ModelCard
from cytoscore.models.linear import LinearModel
from cytoscore.sources import workspace
from cytoscore.sources.current_tables import KeyedTable, SnapshotTable
from cytoscore.sources.tables import create_literal_table
from tests.compare import assert_same_rows
from tests.faults import fail_before_metadata_write
from tests.tables import TOY_MODEL

CARD = ModelCard(
    8, 0.5, [[1, 1], [0, 0]], {"x": 1.0}, {"x": FeatureRange(0.1, 0.3, 0.1 + 0.1)}
)
OLD = ModelBundle(TOY_MODEL, CARD)
NEW = ModelBundle(replace(TOY_MODEL, intercept=1 / 3))


def test_save_bundle_creates_new_version_and_keeps_history(spark, tmp_path):
    save_bundle(spark, OLD, tmp_path / "new" / "folder")
    save_bundle(spark, NEW, tmp_path / "new" / "folder")
    assert load_bundle(spark, tmp_path / "new" / "folder") == replace(NEW, version=2)
    assert load_bundle(spark, f"file://{tmp_path}/new/folder/", 1) == replace(
        OLD, version=1
    )


def test_missing_or_partially_written_bundle_fails_to_load(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="train one first"):
        load_bundle(spark, tmp_path)
    with fail_before_metadata_write():
        save_bundle(spark, OLD, tmp_path)
    assert list(tmp_path.rglob("*.parquet"))
    with pytest.raises(FileNotFoundError, match="train one first"):
        load_bundle(spark, tmp_path)


def test_interrupted_save_preserves_previous_bundle(spark, tmp_path):
    save_bundle(spark, OLD, tmp_path)
    with fail_before_metadata_write():
        save_bundle(spark, NEW, tmp_path)
    assert load_bundle(spark, tmp_path).model == OLD.model
    save_bundle(spark, NEW, tmp_path)
    assert load_bundle(spark, tmp_path).model == NEW.model


def test_load_or_train_ignores_interrupted_save_and_trains_once(spark, tmp_path):
    with fail_before_metadata_write():
        save_bundle(spark, OLD, tmp_path)
    train = Mock(return_value=NEW)
    bundle, was_trained = load_or_train(spark, tmp_path, TOY_MODEL.features, train)
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    assert was_trained and bundle.model == NEW.model
    assert load_or_train(spark, tmp_path, TOY_MODEL.features, train) == (bundle, False)
    assert mtimes == {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*")}
    train.assert_called_once()
    with pytest.raises(ValueError, match="takes"):
        load_or_train(spark, tmp_path, ["other"], train)


def test_linear_model_load_rejects_feature_mismatch(spark, tmp_path):
    path = str(tmp_path / "model")
    class_names = TOY_MODEL.class_names
    TOY_MODEL.save(spark, path)
    with pytest.raises(ValueError, match="lacks z"):
        LinearModel.load(spark, path, [*TOY_MODEL.features, "z"], class_names)
    with pytest.raises(ValueError, match="extra or reordered"):
        LinearModel.load(spark, path, TOY_MODEL.features[:1], class_names)


def test_upserts_keep_one_row_per_key_across_snapshots(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, ["lab", "day"]), {}
    for step in range(5):
        changes = {(None, 1): step, (step, None): step, (step % 2, 2): step}
        rows = [(*key, n) for key, n in changes.items()]
        table.upsert(
            create_literal_table(spark, rows, "lab int, day int, n int"), {"step": step}
        )
        expected |= changes
        assert_same_rows(table.read(), [(*key, n) for key, n in expected.items()])
    assert table.progress() == {"step": 4}


def test_small_upsert_avoids_full_table_rewrite_and_scan(spark, tmp_path, final_plan):
    table = KeyedTable(spark, tmp_path, ["id"], retention=2)
    table.upsert(spark.range(5000).selectExpr("id", "0 AS n"))
    for step in range(1, 9):
        table.upsert(create_literal_table(spark, [(step % 3, step)], "id long, n int"))
        versions = sorted(tmp_path.iterdir())
        assert len(pd.read_parquet(versions[-1])) <= 3
        assert len(versions) <= 5
    matched_df = table.lookup(
        create_literal_table(spark, [(2,), (4000,), (7000,)], "id long")
    )
    assert_same_rows(matched_df, [(2, 8), (4000, 0)])
    assert "PushedFilters: [Or(" in final_plan(matched_df)
    assert table.lookup(spark.range(0)).isEmpty()
    assert table.read().count() == 5000


def test_retention_deletes_only_versions_from_same_writer(spark, tmp_path):
    SnapshotTable(spark, tmp_path).replace(spark.range(1))
    second_writer = SnapshotTable(spark, tmp_path, retention=1)
    for size in (2, 3):
        second_writer.replace(spark.range(size))
    assert sorted(path.name for path in tmp_path.iterdir()) == ["v000001", "v000003"]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.ScratchSpace(spark, "trial") as scratch:
        path = Path(scratch.write(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert path.exists()
    assert not path.parent.parent.exists() and path.parent.parent.parent.exists()


def test_snapshot_remains_readable_after_interrupted_replace(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with fail_before_metadata_write():
        table.replace(spark.range(5))
    assert_same_rows(table.read(), [(0,)])


@pytest.mark.parametrize("master, allowed", [("local[2]", True), ("yarn", False)])
def test_shared_folder_config_is_optional_only_in_local_mode(master, allowed):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    if allowed:
        folder = workspace.get_shared_folder(session)
        session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_shared_folder(session)


def test_configured_shared_folder_is_used():
    session = Mock(**{"conf.get.return_value": "hdfs://cluster/shared"})
    assert workspace.make_unique_path(session, "job").startswith(
        "hdfs://cluster/shared/job-"
    )
    session.sparkContext.setCheckpointDir.assert_not_called()
