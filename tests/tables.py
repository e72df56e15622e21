"""Helpers for building test input tables. All values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cytoscore.functions.features import quoted
from cytoscore.models.linear import LinearModel
from cytoscore.sources.tables import create_literal_table
from cytoscore.spec import DIAGNOSES, Settings, TableSpec

NAN, INF = float("nan"), float("inf")

FEEDS = (
    "biopsies",
    "score_requests",
    "confirmations",
    "named_records",
    "form_entries",
    "scenario_edits",
    "audit_picks",
    "stain_assays",
)
STATIC_TABLES = ("labs", "saved_linear", "saved_forest")

# Each column is set to null in rows whose id is a multiple of the given interval.
NULL_EVERY = {
    "lab_id": 11,
    "patient_id": 13,
    "requested_at": 7,
    "diagnosis": 17,
    "mean_area": 19,
}

# The second feature name must be quoted in every SQL expression.
TOY_SPEC = TableSpec("id", "label", ("x", "cell size.mm"), DIAGNOSES)

# The margin equals x because the second feature has zero weight.
TOY_MODEL = LinearModel(
    TOY_SPEC.features, DIAGNOSES, (0.0, 0.0), (1.0, 1.0), (1.0, 0.0), 0.0
)

# For tests of job save and resume behaviour, where model quality is irrelevant.
SMALL_FOREST_SETTINGS = Settings(forest_trees=5, forest_depth=3)


def make_toy_table(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build a ``TOY_SPEC`` DataFrame from (label, x, size) rows, with ids starting at 0."""
    feature_schema = ", ".join(f"{quoted(name)} double" for name in TOY_SPEC.features)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    return create_literal_table(
        spark, rows_with_ids, f"id bigint, label int, {feature_schema}"
    )


def write_dirty_copy(source_dir: Path, target_dir: Path) -> None:
    """Copy each table in random row order, split across several part files.

    Feeds also get duplicates (a third of the rows are copies of one row), key skew (a third of
    the ids belong to one lab), extra nulls and one constant measurement.
    """
    rng = np.random.default_rng(7)
    for name in FEEDS + STATIC_TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        if name in FEEDS:
            table = _make_dirty_table(table)
        shuffled = table.take(rng.permutation(len(table)))
        for part_index, part in enumerate(cut(shuffled, 3)):
            write_part_file(part, target_dir / f"{name}.parquet", part_index)


def cut(table: pa.Table, n_parts: int) -> list[pa.Table]:
    return [
        table.take(indices)
        for indices in np.array_split(np.arange(len(table)), n_parts)
    ]


def write_part_file(part: pa.Table, table_dir: Path, part_index: int) -> None:
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(part, table_dir / f"part-{part_index}.parquet")


def _make_dirty_table(table: pa.Table) -> pa.Table:
    ids = table.column(0).to_numpy()
    columns = {name: table[name] for name in table.column_names}
    if "lab_id" in columns:
        columns["lab_id"] = pc.if_else(ids % 3 == 0, 1000, columns["lab_id"])
    if "symmetry_error" in columns:
        columns["symmetry_error"] = pa.array(np.full(len(ids), 0.1))
    for name in NULL_EVERY.keys() & columns.keys():
        columns[name] = pc.if_else(ids % NULL_EVERY[name] == 0, None, columns[name])
    duplicate_indices = np.full(len(ids) // 2, 1)
    return pa.table(columns).take(
        np.concatenate([np.arange(len(ids)), duplicate_indices])
    )
