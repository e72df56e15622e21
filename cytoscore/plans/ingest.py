"""Ingest the raw labelled table, keeping valid samples and quarantining the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cytoscore.operators.keys import deduplicate_by_id
from cytoscore.operators.labeled import is_valid_row, with_validation_status
from cytoscore.sources.files import join_path, is_subpath
from cytoscore.sources.tables import read_labeled, write_tables
from cytoscore.spec import BIOPSY_SPEC, TableSpec


def load_labeled_table(
    spark: SparkSession, table: str, out_dir: str, spec: TableSpec = BIOPSY_SPEC
) -> dict[str, DataFrame]:
    """Deduplicate samples and write them to ``labeled`` or, with their status, to ``quarantine``.

    Values are unchanged. A rerun overwrites both tables. Returns them by name, read from storage.
    """
    raw_df = read_labeled(spark, table, spec)
    is_valid = is_valid_row(spec)
    outputs = {
        "labeled": raw_df.filter(is_valid),
        "quarantine": raw_df.filter(~is_valid),
    }
    if any(is_subpath(spark, table, join_path(out_dir, name)) for name in outputs):
        raise ValueError(
            f"{table} would be replaced while it is read; use another output folder"
        )
    tables = {
        name: with_validation_status(deduplicate_by_id(df, spec.id_column), spec)
        for name, df in outputs.items()
    }
    return write_tables(tables, out_dir)
