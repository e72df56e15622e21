"""Track processed source files so that batch jobs can read a feed incrementally."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cytoscore.sources import files
from cytoscore.sources.current_tables import KeyedTable
from cytoscore.sources.schemas import TableSchema
from cytoscore.sources.tables import create_literal_table, read_table


class SourceFile(NamedTuple):
    """A file's identity. It is new if any field differs, so rewritten files are reprocessed."""

    path: str
    length: int
    modified_at: int


class ProcessedFileLog:
    """A table of the source files that have been fully processed."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._applied = KeyedTable(spark, path, ["path"])

    def new_files(self, source: str, schema: TableSchema) -> list[SourceFile]:
        """List the unprocessed files at ``source`` without reading their contents."""
        if not files.exists(self._spark, source):
            raise FileNotFoundError(f"no {schema.name} table at {source}")
        listing_df = self._spark.read.load(
            str(source), "binaryFile", recursiveFileLookup=True
        )
        files_df = listing_df.selectExpr(
            "path", "length", "unix_millis(modificationTime) AS modified_at"
        )
        if self._applied.exists():
            files_df = files_df.join(
                self._applied.read(), files_df.columns, "left_anti"
            )
        return sorted(map(SourceFile._make, files_df.collect()))

    def read(
        self, source_files: Sequence[SourceFile], schema: TableSchema
    ) -> DataFrame:
        """Read only the given files into a DataFrame."""
        if not source_files:
            return create_literal_table(self._spark, [], schema.ddl)
        first_path, *extra_paths = (file.path for file in source_files)
        return read_table(self._spark, first_path, schema, extra_paths)

    def record(self, source_files: Sequence[SourceFile]) -> None:
        ddl = "path string, length bigint, modified_at bigint"
        self._applied.upsert(create_literal_table(self._spark, source_files, ddl))
