"""Parquet tables as batch sources, stream sources and sinks."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import partial

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoscore.functions.features import require_columns
from cytoscore.sources import files
from cytoscore.sources.schemas import BIOPSIES, TableSchema
from cytoscore.sources.workspace import side_by_side
from cytoscore.spec import BIOPSY_SPEC, TableSpec

# By default a stream skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return a table's path in a folder that holds one ``<name>.parquet`` per table."""
    return files.join_path(data_dir, f"{schema.name}.parquet")


def read_table(
    spark: SparkSession, path: str, schema: TableSchema, extra_paths: Sequence[str] = ()
) -> DataFrame:
    """Read Parquet with a declared schema."""
    _validate_stored_columns(spark, path, schema)
    return spark.read.schema(schema.ddl).parquet(str(path), *extra_paths)


def read_labeled(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a labelled table, using the declared schema for biopsies and inferring it otherwise."""
    if spec == BIOPSY_SPEC:
        return read_table(spark, path, BIOPSIES)
    rows = read_with_inferred_schema(spark, path, "labelled")
    required_columns = [spec.id_column, spec.label_column, *spec.features]
    require_columns(rows, required_columns, f"the labelled table at {path}")
    return rows


def read_with_inferred_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet, inferring the schema from the files."""
    try:
        return spark.read.parquet(str(path))
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"no {name} table at {path}") from error
        raise


def stream_table(
    spark: SparkSession, path: str, schema: TableSchema, files_per_batch: int
) -> DataFrame:
    """Read a Parquet folder or a single file as a stream with a declared schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"no {schema.name} folder at {path}")
    with suppress(FileNotFoundError):  # The folder may still be empty.
        _validate_stored_columns(spark, path, schema)
    reader = spark.readStream.schema(schema.ddl).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if files.is_file(spark, path):
        # The file source only accepts folders and globs, so convert the file name to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", str(path))
    return reader.parquet(str(path))


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table in ``folder`` and return a DataFrame over the written files."""
    path = files.join_path(folder, name)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently with ``write_table``."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(write_table, rows, folder, name) for name, rows in tables.items()]
    return dict(zip(tables, side_by_side(spark, *writes), strict=True))


def create_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame of literals. Using Arrow makes it a local relation of known size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _validate_stored_columns(
    spark: SparkSession, path: str, schema: TableSchema
) -> None:
    """Fail on missing required columns, which Spark would otherwise silently fill with nulls."""
    stored_df = read_with_inferred_schema(spark, path, schema.name)
    require_columns(stored_df, schema.required, f"the {schema.name} table at {path}")
