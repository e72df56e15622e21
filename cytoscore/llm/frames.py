"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cytoscore.functions.features import quoted
from cytoscore.llm.kernels.batches import make_arrow_mapper


def column(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots."""
    return F.col(quoted(name))


def as_valid_utf8(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(column(name).cast("string"))


def document_key(docs: DataFrame, id_column: str, text_column: str) -> Column:
    """Build a key from the id and text hash to distinguish documents with null or duplicate ids.

    Keys sort by id, nulls last. The cast makes the fields nullable, as they are when read from a
    table. A join would otherwise add that cast and reshuffle rows that are already partitioned.
    """
    key = F.struct(
        column(id_column).isNull(), column(id_column), F.xxhash64(column(text_column))
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    return key.cast(f"struct<unnamed: boolean, id: {id_type}, text_hash: long>")


def packed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Pack documents as (key, text, others) to avoid name collisions with intermediate columns."""
    passthrough_columns = [
        column(name).alias(f"c{index}")
        for index, name in enumerate(docs.columns)
        if name != text_column
    ]
    return docs.select(
        document_key(docs, id_column, text_column).alias("key"),
        as_valid_utf8(text_column).alias("text"),
        F.struct(*passthrough_columns).alias("others"),
    )


def unpack_columns(
    df: DataFrame, docs: DataFrame, text_column: str, result_columns: Sequence[str] = ()
) -> DataFrame:
    """Undo ``packed`` and append ``result_columns``, replacing columns with the same names."""
    result_names = {name.lower() for name in result_columns}
    restored_columns = [
        F.col("text" if name == text_column else f"others.c{index}").alias(name)
        for index, name in enumerate(docs.columns)
        if name.lower() not in result_names
    ]
    return df.select(*restored_columns, *result_columns)


def with_struct_fields(
    df: DataFrame, struct_expr: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as top-level columns, replacing columns with the same names.

    The struct is wrapped in a generator to block predicate pushdown. Spark would otherwise push a
    later filter below it and evaluate the struct twice.
    """
    temp_column = max(df.columns, key=len) + "_result"
    struct_df = df.withColumn(temp_column, F.explode(F.array(struct_expr)))
    return struct_df.withColumns(
        {name: column(temp_column)[name] for name in names}
    ).drop(temp_column)


def apply_kernel(
    df: DataFrame, kernel: Callable[..., Sequence], ddl: str, *inputs: Column
) -> DataFrame:
    """Run a kernel on ``inputs`` as an Arrow UDF and add the ``ddl`` columns, without a shuffle."""
    schema = StructType.fromDDL(ddl)
    kernel_udf = F.arrow_udf(make_arrow_mapper(kernel, to_arrow_schema(schema)), schema)
    input_struct = F.struct(
        *[expr.alias(f"c{index}") for index, expr in enumerate(inputs)]
    )
    return with_struct_fields(df, kernel_udf(input_struct), schema.names)


def hash_to_unit_interval(value: Column) -> Column:
    """Hash a value to a deterministic pseudorandom number in [0, 1)."""
    return F.pmod(F.xxhash64(value), F.lit(2**53)) / 2**53


def sample_texts(
    df: DataFrame, text: Column, sample_size: int, max_bytes: int
) -> list[str]:
    """Sample up to ``sample_size`` distinct non-empty texts of at most ``max_bytes`` for training.

    Sampling is hash-based over all rows, so it is independent of row order and partitioning.
    """
    texts_df = df.select(text.alias("text"))
    fraction = 2 * sample_size / max(texts_df.count(), 1)
    has_valid_length = F.octet_length("text").between(1, max_bytes)
    sampled_df = texts_df.where(
        has_valid_length & (hash_to_unit_interval(F.col("text")) < fraction)
    ).distinct()
    return [
        row.text
        for row in sampled_df.orderBy(hash_to_unit_interval(F.col("text")), "text")
        .limit(sample_size)
        .collect()
    ]
