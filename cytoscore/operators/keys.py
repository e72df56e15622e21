"""Deduplication and joins that handle heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoscore.functions.features import quoted, select_for_arrow
from cytoscore.kernels.arrays import first_row_per_id

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_ID = 32
N_SALTS = 64


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, assuming rows with the same id are identical.

    Spark plans the filter as a partial ``WindowGroupLimit``: each task deduplicates before the
    shuffle, so a hot key shuffles only one row per task. Unlike ``dropDuplicates``, this stays fast
    with string and array columns. Apply projections that reduce row width first.

    Streaming state retains every id with no watermark, as duplicates can arrive arbitrarily late.
    """
    if df.isStreaming:
        return _drop_adjacent_duplicates(df, id_column).dropDuplicates([id_column])
    row_number = F.row_number().over(Window.partitionBy(id_column).orderBy(id_column))
    return df.withColumn("_copy_no", row_number).filter("_copy_no = 1").drop("_copy_no")


def filter_by_ids(
    df: DataFrame,
    ids_df: DataFrame,
    id_column: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row for each matching id in ``ids_df``, even if either side has duplicates.

    A small id set is broadcast to filter rows before the shuffle. A large one is joined after it.
    """
    distinct_ids_df = ids_df.select(id_column).distinct()
    if ids_df.count() * BYTES_PER_ID <= max_bytes:
        return deduplicate_by_id(
            df.join(F.broadcast(distinct_ids_df), id_column, "left_semi"), id_column
        )
    return deduplicate_by_id(df, id_column).join(distinct_ids_df, id_column)


def join_on_skewed_key(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    id_column: str,
    lookup_row_bytes: int,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner join with a materialized lookup table that has one row per join key.

    A small lookup table is broadcast. A large one uses a salted join: lookup rows are replicated
    for every salt value, and input rows are salted by a hash of their id.
    """
    if lookup_df.count() * lookup_row_bytes <= max_bytes:
        return df.join(F.broadcast(lookup_df), key)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(id_column), F.lit(N_SALTS)))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(N_SALTS - 1)))
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def _drop_adjacent_duplicates(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Drop adjacent duplicates map-side, since streaming deduplication shuffles every input row."""
    ordered_columns = sorted(stream_df.columns, key=lambda name: name != id_column)
    arrow_input_df = select_for_arrow(stream_df, *ordered_columns)
    deduplicated_df = arrow_input_df.mapInArrow(
        first_row_per_id, arrow_input_df.schema
    ).toDF(*ordered_columns)
    return deduplicated_df.select(*map(quoted, stream_df.columns))
