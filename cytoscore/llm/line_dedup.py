"""Deduplicate runs of lines across a corpus using content-defined chunking.

A rolling hash is computed over each text's line hashes, and a chunk ends at each local minimum.
Boundaries therefore depend only on a few nearby lines, so a repeated passage is split the same
way wherever it appears. Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.llm.frames import packed, unpack_columns, with_struct_fields
from cytoscore.sources.workspace import materialize

OUTPUT_COLUMNS = (
    "n_lines",
    "n_chunks",
    "n_removed_lines",
    "removed_chunks",
    "clean_text",
)

# SQL fragments over the columns added by ``_with_chunks``, where `no` is the chunk index.
CHUNK_LINES_SQL = "slice(lines, cuts[no] + 1, cuts[no + 1] - cuts[no])"
CHUNK_TEXT_SQL = f"array_join({CHUNK_LINES_SQL}, '\\n')"
CHUNK_INDICES_SQL = "sequence(0, size(cuts) - 2)"


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    radius: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence of each.

    The rolling hash spans ``window`` lines. A chunk ends where it is lower than at the ``radius``
    lines on either side, so chunks have at least ``radius + 1`` lines and average about
    ``2 * radius + 1``. Only chunks with at least two non-blank lines are deduplicated. Chunks are
    compared by hash and then by bytes. Occurrences are ordered by id (nulls last), then position.

    Adds ``n_lines``, ``n_chunks``, ``n_removed_lines``, ``removed_chunks`` (first_line zero-based,
    end_line exclusive) and ``clean_text``, replacing any columns with those names. Null or empty
    text counts as one blank line and is unchanged. Rows with the same id and text are treated as
    one document: they get the same result and are not deduplicated against each other. No rows
    are dropped.

    Partial aggregation reduces each chunk to its first occurrence per task, and chunks are never
    a join key, so a chunk present in every document shuffles one row per task. First occurrences
    are materialized before the join with the texts. This frees the chunk shuffle files and leaves
    a join of plain tables, where adaptive query execution can split partitions skewed by a heavily
    duplicated document.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be positive")
    texts_df = packed(docs, id_column, text_column)
    first_occurrences_df = materialize(
        _first_occurrences(_with_chunks(texts_df, window, radius))
    )
    flagged_df = _with_chunks(
        texts_df.join(first_occurrences_df, "key", "left"), window, radius
    ).withColumn(
        "removed", F.expr("array_except(multi_line, coalesce(firsts, array()))")
    )
    retained_chunks_sql = (
        f"transform(array_except({CHUNK_INDICES_SQL}, removed), no -> {CHUNK_TEXT_SQL})"
    )
    result_sql = f"""struct(
        size(lines) AS n_lines,
        size(cuts) - 1 AS n_chunks,
        aggregate(removed, 0, (total, no) -> total + cuts[no + 1] - cuts[no]) AS n_removed_lines,
        transform(removed, no -> struct(cuts[no] AS first_line, cuts[no + 1] AS end_line))
            AS removed_chunks,
        if(size(removed) = 0, text, array_join({retained_chunks_sql}, '\\n')) AS clean_text)"""
    return unpack_columns(
        with_struct_fields(flagged_df, F.expr(result_sql), OUTPUT_COLUMNS),
        docs,
        text_column,
        OUTPUT_COLUMNS,
    )


def _with_chunks(texts_df: DataFrame, window: int, radius: int) -> DataFrame:
    """Add ``lines``, chunk boundaries (``cuts``) and multi-line chunk indices (``multi_line``)."""
    # Cyclic polynomial hash (Buzhash): rotate each line's hash by its distance from the window end.
    rolling_hash_sql = " ^ ".join(
        f"(shiftleft({line_hash}, {lag}) | shiftrightunsigned({line_hash}, {64 - lag}))"
        for lag in range(window)
        for line_hash in [f"coalesce(get(hashes, at - {lag}), 0L)"]
    )
    is_local_min = " AND ".join(
        f"rolling[cut - 1] < least(rolling[cut - 1 - {offset}], rolling[cut - 1 + {offset}])"
        for offset in range(1, radius + 1)
    )
    is_interior = f"cut > {radius} AND cut < size(rolling) - {radius}"
    is_boundary = f"if({is_interior}, {is_local_min}, cut IN (0, size(rolling)))"
    is_multi_line = f"size(filter({CHUNK_LINES_SQL}, line -> line RLIKE r'\\S')) > 1"
    return (
        texts_df.withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n"))
        .withColumn("hashes", F.expr("transform(lines, line -> xxhash64(line))"))
        .withColumn(
            "rolling", F.expr(f"transform(hashes, (hash, at) -> {rolling_hash_sql})")
        )
        .withColumn(
            "cuts", F.expr(f"filter(sequence(0, size(rolling)), cut -> {is_boundary})")
        )
        .withColumn(
            "multi_line", F.expr(f"filter({CHUNK_INDICES_SQL}, no -> {is_multi_line})")
        )
    )


def _first_occurrences(chunked_df: DataFrame) -> DataFrame:
    """Return, per document, the indices of multi-line chunks that are first occurrences."""
    chunks_sql = f"transform(multi_line, no -> struct(no, {CHUNK_TEXT_SQL} AS chunk))"
    return (
        chunked_df.select("key", F.inline(F.expr(chunks_sql)))
        .groupBy(F.xxhash64("chunk"), "chunk")
        .agg(F.min(F.struct("key", "no")).alias("first"))
        .groupBy(F.col("first.key").alias("key"))
        .agg(F.collect_list("first.no").alias("firsts"))
    )
