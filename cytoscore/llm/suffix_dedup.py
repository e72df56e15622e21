"""Remove long repeated substrings from a corpus, using suffix arrays with hash-based comparison.

Sorting one suffix per byte would shuffle hundreds of times the corpus size. Equal windows have
equal anchors (see ``kernels.anchors``), so an exact result only requires sorting the suffixes that
start at anchors, and only within each anchor's group:

1. Count the anchors. If an anchor occurs once, its windows are unique.
2. Extract the segments of all other anchors, and deduplicate them while keeping their counts.
3. Split oversized groups by choosing longer anchors within their segments. The longest anchor is
   the window itself, so no group stays oversized.
4. Sort each group's suffixes, and derive the unique windows from the longest common extensions.
5. Remove the bytes covered by any non-unique window.

Only unique windows are joined back. Each has a single location, so no join fans out to the many
occurrences of a common passage. The texts are joined to only one plain table at a time, which lets
adaptive query execution split the skewed partitions of a heavily duplicated document.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.llm.frames import apply_kernel, packed, unpack_columns
from cytoscore.llm.kernels.anchors import (
    WINDOW_COUNT_BITS,
    cut_repeats,
    cut_segments,
    list_anchors,
)
from cytoscore.llm.kernels.suffix_sort import unique_windows
from cytoscore.sources.workspace import ScratchSpace, materialize

MAX_GROUP_SIZE = 512
OUTPUT_COLUMNS = ("n_bytes", "n_removed", "removed_spans", "kept_bytes", "clean_text")
REMOVAL_RESULT_DDL = "n_bytes long, n_removed long, removed_spans array<struct<start long, end long>>, rest binary"
LOCATION_COLUMNS = ("id", "text_hash", "windows")


def remove_repeated_substrings(
    docs: DataFrame,
    length: int = 200,
    max_group: int = MAX_GROUP_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents. ``max_group`` limits the number of suffixes sorted together and
    does not affect the result.

    Adds or replaces ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal runs of UTF-8 bytes, end
    exclusive), ``kept_bytes`` and ``clean_text``, in which partially removed characters become
    U+FFFD. A null text is treated as empty, a duplicate row as another occurrence, and a null id
    like any other id. Preserves all rows.
    """
    if length < 1 or max_group < 1:
        raise ValueError("length and max_group must be positive")
    spark = docs.sparkSession
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    texts = packed(docs, id_column, text_column)
    gram_sizes = sorted({max(1, length // 4), length - length // 16, length})

    sources = texts.select("key.id", "key.text_hash", text_bytes.alias("bytes"))
    with ScratchSpace(spark, "suffix-sort") as scratch:
        singleton_ranges = scratch.write(
            _collect_ranges_by_document(
                _find_singleton_anchors(sources, length, gram_sizes[0]), "settled"
            )
        )
        joined = texts.join(singleton_ranges, "key", "left").withColumn(
            "bytes", text_bytes
        )
        segments = _group_segments_by_anchor(
            _find_candidate_documents(joined, length),
            length,
            gram_sizes,
            max_group,
            scratch,
        )
        unique_locations = segments.mapInArrow(
            partial(unique_windows, length=length), _location_ddl(segments)
        )
        combined_ranges = singleton_ranges.join(
            _collect_ranges_by_document(unique_locations, "sorted_out"), "key", "full"
        )
        windows = F.flatten(F.array_compact(F.array("settled", "sorted_out")))
        unique_ranges = materialize(
            combined_ranges.select("key", windows.alias("unique"))
        )

    texts_with_ranges = texts.join(unique_ranges, "key", "left")
    cleaned = (
        apply_kernel(
            texts_with_ranges,
            partial(cut_repeats, length=length),
            REMOVAL_RESULT_DDL,
            F.col("text"),
            F.col("unique"),
        )
        .withColumn("kept_bytes", F.coalesce("rest", text_bytes))
        .withColumn("clean_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
    )
    return unpack_columns(cleaned, docs, text_column, OUTPUT_COLUMNS)


def _find_singleton_anchors(sources: DataFrame, length: int, gram: int) -> DataFrame:
    kernel = partial(list_anchors, length=length, gram=gram)
    anchors = sources.mapInArrow(kernel, _location_ddl(sources, "anchor long"))
    return _count_occurrences(anchors.withColumn("copies", F.lit(1)), "anchor").filter(
        "copies = 1"
    )


def _find_candidate_documents(texts: DataFrame, length: int) -> DataFrame:
    """Return documents that have a window with a repeated anchor, prepared for segmentation."""
    n_singleton_windows = F.expr(
        f"aggregate(settled, 0L, (total, windows) -> total + windows % {2**WINDOW_COUNT_BITS})"
    )
    has_repeated_anchor = (
        F.coalesce(n_singleton_windows, F.lit(0)) <= F.length("bytes") - length
    )
    return texts.filter(has_repeated_anchor).selectExpr(
        "key.id", "key.text_hash", "bytes", "settled", "0L AS origin", "1L AS copies"
    )


def _group_segments_by_anchor(
    sources: DataFrame,
    length: int,
    gram_sizes: list[int],
    max_group: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return distinct segments with counts, in bounded groups partitioned and sorted by anchor."""
    schema = _location_ddl(
        sources, "anchor long", "lead long", "copies long", "bytes binary"
    )
    completed = []
    for gram in gram_sizes:
        raw_segments = sources.mapInArrow(
            partial(cut_segments, length=length, gram=gram), schema
        )
        segments = scratch.write(
            _count_occurrences(raw_segments, "anchor", "lead", "bytes")
        )
        if gram == length:
            break
        group_sizes = segments.groupBy("anchor").count()
        oversized = scratch.write(group_sizes.filter(F.col("count") > max_group))
        if oversized.isEmpty():
            break
        completed.append(segments.join(oversized, "anchor", "left_anti"))
        sources = segments.join(oversized, "anchor", "left_semi").withColumns(
            {
                "origin": F.shiftright("windows", WINDOW_COUNT_BITS),
                "settled": F.array().cast("array<long>"),
            }
        )
    all_segments = reduce(DataFrame.unionByName, [*completed, segments])
    return all_segments.repartition("anchor").sortWithinPartitions("anchor")


def _count_occurrences(df: DataFrame, *group_columns: str) -> DataFrame:
    """Sum ``copies`` per group. The location columns are only meaningful when the sum is 1."""
    location_aggs = [F.max(name).alias(name) for name in LOCATION_COLUMNS]
    return df.groupBy(*group_columns).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _collect_ranges_by_document(locations: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's window ranges into an array, bounded by the document length."""
    grouped = locations.repartition("id", "text_hash").groupBy("id", "text_hash")
    key = F.struct(F.isnull("id").alias("unnamed"), "id", "text_hash").alias("key")
    return grouped.agg(F.collect_list("windows").alias(output_column)).select(
        key, output_column
    )


def _location_ddl(df: DataFrame, *extra_fields: str) -> str:
    id_type = df.schema["id"].dataType.simpleString()
    return ", ".join([f"id {id_type}", "text_hash long", "windows long", *extra_fields])
