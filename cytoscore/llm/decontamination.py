"""Benchmark decontamination of training text using a generalised suffix automaton."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cytoscore.llm.frames import (
    apply_kernel,
    column,
    packed,
    as_valid_utf8,
    unpack_columns,
)
from cytoscore.llm.kernels.suffix_automaton import BenchmarkMatcher
from cytoscore.sources.workspace import ScratchSpace

SHARD_BYTES = 2 * 2**20
OUTPUT_COLUMNS = (
    "n_words",
    "n_hit",
    "longest_match",
    "items",
    "hit_spans",
    "clean_text",
    "contaminated",
)
HITS_DDL = "struct<longest_match: int, items: array<string>, bounds: array<int>>"
MATCH_RESULT_DDL = (
    "n_words long, n_hit long, longest_match int, items array<string>, bounds array<int>, "
    "cut_text string"
)
HIT_SPANS_SQL = """transform(
    filter(bounds, (bound, at) -> at % 2 = 0),
    (first_word, at) -> struct(first_word, bounds[2 * at + 1] AS end_word))"""


def find_contamination(
    docs: DataFrame,
    items_df: DataFrame,
    window: int = 13,
    item_coverage: float = 1.0,
    max_hit_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's words against the benchmark items in ``items_df`` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    A match is a hit once it reaches ``window`` words or covers ``item_coverage`` of its item.

    Adds ``n_words``, ``n_hit`` (words in hits), ``longest_match`` (in words; 0 without a hit),
    ``items`` (ids as sorted strings), ``hit_spans`` (zero-based word positions, end exclusive),
    ``clean_text`` (the text without those spans) and ``contaminated`` (hits exist and cover at
    least ``max_hit_percent`` of the words). Existing columns with these names are replaced.

    Rows are evaluated independently, so duplicate rows and null ids are preserved. A null text has
    no words and stays null. Items without words match nothing, duplicate item ids are listed once,
    and items with a null id can match but are not listed. Either input may be empty.

    Only about ``shard_bytes`` of item text are collected at a time, and a task uses about 70 times
    that in memory. A single shard needs one pass and no shuffle. Each additional shard adds a pass
    that keeps only its hits, and the texts are then shuffled once to join with all of those hits.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "window must be positive, and item_coverage above 0 and at most 1"
        )
    items_df = items_df.select(
        column("item_id").cast("string"), as_valid_utf8("text").alias("text")
    ).distinct()
    item_bytes = items_df.select(F.sum(F.octet_length("text"))).first()[0] or 1
    n_shards = math.ceil(item_bytes / shard_bytes)

    def build_matcher(shard_id: int) -> BenchmarkMatcher:
        shard_df = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(n_shards)) == shard_id
        )
        return BenchmarkMatcher(shard_df.collect(), window, item_coverage)

    packed_df = packed(docs, id_column, text_column)
    df = packed_df.withColumn("earlier", F.lit(None).cast(HITS_DDL))
    if n_shards > 1:
        df = packed_df.join(
            _aggregate_shard_hits(df, map(build_matcher, range(1, n_shards))),
            "key",
            "left",
        )
    df = _match_shard(df, build_matcher(0))

    n_hit = F.col("n_hit")
    result_columns = {
        "hit_spans": F.expr(HIT_SPANS_SQL),
        "clean_text": F.coalesce("cut_text", "text"),
        "contaminated": (n_hit > 0)
        & (100 * n_hit >= max_hit_percent * F.col("n_words")),
    }
    return unpack_columns(
        df.withColumns(result_columns), docs, text_column, OUTPUT_COLUMNS
    )


def _aggregate_shard_hits(
    df: DataFrame, matchers: Iterable[BenchmarkMatcher]
) -> DataFrame:
    """Aggregate hits across shards as (key, earlier). Each shard adds at most one row per key."""
    spark = df.sparkSession
    hits_agg = F.struct(
        F.max("longest_match").alias("longest_match"),
        *[F.flatten(F.collect_list(name)).alias(name) for name in ("items", "bounds")],
    )
    with ScratchSpace(spark, "shard-hits") as scratch:
        shard_dfs = []
        for matcher in matchers:
            hits_df = _match_shard(df, matcher).filter("n_hit > 0")
            projected_df = hits_df.select("key", "longest_match", "items", "bounds")
            shard_dfs.append(scratch.write(projected_df.distinct()))
        aggregated_df = (
            reduce(DataFrame.union, shard_dfs)
            .groupBy("key")
            .agg(hits_agg.alias("earlier"))
        )
        return ScratchSpace(spark, "benchmark-hits").write(aggregated_df)


def _match_shard(df: DataFrame, matcher: BenchmarkMatcher) -> DataFrame:
    """Match one shard of benchmark items and merge in the hits from earlier shards."""
    matched_df = apply_kernel(
        df, matcher, MATCH_RESULT_DDL, F.col("text"), F.col("earlier.bounds")
    )
    return matched_df.withColumns(
        {
            "longest_match": F.greatest("longest_match", "earlier.longest_match"),
            "items": F.sort_array(
                F.array_union("items", F.coalesce("earlier.items", "items"))
            ),
        }
    )
