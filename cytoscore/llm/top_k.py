"""Exact top-k search by integer inner product, using MaxScore within each shard."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoscore.functions.features import is_finite
from cytoscore.llm.frames import column
from cytoscore.llm.kernels.max_score import search_shard

SHARD_POSTINGS = 2**19
BLOCK_POSTINGS = 2**17


def quantise_vectors(
    df: DataFrame,
    scale: int = 256,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantise dense vectors to (id, terms, weights).

    Each component becomes a term with weight floor(scale * x). Vectors that are null or contain a
    null or non-finite component are dropped.
    """
    vector = column(vector_column).cast("array<double>")
    return df.filter(F.forall(vector, is_finite)).select(
        column(id_column).alias("id"),
        F.transform(vector, lambda _, i: i).alias("terms"),
        F.transform(vector, lambda value: F.floor(value * scale)).alias("weights"),
    )


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return each query's ``k`` highest inner products as (query_id, rank, id, score).

    Both inputs hold sparse or dense vectors as (id, terms, weights), all integers, with unique
    terms per vector. Missing terms have weight 0, so lengths may differ and an empty vector scores
    0. Ties go to the smaller id, and a query with fewer than ``k`` candidates returns all of them.

    Rows containing any null are ignored. Rows are deduplicated by id, keeping the one with the
    lowest terms and weights. Weights whose scores would overflow 64 bits raise an error.

    Vectors are partitioned into shards of about ``shard_postings`` postings and queries into blocks
    of about ``block_postings``. Each task searches one shard for one block, and the per-shard
    results are merged per query. Nothing is broadcast, and identical vectors are distributed by id.
    """
    if k < 1:
        raise ValueError("k must be positive")
    n_blocks = _parts(queries, block_postings)
    n_shards = _parts(vectors, shard_postings)
    blocks = _deduplicate_by_id(queries).withColumn("block", _own(n_blocks))
    shards = _deduplicate_by_id(vectors).withColumn("shard", _own(n_shards))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(block, shard, k, skip_own_id)

    candidates = (
        blocks.withColumn("shard", _explode_partition_ids(n_shards))
        .groupBy("shard", "block")
        .cogroup(
            shards.withColumn("block", _explode_partition_ids(n_blocks)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    array_columns = [F.col(name).cast("array<long>") for name in ("terms", "weights")]
    typed = vectors.select(F.col("id").cast("long"), *array_columns)
    postings = F.arrays_zip("terms", "weights")
    has_no_nulls = F.forall(
        postings, lambda p: p.terms.isNotNull() & p.weights.isNotNull()
    )
    row_number = F.row_number().over(
        Window.partitionBy("id").orderBy("terms", "weights")
    )
    ranked = typed.dropna().filter(has_no_nulls).withColumn("copy_no", row_number)
    return ranked.filter("copy_no = 1").drop("copy_no")


def _parts(vectors: DataFrame, postings_per_partition: int) -> int:
    n_postings = (
        vectors.select(F.sum(F.greatest(F.size("terms"), F.lit(1)))).first()[0] or 1
    )
    return math.ceil(n_postings / postings_per_partition)


def _own(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
