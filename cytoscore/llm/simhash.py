"""Group near-duplicate documents by SimHash, using a hierarchical index in Gray code order."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cytoscore.llm.components import connected_components
from cytoscore.llm.frames import apply_kernel, packed, as_valid_utf8, unpack_columns
from cytoscore.llm.kernels.gray_index import fingerprints, spanning_links
from cytoscore.sources.workspace import ScratchSpace

HASH_SEED = 42
MAX_BUCKET_SIZE = 2048
N_SALTS = 4096


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash of the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace with A-Z lower-cased. Shingles are joined by spaces, hashed
    with XXH64 and weighted by frequency. A text with fewer than ``shingle_words`` words is a single
    shingle, and a null or blank text has fingerprint 0.
    """
    kernel = partial(fingerprints, shingle_words=shingle_words, seed=HASH_SEED)
    return apply_kernel(docs, kernel, "fingerprint long", as_valid_utf8(text_column))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if the Hamming distance between their fingerprints is at most
    ``max_distance``. The component id is the smallest id in the connected component. The search is
    exact; ``max_bucket_size`` only limits the number of fingerprints per index search.

    Null and blank texts are matched like any others. Rows with null or duplicate ids are separate
    documents, and a component's id is null only if all its ids are. Empty input returns no rows.
    """
    texts = packed(docs, id_column, text_column)
    members, groups = _cluster_fingerprints(
        texts, shingle_words, max_distance, max_bucket_size
    )
    salted = groups.select("fingerprint", F.explode("salts").alias("salt"), "leader")
    return members.join(salted, ["fingerprint", "salt"]).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, choosing the smallest id."""
    texts = packed(docs, id_column, text_column)
    _, groups = _cluster_fingerprints(
        texts, shingle_words, max_distance, max_bucket_size
    )
    leaders = groups.select(F.col("leader").alias("key")).distinct()
    key_window = Window.partitionBy("key").orderBy(F.col("others").cast("string"))
    deduped = texts.withColumn("delivery", F.row_number().over(key_window)).filter(
        "delivery = 1"
    )
    return unpack_columns(deduped.join(leaders, "key", "left_semi"), docs, text_column)


def find_near_duplicate_edges(
    df: DataFrame, max_distance: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Return (node, parent) edges connecting all distinct fingerprints within ``max_distance``."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    return (
        _assign_buckets(df, max_distance + 1, max_bucket_size, scratch)
        .repartition("bucket")
        .sortWithinPartitions("bucket", gray_rank(F.col("fingerprint")))
        .mapInArrow(
            partial(spanning_links, max_distance=max_distance), "node long, parent long"
        )
    )


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in reflected Gray code order, minus 2**63 to fit in a long."""
    shifts = F.array(*[F.lit(2**power) for power in range(6)])
    shift_right = partial(F.call_function, "shiftrightunsigned")
    rank = F.aggregate(
        shifts, code, lambda acc, shift: acc.bitwiseXOR(shift_right(acc, shift))
    )
    return rank.bitwiseXOR(-(2**63))


def _cluster_fingerprints(
    texts: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return members as (key, fingerprint, salt) and groups as (fingerprint, salts, leader).

    The leader is the smallest key in the component. The salt comes from the input partition id, so
    joining on it keeps duplicate texts as widely distributed as in the input and avoids skew.
    """
    spark = texts.sparkSession
    output_scratch = ScratchSpace(spark, "simhash-groups")
    salt = (F.spark_partition_id() % N_SALTS).alias("salt")
    members = output_scratch.write(
        with_fingerprints(texts, shingle_words).select("key", "fingerprint", salt)
    )
    with ScratchSpace(spark, "simhash-search") as scratch:
        # Map-side aggregation reduces any number of duplicates to one row per task.
        aggregations = F.min("key").alias("key"), F.collect_set("salt").alias("salts")
        distinct = scratch.write(members.groupBy("fingerprint").agg(*aggregations))
        edges = find_near_duplicate_edges(
            distinct, max_distance, max_bucket_size, scratch
        )
        roots = connected_components(edges, scratch).toDF("fingerprint", "root")
        components = distinct.join(roots, "fingerprint", "left")
        components = scratch.write(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        leaders = scratch.write(
            components.groupBy("root").agg(F.min("key").alias("leader"))
        )
        groups = output_scratch.write(
            components.join(leaders, "root").select("fingerprint", "salts", "leader")
        )
    return members, groups


def _assign_buckets(
    df: DataFrame, n_blocks: int, max_bucket_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Assign fingerprints to size-limited buckets so that every near-duplicate pair shares one.

    Two fingerprints that differ in fewer than ``n_blocks`` bits must match on a whole block.
    Oversized buckets are split again in the same way, using the bits no block has used yet.
    """
    pending = df.selectExpr("fingerprint", "0L AS bucket", "fingerprint AS unused")
    n_unused, completed = 64, []
    while 2**n_unused > max_bucket_size and (width := min(n_unused // n_blocks, 32)):
        blocks = F.array(
            *[_bucket_by_bit_block(i * width, width) for i in range(n_blocks)]
        )
        pending = pending.select("fingerprint", F.inline(blocks))
        n_unused = n_unused - width
        oversized = scratch.write(
            pending.groupBy("bucket").count().filter(F.col("count") > max_bucket_size)
        )
        if oversized.isEmpty():
            break
        flagged = scratch.write(pending.join(oversized, "bucket", "left"))
        completed.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL").drop("count")
    return reduce(DataFrame.unionByName, [*completed, pending]).select(
        "bucket", "fingerprint"
    )


def _bucket_by_bit_block(start: int, width: int) -> Column:
    """Hash a block of the unused bits into a bucket id, and return it with the remaining bits."""
    shifted_bits = f"shiftrightunsigned(unused, {start})"
    high_bits = f"shiftleft(shiftrightunsigned({shifted_bits}, {width}), {start})"
    return F.expr(
        f"struct(xxhash64(bucket, {start}, {shifted_bits} & {2**width - 1}L) AS bucket, "
        f"{high_bits} | (unused & {2**start - 1}L) AS unused)"
    )
