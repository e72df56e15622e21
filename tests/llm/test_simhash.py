import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cytoscore.llm import queries
from cytoscore.llm.components import connected_components
from cytoscore.llm.kernels import gray_index
from cytoscore.llm.simhash import (
    drop_near_duplicates,
    gray_rank,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from cytoscore.sources.tables import create_literal_table
from cytoscore.sources.workspace import ScratchSpace, session_setting
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sorted_rows,
    make_text_df,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_min_labels(codes, labels, max_distance=3):
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, labels.max()).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def generate_nearby_codes(rng, count, bit_positions):
    """Generate up to ``count`` distinct codes by flipping a few ``bit_positions`` in earlier ones."""
    codes = [rng.getrandbits(64), rng.getrandbits(64)]
    while len(codes) < count:
        flipped_bits = rng.sample(bit_positions, rng.randint(1, 5))
        codes.append(rng.choice(codes) ^ sum(2**bit for bit in flipped_bits))
    return np.unique(np.array(codes, np.uint64))


@pytest.mark.parametrize("bytes_at_once", [3, gray_index.BYTES_AT_ONCE])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(monkeypatch, bytes_at_once):
    monkeypatch.setattr(gray_index, "BYTES_AT_ONCE", bytes_at_once)
    texts = [
        *EDGE_CASE_TEXTS,
        "A b",
        "a\vB\fc",
        "a b c d",
        "É\xa0é " * 9,
        generate_text(Random(1), 200),
    ]
    (fingerprints,) = gray_index.fingerprints(pa.array(texts), 3, 42)
    assert fingerprints.view(np.uint64).tolist() == [
        reference_simhash(text) for text in texts
    ]


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 2**40 + 5, 2**63, 2**64 - 1]
    codes = np.array([rank ^ rank >> 1 for rank in ranks], np.uint64).view(np.int64)
    rows = (
        create_literal_table(spark, zip(codes), "code long")
        .select(gray_rank(F.col("code")))
        .collect()
    )
    assert [rank + 2**63 for (rank,) in rows] == ranks


@pytest.mark.parametrize("count", [2, 5, 64, 700])
def test_index_finds_exactly_the_same_bucket_pairs_within_hamming_distance(count):
    codes = generate_nearby_codes(Random(count), count, range(64))
    buckets = np.arange(len(codes)) // 300
    pairs = gray_index.GrayIndex(buckets, codes).later_neighbours(
        np.arange(len(codes)), 3
    )
    adjacency = (np.bitwise_count(codes[:, None] ^ codes) <= 3) & (
        buckets[:, None] == buckets
    )
    assert (
        sorted(np.transpose(pairs).tolist())
        == np.argwhere(np.triu(adjacency, 1)).tolist()
    )


@pytest.mark.parametrize(
    "max_distance, max_bucket", [(3, 2048), (3, 90), (1, 2048), (0, 2048)]
)
def test_components_match_brute_force_regardless_of_bucket_size(
    spark, max_distance, max_bucket
):
    codes = generate_nearby_codes(Random(2), 900, range(1, 64, 2))
    signed_codes = codes.view(np.int64)
    with ScratchSpace(spark, "trial") as scratch:
        fingerprints_df = create_literal_table(
            spark, zip(signed_codes), "fingerprint long"
        )
        edges_df = find_near_duplicate_edges(
            fingerprints_df, max_distance, max_bucket, scratch
        )
        roots = dict(connected_components(edges_df, scratch).collect())
    expected = brute_force_min_labels(codes, signed_codes, max_distance)
    assert [roots.get(code, code) for code in signed_codes.tolist()] == expected


def test_long_chain_forms_one_component(spark):
    nodes = Random(3).sample(range(200), 200)
    edges = [sorted(nodes[i : i + 2], reverse=True) for i in range(199)]
    with ScratchSpace(spark, "trial") as scratch:
        roots_df = connected_components(
            create_literal_table(spark, edges, "node long, parent long"), scratch
        )
        assert_same_rows(roots_df, [(node, 0) for node in range(1, 200)])


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text = generate_text(Random(4), 900)
    other_text = generate_text(Random(5), 50)
    rows = [(None, text), (7, text), (7, text), (9, text + " ka")]
    docs_df = make_text_df(spark, [*rows, (3, None), (2, " "), (None, other_text)])
    groups_df = find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_same_rows(
        groups_df, [(None, 7), (7, 7), (7, 7), (9, 7), (3, 2), (2, 2), (None, None)]
    )
    assert_same_rows(
        drop_near_duplicates(docs_df), [(7, text), (2, " "), (None, other_text)]
    )


def test_duplicate_texts_do_not_skew_partitions(spark, many_tasks):
    duplicates_df = spark.range(0, 1600, numPartitions=16).selectExpr(
        "id AS doc_id", "'a b c' AS text"
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        groups_df = find_near_duplicate_groups(duplicates_df).select(
            "component_id", F.spark_partition_id()
        )
        component_ids, partition_ids = zip(*groups_df.collect(), strict=True)
    assert component_ids == (0,) * 1600
    assert np.bincount(partition_ids).max() <= 600


def test_drop_near_duplicates_shuffles_texts_once(spark, small_dir, final_plan):
    docs_df = queries.read_corpus_table(spark, small_dir, "documents")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan_above_scan, _ = final_plan(drop_near_duplicates(docs_df)).split(
            "FileScan", 1
        )
    assert plan_above_scan.count("Exchange") == 1


def test_query_matches_all_pairs_comparison(spark, medium_dir):
    docs = read_sorted_rows(medium_dir, "documents")
    ids = np.array([row["doc_id"] for row in docs])
    codes = np.array([reference_simhash(row["text"]) for row in docs], np.uint64)
    hex_codes = [f"{code:016x}" for code in codes]
    expected = zip(ids, hex_codes, brute_force_min_labels(codes, ids), strict=True)
    assert_same_rows(queries.simhash_groups(spark, medium_dir), expected)
