from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytoscore.llm import queries
from cytoscore.llm.kernels.max_score import ShardIndex, search_shard
from cytoscore.llm.top_k import quantise_vectors, top_k
from cytoscore.sources.tables import create_literal_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import INF, NAN

LONGS = pa.list_(pa.int64())
VECTORS = st.lists(
    st.dictionaries(st.integers(0, 9), st.integers(-4, 9)), min_size=1, max_size=60
)


def to_arrow_table(vectors):
    terms = pa.array([list(vector) for vector in vectors], LONGS)
    weights = pa.array([list(vector.values()) for vector in vectors], LONGS)
    return pa.table({"id": np.arange(len(vectors)), "terms": terms, "weights": weights})


def brute_force_top_k(query_vectors, vectors, k, skip_own_id):
    for query_id, query in enumerate(query_vectors):
        ranked = sorted(
            (
                -sum(weight * vector.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, vector in enumerate(vectors)
            if vec_id != query_id or not skip_own_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@settings(max_examples=150)
@given(VECTORS, st.integers(1, 3), st.booleans())
def test_pruning_preserves_results_and_tie_breaking(vectors, k, skip_own_id):
    result = search_shard(
        to_arrow_table(vectors[:5]), to_arrow_table(vectors), k, skip_own_id
    )
    expected = brute_force_top_k(vectors[:5], vectors, k, skip_own_id)
    assert result.to_pylist() == [
        {"query_id": query_id, "id": vec_id, "score": score}
        for query_id, _, vec_id, score in expected
    ]


def test_long_posting_lists_of_low_weight_terms_are_not_fully_scanned():
    vectors = [
        {0: 1, 1: 2, 2: 1} | ({3: 50 + i} if i % 200 == 0 else {}) for i in range(4000)
    ]
    shard = ShardIndex(to_arrow_table(vectors))
    rows, _ = shard.top(np.arange(4), np.ones(4, np.int64), 3)
    assert rows.tolist() == [3800, 3600, 3400]
    assert shard.postings_read < 200


def test_raises_when_scores_would_overflow():
    large_weight_table = to_arrow_table([{0: 2**40}])
    with pytest.raises(OverflowError):
        search_shard(large_weight_table, large_weight_table, 1, False)


def test_results_merged_across_shards_and_blocks_match_brute_force(spark):
    rng = Random(1)
    vectors = [{term: rng.randint(-9, 9) for term in range(12)} for _ in range(200)]
    vectors += [vectors[0]] * 100
    vectors_df = spark.createDataFrame(to_arrow_table(vectors)).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    result_df = top_k(
        vectors_df.filter("id < 9"), vectors_df.union(vectors_df), 4, True, 2000, 50
    )
    assert_same_rows(result_df, brute_force_top_k(vectors[:9], vectors, 4, True))


def test_handles_null_empty_ragged_and_non_finite_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (None, [9.0]),
    ]
    rows += [(4, None), (5, [1.0, None]), (6, [NAN]), (7, [-INF])]
    vectors_df = quantise_vectors(
        create_literal_table(spark, rows, "vec_id long, embedding array<float>")
    )
    result_df = top_k(
        vectors_df.filter("id IN (0, 4)"), vectors_df, 5, skip_own_id=True
    )
    assert_same_rows(
        result_df, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256 * 256 - 256)]
    )
    assert top_k(vectors_df.limit(0), vectors_df, 5).isEmpty()
    assert top_k(vectors_df, vectors_df.limit(0), 5).isEmpty()


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.nearest_embeddings(spark, medium_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, medium_dir)
