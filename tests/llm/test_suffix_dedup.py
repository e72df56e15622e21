from collections import Counter
from itertools import groupby, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cytoscore.llm import queries
from cytoscore.llm.kernels import anchors
from cytoscore.llm.kernels.batches import lengths_to_offsets, rebatch_by_group
from cytoscore.llm.kernels.polynomial import BASES
from cytoscore.llm.kernels.suffix_sort import Suffixes, build_suffix_array
from cytoscore.llm.kernels.words import text_bytes
from cytoscore.llm.suffix_dedup import remove_repeated_substrings
from cytoscore.sources.workspace import session_setting
from tests.compare import assert_matches_sql
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, make_text_df


def verify_against_window_counts(result_df, length):
    rows = result_df.collect()
    texts = [(row.text or "").encode() for row in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for row, text, doc_windows in zip(rows, texts, windows, strict=True):
        removed_mask = np.zeros(len(text), bool)
        for i, window in enumerate(doc_windows):
            removed_mask[i : i + length] |= counts[window] > 1
        n_spans = sum(is_removed for is_removed, _ in groupby(removed_mask))
        kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        actual = (
            row.n_bytes,
            row.n_removed,
            len(row.removed_spans),
            bytes(row.kept_bytes),
        )
        assert actual == (len(text), removed_mask.sum(), n_spans, kept_bytes)
    return rows


@given(
    st.lists(
        st.lists(st.text("ab", max_size=9), min_size=1, max_size=12),
        min_size=1,
        max_size=3,
    ),
    st.sampled_from([BASES, (1,), (1, BASES[0])]),
)
def test_suffix_order_is_exact_despite_hash_collisions(groups, bases):
    """Base 1 forces collisions because all anagrams hash to the same value."""
    strings = [string for group in groups for string in group]
    data, offsets = text_bytes(pa.array([*strings, "end"]))
    suffixes = Suffixes(data, offsets[:-2], np.diff(offsets)[:-1])
    order, lcp = build_suffix_array(
        suffixes, lengths_to_offsets([len(group) for group in groups]), bases
    )
    assert [strings[i] for i in order] == [
        string for group in groups for string in sorted(group)
    ]
    pairs = [pair for group in groups for pair in pairwise(["", *sorted(group)])]
    assert lcp.tolist() == [len(commonprefix(pair)) for pair in pairs]


def test_binary_search_on_hashes_finds_longest_common_extensions():
    data = np.frombuffer(b"abracadabra-abracadabrx" * 9, np.uint8)
    suffixes = Suffixes(data, np.arange(len(data)), len(data) - np.arange(len(data)))
    pairs = np.triu_indices(len(data))
    assert (
        suffixes.hashed_extension(BASES[0])(*pairs) == suffixes.exact_extension(*pairs)
    ).all()


def test_segments_are_independent_of_adjacent_texts_and_block_size(monkeypatch):
    def get_last_text_segments(*texts):
        data, offsets = text_bytes(pa.array(texts))
        (all_segments,) = anchors.find_segments(data, offsets, 40, 10)
        segments = all_segments.take(all_segments.row == len(texts) - 1)
        return np.array(
            [segments.first - offsets[-2], segments.n_windows, segments.anchor]
        ).tolist()

    text = generate_text(Random(4), 300)
    baseline = get_last_text_segments(text)
    monkeypatch.setattr(anchors, "WINDOWS_AT_ONCE", 97)
    assert (
        get_last_text_segments(generate_text(Random(5), 50), "", "short", text)
        == baseline
    )
    assert sum(baseline[1]) == len(text.encode()) - 39


def test_rebatching_never_splits_a_group():
    keys = [1, 2], [2], [], [2, 3]
    batches = [
        pa.record_batch({"key": pa.array(batch_keys, "int64")}) for batch_keys in keys
    ]
    rebatched_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_group(iter(batches), "key")
    ]
    assert rebatched_keys == [[1], [2, 2, 2], [3]]


@pytest.mark.parametrize("length, max_group", [(1, 512), (12, 512), (18, 2)])
def test_matches_brute_force_on_two_letter_alphabet(spark, length, max_group):
    rng = Random(length)
    texts = [
        "".join(rng.choices("aé", (3, 1), k=rng.randint(0, 90))) for _ in range(50)
    ]
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 40):
        docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
        verify_against_window_counts(
            remove_repeated_substrings(docs_df, length, max_group), length
        )


def test_enforces_minimum_match_length_with_null_or_duplicate_ids(spark):
    rng = Random(6)
    too_short, long_enough, repeated_in_doc, duplicate_text = (
        rng.randbytes(100).hex() for _ in range(4)
    )
    rows = [
        (1, f"<{too_short[:199]}>"),
        (1, f"[{too_short[:199]}]"),
        (None, f"<{long_enough}>"),
        (None, f"[{long_enough}]"),
        (2, f"{repeated_in_doc}{repeated_in_doc}|"),
        (3, duplicate_text),
        (3, duplicate_text),
        (4, "z" * 201),
        (5, "y" * 200),
    ]
    result = verify_against_window_counts(
        remove_repeated_substrings(make_text_df(spark, rows)), 200
    )
    assert sorted(row.n_removed for row in result) == [
        0,
        0,
        0,
        200,
        200,
        200,
        200,
        201,
        400,
    ]


def test_passage_shared_by_all_documents_is_split_into_bounded_groups(spark):
    rng = Random(7)
    passage = generate_text(rng, 60)
    line = generate_text(rng, 16)
    doc_parts = [
        [generate_text(rng, 30), passage, generate_text(rng, 30), line]
        for _ in range(60)
    ]
    docs_df = documents(spark, [" ".join(rng.sample(parts, 4)) for parts in doc_parts])
    verify_against_window_counts(remove_repeated_substrings(docs_df, max_group=8), 200)


def test_query_matches_reference_sql(spark, small_dir):
    result_df = queries.repeated_substrings(spark, small_dir)
    assert_matches_sql(result_df, queries.REPEATED_SUBSTRINGS_SQL, small_dir)
