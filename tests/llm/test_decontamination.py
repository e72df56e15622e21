import math
import re
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cytoscore.llm import queries
from cytoscore.llm.decontamination import find_contamination
from cytoscore.llm.kernels.suffix_automaton import BenchmarkMatcher, SuffixAutomaton
from cytoscore.sources.workspace import ScratchSpace
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    make_text_df,
)

SHORT_TEXTS = st.lists(st.sampled_from(["a", "B", "b", "é", "7"]), max_size=14).map(
    ", ".join
)
SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=9), max_size=4)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window, coverage=1.0):
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, tokenize_words(item_text)) for key, item_text in items
    ):
        width = min(window, math.ceil(coverage * len(item_words)))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in range(len(words) if item_words else 0):
            if words[start : start + width] in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(str(key) for key in matched_ids - {None}),
    )


@given(SEQUENCES, st.lists(st.integers(0, 2), max_size=20))
def test_automaton_tracks_longest_match(sequences, words):
    sequences = [*sequences, [0], [1], [2]]
    joined = b"|".join(map(bytes, sequences))
    expected_lengths = [
        max(end - start for start in range(end) if bytes(words[start:end]) in joined)
        for end in range(1, len(words) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.walk(words)] == expected_lengths
    assert len(automaton.link) <= 2 * sum(map(len, sequences))


@settings(max_examples=200)
@given(
    st.lists(SHORT_TEXTS, max_size=4),
    st.lists(SHORT_TEXTS, min_size=1, max_size=4),
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
def test_hits_match_brute_force(item_texts, texts, window, coverage):
    items = [(str(i), text) for i, text in enumerate(item_texts)]
    matcher = BenchmarkMatcher(items, window, coverage)
    n_words, n_hit, _, matched_ids, _, _ = matcher(
        pa.array(texts), pa.nulls(len(texts))
    )
    expected = [
        brute_force_contamination(text, items, window, coverage) for text in texts
    ]
    assert list(zip(n_words, n_hit, matched_ids, strict=True)) == expected


def test_removes_matched_spans_and_flags_five_percent_overlap(spark):
    benchmark_df = make_text_df(
        spark, [(10, "Red fox"), (9, "fox, RUNS"), (8, None), (7, "...")], "item_id"
    )
    texts = [
        "é red-FOX runs! Away",
        "red fox " + "w " * 38,
        "red fox " + "w " * 39,
        None,
    ]
    rows = collect_sorted(find_contamination(documents(spark, texts), benchmark_df))
    assert rows[0][2:] == (5, 3, 2, ["10", "9"], [(1, 4)], "é ! Away", True)
    assert [row.contaminated for row in rows[1:]] == [True, False, False]
    assert rows[3][2:] == (0, 0, 0, [], [], None, False)


@pytest.mark.parametrize("shard_bytes", [10**6, 500])
def test_hits_are_independent_of_shard_count(spark, shard_bytes):
    rng = Random(1)
    items = [
        (item_id, generate_text(rng, 20)) for item_id in (1, 2, 2, 30, None, 4, 5, 6)
    ] + [(7, "tur do")]
    passages = [text[rng.randrange(40) :] for _, text in items]
    texts = [
        " ".join([*rng.sample(passages, 3), generate_text(rng, 9)]) for _ in range(12)
    ]
    input_rows = [
        (i % 10 or None, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ] * 2
    result_rows = find_contamination(
        make_text_df(spark, input_rows),
        make_text_df(spark, items, "item_id"),
        shard_bytes=shard_bytes,
    ).collect()
    assert len(result_rows) == len(input_rows)
    for row in result_rows:
        assert (row.n_words, row.n_hit, row["items"]) == brute_force_contamination(
            row.text, items, 13
        )
        assert len(tokenize_words(row.clean_text)) == row.n_words - row.n_hit


def test_multi_shard_passes_use_no_joins(spark, monkeypatch, final_plan):
    plans, original_write = [], ScratchSpace.write

    def capture_plan_and_write(scratch, df):
        plans.append(final_plan(df))
        return original_write(scratch, df)

    monkeypatch.setattr(ScratchSpace, "write", capture_plan_and_write)
    benchmark_df = make_text_df(
        spark, enumerate(["a b c", "b c d", "c d e", "g h i"]), "item_id"
    )
    result_df = find_contamination(
        documents(spark, ["a b c d e f g h i"]), benchmark_df, shard_bytes=5
    )
    assert result_df.select("hit_spans", "clean_text").collect() == [
        ([(0, 5), (6, 9)], " f ")
    ]
    assert len(plans) >= 3 and not any("Join" in plan for plan in plans)


def test_empty_benchmark_produces_no_hits(spark):
    (row,) = find_contamination(
        documents(spark, ["a b"]), make_text_df(spark, [], "item_id")
    ).collect()
    assert (row.n_words, row.n_hit, row.clean_text) == (2, 0, "a b")


def test_query_matches_reference_sql_without_shuffle(spark, medium_dir, final_plan):
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert_matches_sql(result_df, queries.BENCHMARK_CONTAMINATION_SQL, medium_dir)
    plan = final_plan(result_df.filter("contaminated"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
