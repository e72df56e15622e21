from itertools import pairwise
from random import Random

import pytest
from xxhash import xxh64_intdigest

from cytoscore.llm import queries
from cytoscore.llm.line_dedup import remove_repeated_chunks
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    generate_text,
    read_sorted_rows,
    make_text_df,
)


def split_into_chunks(text, window, radius):
    lines = (text or "").split("\n")
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = []
    for i in range(len(lines)):
        value = 2**63  # Flip the sign bit to match signed integer ordering.
        for shift, line_hash in enumerate(hashes[max(0, i - window + 1) : i + 1][::-1]):
            value ^= (line_hash << shift | line_hash >> 64 - shift) % 2**64
        rolling_hashes.append(value)
    boundaries = [
        i + 1
        for i in range(radius, len(lines) - radius - 1)
        if rolling_hashes[i]
        < min(rolling_hashes[i - radius : i] + rolling_hashes[i + 1 : i + radius + 1])
    ]
    return [
        tuple(lines[start:end]) for start, end in pairwise([0, *boundaries, len(lines)])
    ]


def brute_force_line_dedup(texts, window=2, radius=1):
    seen, cleaned_texts = set(), []
    for text in texts:
        retained_lines = []
        for chunk in split_into_chunks(text, window, radius):
            if chunk not in seen or sum(bool(line.strip()) for line in chunk) < 2:
                retained_lines += chunk
            seen.add(chunk)
        cleaned_texts.append(text and "\n".join(retained_lines))
    return cleaned_texts


@pytest.mark.parametrize("window, radius", [(2, 1), (1, 1), (3, 2)])
def test_keeps_only_first_occurrence_of_each_chunk(spark, window, radius):
    rng = Random(2)
    line_pool = ["", " ", "a", "b\r", "é c"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 25))) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *texts[:5]]
    rows = collect_sorted(
        remove_repeated_chunks(documents(spark, texts), window, radius)
    )
    assert [row.clean_text for row in rows] == brute_force_line_dedup(
        texts, window, radius
    )
    for row in rows:
        assert row.n_removed_lines == sum(
            end - start for start, end in row.removed_chunks
        )


def test_removes_duplicate_passage_at_any_line_offset(spark):
    rng = Random(3)
    passage = [generate_text(rng, 6) for _ in range(40)]
    unique_lines = [
        [generate_text(rng, 6) for _ in range(offset)] for offset in range(8)
    ]
    texts = ["\n".join([*lines, *passage, *lines[::-1]]) for lines in unique_lines]
    first_row, *later_rows = collect_sorted(
        remove_repeated_chunks(documents(spark, texts))
    )
    assert first_row.clean_text == first_row.text
    for row, lines in zip(later_rows, unique_lines[1:], strict=True):
        retained_lines = set(row.clean_text.split("\n"))
        assert retained_lines >= set(lines) and not retained_lines & set(passage[8:-8])


def test_identical_rows_count_as_one_occurrence_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb"),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\nd"),
        (6, "a\nb"),
        (None, "e\nf"),
    ]
    actual = (
        remove_repeated_chunks(make_text_df(spark, rows))
        .select("doc_id", "clean_text")
        .collect()
    )
    expected = [
        (None, ""),
        (5, "a\nb"),
        (5, "a\nb"),
        (5, "c\nd"),
        (6, ""),
        (None, "e\nf"),
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_long_document_takes_linear_time_with_downstream_filter(spark):
    text = "\n".join(str(i % 50_000) for i in range(100_000))
    cleaned_df = remove_repeated_chunks(documents(spark, [text])).filter(
        "clean_text > ''"
    )
    assert 49_980 < cleaned_df.first().n_removed_lines <= 50_000


def test_query_matches_brute_force_for_all_documents(spark, medium_dir):
    texts = [row["text"] for row in read_sorted_rows(medium_dir, "documents")]
    actual = [
        row.clean_text
        for row in collect_sorted(queries.repeated_line_chunks(spark, medium_dir))
    ]
    assert actual == brute_force_line_dedup(texts) != texts
