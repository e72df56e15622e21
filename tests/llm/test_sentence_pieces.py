import os
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cytoscore.llm import queries
from cytoscore.llm.kernels.piece_viterbi import PieceDecoder, PieceEncoder, Vocabulary
from cytoscore.llm.sentence_pieces import (
    DEFAULT_MODEL,
    decode_pieces,
    encode_pieces,
    load_vocabulary,
)
from cytoscore.sources.tables import create_literal_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    read_sorted_rows,
)

FRAGMENTS = (
    "the",
    "ing",
    " ",
    "  ",
    "a",
    "aa",
    "==",
    "\n",
    "é",
    "梦",
    "😀",
    "<s>",
    "▁",
    "er",
    "1",
)
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
PIECES = ("a", "b", "c", "ab", "bc", "abc", "ca", "bb", "abab", "cab", "aa")


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return PieceEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def make_unigram_vocabulary(rng):
    ids = {piece: token_id for token_id, piece in enumerate(PIECES, 1)}
    return Vocabulary(
        ids, {piece: -rng.uniform(1, 5) for piece in ids}, str, len(ids) + 1
    )


@settings(max_examples=150)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_ids_match_sentencepiece(encoder, library, texts):
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts, num_threads=1)


def test_long_runs_without_word_boundaries_match_sentencepiece(encoder, library):
    rng = Random(1)
    texts = ["a" * 1001, " " * 333 + "x", "".join(rng.choices("etaoin", k=3000))]
    assert encoder(pa.array(texts)).to_pylist() == library.encode(texts, num_threads=1)


@pytest.mark.parametrize("length", [1, 9, 64, 200])
def test_unigram_encoding_finds_most_likely_segmentation(length):
    rng = Random(length)
    vocabulary = make_unigram_vocabulary(rng)
    texts = ["".join(rng.choices("abc", (5, 5, 1), k=length)) for _ in range(20)]
    texts.append("ab" * length)
    for text, ids in zip(
        texts, PieceEncoder(vocabulary)(pa.array(texts)).to_pylist(), strict=True
    ):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            candidates = filter(text[:end].endswith, PIECES)
            best_scores.append(
                max(
                    best_scores[-len(piece)] + vocabulary.scores[piece]
                    for piece in candidates
                )
            )
        pieces = [PIECES[token_id - 1] for token_id in ids]
        assert "".join(pieces) == text
        assert sum(map(vocabulary.scores.get, pieces)) == pytest.approx(best_scores[-1])


def test_consecutive_unknown_characters_become_one_token_without_byte_fallback():
    vocabulary = make_unigram_vocabulary(Random(2))
    ids = PieceEncoder(vocabulary)(pa.array(["axyb?", "!"]))
    assert ids.to_pylist() == [[1, 0, 2, 0], [0]]
    assert PieceDecoder(vocabulary)(ids) == ["a ⁇ b ⁇ ", " ⁇ "]


def test_text_round_trips_unless_it_contains_the_whitespace_marker(spark, vocabulary):
    encoded_df = encode_pieces(
        documents(spark, [*EDGE_CASE_TEXTS, "  two  ", "a▁b"]), vocabulary
    )
    *rows, lossy_row = collect_sorted(decode_pieces(encoded_df, vocabulary))
    assert all(row.round_trip and row.decoded_text == row.text for row in rows)
    assert [(row.token_ids, row.n_tokens) for row in rows[:2]] == [(None, 0), ([], 0)]
    assert (lossy_row.round_trip, lossy_row.decoded_text) == (False, "a b")


def test_decode_skips_invalid_ids_and_replaces_malformed_utf8(spark, vocabulary):
    token_id = vocabulary.ids["▁the"]
    rows = [
        (0, [1, token_id, None, -5, 2**40, token_id, 2]),
        (1, [vocabulary.byte_ids[0xC3]]),
    ]
    tokens_df = create_literal_table(spark, rows, "id int, token_ids array<long>")
    decoded_df = decode_pieces(tokens_df, vocabulary)
    assert [row.decoded_text for row in collect_sorted(decoded_df)] == ["the the", "�"]


def test_query_matches_sentencepiece(spark, medium_dir, library):
    texts = [row["text"] for row in read_sorted_rows(medium_dir, "documents")]
    result = queries.sentence_piece_ids(spark, medium_dir).toArrow().sort_by("doc_id")
    assert result["token_ids"].to_pylist() == library.encode(texts)
    assert all(result["round_trip"].to_pylist())
