from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cytoscore.llm import queries
from cytoscore.llm.kernels.output_codes import (
    LanguageModel,
    build_codebook,
    minimum_distance,
)
from cytoscore.llm.language_id import identify_languages, train_language_model
from cytoscore.sources.tables import create_literal_table
from tests.llm.corpora import documents, collect_sorted, generate_text, read_sorted_rows


def generate_synthetic_languages(count):
    """Generate languages that share an alphabet and differ only in their syllables."""
    rng = Random(count)
    return {
        f"l{i:02}": ["".join(rng.choices("aeioukmnrstü", k=3)) for _ in range(15)]
        for i in range(count)
    }


def fitted(languages):
    rng = Random(0)
    labels = list(languages) * 200
    texts = [
        generate_text(rng, rng.randint(1, 12), languages[label]) for label in labels
    ]
    return LanguageModel.fit(texts, labels)


def identify(model, texts):
    return list(zip(*model.identify(pa.array(texts, pa.string()), 0.2), strict=True))


@pytest.mark.parametrize(
    "count, distance", [(2, 1), (4, 4), (6, 16), (20, 10), (100, 12)]
)
def test_codebook_meets_minimum_hamming_distance(count, distance):
    assert minimum_distance(build_codebook(count)) >= distance
    assert (np.ptp(build_codebook(count), axis=0) == 2).all()


def test_decode_corrects_single_bit_errors():
    model = fitted(generate_synthetic_languages(4))
    for language_index, codeword in enumerate(model.code):
        one_bit_flipped = 3.0 * codeword * (1 - 2 * np.eye(len(codeword)))
        assert (model.decode(one_bit_flipped).argmax(axis=1) == language_index).all()


@pytest.mark.parametrize("count", [2, 12])
def test_identifies_language_of_unseen_texts(count):
    languages = generate_synthetic_languages(count)
    rng = Random(1)
    texts = [
        generate_text(rng, 15, syllables).upper() for syllables in languages.values()
    ]
    predictions = identify(fitted(languages), texts)
    assert [name for name, *_ in predictions] == list(languages)
    assert all(score > 0.9 and not ambiguous for _, score, _, ambiguous in predictions)


def test_scores_full_text_and_flags_mixed_languages_as_ambiguous():
    languages = generate_synthetic_languages(3)
    rng = Random(2)
    model = fitted(languages)
    first_text, second_text = (
        generate_text(rng, 20_000, languages[name]) for name in ("l00", "l01")
    )
    assert identify(model, [f"{first_text[:40_000]} {second_text}"])[0][0] == "l01"
    mixed_texts = [
        f"{first_text[:size]} {second_text[: 2000 - size]}"
        for size in range(700, 1300, 10)
    ]
    ambiguous_pairs = [
        {best, runner_up}
        for best, _, runner_up, ambiguous in identify(model, mixed_texts)
        if ambiguous
    ]
    assert {"l00", "l01"} in ambiguous_pairs


def test_handles_texts_without_letters_and_single_language_or_empty_models(spark):
    train_rows = [
        ("ka lo", "one"),
        ("ka lo", "one"),
        ("123", "two"),
        (None, "two"),
        ("mi", None),
    ]
    train_df = create_literal_table(spark, train_rows, "text string, lang string")
    docs_df = documents(spark, [None, "", "12 ?! ²", "梦"])
    undetermined = ("und", 0.0, None, False)
    single_language_rows = collect_sorted(
        identify_languages(docs_df, train_language_model(train_df))
    )
    assert [row[2:] for row in single_language_rows] == [undetermined] * 3 + [
        ("one", 1.0, None, False)
    ]
    empty_model_rows = collect_sorted(
        identify_languages(docs_df, train_language_model(train_df.limit(0)))
    )
    assert [row[2:] for row in empty_model_rows] == [undetermined] * 4


def test_training_sample_is_independent_of_partitioning_and_ids(spark, medium_dir):
    docs_df = queries.read_corpus_table(spark, medium_dir, "documents")
    baseline_model, repartitioned_model = (
        train_language_model(df, sample_rows=80)
        for df in (docs_df, docs_df.select("lang", "text").repartition(5))
    )
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = [row["lang"] for row in read_sorted_rows(medium_dir, "documents")]
    rows = collect_sorted(queries.document_languages(spark, medium_dir))
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    pairs = zip(rows, labels, strict=True)
    assert (
        np.mean([row.lang_pred == label for row, label in pairs if row.held_out])
        >= 0.99
    )
