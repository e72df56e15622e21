from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cytoscore.llm.decontamination import find_contamination
from cytoscore.llm.queries import read_corpus_table
from cytoscore.sources.tables import create_literal_table
from cytoscore.sources.workspace import materialize
from tests.llm.corpora import generate_text, make_text_df

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
OTHER_SYLLABLES = ("ghe", "vy", "xor", "qua", "fif", "jet", "chy")


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Build a synthetic corpus. Ids below 100 are retained; stage N should drop ids N00 to N99."""
    rng = Random(1)
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    item_text = generate_text(rng, 20)
    single_line = generate_text(rng, 3000)
    long_text = generate_text(rng, 900)
    make_text_df(spark, [(1, item_text)], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    texts = {
        doc_id: "\n".join(generate_text(rng, 12) for _ in range(9))
        for doc_id in range(20)
    }
    other_lang_texts = {
        doc_id: generate_text(rng, 60, OTHER_SYLLABLES) for doc_id in range(20, 40)
    }
    texts |= other_lang_texts | {
        40: single_line,
        41: f"{long_text} {item_text}",
        None: generate_text(rng, 70),
    }
    texts |= {100: None, 101: "", 102: "12 ?!", 200: texts[3], 300: f"{single_line} ka"}
    texts |= {400: f"{generate_text(rng, 50)} {item_text.title().replace('Ö', 'ö')}"}
    rows = [
        (
            doc_id,
            text,
            "yy" if doc_id in other_lang_texts else "xx",
            None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    docs_df = create_literal_table(spark, rows + rows[:2], DOCUMENTS).coalesce(2)
    extra_columns = {
        name: F.lit("extra")
        for name in ("score", "clean_text", "contaminated", "key", "a.b")
    }
    return docs_df.withColumns(extra_columns), data_dir, texts | {41: f"{long_text} "}


def test_each_stage_drops_expected_ids_and_preserves_clean_documents(spark, planted):
    docs_df, data_dir, texts = planted
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        result_df = materialize(stage(spark, docs_df, data_dir))
        assert result_df.dtypes == docs_df.dtypes
        dropped_ids = texts.keys() - {row.doc_id for row in result_df.collect()}
        assert dropped_ids == {
            doc_id for doc_id in texts if 1 <= (doc_id or 0) // 100 <= stage_number
        }
        docs_df = result_df
    rows = corpus_pipeline.encode(spark, docs_df, data_dir).collect()
    assert len(rows) == len(texts) - len(dropped_ids)
    for row in rows:
        assert (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        assert row.round_trip and row.score == row.clean_text == row["a.b"] == "extra"


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, planted
):
    docs_df, data_dir, _ = planted
    unlabelled_df = docs_df.withColumn("lang", F.lit(None).cast("string"))
    filtered_df = corpus_pipeline.keep_clear_languages(spark, unlabelled_df, data_dir)
    assert filtered_df.count() == docs_df.count() - 3


def test_all_stages_handle_empty_input(spark, planted):
    docs_df, data_dir, _ = planted
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs_df.limit(0), data_dir).collect() == []


def test_full_pipeline_removes_duplicates_and_contamination(spark, small_dir):
    result_df = corpus_pipeline.run(spark, small_dir)
    benchmark_df = read_corpus_table(spark, small_dir, "benchmark")
    rows = find_contamination(result_df.drop("token_ids"), benchmark_df).collect()
    assert len({row.text for row in rows}) == len(rows)
    assert len(rows) > 0.8 * read_corpus_table(spark, small_dir, "documents").count()
    assert all(row.round_trip and row.n_hit == 0 for row in rows)
