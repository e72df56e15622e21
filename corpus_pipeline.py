"""Filter, deduplicate and decontaminate raw documents, then encode them as token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All
stages but the last preserve the input columns and update ``n_chars`` when the text changes.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytoscore.llm.decontamination import find_contamination
from cytoscore.llm.frames import column
from cytoscore.llm.language_id import identify_languages, train_language_model
from cytoscore.llm.line_dedup import remove_repeated_chunks
from cytoscore.llm.queries import is_held_out, read_corpus_table
from cytoscore.llm.sentence_pieces import encode_pieces, load_vocabulary
from cytoscore.llm.simhash import drop_near_duplicates
from cytoscore.sources.workspace import ScratchSpace


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    The model is trained on the documents' own labels. Without labels, no text is ambiguous.
    """
    model = train_language_model(docs.filter(~is_held_out()))
    scored_df = identify_languages(_alias_passthrough_columns(docs), model)
    has_language = (
        F.col("score") > 0 if model.languages else F.col("text").rlike(r"\p{L}")
    )
    return scored_df.filter(has_language & ~F.col("ambiguous")).select(
        *_restore_columns(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank."""
    cleaned_df = remove_repeated_chunks(_alias_passthrough_columns(docs))
    has_content = (F.col("n_removed_lines") == 0) | F.col("clean_text").rlike(r"\S")
    return cleaned_df.filter(has_content).select(*_restore_columns(docs, "clean_text"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged_df = find_contamination(
        _alias_passthrough_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select(
        *_restore_columns(docs, "clean_text")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``token_ids``, ``n_tokens`` and a ``round_trip`` flag."""
    return encode_pieces(docs, load_vocabulary())


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_text),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents`` in order, materializing each stage's output to Parquet."""
    scratch = ScratchSpace(spark, "corpus-pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.write(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="the new Parquet table for the result")
    arguments = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, arguments.data_dir).write.parquet(arguments.out)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Alias passthrough columns so that operator output columns cannot overwrite them."""
    return docs.toDF(
        *[_passthrough_alias(name, index) for index, name in enumerate(docs.columns)]
    )


def _passthrough_alias(name: str, index: int) -> str:
    return name if name in ("doc_id", "text", "n_chars") else f"column_{index}"


def _restore_columns(docs: DataFrame, text_column: str = "text") -> list[Column]:
    """Restore the original column names of ``docs``, taking the text from ``text_column``."""
    columns = {
        name: column(_passthrough_alias(name, index))
        for index, name in enumerate(docs.columns)
    }
    columns["text"] = F.col(text_column)
    if "n_chars" in columns:
        is_unchanged = F.col(text_column).eqNullSafe(F.col("text"))
        columns["n_chars"] = F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length(text_column)
        )
    return [expr.alias(name) for name, expr in columns.items()]


if __name__ == "__main__":
    main()
