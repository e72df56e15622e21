"""Identify each document's language with error-correcting output codes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cytoscore.llm.frames import (
    apply_kernel,
    hash_to_unit_interval,
    column,
    as_valid_utf8,
)
from cytoscore.llm.kernels.output_codes import LanguageModel

SAMPLE_ROWS = 4000
MAX_LANGUAGES = 500
PASSAGE_WORDS = (1, 2, 3, 5, 8, 13, 21)
MAX_PASSAGE_CHARS = 300


def train_language_model(
    labelled_docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Assign each language a codeword and fit one binary n-gram classifier per bit.

    Samples at most ``sample_rows`` distinct texts by text hash, stratified equally by language
    (at least one each). Each text yields seven passages of 1 to 21 words at pseudo-random
    offsets, so the classifiers also learn to handle short texts.

    Rows with a null label or no letters are ignored. If no rows remain, the model has no
    languages. More than 500 distinct labels suggests the wrong column and raises ``ValueError``.
    """
    labelled_df = labelled_docs.select(
        column(label_column).cast("string").alias("label"),
        as_valid_utf8(text_column).alias("text"),
    ).dropna()
    n_texts = F.greatest(F.approx_count_distinct("text"), F.lit(1))
    label_counts = (
        labelled_df.groupBy("label").agg(n_texts).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} holds more than {MAX_LANGUAGES} different languages"
        )
    if not label_counts:
        return LanguageModel.fit([], [])

    quota = max(1, sample_rows // len(label_counts))
    fractions = F.create_map(
        *[F.lit(x) for label, n in label_counts for x in (label, (2 * quota + 20) / n)]
    )
    sample_window = Window.partitionBy("label").orderBy(
        hash_to_unit_interval(F.col("text")), "text"
    )
    sample_df = (
        labelled_df.filter(
            hash_to_unit_interval(F.col("text")) < fractions[F.col("label")]
        )
        .distinct()
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= quota)
    )
    passages = sorted(_extract_passages(sample_df).collect())
    return LanguageModel.fit(
        [row.passage for row in passages], [row.label for row in passages]
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_lead: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Predict a codeword from each document's full text and decode it to the nearest language.

    Adds ``lang_pred``, its ``score`` from 0 to 1, ``runner_up`` and ``ambiguous``, replacing any
    columns with those names. ``ambiguous`` is true when the margin over the runner-up is below
    ``min_lead``. Exact ties resolve to the language that sorts first and are marked ambiguous.

    Predicts 'und' with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently, without a shuffle, and none are dropped.
    """
    ddl = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return apply_kernel(
        docs,
        partial(model.identify, min_lead=min_lead),
        ddl,
        as_valid_utf8(text_column),
    )


def _extract_passages(sample_df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all("text", F.lit(r"\p{L}+"), 0)
    tokenized_df = sample_df.select(
        "label", F.xxhash64("text").alias("seed"), words.alias("words")
    )
    passages = []
    for n_words in PASSAGE_WORDS:
        n_starts = F.greatest(F.size("words") - n_words + 1, F.lit(1))
        start = F.pmod(F.xxhash64("seed", F.lit(n_words)), n_starts).cast("int") + 1
        passage = F.array_join(F.slice("words", start, n_words), " ")
        passages.append(F.substring(passage, 1, MAX_PASSAGE_CHARS))
    passages_df = tokenized_df.select(
        "label", F.explode(F.array(*passages)).alias("passage")
    )
    return passages_df.filter(F.col("passage") != "")
