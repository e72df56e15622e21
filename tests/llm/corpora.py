"""Helpers for building test documents. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession

from cytoscore.sources.tables import create_literal_table

SYLLABLES = ("ka", "lo", "mi", "nes", "tur", "pé", "zu", "bri", "do", "wan", "ö", "shi")
EDGE_CASE_TEXTS = (None, "", " \n\t\n", "x", "?!", "\0", "😀 梦 ß\r\n", "a" * 3000)


def generate_text(
    rng: Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of texts with sequential ids from 0, coalesced to three partitions."""
    return make_text_df(spark, enumerate(texts))


def make_text_df(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    return create_literal_table(spark, rows, f"{id_column} long, text string").coalesce(
        3
    )


def collect_sorted(df: DataFrame) -> list[Row]:
    """Collect the rows and sort them by the first column."""
    return sorted(df.collect(), key=lambda row: row[0])


def read_sorted_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()
