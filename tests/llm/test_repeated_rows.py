"""Heavily duplicated rows must not be skewed into a single partition. All texts are synthetic."""

from contextlib import ExitStack
from random import Random

import pytest
from pyspark.sql import functions as F

from cytoscore.llm.line_dedup import remove_repeated_chunks
from cytoscore.llm.suffix_dedup import remove_repeated_substrings
from cytoscore.sources.workspace import session_setting, materialize
from tests.llm.corpora import generate_text, make_text_df

LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def as_if_large(spark):
    with ExitStack() as stack:
        for key, value in LARGE_INPUT_CONF.items():
            stack.enter_context(session_setting(spark, key, value))
        yield


@pytest.mark.parametrize(
    "operator", [remove_repeated_chunks, remove_repeated_substrings]
)
def test_duplicate_rows_are_spread_across_partitions(spark, as_if_large, operator):
    rng = Random(5)
    texts = ["\n".join(generate_text(rng, 9) for _ in range(6)) for _ in range(100)]
    rows = [*enumerate(texts[1:]), *[(None, texts[0])] * 8000]
    cleaned_df = operator(materialize(make_text_df(spark, rows).repartition(8)))
    result = cleaned_df.select(
        "doc_id", "clean_text", F.spark_partition_id().alias("task")
    ).collect()
    duplicates = [row for row in result if row.doc_id is None]
    assert len(duplicates) == 8000 and len({row.clean_text for row in duplicates}) == 1
    assert len({row.task for row in duplicates}) > 1
