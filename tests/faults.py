"""Fault injection helpers that fail a job at a critical point or simulate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from types import ModuleType
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from cytoscore.sources import files

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_before(module: ModuleType, name: str, call_no: int = 1) -> Iterator[None]:
    """Make the nth call to a function fail, and assert that the block raises the injected error."""
    original_func = getattr(module, name)
    call_counter = count(1)

    def fail_or_call(*args: object) -> object:
        if next(call_counter) == call_no:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original_func(*args)

    with patch.object(module, name, fail_or_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield


def fail_before_metadata_write(call_no: int = 1) -> AbstractContextManager[None]:
    """Inject a failure after the data is written but before the metadata write that commits it."""
    return stopping_before(files, "write_note", call_no)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all cached blocks and shuffle outputs, as if every executor had been replaced."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
