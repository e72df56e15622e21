"""Persist intermediate results to survive executor loss, and run independent steps concurrently."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from itertools import count
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cytoscore.sources import files

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

ROWS_PER_SHUFFLE_PARTITION = 250_000


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder. A cluster has to name one.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="cytoscore-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def make_unique_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return files.join_path(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ScratchSpace:
    """Intermediate Parquet tables in a dedicated subfolder of the shared folder.

    Unlike checkpoints, these tables are compressed, support column pruning and give the planner
    size statistics. The folder is deleted on exiting a ``with`` block, or when the session ends.
    """

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = files.OwnedFolder(
            spark, get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}"
        )
        self._folder.remove_with_session()
        self._numbers = count()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return an unused table path in the scratch folder."""
        return files.join_path(self._folder.path, f"table-{next(self._numbers)}")

    def write(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet, clean up upstream shuffle files and read the table back."""
        path = self.new_path()
        with session_setting(self._spark, SHUFFLE_CLEANUP_KEY, "true"):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a scratch table that is deleted when the session ends.

    Use this instead of ``checkpoint_rows`` for results that grow with the input.
    """
    return ScratchSpace(rows.sparkSession, "result").write(rows)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def scale_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily raise the shuffle partition count if it is too low for ``n_rows``."""
    required_partitions = math.ceil(n_rows / ROWS_PER_SHUFFLE_PARTITION)
    if required_partitions <= int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)):
        return nullcontext()
    return session_setting(spark, SHUFFLE_PARTITIONS_KEY, required_partitions)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for a block that reads them repeatedly. Lost partitions are recomputed.

    To use a result after the block without rereading the source, write it or call
    ``checkpoint_rows`` inside the block. An already cached DataFrame stays cached.
    """
    level = rows.storageLevel
    if level.useMemory or level.useDisk:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that their tasks can use idle executor slots."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
