"""Start streaming queries with their checkpoint, trigger and state store, and append batches."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cytoscore.sources.current_tables import RETENTION
from cytoscore.sources.files import exists, join_path
from cytoscore.sources.tables import write_table
from cytoscore.sources.workspace import session_setting

CHECKPOINT_FOLDER = "_checkpoint"
MAX_PARTITIONS = 2**31 - 1

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval, micro-batch size and snapshot retention for a streaming query.

    Without an ``interval`` (e.g. '1 minute'), the query processes the available data and stops.
    ``files_per_batch`` caps each micro-batch, which bounds the work replayed after a restart.
    A snapshot of a versioned output table stays readable for ``retention`` batches.
    """

    interval: str | None = None
    files_per_batch: int = 1000
    retention: int = RETENTION


AVAILABLE_NOW = TriggerConfig()


def start_stream(
    rows: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out_dir: str,
    output_mode: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Start a streaming query that stores its checkpoint alongside its output in ``out_dir``.

    Spark replays the uncommitted batch on restart, so ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )

    def write_unordered(batch_df: DataFrame, batch_id: int) -> None:
        # A batch's output ordering may reference dropped columns, which makes cached reads fail.
        # Coalescing without reducing the partition count clears the ordering and moves no data.
        write_batch(batch_df.coalesce(MAX_PARTITIONS), batch_id)

    writer = (
        rows.writeStream.foreachBatch(write_unordered)
        .outputMode(output_mode)
        .option("checkpointLocation", join_path(out_dir, CHECKPOINT_FOLDER))
        .trigger(**trigger)
    )
    # Temporarily apply defaults for unset configs. The query copies them when it starts.
    with ExitStack() as stack:
        for key, value in STATE_STORE_DEFAULTS.items():
            if rows.sparkSession.conf.get(key, None) is None:
                stack.enter_context(session_setting(rows.sparkSession, key, value))
        return writer.start()


def append_batch(rows: DataFrame, out_dir: str, name: str, batch_id: int) -> None:
    """Append a partition to the named table. A replayed batch overwrites its own partition."""
    write_table(rows, join_path(out_dir, name), f"batch_id={batch_id}")


def has_batch(spark: SparkSession, out_dir: str, name: str, batch_id: int) -> bool:
    """Return whether ``append_batch`` has committed the partition for ``batch_id``."""
    return exists(spark, join_path(out_dir, name, f"batch_id={batch_id}", "_SUCCESS"))


def read_appended(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read all ``append_batch`` partitions, merging schemas since columns may vary by model."""
    return spark.read.parquet(join_path(out_dir, name), mergeSchema=True).drop(
        "batch_id"
    )
