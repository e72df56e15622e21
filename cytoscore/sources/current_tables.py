"""Versioned output tables that remain readable while a job updates them."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cytoscore.sources.versions import Version, VersionedFolder
from cytoscore.sources.workspace import cached

# Number of versions to retain. An open snapshot stays readable until this many more are written.
RETENTION = 16
# A layer is compacted into the newer ones unless it has more than this many times their rows.
LAYER_RATIO = 2
LOOKUP_RANGES = 32
LAYER_AGE_COLUMN = "_age"


class SnapshotTable:
    """A Parquet table that is fully replaced on each write, for small, fixed-size results.

    The writer deletes its own files once none of the last ``retention`` versions references them.
    Files from earlier runs are never deleted.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: int = RETENTION
    ) -> None:
        self._spark = spark
        self._versions = VersionedFolder(spark, path)
        self._recent: deque[Version] = deque(maxlen=max(retention, 1))

    def exists(self) -> bool:
        return self._versions.current() is not None

    def read(self) -> DataFrame:
        (rows,) = self._read(self._current())
        return rows

    def replace(self, rows: DataFrame) -> None:
        self._publish(rows, size=0, older=[])

    def _current(self) -> Version:
        version = self._versions.current()
        if version is None:
            raise FileNotFoundError(
                f"no table has been written to {self._versions.root}"
            )
        return version

    def _read(self, version: Version, n_layers: int | None = None) -> list[DataFrame]:
        reader = self._spark.read.schema(StructType.fromJson(version.note["schema"]))
        layers = _get_layers(version)[:n_layers]
        return [reader.parquet(self._versions.path_of(number)) for number, _ in layers]

    def _publish(self, rows: DataFrame, **metadata: Any) -> None:
        metadata["schema"] = rows.schema.jsonValue()
        self._recent.append(self._versions.publish(rows.write.parquet, metadata))
        self._versions.remove_own_except(
            {n for version in self._recent for n, _ in _get_layers(version)}
        )


class KeyedTable(SnapshotTable):
    """A Parquet table with one current row per key. Null is treated as a regular key value.

    Data is stored in LSM-style layers, each over twice the size of the next newer one. An upsert
    adds a layer and compacts only the layers needed to maintain this invariant. Each row is thus
    rewritten a logarithmic number of times, and a full rewrite happens only once the number of
    changed rows is comparable to the table size.

    The latest row per key wins unless a custom ``merge`` function reduces each key's rows to one.
    Its input includes ``LAYER_AGE_COLUMN``, which is higher for older rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
        retention: int = RETENTION,
    ) -> None:
        super().__init__(spark, path, retention)
        self._key = list(key)
        self._merge = merge or self._newest

    def read(self) -> DataFrame:
        return self._merged(self._read(self._current()))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the non-null keys in ``keys_df``.

        The first key column must be numeric. Layers are sorted by key, so filtering on the ranges
        of the requested keys enables data skipping.
        """
        leading_key = F.col(self._key[0])
        min_key, max_key = keys_df.select(
            F.min(leading_key), F.max(leading_key)
        ).first()
        bucket = F.width_bucket(
            leading_key, F.lit(min_key), F.lit(max_key), LOOKUP_RANGES
        )
        ranges = (
            keys_df.groupBy(bucket)
            .agg(F.min(leading_key), F.max(leading_key))
            .collect()
        )
        in_range = reduce(
            or_, [leading_key.between(*bounds) for _, *bounds in ranges], F.lit(False)
        )
        layers = self._read(self._current())
        candidates_df = _union_layers_with_age(
            [layer.filter(in_range) for layer in layers]
        )
        return self._merge(candidates_df.join(keys_df, self._key, "left_semi"))

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata committed with the last upsert."""
        version = self._versions.current()
        return {} if version is None else version.note["progress"]

    def upsert(self, rows: DataFrame, progress: dict[str, Any] | None = None) -> None:
        """Upsert ``rows``, which must have unique keys, and commit ``progress`` with them."""
        current = self._versions.current()
        older_layers = _get_layers(current) if current else []
        n_compacted = 0
        with cached(rows):
            size = max(rows.count(), 1)
            while older_layers and older_layers[0][1] <= LAYER_RATIO * size:
                size, n_compacted = size + older_layers.pop(0)[1], n_compacted + 1
            layer = self._merged(
                [rows, *(self._read(current, n_compacted) if n_compacted else [])]
            )
            sorted_layer = layer.orderBy(*self._key)
            self._publish(
                sorted_layer, size=size, older=older_layers, progress=progress or {}
            )

    def _merged(self, layers: Sequence[DataFrame]) -> DataFrame:
        return (
            layers[0]
            if len(layers) == 1
            else self._merge(_union_layers_with_age(layers))
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(LAYER_AGE_COLUMN)
        )
        return (
            rows.withColumn("_place", row_number)
            .filter("_place = 1")
            .drop(LAYER_AGE_COLUMN, "_place")
        )


def _get_layers(version: Version) -> list[Sequence[int]]:
    """Return (version number, input row count) for each layer of a version, newest first."""
    return [(version.number, version.note["size"]), *version.note["older"]]


def _union_layers_with_age(layers_newest_first: Sequence[DataFrame]) -> DataFrame:
    tagged_layers = [
        layer.withColumn(LAYER_AGE_COLUMN, F.lit(age))
        for age, layer in enumerate(layers_newest_first)
    ]
    return reduce(DataFrame.unionByName, tagged_layers)
