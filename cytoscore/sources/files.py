"""Path, listing and JSON metadata helpers for Hadoop file systems (local, HDFS or object store)."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Join path segments with slashes, preserving a scheme such as ``hdfs://``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether ``path`` equals or is under ``folder``, comparing fully qualified paths."""
    qualified_path, qualified_folder = (
        file_system.makeQualified(hadoop_path).toString() + "/"
        for file_system, hadoop_path in (
            _resolve_hadoop_path(spark, path),
            _resolve_hadoop_path(spark, folder),
        )
    )
    return qualified_path.startswith(qualified_folder)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def write_note(spark: SparkSession, path: str, note: dict[str, Any]) -> None:
    """Atomically write a new JSON metadata file by renaming a temporary file."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    if file_system.exists(target_path):
        raise FileExistsError(f"{path} is already written")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(json.dumps(note, indent=2), "utf-8"))
    finally:
        stream.close()
    if not file_system.rename(temp_path, target_path):
        raise OSError(f"could not publish {path}")


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON file written by ``write_note``, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OwnedFolder:
    """A folder to be created by this run. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, name: str) -> None:
        self.path = join_path(parent, name)
        self._file_system, self._resolved = _resolve_hadoop_path(spark, self.path)
        if self._file_system.exists(self._resolved):
            raise FileExistsError(f"{self.path} was made by someone else")

    def remove_with_session(self) -> None:
        self._file_system.mkdirs(self._resolved)
        self._file_system.deleteOnExit(self._resolved)

    def remove(self) -> None:
        self._file_system.delete(self._resolved, True)
        self._file_system.cancelDeleteOnExit(self._resolved)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
