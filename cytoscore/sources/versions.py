"""Atomically replace a folder's contents so that readers never see missing or partial data."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from cytoscore.sources import files

METADATA_FILE = "_version.json"


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    note: dict[str, Any]


class VersionedFolder:
    """A single-writer folder of numbered versions, each committed by writing its metadata file.

    Nothing is overwritten, so an interrupted write always leaves the previous version usable.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root)
        self._own: dict[int, files.OwnedFolder] = {}

    def publish(
        self, write: Callable[[str], object], metadata: dict[str, Any]
    ) -> Version:
        """Call ``write`` with a new subfolder path, then commit it as the current version."""
        number = self._highest_begun() + 1
        folder = self._own[number] = files.OwnedFolder(
            self.spark, self.root, _format_version_name(number)
        )
        write(folder.path)
        files.write_note(
            self.spark, files.join_path(folder.path, METADATA_FILE), metadata
        )
        return Version(number, folder.path, metadata)

    def get(self, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        path = self.path_of(number)
        metadata = files.read_metadata(self.spark, files.join_path(path, METADATA_FILE))
        return None if metadata is None else Version(number, path, metadata)

    def current(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(
            filter(None, map(self.get, range(self._highest_begun(), 0, -1))), None
        )

    def path_of(self, number: int) -> str:
        return files.join_path(self.root, _format_version_name(number))

    def remove_own_except(self, retained_versions: Collection[int]) -> None:
        """Delete the versions published by this instance, except ``retained_versions``."""
        for number in self._own.keys() - retained_versions:
            self._own.pop(number).remove()

    def _highest_begun(self) -> int:
        """Return the highest version number, including uncommitted versions.

        The writer tracks it in memory. Readers list the folder, which the writer may have changed.
        """
        if self._own:
            return max(self._own)
        names = files.list_names(self.spark, self.root)
        return max(
            (int(name[1:]) for name in names if re.fullmatch(r"v\d+", name)), default=0
        )


def _format_version_name(number: int) -> str:
    return f"v{number:06d}"
