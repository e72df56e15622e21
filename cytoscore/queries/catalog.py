"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cytoscore.queries import (
    evaluation,
    explanation,
    lifecycle,
    monitoring,
    profile,
    sampling,
    scoring,
    streams,
    tables,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    tables,
    profile,
    sampling,
    training,
    lifecycle,
    scoring,
    evaluation,
    explanation,
    monitoring,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name, in topic order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
