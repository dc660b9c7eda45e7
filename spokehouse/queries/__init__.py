"""Predefined queries. Each takes a SparkSession and an extract directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.queries import (
    access,
    curation,
    dashboard,
    data_quality,
    ingestion,
    models,
    runs,
    snapshots,
    streams,
    validation,
)

TOPICS = (
    ingestion,
    validation,
    curation,
    snapshots,
    runs,
    dashboard,
    access,
    data_quality,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in the topic modules), keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
