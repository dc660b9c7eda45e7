"""Parquet writer that collects write metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_with_metrics(
    df: DataFrame,
    path: str,
    metric_exprs: Mapping[str, str],
    columns: Sequence[str] = ("*",),
    partition_by: Sequence[str] = (),
) -> dict[str, Any]:
    """Write ``columns`` to a new folder and return the row count (``rows``) and each aggregate in ``metric_exprs``.

    Metrics are observed in the write stage, so there is no second pass and retried tasks are counted only once.
    """
    observation = Observation()
    aggregates = [
        F.expr(f"{expr} AS `{name}`")
        for name, expr in {"rows": "count(*)", **metric_exprs}.items()
    ]
    df.observe(observation, *aggregates).selectExpr(*columns).write.partitionBy(
        *partition_by
    ).parquet(path)
    return observation.get
