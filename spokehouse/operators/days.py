"""Helpers for building end-of-day snapshots from dated changes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.operators.frames import union_all


def load_days(raw_tables: Iterable[DataFrame]) -> list[date]:
    """Return the sorted distinct load dates of these tables. The collected list grows by at most one entry per day."""
    days = union_all(
        raw_df.selectExpr("to_date(_loaded_at) AS day") for raw_df in raw_tables
    )
    return sorted(row.day for row in days.distinct().collect())


def _date_literals(days: Sequence[date]) -> str:
    return ", ".join(f"DATE'{day}'" for day in days)


def explode_spans_by_day(
    spans: DataFrame, days: Sequence[date], first: str, until: str
) -> DataFrame:
    """Explode each span into one row per ``snapshot_date`` in ``days`` that falls within the span.

    ``first`` (inclusive) and ``until`` (exclusive) are SQL date expressions. A null ``until`` means open-ended.
    """
    start = f"greatest({first}, DATE'{min(days, default=date.max)}')"
    end = f"least({until} - 1, DATE'{max(days, default=date.min)}')"
    daily_df = spans.selectExpr(
        "*",
        f"explode(if({start} <= {end}, sequence({start}, {end}), NULL)) AS snapshot_date",
    )
    return daily_df.filter(f"snapshot_date IN ({_date_literals(days) or 'NULL'})")


def spans_to_deltas(
    spans: DataFrame, first: str, until: str, **measures: str
) -> DataFrame:
    """Convert each span into two deltas: its measures are added on date ``first`` and subtracted on date ``until``."""
    endpoints_sql = f"stack(2, {first}, 1, {until}, -1) AS (snapshot_date, _sign)"
    deltas = [
        f"_sign * bigint({measure}) AS {name}" for name, measure in measures.items()
    ]
    return (
        spans.selectExpr("*", endpoints_sql)
        .filter("snapshot_date IS NOT NULL")
        .selectExpr("snapshot_date", *deltas)
    )


def running_totals(deltas: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return each measure's cumulative sum up to and including each ``snapshot_date`` in ``days``.

    Deltas are pre-aggregated by day, so the unpartitioned window sees at most one row per calendar day.
    """
    measures = [column for column in deltas.columns if column != "snapshot_date"]
    dates_sql = f"CAST(array({_date_literals(days)}) AS ARRAY<DATE>)"
    dates_df = deltas.sparkSession.sql(
        f"SELECT explode({dates_sql}) AS snapshot_date, true AS _listed"
    )
    cumulative_window = Window.orderBy("snapshot_date")
    return (
        deltas.unionByName(dates_df, allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            expr("bool_or(_listed) AS _listed"),
            *[expr(f"coalesce(sum({m}), 0) AS {m}") for m in measures],
        )
        .withColumns(
            {measure: F.sum(measure).over(cumulative_window) for measure in measures}
        )
        .filter("_listed")
        .drop("_listed")
    )
