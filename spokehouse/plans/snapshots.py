"""Write the daily KPI snapshots. Rerunning a date overwrites only that date's partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from spokehouse.analytics.kpis import KPIS, Kpi
from spokehouse.analytics.star import (
    TOTALS_GROUP_COLUMNS,
    LiveStarSchema,
    StarSchema,
    StoredStarSchema,
)
from spokehouse.domains import RENTALS
from spokehouse.functions.times import timestamp_literal
from spokehouse.plans.audit import BatchLabel, StepCounts, Step, audited
from spokehouse.session import run_concurrently
from spokehouse.warehouse import Warehouse


def refresh_snapshots(
    warehouse: Warehouse,
    snapshot_date: date,
    run_time: datetime,
    kpis: Sequence[Kpi] = KPIS,
    star: StarSchema | None = None,
    batch_label: BatchLabel | None = None,
) -> list[Step]:
    """Write the snapshots for ``snapshot_date`` from ``star`` (default: the warehouse's). Failures are isolated per KPI."""
    if star is None:
        star = LiveStarSchema(warehouse)
        _store_totals(star)

    def refresh(kpi: Kpi) -> Step:
        table = warehouse.snapshots[kpi.name]
        with audited(warehouse, table, kpi.domain, "KPI", batch_label) as step:
            df = kpi.snapshot(star, snapshot_date).withColumn(
                "_computed_at", timestamp_literal(run_time)
            )
            step.report(StepCounts(rows_inserted=table.overwrite(df, [snapshot_date])))
        return step

    return run_concurrently(warehouse.spark, [partial(refresh, kpi) for kpi in kpis])


def backfill_snapshots(
    warehouse: Warehouse,
    dates: Sequence[date],
    run_time: datetime,
    kpis: Sequence[Kpi] = KPIS,
    star: StarSchema | None = None,
) -> list[Step]:
    """Backfill end-of-day snapshots for the given past dates in a single pass."""
    star = star or StoredStarSchema(warehouse)

    def backfill(kpi: Kpi) -> Step:
        table = warehouse.snapshots[kpi.name]
        with audited(warehouse, table, kpi.domain, "KPI") as step:
            df = kpi.history(star, dates).withColumn(
                "_computed_at", timestamp_literal(run_time)
            )
            step.report(
                StepCounts(
                    rows_inserted=table.overwrite(
                        df.hint("rebalance", "snapshot_date"), dates
                    )
                )
            )
        return step

    return run_concurrently(warehouse.spark, [partial(backfill, kpi) for kpi in kpis])


def _store_totals(star: LiveStarSchema) -> None:
    """Refresh the all-time rental totals. They are just an optimization, so only failures reach the audit log."""
    facts = star.warehouse.facts
    totals = star.warehouse.rental_totals
    with audited(star.warehouse, totals, RENTALS, "ROLL_UP"):
        if facts.head() > (totals.covers(facts.name) or 0):
            totals.replace(
                star.totals(*TOTALS_GROUP_COLUMNS).to(totals.schema),
                facts.position_label(),
            )
