"""Maintain the outages table, including open outages, to support bike rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.domains import STATIONS
from spokehouse.operators.outages import update_outages
from spokehouse.plans.audit import BatchLabel, StepCounts, Step, audited
from spokehouse.warehouse import Warehouse


def track_outages(
    warehouse: Warehouse, readings: DataFrame, batch_label: BatchLabel
) -> Step:
    """Merge dock readings into the outages table. They must be later than all previously merged readings.

    The batch number is saved in the same commit, so a replayed batch is skipped rather than double-counted.
    """
    table = warehouse.outages
    with audited(warehouse, table, STATIONS, "MERGE", batch_label) as step:
        head = table.head()
        if table.covers(batch_label.stream) != batch_label.number:
            outages = update_outages(table.read().filter("is_open"), readings)
            metrics = table.advance(
                outages,
                head,
                f"{batch_label.stream}@{batch_label.number}",
                ended="count_if(NOT is_open)",
            )
            step.report(
                StepCounts(
                    rows_processed=metrics["rows"], rows_updated=metrics["ended"]
                )
            )
    return step
