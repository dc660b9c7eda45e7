"""The end-to-end pipeline: ingestion, validation, star schema curation and snapshots."""

from __future__ import annotations

from datetime import date, datetime

from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS
from spokehouse.functions.times import to_utc
from spokehouse.plans.audit import Step, any_failed
from spokehouse.plans.curate import curate_validated
from spokehouse.plans.ingest import ingest
from spokehouse.plans.snapshots import refresh_snapshots
from spokehouse.plans.validate import validate_all
from spokehouse.warehouse import Warehouse


def run_pipeline(
    warehouse: Warehouse, run_time: datetime, snapshot_date: date | None = None
) -> list[Step]:
    """Process all pending raw rows as one load and refresh the snapshots, by default for the run date.

    A failed step is recorded and the pipeline continues. Facts are deferred while a dimension is stale, because
    their keys are resolved at insert time. The next run catches up using only the persisted state.
    """
    return _run_downstream_steps(warehouse, [], run_time, snapshot_date)


def run_from_landing(
    warehouse: Warehouse,
    landing_path: str,
    run_time: datetime,
    snapshot_date: date | None = None,
) -> list[Step]:
    """Ingest new uploads from the landing area, then run the pipeline."""
    return _run_downstream_steps(
        warehouse, ingest(warehouse, landing_path), run_time, snapshot_date
    )


def _run_downstream_steps(
    warehouse: Warehouse,
    steps: list[Step],
    run_time: datetime,
    snapshot_date: date | None,
) -> list[Step]:
    steps = steps + validate_all(warehouse, run_time)
    defer_facts = any_failed(step for step in steps if step.domain != RENTALS.name)
    steps += curate_validated(
        warehouse, run_time, list(DIMENSIONS) if defer_facts else DOMAINS
    )
    return steps + refresh_snapshots(
        warehouse, snapshot_date or to_utc(run_time).date(), run_time
    )
