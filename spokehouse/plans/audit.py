"""Audit logging: record the duration, row counts and status of each job step. A failed step does not abort the job."""

from __future__ import annotations

import logging
import secrets
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date, datetime

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokehouse.domains import Domain
from spokehouse.functions.times import utc_now
from spokehouse.sources.table import Table
from spokehouse.warehouse import Warehouse

SUCCESS = "SUCCESS"
PARTIAL = "PARTIAL"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepCounts:
    """Row counts for a step. For a dimension, ``rows_updated`` is the number of SCD2 versions closed."""

    rows_processed: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0
    rows_skipped: int = 0
    dq_failures: int = 0


@dataclass(frozen=True)
class BatchLabel:
    """Identifies a streaming micro-batch, or one ``part`` of a large one. Stable across replays."""

    stream: str
    number: int
    first_tried: date
    part: int = 0


@dataclass
class Step:
    """One step of a job and its outcome. The status stays SKIPPED unless the step reports counts or fails."""

    table_name: str
    domain: str | None
    operation: str
    status: str = SKIPPED
    counts: StepCounts = field(default_factory=StepCounts)
    error: Exception | None = None
    log_id: int = field(default_factory=lambda: secrets.randbits(63))
    started_at: datetime = field(default_factory=utc_now)
    finished_at: datetime | None = None

    @property
    def layer(self) -> str:
        return self.table_name.split(".")[0]

    def report(self, counts: StepCounts | None, status: str = SUCCESS) -> None:
        """Record the step's counts and status; ``None`` means there was nothing to do."""
        if counts is not None:
            self.counts, self.status = counts, status

    def __str__(self) -> str:
        counts = " ".join(
            f"{name}={count}" for name, count in asdict(self.counts).items() if count
        )
        detail = str(self.error).partition("\n")[0] if self.error else counts
        return (
            f"{self.status:<8}{self.operation:<13}{self.table_name} {detail}".rstrip()
        )


class StepFailed(RuntimeError):
    """Raised when a step fails and the caller requires it to succeed."""


@contextmanager
def audited(
    warehouse: Warehouse,
    table: Table,
    domain: Domain | None,
    operation: str,
    batch_label: BatchLabel | None = None,
) -> Iterator[Step]:
    """Run the block as an audited step on ``table``. Exceptions are recorded on the step instead of propagating.

    Skipped steps are not written to the audit log. With ``batch_label``, logging a successful step is idempotent:
    it gets one entry no matter how often the stream replays that batch.
    """
    step = Step(table.name, domain.name if domain else None, operation)
    try:
        yield step
    except Exception as error:
        log.exception("%s of %s failed", operation, table.name)
        step.status, step.error = FAILED, error
    step.finished_at = utc_now()
    log.info("%s", step)
    if step.status == SKIPPED:
        return
    if batch_label is None or step.status == FAILED:
        warehouse.audit_log.add(_to_log_entry(step), str(step.log_id))
    else:
        entry_name = (
            f"{batch_label.stream}-{batch_label.number}-{batch_label.part}-{table.name}"
        )
        warehouse.audit_log.add(
            _to_log_entry(step), entry_name, batch_label.first_tried
        )


def _to_log_entry(step: Step) -> dict:
    error_condition = (
        step.error.getCondition() if isinstance(step.error, PySparkException) else None
    )
    return {
        "log_id": step.log_id,
        "batch_id": step.finished_at.strftime("%Y%m%d%H%M%S"),
        "layer": step.layer,
        "domain": step.domain,
        "table_name": step.table_name,
        "operation": step.operation,
        **asdict(step.counts),
        "error_code": (
            (error_condition or type(step.error).__name__) if step.error else None
        ),
        "error_message": str(step.error) if step.error else None,
        "started_at": step.started_at,
        "finished_at": step.finished_at,
        "duration_sec": float(
            int(step.finished_at.timestamp()) - int(step.started_at.timestamp())
        ),
        "status": step.status,
    }


def any_failed(steps: Iterable[Step]) -> bool:
    return any(step.status == FAILED for step in steps)


def require_success(steps: Iterable[Step]) -> list[Step]:
    """Return the steps, or raise ``StepFailed`` at the first failure without consuming the rest of the iterable."""
    completed = []
    for step in steps:
        if step.status == FAILED:
            raise StepFailed(str(step)) from step.error
        completed.append(step)
    return completed


def read_audit_trail(warehouse: Warehouse, steps: Iterable[Step]) -> DataFrame:
    """Return the audit log entries for ``steps`` in the given order, with a 1-based ``step_no``."""
    log_ids = ", ".join(f"{step.log_id}L" for step in steps if step.status != SKIPPED)
    step_no = expr(
        f"int(array_position(CAST(array({log_ids}) AS ARRAY<BIGINT>), log_id))"
    )
    return (
        warehouse.audit_log.read()
        .withColumn("step_no", step_no)
        .filter("step_no > 0")
        .orderBy("step_no")
    )
