"""Validation: upsert pending raw rows into the validated layer, which holds the latest row per id."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokehouse.domains import (
    CHECKED_FOREIGN_KEYS,
    DOMAINS,
    RENTALS,
    Domain,
    get_domain,
)
from spokehouse.functions.times import timestamp_literal
from spokehouse.operators.batch import Batch
from spokehouse.operators.joins import prefilter_by_id_ranges, prefilter_for_batch
from spokehouse.operators.ledger import get_consumed_rows, get_pending_rows
from spokehouse.operators.validation import (
    MAX_UNKNOWN_BYTES,
    UNKNOWN_BYTES_SQL,
    check_references,
    get_rows_to_upsert,
    find_unknown_ids,
    validate,
)
from spokehouse.plans.audit import (
    FAILED,
    SUCCESS,
    BatchLabel,
    StepCounts,
    Step,
    audited,
)
from spokehouse.plans.order import run_in_dependency_order
from spokehouse.sources.layouts import IS_UPDATE
from spokehouse.warehouse import Warehouse


def validate_all(
    warehouse: Warehouse, run_time: datetime, domains: Sequence[Domain] = DOMAINS
) -> list[Step]:
    """Validate stations, bikes and users, then the rentals that reference them. Failures are isolated per domain."""
    results = run_in_dependency_order(
        warehouse.spark,
        domains,
        lambda domain: validate_domain(warehouse, domain.name, run_time),
    )
    return [step for steps in results for step in steps]


def validate_domain(
    warehouse: Warehouse, domain_name: str, run_time: datetime
) -> list[Step]:
    """Upsert a domain's pending raw rows and, on success, mark exactly those rows as consumed."""
    domain = get_domain(domain_name)
    with audited(warehouse, warehouse.validated[domain], domain, "VALIDATE") as step:
        source_position = warehouse.raw[domain].position_label()
        pending = pending_raw(warehouse, domain)
        try:
            step.report(
                _upsert_batch(warehouse, Batch.with_links(domain, pending), run_time)
            )
        except Exception:
            _record_attempt(warehouse, domain, pending, FAILED, run_time)
            raise
    if step.status != SUCCESS:
        return [step]
    return [step, _drain(warehouse, domain, pending, run_time, source_position)]


def validate_batch(
    warehouse: Warehouse,
    batch: Batch,
    run_time: datetime,
    batch_label: BatchLabel | None = None,
) -> Step:
    """Validate and upsert the given raw rows. Intended for callers that track their own progress, such as streams."""
    with audited(
        warehouse,
        warehouse.validated[batch.domain],
        batch.domain,
        "VALIDATE",
        batch_label,
    ) as step:
        step.report(_upsert_batch(warehouse, batch, run_time))
    return step


def drain_batch(
    warehouse: Warehouse,
    batch: Batch,
    run_time: datetime,
    batch_label: BatchLabel | None = None,
) -> Step:
    """Mark raw rows processed by ``validate_batch`` as consumed. Skipped if they are already consumed."""
    with audited(
        warehouse,
        warehouse.raw[batch.domain],
        batch.domain,
        "TRUNCATE_RAW",
        batch_label,
    ) as step:
        pending = get_pending_rows(batch.rows, warehouse.ledger.read(), batch.domain)
        if consumed_count := _record_attempt(
            warehouse, batch.domain, pending, SUCCESS, run_time
        ):
            step.report(StepCounts(rows_processed=consumed_count))
    return step


def pending_raw(warehouse: Warehouse, domain: Domain) -> DataFrame:
    """Return the raw rows not yet consumed. Rows that arrive after this call are not included.

    Fully consumed files are not reread, so the cost scales with the backlog rather than the full history.
    """
    raw = warehouse.raw[domain]
    return get_pending_rows(
        raw.read(after=warehouse.ledger.covers(raw.name)),
        warehouse.ledger.read(),
        domain,
    )


def drain_raw(
    warehouse: Warehouse, domain_name: str, attempts: DataFrame, run_time: datetime
) -> Step:
    """Mark pending batches as consumed if the ``attempts`` load ledger reports them as validated.

    They are recorded in the warehouse's ledger so that validation never reprocesses them. Raw rows are not
    deleted, so concurrent writes cannot be lost and history can still be replayed.
    """
    domain = get_domain(domain_name)
    return _drain(
        warehouse,
        domain,
        get_consumed_rows(pending_raw(warehouse, domain), attempts, domain),
        run_time,
    )


def _upsert_batch(
    warehouse: Warehouse, batch: Batch, run_time: datetime
) -> StepCounts | None:
    row_count = batch.profile.rows
    table = warehouse.validated[batch.domain]
    if not row_count:
        return None
    df = validate(batch).withColumn("_validated_at", timestamp_literal(run_time))
    is_incremental = table.head() > 0
    with ExitStack() as stack:
        if batch.domain == RENTALS:
            ref_dfs = {
                fk: warehouse.validated[fk.domain].read() for fk in CHECKED_FOREIGN_KEYS
            }
            if is_incremental:
                ref_dfs = {
                    fk: prefilter_for_batch(ref_df, batch, fk)
                    for fk, ref_df in ref_dfs.items()
                }
            unknown_ids, stats = stack.enter_context(
                table.set_aside(
                    find_unknown_ids(batch, ref_dfs), size=UNKNOWN_BYTES_SQL
                )
            )
            df = check_references(
                df,
                ref_dfs,
                batch.profile,
                unknown_ids if stats["size"] <= MAX_UNKNOWN_BYTES else None,
            )
        if is_incremental:
            existing_df = (
                prefilter_by_id_ranges(table.read(), batch.ids())
                if batch.domain == RENTALS
                else table.read()
            )
            df = get_rows_to_upsert(
                df,
                prefilter_for_batch(existing_df, batch),
                batch.domain,
                batch.profile.first_load,
            )
        else:
            df = df.withColumn(IS_UPDATE, lit(False))
        metrics = table.upsert(df, failing="count_if(NOT _dq_passed)")
    return StepCounts(
        rows_processed=row_count,
        rows_inserted=metrics["rows"] - metrics["updated"],
        rows_updated=metrics["updated"],
        rows_skipped=row_count - metrics["rows"],
        dq_failures=metrics["failing"],
    )


def _drain(
    warehouse: Warehouse,
    domain: Domain,
    df: DataFrame,
    run_time: datetime,
    label: str | None = None,
) -> Step:
    with audited(warehouse, warehouse.raw[domain], domain, "TRUNCATE_RAW") as step:
        step.report(
            StepCounts(
                rows_processed=_record_attempt(
                    warehouse, domain, df, SUCCESS, run_time, label
                )
            )
        )
    return step


def _record_attempt(
    warehouse: Warehouse,
    domain: Domain,
    df: DataFrame,
    status: str,
    run_time: datetime,
    label: str | None = None,
) -> int:
    """Append a ledger entry for each load in ``df`` and return the total raw row count."""
    attempt_columns = {
        "domain": lit(domain.name),
        "attempted_at": timestamp_literal(run_time),
        "status": lit(status),
    }
    entries = (
        df.selectExpr("_load_id AS load_id")
        .groupBy("load_id")
        .count()
        .withColumns(attempt_columns)
    )
    return warehouse.ledger.append(entries, label, raw_rows="coalesce(sum(count), 0)")[
        "raw_rows"
    ]
