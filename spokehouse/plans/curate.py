"""Curation: merge valid rows into a star schema of three SCD2 dimensions and an insert-only fact table.

There are two entry points. ``curate_validated`` treats the validated layer as a single load at the run time.
``curate_loads`` applies each raw load at its own load time, so it captures every change and produces the same
tables whether loads arrive individually or in batches; backfills and streams use it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, isnull, lit

from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS, Domain
from spokehouse.functions.times import timestamp_literal_sql
from spokehouse.operators.batch import Batch
from spokehouse.operators.calendar import build_calendar
from spokehouse.operators.facts import (
    build_facts,
    assign_tasks_by_month,
    sort_by_date,
    join_dimension_versions,
)
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import (
    lookup_ids,
    prefilter_by_id_ranges,
    prefilter_for_batch,
)
from spokehouse.operators.keys import generate_surrogate_key
from spokehouse.operators.scd2 import build_versions, merge_versions
from spokehouse.operators.validation import get_first_valid_updates, get_valid_updates
from spokehouse.plans.audit import BatchLabel, StepCounts, Step, any_failed, audited
from spokehouse.session import run_concurrently
from spokehouse.sources.table import APPEND
from spokehouse.warehouse import Warehouse


def curate_validated(
    warehouse: Warehouse,
    run_time: datetime,
    domains: Sequence[Domain] = DOMAINS,
    strict_references: bool = False,
) -> list[Step]:
    """Merge rows that passed validation into the dimensions, then into the fact table unless a dimension failed.

    New versions and facts are timestamped with ``run_time``; a merge fails unless it is later than the stored versions.
    Only rows validated since a table's last merge are read, and a table with no passing rows is skipped. With
    ``strict_references``, rentals that reference an unknown rider, bike or start station are excluded.
    """
    jobs = {
        domain: partial(_curate_domain, warehouse, run_time, strict_references, domain)
        for domain in domains
    }
    return _run_dimensions_then_facts(warehouse, jobs)


def curate_loads(
    warehouse: Warehouse, raw_dfs: Mapping[Domain, DataFrame]
) -> list[Step]:
    """Merge complete raw loads into the dimensions, then the facts. Loads must not predate those already merged.

    Fact keys are resolved at insert time, so facts are deferred if a dimension could not be updated.
    """
    jobs = {
        domain: partial(curate_batch, warehouse, Batch.with_links(domain, df))
        for domain, df in raw_dfs.items()
    }
    return _run_dimensions_then_facts(warehouse, jobs)


def curate_batch(
    warehouse: Warehouse, batch: Batch, batch_label: BatchLabel | None = None
) -> Step:
    """Merge one domain's complete raw loads into its curated table. Skipped if there are no valid rows."""
    domain = batch.domain
    with audited(
        warehouse,
        warehouse.curated[domain],
        domain,
        _operation_name(domain),
        batch_label,
    ) as step:
        if batch.profile.rows:
            updates = (
                get_valid_updates(batch)
                if domain in DIMENSIONS
                else get_first_valid_updates(batch)
            )
            counts = _merge_batch(warehouse, batch, updates)
            if counts.rows_inserted or not updates.isEmpty():
                step.report(counts)
    return step


def rebuild_calendar(warehouse: Warehouse, holidays: DataFrame | None = None) -> Step:
    """Rebuild the calendar dimension, replacing the existing table."""
    with audited(warehouse, warehouse.calendar, None, "REBUILD") as step:
        metrics = warehouse.calendar.replace(build_calendar(warehouse.spark, holidays))
        step.report(StepCounts(rows_inserted=metrics["rows"]))
    return step


def _run_dimensions_then_facts(
    warehouse: Warehouse, jobs: Mapping[Domain, Callable[[], Step]]
) -> list[Step]:
    steps = run_concurrently(
        warehouse.spark, [jobs[domain] for domain in DIMENSIONS if domain in jobs]
    )
    return (
        [*steps, jobs[RENTALS]()]
        if RENTALS in jobs and not any_failed(steps)
        else steps
    )


def _operation_name(domain: Domain) -> str:
    return "SCD2_MERGE" if domain in DIMENSIONS else "MERGE"


def _curate_domain(
    warehouse: Warehouse, run_time: datetime, strict_references: bool, domain: Domain
) -> Step:
    is_valid = (
        "_dq_passed AND _ref_checks_passed"
        if strict_references and domain == RENTALS
        else "_dq_passed"
    )
    source = warehouse.validated[domain]
    target = warehouse.curated[domain]
    with audited(warehouse, target, domain, _operation_name(domain)) as step:
        source_position = source.position_label()
        unmerged = source.read(after=target.covers(source.name)).filter(is_valid)
        batch = Batch.with_links(
            domain,
            unmerged.selectExpr(
                *domain.columns, f"{timestamp_literal_sql(run_time)} AS _loaded_at"
            ),
        )
        if batch.profile.rows:
            _require_later_run_time(warehouse, domain, run_time)
            step.report(_merge_batch(warehouse, batch, batch.rows, source_position))
        elif not source.read().filter(is_valid).isEmpty():
            step.report(StepCounts())
    return step


def _require_later_run_time(
    warehouse: Warehouse, domain: Domain, run_time: datetime
) -> None:
    """Reject a stale run time: a change at or before the current version is lost, and an earlier fact cannot join to it."""
    tables = [
        table
        for dim_domain, table in warehouse.dimensions.items()
        if domain in (dim_domain, RENTALS) and table.head()
    ]
    is_conflicting = f"is_current AND effective_from {'>' if domain == RENTALS else '>='} {timestamp_literal_sql(run_time)}"
    if (
        tables
        and not union_all(
            table.read().filter(is_conflicting).select("effective_from")
            for table in tables
        ).isEmpty()
    ):
        raise ValueError(
            f"the run time {run_time} is not later than every stored version"
        )


def _merge_batch(
    warehouse: Warehouse, batch: Batch, updates: DataFrame, label: str | None = None
) -> StepCounts:
    """Merge a batch's valid updates into its curated table."""
    merge = _merge_versions if batch.domain in DIMENSIONS else _insert_facts
    inserted, closed = merge(warehouse, batch, updates, label)
    return StepCounts(
        batch.profile.rows,
        inserted,
        rows_updated=closed,
        rows_skipped=batch.profile.rows - inserted,
    )


def _merge_versions(
    warehouse: Warehouse, batch: Batch, updates: DataFrame, label: str | None
) -> tuple[int, int]:
    """Close and insert versions in one atomic commit, so a failure cannot leave an id with zero or two current versions."""
    table = warehouse.dimensions[batch.domain]
    dimension = DIMENSIONS[batch.domain]
    key, head = dimension.surrogate_key, table.head()
    if merge_commits := [
        commit for commit in table.live_commits() if commit.kind != APPEND
    ]:
        versions = merge_versions(
            table.read().filter("is_current"), updates, lookup_ids(batch), dimension
        )
        # Every merge inserts rows, so the latest merge commit contains the maximum surrogate key.
        new_key = coalesce(
            key,
            generate_surrogate_key(key, table.read(after=merge_commits[-1].number - 1)),
        )
        versions = versions.withColumns({"_is_new": isnull(key), key: new_key})
    else:
        versions = build_versions(updates, dimension).withColumns(
            {"_is_new": lit(True), key: generate_surrogate_key(key)}
        )
    metrics = table.advance(
        versions,
        head,
        label,
        "_is_new",
        closed="count_if(NOT _is_new AND NOT is_current)",
    )
    return metrics["changes"], metrics["closed"]


def _insert_facts(
    warehouse: Warehouse, batch: Batch, updates: DataFrame, label: str | None
) -> tuple[int, int]:
    table, latest_facts = warehouse.facts, None
    versions = {fk: warehouse.curated[fk.domain].read() for fk in batch.links}
    if last_insert := table.last_insert():
        updates = updates.join(
            prefilter_for_batch(
                prefilter_by_id_ranges(table.read(), batch.ids()), batch
            ),
            RENTALS.id,
            "left_anti",
        )
        versions = {
            fk: prefilter_for_batch(dim_df, batch, fk)
            for fk, dim_df in versions.items()
        }
        latest_facts = table.read(after=last_insert - 1)
    facts, tasks = assign_tasks_by_month(build_facts(updates), batch)
    facts = sort_by_date(join_dimension_versions(facts, versions, batch.profile, tasks))
    return (
        table.append(
            facts.withColumn(
                "rental_sk", generate_surrogate_key("rental_sk", latest_facts)
            ),
            label,
        )["rows"],
        0,
    )
