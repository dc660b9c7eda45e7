"""Maintenance jobs that run occasionally between pipeline runs: updating stored facts and compacting tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import partial
from operator import methodcaller

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, when

from spokehouse.analytics.anomaly_rules import get_triggered_rules
from spokehouse.analytics.risk import CrossFittedModel, RiskModel
from spokehouse.domains import FOREIGN_KEYS, RENTALS
from spokehouse.functions.times import utc_now
from spokehouse.operators.batch import measure
from spokehouse.operators.facts import (
    clustered_by_date,
    fill_late_keys,
    has_unresolved_key,
    find_late_keys,
    sort_by_date,
)
from spokehouse.operators.frames import union_all
from spokehouse.plans.audit import StepCounts, Step, audited
from spokehouse.warehouse import Warehouse


def repair_late_keys(warehouse: Warehouse) -> Step:
    """Backfill foreign keys left null by late-arriving riders, bikes or stations.

    Rewrites the affected months, shuffling only facts with unresolved keys. Fails if facts are inserted concurrently.
    """
    table = warehouse.facts
    versions = {fk: warehouse.curated[fk.domain].read() for fk in FOREIGN_KEYS}
    with audited(warehouse, table, RENTALS, "REPAIR_KEYS") as step:
        head, facts = table.head(), table.read()
        profile = measure(
            facts.filter(has_unresolved_key()),
            [fk.id for fk in FOREIGN_KEYS],
            load_time="_curated_at",
        )
        with table.set_aside(find_late_keys(facts, versions, profile)) as (
            late_keys,
            _,
        ):
            if counts_by_month := dict(
                late_keys.groupBy("start_month").count().collect()
            ):
                facts = facts.filter(col("start_month").isin(*counts_by_month))
                repaired = fill_late_keys(
                    facts.filter(has_unresolved_key()), late_keys
                ).hint("rebalance", "start_month")
                df = sort_by_date(
                    union_all([facts.filter(~has_unresolved_key()), repaired])
                )
                step.report(
                    StepCounts(
                        table.overwrite(df, counts_by_month, based_on=head),
                        rows_updated=sum(counts_by_month.values()),
                    )
                )
    return step


def tag_anomalies(warehouse: Warehouse) -> Step:
    """Populate ``anomaly_rules_hit``. It is null for facts that trigger no rule."""
    rules = when(size(get_triggered_rules()) > 0, get_triggered_rules())
    return _amend_facts(
        warehouse,
        "TAG_RULES",
        partial(_amend_column, column="anomaly_rules_hit", value=rules),
    )


def score_rentals(warehouse: Warehouse, model: RiskModel | CrossFittedModel) -> Step:
    """Score every fact with ``model``, overwriting any existing ``anomaly_score``."""
    return _amend_facts(
        warehouse,
        "SCORE",
        partial(_amend_column, column="anomaly_score", value=model.score()),
    )


def compact(warehouse: Warehouse, min_commits: int = 2) -> list[Step]:
    """Compact each table with at least ``min_commits`` live commits into a single commit.

    Safe to run concurrently with a job or stream. Raw tables are excluded because streams track their files.
    """
    # Sort each table by the columns that routine runs filter on.
    plans = [
        (table, domain, methodcaller("sort", domain.id))
        for domain, table in warehouse.validated.items()
    ]
    plans += [
        (table, domain, methodcaller("sort", "effective_to"))
        for domain, table in warehouse.dimensions.items()
    ]
    plans += [(warehouse.facts, RENTALS, clustered_by_date)]
    log_tables = (
        warehouse.loaded_files,
        warehouse.rejects,
        warehouse.ledger,
        warehouse.outages,
    )
    plans += [(table, None, methodcaller("hint", "rebalance")) for table in log_tables]
    steps = []
    for table, domain, apply_layout in plans:
        with audited(warehouse, table, domain, "COMPACT") as step:
            if len(table.live_commits()) >= max(min_commits, 1):
                step.report(StepCounts(rows_processed=table.compact(apply_layout)))
        steps.append(step)
    with audited(warehouse, warehouse.audit_log, None, "COMPACT") as step:
        # Skip yesterday's folder: a machine with clock skew may still write to it.
        if compacted_count := warehouse.audit_log.gather(
            before=utc_now().date() - timedelta(days=1)
        ):
            step.report(StepCounts(rows_processed=compacted_count))
    return [*steps, step]


def _amend_column(facts: DataFrame, column: str, value: Column) -> DataFrame:
    return facts.withColumns(
        {column: value, "_is_amended": ~value.eqNullSafe(col(column))}
    )


def _amend_facts(
    warehouse: Warehouse, operation: str, transform: Callable[[DataFrame], DataFrame]
) -> Step:
    """Rewrite the month partitions where ``transform`` sets ``_is_amended``. Fails if facts are inserted concurrently."""
    table = warehouse.facts
    with audited(warehouse, table, RENTALS, operation) as step:
        head, facts = table.head(), table.read()
        if counts_by_month := dict(
            transform(facts)
            .filter("_is_amended")
            .groupBy("start_month")
            .count()
            .collect()
        ):
            df = clustered_by_date(
                transform(facts.filter(col("start_month").isin(*counts_by_month)))
            )
            step.report(
                StepCounts(
                    table.overwrite(df, counts_by_month, based_on=head),
                    rows_updated=sum(counts_by_month.values()),
                )
            )
    return step
