"""Ingestion: load landed files into the raw layer. Each upload becomes one batch, with ``upload_id`` as its load id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from spokehouse.domains import DOMAINS, Domain
from spokehouse.operators.records import (
    file_suffixes,
    find_malformed_lines,
    parse_lines,
    to_raw_records,
)
from spokehouse.plans.audit import PARTIAL, SUCCESS, StepCounts, Step, audited
from spokehouse.plans.order import run_in_dependency_order
from spokehouse.session import run_concurrently
from spokehouse.sources.landing import open_landing
from spokehouse.warehouse import Warehouse


def ingest(
    warehouse: Warehouse,
    landing_path: str,
    domains: Sequence[Domain] = DOMAINS,
    batch: DataFrame | None = None,
) -> list[Step]:
    """Load new uploads into the raw layer. A step that skips malformed lines is marked PARTIAL.

    Rentals are written last, so a stream reading the raw tables never sees them before their riders. A stream on
    the landing area passes its micro-batch as ``batch``. Files that Spark ignores are reported in a FAILED step.
    """
    landing = open_landing(warehouse.spark, landing_path, file_suffixes(domains))
    steps = []
    for lines in landing.new_lines(loaded_files(warehouse, domains), batch):
        parsed = parse_lines(lines, domains).persist()
        try:
            malformed_counts = dict(
                parsed.groupBy("domain").agg(count("reason")).collect()
            )
            steps += run_in_dependency_order(
                warehouse.spark,
                domains,
                partial(_load, warehouse, parsed, malformed_counts),
            )
        finally:
            parsed.unpersist()
    if unreadable := landing.unreadable_files():
        with audited(warehouse, warehouse.loaded_files, None, "COPY_INTO") as step:
            raise OSError(
                f"names that begin with '_' or '.' cannot be read; rename {', '.join(unreadable)}"
            )
        steps.append(step)
    return steps or [
        Step(warehouse.raw[domain].name, domain.name, "COPY_INTO") for domain in domains
    ]


def quarantine(warehouse: Warehouse, parsed: DataFrame) -> dict[str, int]:
    """Append malformed lines to the reject table, skipping any that are already there."""
    new_rejects = find_malformed_lines(parsed).join(
        warehouse.rejects.read(), ["upload_id", "line_no"], "left_anti"
    )
    return warehouse.rejects.append(new_rejects, broken="count_if(NOT loaded)")


def loaded_files(
    warehouse: Warehouse, domains: Sequence[Domain] = DOMAINS
) -> DataFrame:
    """Update the registry of loaded uploads for ``domains`` and return it.

    The registry is derived incrementally from the raw rows written since the last call. A failure therefore cannot
    leave it out of sync with the raw layer and cause a duplicate load, and older raw rows are not rescanned.
    """
    run_concurrently(
        warehouse.spark,
        [partial(_register_files, warehouse, domain) for domain in domains],
    )
    return warehouse.loaded_files.read()


def _register_files(warehouse: Warehouse, domain: Domain) -> None:
    raw = warehouse.raw[domain]
    registry = warehouse.loaded_files
    last_registered = registry.covers(raw.name) or 0
    head = raw.head()
    if last_registered < head:
        uploads = raw.read(last_registered, head).groupBy(
            expr("_load_id AS upload_id"), expr("_source_file AS file_path")
        )
        entries = uploads.agg(
            F.min("_loaded_at").alias("loaded_at"), count("*").alias("rows_loaded")
        )
        registry.append(
            entries.withColumn("domain", lit(domain.name)), f"{raw.name}@{head}"
        )


def _load(
    warehouse: Warehouse,
    parsed: DataFrame,
    malformed_counts: Mapping[str, int],
    domain: Domain,
) -> Step:
    """Load one domain's lines into its raw table. ``malformed_counts`` has an entry for every domain in ``parsed``."""
    with audited(warehouse, warehouse.raw[domain], domain, "COPY_INTO") as step:
        if domain.name in malformed_counts:
            # Write rejects first: once an upload's records are stored, it is never reprocessed.
            domain_lines = parsed.filter(col("domain") == domain.name)
            reject_metrics = (
                quarantine(warehouse, domain_lines)
                if malformed_counts[domain.name]
                else {"rows": 0, "broken": 0}
            )
            loaded = warehouse.raw[domain].append(to_raw_records(parsed, domain))[
                "rows"
            ]
            skipped = reject_metrics["broken"]
            if loaded or reject_metrics["rows"]:
                counts = StepCounts(
                    loaded + skipped,
                    loaded,
                    rows_skipped=skipped,
                    dq_failures=reject_metrics["rows"],
                )
                step.report(counts, PARTIAL if skipped else SUCCESS)
    return step
