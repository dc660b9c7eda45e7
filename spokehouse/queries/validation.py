"""Queries that run validation and return the stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokehouse.domains import BIKES, DOMAINS, RENTALS, STATIONS, USERS, Domain
from spokehouse.functions.times import utc_now
from spokehouse.operators.batch import Batch
from spokehouse.operators.dedup import get_latest_with_delivery_count
from spokehouse.operators.frames import union_all
from spokehouse.operators.ledger import get_consumed_rows
from spokehouse.plans.audit import require_success
from spokehouse.plans.validate import (
    pending_raw,
    validate_all,
    validate_batch,
    validate_domain,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract

METADATA_COLUMNS = ("_load_id", "_source_text", "_validated_at")


def _build_validated_table(
    spark: SparkSession, data_dir: str, domain: Domain
) -> DataFrame:
    """Validate all raw rows of one domain in a scratch warehouse and return the validated table."""
    warehouse = Extract(spark, data_dir).warehouse()
    require_success(validate_domain(warehouse, domain.name, utc_now()))
    return warehouse.validated[domain].read().drop("_loaded_at", *METADATA_COLUMNS)


def validate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per station, with typed columns and data quality flags."""
    return _build_validated_table(spark, data_dir, STATIONS)


def validate_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per bike, with typed columns and data quality flags."""
    return _build_validated_table(spark, data_dir, BIKES)


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record per rider, with typed columns and data quality flags."""
    return _build_validated_table(spark, data_dir, USERS)


def validate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed, quality-flagged row per rental, with referential checks against the validated dimensions."""
    warehouse = Extract(spark, data_dir).warehouse()
    require_success(validate_all(warehouse, utc_now()))
    return warehouse.validated[RENTALS].read().drop("_loaded_at", *METADATA_COLUMNS)


def validate_all_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all four domains in one run and report the status and row counts per domain."""
    warehouse = Extract(spark, data_dir).warehouse()
    steps = [
        step
        for step in validate_all(warehouse, utc_now())
        if step.operation == "VALIDATE"
    ]
    summary_dfs = []
    for step_no, (domain, step) in enumerate(zip(DOMAINS, steps, strict=True), start=1):
        columns = [
            f"'{domain.name}' AS domain",
            f"{step_no} AS step_no",
            f"'{step.status}' AS status",
            f"{step.counts.rows_processed}L AS rows_in",
            "count(*) AS rows_kept",
            "count_if(_dq_passed) AS rows_passed",
            "count_if(NOT _dq_passed) AS rows_failed",
            f"{'count_if(NOT _ref_checks_passed)' if domain == RENTALS else '0L'} AS ref_failures",
        ]
        summary_dfs.append(warehouse.validated[domain].read().selectExpr(*columns))
    return union_all(summary_dfs)


def validate_resume_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume rental validation from the position in the load ledger and return each pending id's upsert action."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(with_ledger=True)
    table = warehouse.validated[RENTALS]
    consumed_df = get_consumed_rows(
        extract.raw(RENTALS), extract.load_ledger(), RENTALS
    )
    require_success([validate_batch(warehouse, Batch(RENTALS, consumed_df), utc_now())])

    pre_upsert_df = table.read().selectExpr(
        "rental_id AS earlier_id", "_load_id AS earlier_load"
    )
    pending_ids_df = (
        pending_raw(warehouse, RENTALS).selectExpr("rental_id AS pending_id").distinct()
    )
    require_success(validate_domain(warehouse, RENTALS.name, utc_now()))

    action_expr = "if(earlier_load IS NULL, 'inserted', if(earlier_load = _load_id, 'unchanged', 'updated'))"
    return (
        table.read()
        .join(pending_ids_df, expr("rental_id <=> pending_id"), "left_semi")
        .join(pre_upsert_df, expr("rental_id <=> earlier_id"), "left")
        .selectExpr(
            "rental_id",
            f"{action_expr} AS action",
            "_loaded_at",
            "_source_file",
            "price",
            "_dq_passed",
        )
    )


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each domain to the latest raw row per id, with its string fields and the id's total record count."""
    extract = Extract(spark, data_dir)
    batches = {
        batch.domain: batch
        for batch in run_concurrently(
            spark, [extract.batch(domain).measured for domain in DOMAINS]
        )
    }
    return union_all(
        get_latest_with_delivery_count(batches[domain]).selectExpr(
            f"'{domain.name}' AS domain",
            f"{domain.id} AS entity_id",
            "_load_id",
            "_loaded_at",
            "_source_file",
            f"array({', '.join(domain.raw_columns[1:])}) AS fields",
            "deliveries",
        )
        for domain in DOMAINS
    )
