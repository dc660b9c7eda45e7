"""Queries that run the pipeline end to end or report on the audit log of previous runs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import kpi_reports
from spokehouse.functions.times import utc_now
from spokehouse.plans.audit import read_audit_trail, require_success
from spokehouse.plans.chain import run_pipeline, run_from_landing
from spokehouse.queries.common import CLOSING_DATE, LANDED_RUN_TIME, read_snapshots
from spokehouse.sources.extract import Extract
from spokehouse.warehouse import Warehouse


def files_to_kpis(
    spark: SparkSession, data_dir: str, run_time: datetime = LANDED_RUN_TIME
) -> DataFrame:
    """Process the landed files in a new warehouse and return the headline KPIs for the day before the run."""
    warehouse = Warehouse.scratch(spark)
    snapshot_date = run_time.date() - timedelta(days=1)
    require_success(
        run_from_landing(
            warehouse, Extract(spark, data_dir).landing, run_time, snapshot_date
        )
    )
    return kpi_reports.headline(read_snapshots(warehouse), snapshot_date)


def full_run_audit_trail(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Process all raw rows as a single load in a new warehouse and return the run's audit trail."""
    warehouse = Extract(spark, data_dir).warehouse()
    return read_audit_trail(warehouse, run_pipeline(warehouse, utc_now(), day)).select(
        "step_no",
        "layer",
        "domain",
        "operation",
        "rows_processed",
        "rows_inserted",
        "status",
        "batch_id",
        "started_at",
        "finished_at",
        "duration_sec",
    )


def audit_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recently started steps in the audit log."""
    return kpi_reports.audit_recent(Extract(spark, data_dir).audit_log())


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audit log's step counts, row counts and durations by layer, domain and status."""
    return kpi_reports.audit_summary(Extract(spark, data_dir).audit_log())
