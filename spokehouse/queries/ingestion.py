"""Queries on the landing zone and the raw layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.domains import BIKES, DOMAINS, RENTALS, STATIONS, USERS, Domain
from spokehouse.functions.times import utc_now
from spokehouse.operators.frames import union_all
from spokehouse.operators.ledger import summarize_backlog
from spokehouse.operators.records import route_files, parse_lines
from spokehouse.plans.audit import require_success
from spokehouse.plans.ingest import ingest, quarantine
from spokehouse.plans.validate import drain_raw, pending_raw
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract
from spokehouse.sources.landing import open_landing
from spokehouse.warehouse import Warehouse


def _ingest_domain(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    require_success(ingest(warehouse, Extract(spark, data_dir).landing, [domain]))
    return warehouse.raw[domain].read()


def _read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_landing(spark, Extract(spark, data_dir).landing).lines()


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed station files and return the raw table of string fields and lineage columns."""
    return _ingest_domain(spark, data_dir, STATIONS)


def ingest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed bike files and return the raw table of string fields and lineage columns."""
    return _ingest_domain(spark, data_dir, BIKES)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed rider files and return the raw table of string fields and lineage columns."""
    return _ingest_domain(spark, data_dir, USERS)


def ingest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed rental files and return the raw table of string fields and lineage columns."""
    return _ingest_domain(spark, data_dir, RENTALS)


def ingest_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every landed file with the domain its name routes to, including unrouted files that are never ingested."""
    return route_files(_read_landed_lines(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines of all routed files and return the reject table."""
    warehouse = Warehouse.scratch(spark)
    quarantine(warehouse, parse_lines(_read_landed_lines(spark, data_dir)))
    return warehouse.rejects.read().drop("upload_id")


def raw_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the raw batches that the extract's load ledger marks as validated and return the pending backlog."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    ledger_df = extract.load_ledger()
    drain_tasks = [
        partial(drain_raw, warehouse, domain.name, ledger_df, utc_now())
        for domain in DOMAINS
    ]
    require_success(run_concurrently(spark, drain_tasks))
    return union_all(
        summarize_backlog(pending_raw(warehouse, domain), ledger_df, domain)
        for domain in DOMAINS
    )
