"""Queries that replay an extract through the streaming jobs in micro-batches and return the stored results."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from spokehouse.analytics.kpi_reports import headline
from spokehouse.analytics.run_report import run_report
from spokehouse.domains import BIKES, DIMENSIONS, DOMAINS, FOREIGN_KEYS, RENTALS
from spokehouse.functions.times import utc_now
from spokehouse.operators.frames import union_all
from spokehouse.plans.audit import require_success
from spokehouse.plans.snapshots import refresh_snapshots
from spokehouse.plans.validate import validate_batch
from spokehouse.queries.common import CLOSING_DATE, curated_warehouse, read_snapshots
from spokehouse.queries.validation import METADATA_COLUMNS
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract
from spokehouse.streaming.backfill import (
    backfill_landing,
    backfill_raw,
    backfill_readings,
    backfill_uploads,
)
from spokehouse.streaming.jobs import start_chain, start_curation, start_validation
from spokehouse.warehouse import Warehouse


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files as a stream and count the rows, distinct ids and null fields per loaded file."""
    warehouse = Warehouse.scratch(spark)
    backfill_landing(warehouse, Extract(spark, data_dir).landed_lines())
    domain_dfs = []
    for domain, table in warehouse.raw.items():
        null_count_expr = " + ".join(
            f"int({column} IS NULL)" for column in domain.raw_columns
        )
        columns = [
            "_source_file",
            f"'{domain.name}' AS domain",
            f"{domain.id} AS id",
            f"{null_count_expr} AS nulls",
        ]
        domain_dfs.append(table.read().selectExpr(*columns))
    grouped_by_file = union_all(domain_dfs).groupBy("_source_file", "domain")
    return grouped_by_file.agg(
        expr("count(*) AS rows_loaded"),
        expr("count(DISTINCT id) AS distinct_ids"),
        expr("sum(nulls) AS null_fields"),
    )


def stream_validate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw rentals as a stream and return the validated table with the latest row per rental."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    dimension_tasks = [
        partial(validate_batch, warehouse, extract.batch(domain), utc_now())
        for domain in DIMENSIONS
    ]
    require_success(run_concurrently(spark, dimension_tasks))
    backfill_raw(
        warehouse,
        {RENTALS: extract.raw(RENTALS)},
        partial(start_validation, warehouse, RENTALS),
    )
    return warehouse.validated[RENTALS].read().drop(*METADATA_COLUMNS)


def stream_dim_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw bike rows as a stream and return the bike dimension with its full version history."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    backfill_raw(
        warehouse,
        {BIKES: extract.raw(BIKES)},
        partial(start_curation, warehouse, BIKES),
    )
    return warehouse.curated[BIKES].read().drop("_hash_diff")


def stream_fact_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the raw rentals as a stream and return one fact row per rental with its dimension versions."""
    extract = Extract(spark, data_dir)
    warehouse = curated_warehouse(extract, DIMENSIONS)
    backfill_raw(
        warehouse,
        {RENTALS: extract.raw(RENTALS)},
        partial(start_curation, warehouse, RENTALS),
    )
    version_columns = [fk.version_start for fk in FOREIGN_KEYS]
    columns = [
        "rental_id",
        "start_time",
        "price",
        "is_flagged",
        "date_sk",
        *version_columns,
        "_curated_at",
    ]
    return warehouse.facts.read().select(*columns)


def stream_kpi_refresh(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Run the streaming pipeline over all four raw tables and return the headline KPIs from the latest snapshots."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_by_domain = {domain: extract.raw(domain) for domain in DOMAINS}
    backfill_raw(
        warehouse, raw_by_domain, partial(start_chain, warehouse, snapshot_date=day)
    )
    if not any(table.head() for table in warehouse.raw.values()):
        # No micro-batch is triggered when all raw tables are empty, but the day's snapshots must still be written.
        require_success(refresh_snapshots(warehouse, day, utc_now()))
    return headline(read_snapshots(warehouse), day)


def stream_uploads_to_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into a populated warehouse day by day and report each daily run's results and KPIs."""
    extract = Extract(spark, data_dir)
    warehouse = curated_warehouse(extract)
    profiled_batches = run_concurrently(
        spark, [extract.batch(domain).measured for domain in DOMAINS]
    )
    run_times = backfill_uploads(
        warehouse,
        extract.landed_lines(),
        max(batch.profile.last_load for batch in profiled_batches),
    )
    return run_report(warehouse, run_times)


def stream_station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the dock readings as a stream and return the intervals in which a station was empty, full or closed."""
    warehouse = Warehouse.scratch(spark)
    backfill_readings(warehouse, Extract(spark, data_dir).dock_readings())
    return warehouse.outages.read().drop("is_open")
