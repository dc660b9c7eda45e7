"""Queries that build or update the stored star schema and return the rows written."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse import schemas
from spokehouse.analytics.quality import load_outcomes
from spokehouse.domains import (
    BIKES,
    DIMENSIONS,
    DOMAINS,
    FOREIGN_KEYS,
    RENTALS,
    STATIONS,
    USERS,
    Domain,
)
from spokehouse.functions.times import timestamp_literal_sql, utc_now
from spokehouse.operators.frames import union_all
from spokehouse.plans.audit import require_success
from spokehouse.plans.curate import curate_validated, rebuild_calendar
from spokehouse.plans.ingest import ingest
from spokehouse.plans.maintenance import repair_late_keys
from spokehouse.plans.repair import StarRepair
from spokehouse.plans.validate import validate_all
from spokehouse.queries.common import LANDED_RUN_TIME, curated_warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract
from spokehouse.warehouse import Warehouse


def _build_dimension(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return curated_warehouse(Extract(spark, data_dir), [domain]).curated[domain].read()


def curate_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 station dimension, tracking name, capacity, zone and status."""
    return _build_dimension(spark, data_dir, STATIONS)


def curate_dim_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 bike dimension, tracking status, battery, odometer and firmware."""
    return _build_dimension(spark, data_dir, BIKES)


def curate_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 rider dimension, tracking name, region, identity verification and city."""
    return _build_dimension(spark, data_dir, USERS)


def curate_fact_rental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from each rental's first valid record, keyed to the dimension versions current at that load."""
    return curated_warehouse(Extract(spark, data_dir)).facts.read().drop("start_month")


def curate_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full star schema and report the rows each load inserted and closed."""
    extract = Extract(spark, data_dir)
    warehouse = curated_warehouse(extract)
    report_tasks = [
        partial(load_outcomes, extract.batch(domain), warehouse.curated[domain].read())
        for domain in DOMAINS
    ]
    return union_all(run_concurrently(spark, report_tasks))


def _merge_landed(
    extract: Extract,
    stored_domains: Sequence[Domain],
    landed_domains: Sequence[Domain],
    run_time: datetime,
) -> dict[Domain, DataFrame]:
    """Merge the landed files into a star schema built from the raw history and return the rows written per domain."""
    warehouse = curated_warehouse(extract, stored_domains)
    heads_before = {
        domain: warehouse.curated[domain].head() for domain in landed_domains
    }
    require_success(ingest(warehouse, extract.landing, landed_domains))
    require_success(validate_all(warehouse, run_time, landed_domains))
    require_success(curate_validated(warehouse, run_time, landed_domains))
    return {
        domain: warehouse.curated[domain].read(after=head)
        for domain, head in heads_before.items()
    }


def merge_landed_dimensions(
    spark: SparkSession, data_dir: str, run_time: datetime = LANDED_RUN_TIME
) -> DataFrame:
    """Merge the landed station, bike and rider files into the dimensions and return the closed and inserted versions."""
    written_by_domain = _merge_landed(
        Extract(spark, data_dir), list(DIMENSIONS), list(DIMENSIONS), run_time
    )
    return union_all(
        versions_df.filter(
            f"NOT is_current OR effective_from = {timestamp_literal_sql(run_time)}"
        ).selectExpr(
            f"'{domain.name}' AS domain",
            f"{domain.id} AS entity_id",
            "if(is_current, 'inserted', 'closed') AS action",
            "effective_from",
            "effective_to",
        )
        for domain, versions_df in written_by_domain.items()
    )


def merge_landed_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed rental files into the stored fact table and return the newly inserted rentals."""
    inserted_df = _merge_landed(
        Extract(spark, data_dir), DOMAINS, [RENTALS], utc_now()
    )[RENTALS]
    return inserted_df.select(
        "rental_id",
        "start_time",
        "price",
        "date_sk",
        *[fk.version_start for fk in FOREIGN_KEYS],
    )


def late_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill fact foreign keys for late-arriving riders, bikes and stations, and return one row per backfilled key."""
    warehouse = curated_warehouse(Extract(spark, data_dir))
    head_before = warehouse.facts.head()
    require_success([repair_late_keys(warehouse)])
    stack_args = ", ".join(
        f"'{fk.id}', {fk.id}, {fk.version_start}" for fk in FOREIGN_KEYS
    )
    return (
        warehouse.facts.read(after=head_before)
        .selectExpr(
            "rental_id",
            "_curated_at",
            f"stack({len(FOREIGN_KEYS)}, {stack_args}) AS (reference, entity_id, version_from)",
        )
        .filter("version_from > _curated_at")
        .select("rental_id", "reference", "entity_id", "_curated_at", "version_from")
    )


def star_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a legacy star schema and return the keys and validity period of every remaining row."""
    repair = StarRepair(
        Warehouse.scratch(spark), Extract(spark, data_dir).legacy_star()
    )
    require_success(repair.run())

    def select_repaired_rows(
        domain: Domain, surrogate_key: str, *columns: str
    ) -> DataFrame:
        table_name_expr = f"'legacy_{schemas.curated_table_name(domain)}' AS table_name"
        return (
            repair.repaired[domain]
            .read()
            .selectExpr(
                table_name_expr,
                f"{surrogate_key} AS sk",
                f"{domain.id} AS entity_id",
                *columns,
            )
        )

    validity_columns = ["effective_from", "effective_to", "is_current"]
    dimension_dfs = [
        select_repaired_rows(domain, dimension.surrogate_key, *validity_columns)
        for domain, dimension in DIMENSIONS.items()
    ]
    return union_all(
        [
            *dimension_dfs,
            select_repaired_rows(
                RENTALS,
                "rental_sk",
                *[fk.surrogate_key for fk in FOREIGN_KEYS],
                "date_sk",
            ),
        ]
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension for 2020 to 2030, using the extract's holidays."""
    warehouse = Warehouse.scratch(spark)
    require_success([rebuild_calendar(warehouse, Extract(spark, data_dir).holidays())])
    return warehouse.calendar.read()
