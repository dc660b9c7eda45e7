"""Default dates and extract-loading helpers shared by the predefined queries."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics.star import ReplayedStarSchema
from spokehouse.domains import DOMAINS, Domain
from spokehouse.plans.audit import require_success
from spokehouse.plans.curate import curate_loads
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract
from spokehouse.warehouse import Warehouse

# Default dates: the last day of the raw history, and the run time following the week of landed files.
CLOSING_DATE = date(2025, 3, 31)
LANDED_RUN_TIME = datetime(2025, 4, 8)


def build_replayed_star(
    spark: SparkSession, data_dir: str, *domains: Domain
) -> ReplayedStarSchema:
    """Build the star schema for ``domains`` on the fly from the extract's raw tables."""
    extract = Extract(spark, data_dir)
    return ReplayedStarSchema(
        spark,
        run_concurrently(spark, [extract.batch(domain).measured for domain in domains]),
    )


def curated_warehouse(
    extract: Extract, domains: Iterable[Domain] = DOMAINS
) -> Warehouse:
    """Create a scratch warehouse and populate its star schema by replaying the extract's loads for ``domains``."""
    warehouse = Warehouse.scratch(extract.spark)
    require_success(
        curate_loads(warehouse, {domain: extract.raw(domain) for domain in domains})
    )
    return warehouse


def read_snapshots(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: table.read() for name, table in warehouse.snapshots.items()}
