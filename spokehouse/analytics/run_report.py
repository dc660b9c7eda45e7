"""Summary of a warehouse's daily runs, derived from its stored tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from spokehouse.domains import CHECKED_FOREIGN_KEYS
from spokehouse.functions.numeric import sum_money
from spokehouse.operators.frames import union_all
from spokehouse.warehouse import Warehouse

_COUNT_COLUMNS = (
    "rows_drained",
    "rows_pending",
    "versions_inserted",
    "versions_closed",
    "facts_inserted",
    "facts_unlinked",
)
_KPI_TABLE_BY_METRIC = {
    "flagged_rentals": "kpi_anomalous_rental",
    "active_last_30d": "kpi_rider_engagement",
    "healthy_bikes": "kpi_fleet_health",
}


def run_report(warehouse: Warehouse, run_times: Mapping[date, datetime]) -> DataFrame:
    """Return processed, inserted and closed row counts and the main snapshot KPIs for each day with raw rows.

    Rows that are still pending are counted under their load date.
    """
    runs = [
        pa.array(run_times, pa.date32()),
        pa.array(run_times.values(), pa.timestamp("us", "UTC")),
    ]
    runs = warehouse.spark.createDataFrame(pa.table(runs, ["run_date", "run_time"]))
    sum_exprs = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS]
    write_counts = (
        union_all(_iter_write_counts(warehouse))
        .groupBy("run_time", "pending_since")
        .agg(*sum_exprs)
    )
    snapshot_date = coalesce("run_date", "pending_since")
    write_counts = write_counts.join(runs, "run_time", "left").withColumn(
        "snapshot_date", snapshot_date
    )

    def read_kpi(snapshot: str, column: str) -> DataFrame:
        return warehouse.snapshots[snapshot].read().select("snapshot_date", column)

    kpis = [
        read_kpi(snapshot, column) for column, snapshot in _KPI_TABLE_BY_METRIC.items()
    ]
    kpis += [
        read_kpi("kpi_station_availability", "avg_docks_free"),
        read_kpi("kpi_arr_by_channel", "total_revenue"),
    ]
    return (
        union_all([write_counts, *kpis])
        .groupBy("snapshot_date")
        .agg(
            *sum_exprs,
            *[F.max(column).alias(column) for column in _KPI_TABLE_BY_METRIC],
            expr("coalesce(sum(bigint(avg_docks_free)), 0) AS station_starts"),
            coalesce(sum_money("total_revenue"), lit(0.0)).alias("total_revenue"),
        )
        .filter("snapshot_date IS NOT NULL AND rows_drained + rows_pending > 0")
    )


def _iter_write_counts(warehouse: Warehouse) -> Iterator[DataFrame]:
    """Yield partial counts from the stored tables, keyed by the ``run_time`` of the run that processed the rows."""
    for domain, table in warehouse.raw.items():
        processed_loads = warehouse.ledger.read().filter(
            f"domain = '{domain.name}' AND status = 'SUCCESS'"
        )
        processed_loads = processed_loads.groupBy(expr("load_id AS _load_id")).agg(
            F.min("attempted_at").alias("run_time")
        )
        load_counts = (
            table.read()
            .groupBy("_load_id", expr("to_date(_loaded_at) AS loaded"))
            .count()
        )
        yield load_counts.join(processed_loads, "_load_id", "left").selectExpr(
            "run_time",
            "if(run_time IS NULL, loaded, NULL) AS pending_since",
            "if(run_time IS NULL, 0, count) AS rows_drained",
            "if(run_time IS NULL, count, 0) AS rows_pending",
        )
    for table in warehouse.dimensions.values():
        yield table.read().selectExpr(
            "effective_from AS run_time", "1L AS versions_inserted"
        )
        yield table.read().filter("NOT is_current").selectExpr(
            "effective_to AS run_time", "1L AS versions_closed"
        )
    is_unlinked = " OR ".join(
        f"{fk.surrogate_key} IS NULL" for fk in CHECKED_FOREIGN_KEYS
    )
    count_exprs = ["1L AS facts_inserted", f"bigint({is_unlinked}) AS facts_unlinked"]
    yield warehouse.facts.read().selectExpr("_curated_at AS run_time", *count_exprs)
