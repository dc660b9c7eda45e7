"""Queries that compute, store and report on the daily KPI snapshots."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import kpi_reports, kpis
from spokehouse.analytics.star import (
    PointInTimeStarSchema,
    ReplayedStarSchema,
    StoredStarSchema,
)
from spokehouse.domains import RENTALS, STATIONS
from spokehouse.functions.times import utc_now
from spokehouse.plans.audit import require_success
from spokehouse.plans.snapshots import backfill_snapshots, refresh_snapshots
from spokehouse.queries.common import (
    CLOSING_DATE,
    curated_warehouse,
    build_replayed_star,
    read_snapshots,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract
from spokehouse.warehouse import Warehouse


def _compute_snapshot(
    spark: SparkSession, data_dir: str, kpi: kpis.Kpi, day: date
) -> DataFrame:
    return _refresh_and_read(
        Warehouse.scratch(spark),
        build_replayed_star(spark, data_dir, *kpi.sources),
        kpi,
        day,
    )


def _refresh_and_read(
    warehouse: Warehouse, star: ReplayedStarSchema, kpi: kpis.Kpi, day: date
) -> DataFrame:
    require_success(refresh_snapshots(warehouse, day, utc_now(), [kpi], star))
    return warehouse.snapshots[kpi.name].read().drop("_computed_at")


def _backfill_and_read(spark: SparkSession, data_dir: str, kpi: kpis.Kpi) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    star = build_replayed_star(spark, data_dir, *kpi.sources)
    require_success(
        backfill_snapshots(warehouse, star.load_days(), utc_now(), [kpi], star)
    )
    return warehouse.snapshots[kpi.name].read().drop("_computed_at")


def _latest_snapshot(spark: SparkSession, data_dir: str, kpi: kpis.Kpi) -> DataFrame:
    """Compute the KPI's snapshot for the latest date on which any of its sources was loaded."""
    star = build_replayed_star(spark, data_dir, *kpi.sources)
    return kpi.snapshot(star, star.last_load_day() or CLOSING_DATE)


def _snapshot_history(spark: SparkSession, data_dir: str, kpi: kpis.Kpi) -> DataFrame:
    """Compute the KPI's snapshots for every date on which any of its sources was loaded."""
    star = build_replayed_star(spark, data_dir, *kpi.sources)
    return kpi.history(star, star.load_days())


def kpi_anomalous_rental(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Store and return the day's share of rentals flagged as suspicious."""
    return _compute_snapshot(spark, data_dir, kpis.ANOMALOUS_RENTAL, day)


def kpi_station_availability(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Store and return each station's capacity minus the day's rental starts."""
    extract = Extract(spark, data_dir)
    kpi = kpis.STATION_AVAILABILITY
    # The snapshot includes surrogate keys, so stations must be read from a stored dimension table.
    setup_tasks = [
        partial(curated_warehouse, extract, [STATIONS]),
        extract.batch(RENTALS).measured,
    ]
    warehouse, rental_batch = run_concurrently(spark, setup_tasks)
    return _refresh_and_read(
        warehouse,
        ReplayedStarSchema(
            spark, [rental_batch], {STATIONS: warehouse.curated[STATIONS]}
        ),
        kpi,
        day,
    )


def kpi_rider_engagement(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Store and return the share of registered riders who rented in the last 30 days."""
    return _compute_snapshot(spark, data_dir, kpis.RIDER_ENGAGEMENT, day)


def kpi_fleet_health(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Store and return the share of bikes within all health thresholds."""
    return _compute_snapshot(spark, data_dir, kpis.FLEET_HEALTH, day)


def kpi_arr_by_channel(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Store and return total and average rental revenue per channel and plan."""
    return _compute_snapshot(spark, data_dir, kpis.REVENUE_BY_CHANNEL, day)


def kpi_snapshot_refresh(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Refresh all five snapshots for the prior day, then at noon and end of ``day``, and return their control totals."""
    warehouse = curated_warehouse(Extract(spark, data_dir))
    refreshes = [
        (
            day - timedelta(days=1),
            PointInTimeStarSchema(warehouse, datetime.combine(day, time(0))),
        ),
        (day, PointInTimeStarSchema(warehouse, datetime.combine(day, time(12)))),
        (day, StoredStarSchema(warehouse)),
    ]
    for snapshot_date, star in refreshes:
        require_success(
            refresh_snapshots(warehouse, snapshot_date, utc_now(), star=star)
        )
    return kpi_reports.control_totals(read_snapshots(warehouse))


def availability_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the station availability snapshot for every past load date, and return the stored table."""
    return _backfill_and_read(spark, data_dir, kpis.STATION_AVAILABILITY).drop(
        "station_sk"
    )


def revenue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snapshot of revenue per channel and plan for every past load date, and return the stored table."""
    return _backfill_and_read(spark, data_dir, kpis.REVENUE_BY_CHANNEL)


def availability_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stations in the latest availability snapshot, lowest availability first."""
    return kpi_reports.availability_ranking(
        _latest_snapshot(spark, data_dir, kpis.STATION_AVAILABILITY)
    )


def availability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean availability and station counts from the latest snapshot."""
    return kpi_reports.availability_summary(
        _latest_snapshot(spark, data_dir, kpis.STATION_AVAILABILITY)
    )


def low_availability_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations below 50 percent availability in the latest snapshot, which need rebalancing."""
    return kpi_reports.low_availability_stations(
        _latest_snapshot(spark, data_dir, kpis.STATION_AVAILABILITY)
    )


def revenue_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per channel and plan from the latest snapshot, highest first."""
    return kpi_reports.revenue_ranking(
        _latest_snapshot(spark, data_dir, kpis.REVENUE_BY_CHANNEL)
    )


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, total rentals and revenue per rental."""
    return kpi_reports.revenue_totals(
        _latest_snapshot(spark, data_dir, kpis.REVENUE_BY_CHANNEL)
    )


def revenue_by_channel_and_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue grouped separately by channel and by plan."""
    return kpi_reports.revenue_by_channel_and_plan(
        _latest_snapshot(spark, data_dir, kpis.REVENUE_BY_CHANNEL)
    )


def anomaly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day share of flagged rentals for every load date, with its day-over-day change."""
    return kpi_reports.anomaly_trend(
        _snapshot_history(spark, data_dir, kpis.ANOMALOUS_RENTAL)
    )


def engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-day rider engagement as of the end of every load date."""
    return kpi_reports.engagement_trend(
        _snapshot_history(spark, data_dir, kpis.RIDER_ENGAGEMENT)
    )


def fleet_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day fleet health for every load date, with the overdue-service warning."""
    return kpi_reports.fleet_trend(
        _snapshot_history(spark, data_dir, kpis.FLEET_HEALTH)
    )
