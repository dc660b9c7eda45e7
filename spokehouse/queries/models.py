"""Queries for anomaly detection, forecasting, station network analysis and approximate aggregates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import estimates, forecast, network, risk
from spokehouse.analytics.kpis import ANOMALOUS_RENTAL
from spokehouse.domains import RENTALS, STATIONS
from spokehouse.functions.times import utc_now
from spokehouse.operators.outages import compute_daily_availability
from spokehouse.plans.audit import require_success
from spokehouse.plans.maintenance import tag_anomalies
from spokehouse.plans.snapshots import refresh_snapshots
from spokehouse.queries.common import (
    CLOSING_DATE,
    curated_warehouse,
    build_replayed_star,
)
from spokehouse.sources.extract import Extract

# Default start dates of the models' holdout periods.
FIRST_SCORED_DAY = date(2025, 3, 1)
FIRST_FORECAST_DAY = date(2025, 3, 17)


def anomaly_rule_hits(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Tag anomalies, refresh the day's snapshot and return each rental's rule hits with the snapshot's top rules."""
    warehouse = curated_warehouse(Extract(spark, data_dir), [RENTALS])
    require_success([tag_anomalies(warehouse)])
    require_success(refresh_snapshots(warehouse, day, utc_now(), [ANOMALOUS_RENTAL]))
    rentals_df = warehouse.facts.read().selectExpr(
        "rental_id",
        "to_date(start_time) AS ride_date",
        "is_flagged",
        "coalesce(anomaly_rules_hit, array()) AS anomaly_rules_hit",
    )
    snapshot_df = warehouse.snapshots[ANOMALOUS_RENTAL.name].latest()
    return rentals_df.withColumn(
        "top_rules_hit", snapshot_df.select("top_rules_hit").scalar()
    )


def anomaly_score_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train a risk model on the flags of earlier rentals and score those from ``first_day`` on, on a 0 to 100 scale."""
    return risk.score_held_out(build_replayed_star(spark, data_dir, RENTALS), first_day)


def station_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return each station's predicted and actual rental starts for the week beginning on ``first_day``."""
    return forecast.forecast_starts(
        build_replayed_star(spark, data_dir, RENTALS), first_day
    )


def station_time_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of time with at least one bike and one free dock, per station and load date."""
    star = build_replayed_star(spark, data_dir, STATIONS, RENTALS)
    return network.time_availability(star, star.load_days())


def station_measured_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of time with at least one bike and one free dock from dock readings, per station and day."""
    return compute_daily_availability(Extract(spark, data_dir).dock_readings())


def station_net_flow(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Return each station's arrivals minus departures on ``day``, i.e. the bikes to rebalance overnight."""
    return network.net_flow(
        build_replayed_star(spark, data_dir, STATIONS, RENTALS), day
    )


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into service areas connected by trips, so that rebalancing can be planned per area."""
    return network.service_areas(
        build_replayed_star(spark, data_dir, STATIONS, RENTALS)
    )


def station_flow_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the steady-state distribution of bikes across stations, assuming the observed trip patterns continue."""
    return network.flow_shares(build_replayed_star(spark, data_dir, STATIONS, RENTALS))


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily and rolling 30-day active rider counts over the full history."""
    return estimates.rolling_riders(build_replayed_star(spark, data_dir, RENTALS))


def approx_trip_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of ride duration and distance per channel and plan."""
    return estimates.trip_percentiles(build_replayed_star(spark, data_dir, RENTALS))
