"""Dashboard reports computed from an extract's star schema."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import reports
from spokehouse.domains import BIKES, DOMAINS, RENTALS, STATIONS, USERS
from spokehouse.operators.calendar import build_calendar
from spokehouse.queries.common import CLOSING_DATE, build_replayed_star
from spokehouse.sources.extract import Extract


def overview_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts of rentals, stations, bikes and riders."""
    return reports.overview_counts(build_replayed_star(spark, data_dir, *DOMAINS))


def rentals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals per day."""
    return reports.rentals_per_day(build_replayed_star(spark, data_dir, RENTALS))


def revenue_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental revenue per day."""
    return reports.revenue_per_day(build_replayed_star(spark, data_dir, RENTALS))


def revenue_trend_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue pivoted by channel, with gaps filled with zero."""
    return reports.revenue_trend_by_channel(
        build_replayed_star(spark, data_dir, RENTALS)
    )


def flagged_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent flagged rentals."""
    return reports.flagged_rentals(build_replayed_star(spark, data_dir, RENTALS))


def rider_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental count, last rental date and total spend of every registered rider."""
    return reports.rider_activity(build_replayed_star(spark, data_dir, USERS, RENTALS))


def bike_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bikes by status."""
    return reports.bike_status_distribution(build_replayed_star(spark, data_dir, BIKES))


def ebike_battery_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all electric bikes ordered by battery level, lowest first."""
    return reports.ebike_battery_levels(build_replayed_star(spark, data_dir, BIKES))


def bikes_needing_attention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes that fail a health check, with the reasons."""
    return reports.bikes_needing_attention(build_replayed_star(spark, data_dir, BIKES))


def station_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all station versions with their effective dates."""
    return reports.station_version_history(
        build_replayed_star(spark, data_dir, STATIONS)
    )


def user_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rider versions with their effective dates."""
    return reports.user_version_history(build_replayed_star(spark, data_dir, USERS))


def bike_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions of the bikes that have changed at least once."""
    return reports.bike_version_history(build_replayed_star(spark, data_dir, BIKES))


def ride_time_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rental with its station, bike and rider attributes as of the ride's start time."""
    return reports.ride_time_versions(build_replayed_star(spark, data_dir, *DOMAINS))


def rentals_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by day of the week."""
    return reports.rentals_by_weekday(build_replayed_star(spark, data_dir, RENTALS))


def rentals_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rentals by month of the year, aggregated across all years."""
    return reports.rentals_by_month(build_replayed_star(spark, data_dir, RENTALS))


def rentals_weekday_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rentals and revenue between weekdays and weekends."""
    return reports.rentals_weekday_weekend(
        build_replayed_star(spark, data_dir, RENTALS)
    )


def rentals_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rental count and revenue per calendar quarter."""
    return reports.rentals_by_quarter(build_replayed_star(spark, data_dir, RENTALS))


def rentals_on_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rentals and revenue across holidays, weekends and workdays."""
    calendar_df = build_calendar(spark, Extract(spark, data_dir).holidays())
    return reports.rentals_on_holidays(
        build_replayed_star(spark, data_dir, RENTALS), calendar_df
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension's range and the count of out-of-range rentals, which date-based reports omit."""
    return reports.calendar_coverage(build_replayed_star(spark, data_dir, RENTALS))


def engagement_by_durable_id(
    spark: SparkSession, data_dir: str, day: date = CLOSING_DATE
) -> DataFrame:
    """Return 30-day engagement per region by durable rider id, alongside the lower count by dimension version."""
    return reports.engagement_by_durable_id(
        build_replayed_star(spark, data_dir, USERS, RENTALS), day
    )
