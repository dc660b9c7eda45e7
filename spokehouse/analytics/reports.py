"""Dashboard reports on the star schema. Facts are aggregated to the report's grain before joining dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from spokehouse.analytics.kpis import FLEET_METRICS, flag_active_riders
from spokehouse.analytics.star import StarSchema
from spokehouse.domains import (
    BIKE_FK,
    DIM_BIKE,
    DIM_STATION,
    DIM_USER,
    RIDER_FK,
    START_STATION_FK,
    Dimension,
    Rule,
)
from spokehouse.functions.numeric import (
    exact_mean,
    money_partial_sums,
    total_partial_sums,
    sum_money,
    percentage,
)
from spokehouse.operators.dedup import id_window_sql, with_id_hash
from spokehouse.operators.frames import cross_join_all
from spokehouse.operators.validation import flags_sql

# Sales channels that get their own column in the revenue trend.
CHANNELS = ("app", "kiosk", "corporate")

# Reasons a bike is not counted as healthy in the fleet snapshot.
ATTENTION_REASONS = (
    Rule("IN_MAINTENANCE", "status = 'maintenance'"),
    Rule("UNKNOWN_STATUS", "status IS NULL"),
    Rule("LOW_BATTERY", FLEET_METRICS["ebikes_low_battery"]),
    Rule("OVERDUE_SERVICE", FLEET_METRICS["bikes_overdue_service"]),
)

_RIDE_DATE = "to_date(start_time) AS ride_date"


def overview_counts(star: StarSchema) -> DataFrame:
    """Return one row with the counts of rentals and of current stations, bikes and riders."""
    dfs_by_metric = {
        "total_rentals": star.facts("date_sk"),
        "active_stations": star.current(DIM_STATION),
        "active_bikes": star.current(DIM_BIKE),
        "registered_users": star.current(DIM_USER),
    }
    return cross_join_all(
        df.selectExpr(f"count(*) AS {metric}") for metric, df in dfs_by_metric.items()
    )


def rentals_per_day(star: StarSchema) -> DataFrame:
    """Count rentals by start date."""
    by_date = star.facts("start_time").groupBy(expr(_RIDE_DATE))
    return by_date.agg(expr("count(*) AS rentals")).orderBy("ride_date")


def revenue_per_day(star: StarSchema) -> DataFrame:
    """Sum rental revenue by start date, including refunds."""
    by_date = star.facts("start_time", "price").groupBy(expr(_RIDE_DATE))
    return by_date.agg(sum_money("price").alias("revenue")).orderBy("ride_date")


def revenue_trend_by_channel(star: StarSchema) -> DataFrame:
    """Pivot daily revenue into one column per known channel plus ``other``, filling nulls with 0."""
    channel_group = when(col("channel").isin(*CHANNELS), col("channel")).otherwise(
        "other"
    )
    facts = star.facts("start_time", "channel", "price").withColumn(
        "heading", channel_group
    )
    revenue_exprs = [
        sum_money(f"if(heading = '{name}', price, NULL)").alias(name)
        for name in (*CHANNELS, "other")
    ]
    return (
        facts.groupBy(expr(_RIDE_DATE))
        .agg(*revenue_exprs)
        .fillna(0.0)
        .orderBy("ride_date")
    )


def flagged_rentals(star: StarSchema, limit: int = 50) -> DataFrame:
    """Return the most recent flagged rentals, newest first."""
    detail_columns = [
        "channel",
        "plan_type",
        "price",
        "duration_sec",
        "distance_km",
        "anomaly_score",
    ]
    return (
        star.facts("rental_id", "start_time", "is_flagged", *detail_columns)
        .filter("is_flagged")
        .orderBy(desc("start_time"), "rental_id")
        .limit(limit)
        .selectExpr("rental_id", _RIDE_DATE, *detail_columns)
    )


def rider_activity(star: StarSchema) -> DataFrame:
    """Return the rental count, last rental date and total spend per current rider version, most rentals first."""
    as_of_column = star.tied_at(RIDER_FK)
    partial_totals = (
        star.facts("user_id", "start_time", "price", as_of_column)
        .groupBy(expr("user_id AS renter"), as_of_column)
        .agg(
            expr("count(*) AS rentals"),
            expr("max(start_time) AS last_start"),
            *money_partial_sums("price"),
        )
    )
    return (
        star.current(DIM_USER)
        .join(
            partial_totals,
            expr(f"user_id = renter AND {as_of_column} >= effective_from"),
            "left",
        )
        .groupBy("user_id", "region")
        .agg(
            expr("coalesce(sum(rentals), 0) AS total_rentals"),
            expr("to_date(max(last_start)) AS last_rental"),
            total_partial_sums().alias("total_spent"),
        )
        .orderBy(desc("total_rentals"), "user_id")
    )


def engagement_by_durable_id(star: StarSchema, day: date) -> DataFrame:
    """Count active riders per region by durable id and by current version, which misses earlier versions' rentals."""
    return (
        flag_active_riders(star, day)
        .groupBy("region")
        .agg(
            expr("count(*) AS total_registered"),
            expr("count_if(is_active_by_id) AS active_by_id"),
            expr("count_if(is_active_by_version) AS active_by_version"),
        )
        .withColumn("engagement_ratio", percentage("active_by_id", "total_registered"))
    )


def bike_status_distribution(star: StarSchema) -> DataFrame:
    """Count bikes by status."""
    return star.current(DIM_BIKE).groupBy("status").agg(expr("count(*) AS bikes"))


def ebike_battery_levels(star: StarSchema) -> DataFrame:
    """Return all electric bikes, lowest battery level first."""
    ebikes = star.current(DIM_BIKE).filter("bike_type = 'ebike'")
    return ebikes.select("bike_id", "battery_level", "status", "odometer_km").orderBy(
        "battery_level", "bike_id"
    )


def bikes_needing_attention(star: StarSchema) -> DataFrame:
    """Return every bike that the fleet snapshot does not count as healthy, with the reasons."""
    detail_columns = ["bike_type", "status", "battery_level", "odometer_km"]
    unhealthy_bikes = star.current(DIM_BIKE).filter(
        f"({FLEET_METRICS['healthy_bikes']}) IS NOT TRUE"
    )
    return unhealthy_bikes.selectExpr(
        "bike_id", *detail_columns, f"{flags_sql(ATTENTION_REASONS)} AS reasons"
    )


def station_version_history(star: StarSchema) -> DataFrame:
    """Return all station versions with their effective dates."""
    return _version_history(
        star.versions(DIM_STATION), DIM_STATION, "capacity", "city_zone"
    )


def user_version_history(star: StarSchema) -> DataFrame:
    """Return all rider versions with their effective dates."""
    return _version_history(star.versions(DIM_USER), DIM_USER, "email", "region")


def bike_version_history(star: StarSchema) -> DataFrame:
    """Return the full history of bikes that have more than one version."""
    row_number_sql = (
        f"row_number() OVER ({id_window_sql('bike_id', 'effective_from')}) AS number"
    )
    numbered_versions = with_id_hash(star.versions(DIM_BIKE), "bike_id").selectExpr(
        "*", row_number_sql
    )
    changed_bikes = numbered_versions.filter("number > 1 OR NOT is_current")
    return _version_history(
        changed_bikes, DIM_BIKE, "bike_type", "status", "battery_level", "odometer_km"
    )


def _version_history(
    versions: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    return versions.orderBy(dimension.id, "effective_from").selectExpr(
        dimension.id,
        *attributes,
        "to_date(effective_from) AS from_date",
        "coalesce(string(to_date(effective_to)), 'current') AS to_date",
        "is_current",
    )


def ride_time_versions(star: StarSchema) -> DataFrame:
    """Return each rental with its station, bike and rider attributes as of the ride's start time."""
    attributes = {
        START_STATION_FK: ["city_zone", "capacity"],
        BIKE_FK: ["status AS bike_status", "battery_level"],
        RIDER_FK: ["region", "kyc_status"],
    }
    return star.facts_as_of("start_time", ["rental_id", "start_time"], attributes)


def rentals_by_weekday(star: StarSchema) -> DataFrame:
    """Count rentals by day of the week, Monday first."""
    return _aggregate_by_calendar(star, "day_of_week", "day_name", with_revenue=False)


def rentals_by_month(star: StarSchema) -> DataFrame:
    """Count rentals by month of the year, across all years."""
    return _aggregate_by_calendar(star, "month", "month_name", with_revenue=False)


def rentals_weekday_weekend(star: StarSchema) -> DataFrame:
    """Return rental counts and revenue for weekdays versus weekends."""
    return _aggregate_by_calendar(
        star, "if(is_weekend, 'Weekend', 'Weekday') AS day_type"
    )


def rentals_by_quarter(star: StarSchema) -> DataFrame:
    """Return rental counts and revenue per calendar quarter."""
    return _aggregate_by_calendar(
        star, "year", "quarter", "concat(year, ' Q', quarter) AS period"
    )


def rentals_on_holidays(
    star: StarSchema, calendar: DataFrame | None = None
) -> DataFrame:
    """Return rentals, revenue and mean rentals per active day for holidays, non-holiday weekends and workdays."""
    daily_totals = (
        star.facts("date_sk", "price")
        .groupBy("date_sk")
        .agg(expr("count(*) AS starts"), *money_partial_sums("price"))
    )
    return (
        daily_totals.join(star.calendar() if calendar is None else calendar, "date_sk")
        .groupBy(
            expr(
                "if(is_holiday, 'Holiday', if(is_weekend, 'Weekend', 'Workday')) AS day_type"
            )
        )
        .agg(
            expr("count(*) AS ride_days"),
            expr("sum(starts) AS rentals"),
            exact_mean("starts").alias("rentals_per_day"),
            total_partial_sums().alias("revenue"),
        )
    )


def _aggregate_by_calendar(
    star: StarSchema, *group_exprs: str, with_revenue: bool = True
) -> DataFrame:
    """Return totals grouped and sorted by calendar attributes. Rentals outside the calendar are dropped."""
    daily_aggs = [expr("count(*) AS rentals")]
    group_aggs = [expr("sum(rentals) AS rentals")]
    if with_revenue:
        daily_aggs += money_partial_sums("price")
        group_aggs.append(total_partial_sums().alias("revenue"))
    facts = star.facts("date_sk", "price") if with_revenue else star.facts("date_sk")
    daily_totals = facts.groupBy("date_sk").agg(*daily_aggs)
    calendar = star.calendar().selectExpr("date_sk", *group_exprs)
    group_columns = calendar.columns[1:]
    return (
        daily_totals.join(calendar, "date_sk")
        .groupBy(*group_columns)
        .agg(*group_aggs)
        .orderBy(*group_columns)
    )


def calendar_coverage(star: StarSchema) -> DataFrame:
    """Return the calendar's date range and the number of rentals inside and outside it."""
    daily_counts = (
        star.facts("date_sk").groupBy("date_sk").agg(expr("count(*) AS rentals"))
    )
    return daily_counts.join(star.calendar(), "date_sk", "full").selectExpr(
        "count(full_date) AS calendar_rows",
        "min(full_date) AS first_date",
        "max(full_date) AS last_date",
        "coalesce(sum(rentals) FILTER (WHERE full_date IS NOT NULL), 0) AS rentals_inside",
        "coalesce(sum(rentals) FILTER (WHERE full_date IS NULL), 0) AS rentals_outside",
    )
