"""The five daily KPIs.

Each KPI has a snapshot function, which uses the current state of the star schema, and a history function, which
reconstructs end-of-day snapshots for past dates. History functions avoid joining facts to dates: they scan the
facts once, convert them to dated deltas and compute running totals.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lead, lit, to_date

from spokehouse.analytics.anomaly_rules import top_rules_hit
from spokehouse.analytics.star import StarSchema
from spokehouse.domains import (
    BIKES,
    DIM_BIKE,
    DIM_STATION,
    DIM_USER,
    RENTALS,
    RIDER_FK,
    START_STATION_FK,
    STATIONS,
    USERS,
    Domain,
)
from spokehouse.functions.numeric import (
    PARTIAL_SUM_COLUMNS,
    finalize_partial_sums,
    percentage,
)
from spokehouse.operators.days import (
    explode_spans_by_day,
    running_totals,
    spans_to_deltas,
)
from spokehouse.operators.facts import started_on, started_since, aggregate_totals
from spokehouse.operators.frames import union_all

ENGAGEMENT_DAYS = 30
LOW_BATTERY_PERCENT = 25
SERVICE_DUE_KM = 50000
UNKNOWN_LABEL = "unknown"

# SQL predicates that select the bikes counted in each fleet snapshot metric.
FLEET_METRICS = {
    "healthy_bikes": (
        "status != 'maintenance'"
        f" AND (bike_type = 'classic' OR battery_level >= {LOW_BATTERY_PERCENT})"
        f" AND odometer_km < {SERVICE_DUE_KM}"
    ),
    "ebikes_low_battery": f"bike_type = 'ebike' AND battery_level < {LOW_BATTERY_PERCENT}",
    "bikes_overdue_service": f"odometer_km >= {SERVICE_DUE_KM}",
}

# A version is current at end of day for each date in the half-open range [effective_from, effective_to).
_EFFECTIVE_DATE_EXPRS = ("to_date(effective_from)", "to_date(effective_to)")


def _with_snapshot_date(df: DataFrame, day: date) -> DataFrame:
    return df.withColumn("snapshot_date", lit(day))


def anomalous_rental(star: StarSchema, day: date) -> DataFrame:
    """Compute the percentage of rentals flagged by the source and, if tagged, the most-triggered anomaly rules."""
    totals = star.totals("is_flagged", "anomaly_rules_hit").agg(
        expr("coalesce(sum(rentals), 0) AS total_rentals"),
        expr("sum(if(is_flagged, rentals, 0)) AS flagged_rentals"),
        top_rules_hit(weight="rentals").alias("top_rules_hit"),
    )
    return _select_anomaly_columns(_with_snapshot_date(totals, day))


def anomalous_rental_history(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Reconstruct anomaly snapshots for ``days``. ``top_rules_hit`` is null because rule tags have no timestamp."""
    deltas = star.facts("_curated_at", "is_flagged").selectExpr(
        "to_date(_curated_at) AS snapshot_date",
        "1 AS total_rentals",
        "int(is_flagged) AS flagged_rentals",
    )
    totals = running_totals(deltas, days)
    return _select_anomaly_columns(
        totals.withColumn("top_rules_hit", lit(None).cast("array<string>"))
    )


def _select_anomaly_columns(totals: DataFrame) -> DataFrame:
    return totals.select(
        "snapshot_date",
        "total_rentals",
        expr("if(total_rentals > 0, flagged_rentals, NULL) AS flagged_rentals"),
        percentage("flagged_rentals", "total_rentals").alias("anomaly_probability"),
        "top_rules_hit",
    )


def station_availability(star: StarSchema, day: date, by_id: bool = False) -> DataFrame:
    """Compute each current station version's capacity minus the day's rental starts that reference it.

    The result may be negative. With ``by_id``, also count starts that reference an earlier station version or none.
    """
    starts = star.facts("start_station_id", star.tied_at(START_STATION_FK)).filter(
        started_on(day)
    )
    return _compute_availability(
        star,
        _with_snapshot_date(star.current(DIM_STATION), day),
        starts,
        ["station_id"],
        by_id,
    )


def station_availability_history(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Reconstruct availability for ``days``, excluding late-arriving rentals loaded after their start date."""
    starts = (
        star.facts(
            "start_station_id",
            "start_time",
            "_curated_at",
            star.tied_at(START_STATION_FK),
        )
        .withColumn("snapshot_date", to_date("start_time"))
        .filter("to_date(_curated_at) <= snapshot_date")
    )
    return _compute_availability(
        star, stations_by_day(star, days), starts, ["station_id", "snapshot_date"]
    )


def stations_by_day(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Return each station's version as of the end of each ``snapshot_date``."""
    return explode_spans_by_day(
        star.versions(DIM_STATION), days, *_EFFECTIVE_DATE_EXPRS
    )


def _compute_availability(
    star: StarSchema,
    stations: DataFrame,
    starts: DataFrame,
    join_keys: list[str],
    by_id: bool = False,
) -> DataFrame:
    """Compute station availability, pre-aggregating starts per load to avoid join skew from busy stations."""
    starts_per_load = (
        starts.withColumnsRenamed(
            {
                "start_station_id": "station_id",
                star.tied_at(START_STATION_FK): "tied_at",
            }
        )
        .groupBy(*join_keys, "tied_at")
        .agg(expr("count(*) AS starts"))
    )
    version_filter_sql = "true" if by_id else "tied_at >= effective_from"
    return (
        stations.join(starts_per_load, join_keys, "left")
        .groupBy("snapshot_date", "station_sk", "station_id", "city_zone", "capacity")
        .agg(
            expr(
                f"coalesce(sum(starts) FILTER (WHERE {version_filter_sql}), 0) AS starts"
            )
        )
        .select(
            "snapshot_date",
            "station_sk",
            "station_id",
            "city_zone",
            percentage("capacity - starts", "capacity").alias("pct_time_available"),
            expr("double(capacity - starts) AS avg_bikes_available"),
            expr("double(starts) AS avg_docks_free"),
        )
    )


def engagement_window_start(day: date) -> date:
    """Return the earliest ride date that makes a rider active on ``day``. The window has no upper bound."""
    return day - timedelta(days=ENGAGEMENT_DAYS)


def flag_active_riders(star: StarSchema, day: date) -> DataFrame:
    """Return the current rider versions with two activity flags for ``day``.

    ``is_active_by_id`` is true if the rider has any recent rental. ``is_active_by_version`` is true if a recent
    rental references the current version.
    """
    resolved_at_column = star.tied_at(RIDER_FK)
    recent_rentals = star.facts("user_id", resolved_at_column).filter(
        started_since(engagement_window_start(day))
    )
    rider_activity = recent_rentals.groupBy("user_id").agg(
        expr("count(*) AS rentals"), expr(f"max({resolved_at_column}) AS tied_at")
    )
    return (
        star.current(DIM_USER)
        .join(rider_activity, "user_id", "left")
        .selectExpr(
            "*",
            "rentals > 0 AS is_active_by_id",
            "tied_at >= effective_from AS is_active_by_version",
        )
    )


def rider_engagement(star: StarSchema, day: date, by_id: bool = False) -> DataFrame:
    """Compute the percentage of current rider versions referenced by a recent rental.

    With ``by_id``, also count rentals that reference an earlier rider version or none.
    """
    active_count_sql = f"count_if({'is_active_by_id' if by_id else 'is_active_by_version'}) AS active_last_30d"
    return _select_engagement_columns(
        _with_snapshot_date(
            flag_active_riders(star, day).selectExpr(
                "count(*) AS total_registered", active_count_sql
            ),
            day,
        )
    )


def rider_engagement_history(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Reconstruct rider engagement snapshots for ``days``.

    A rental keeps its rider version active from its load date until it leaves the engagement window or the version
    expires. Rentals are pre-aggregated to one row per rider and load to bound the window partition size for busy
    riders, then sorted after the version they reference. Each span is trimmed to start where that version's
    earlier spans end, so no rider is counted twice on the same day.
    """
    versions = star.versions(DIM_USER).selectExpr(
        "user_id", "effective_from", "effective_to"
    )
    rentals = (
        star.facts("user_id", "start_time", "_curated_at", star.tied_at(RIDER_FK))
        .groupBy(
            "user_id",
            expr(f"{star.tied_at(RIDER_FK)} AS tied_at"),
            expr("to_date(_curated_at) AS loaded_on"),
        )
        .agg(expr(f"to_date(max(start_time)) + {ENGAGEMENT_DAYS + 1} AS stale_on"))
    )
    rider_window = Window.partitionBy("user_id").orderBy(
        coalesce("effective_from", "tied_at"), "loaded_on"
    )
    version = expr(
        "last(if(loaded_on IS NULL, struct(effective_from, effective_to), NULL), true)"
    ).over(rider_window)
    preceding_window = (
        Window.partitionBy("user_id", "version")
        .orderBy("loaded_on")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        union_all([versions, rentals])
        .withColumn("version", version)
        .filter("version IS NOT NULL")
        .withColumn("counted_until", F.max("stale_on").over(preceding_window))
        .selectExpr(
            "greatest(to_date(version.effective_from), loaded_on, counted_until) AS first",
            "least(stale_on, to_date(version.effective_to)) AS until",
            "loaded_on IS NULL AS is_version",
        )
        .filter("until IS NULL OR first < until")
    )
    deltas = spans_to_deltas(
        spans,
        "first",
        "until",
        total_registered="is_version",
        active_last_30d="NOT is_version",
    )
    return _select_engagement_columns(running_totals(deltas, days))


def _select_engagement_columns(totals: DataFrame) -> DataFrame:
    ratio = percentage("active_last_30d", "total_registered")
    return totals.select(
        "snapshot_date",
        "total_registered",
        "active_last_30d",
        ratio.alias("engagement_ratio"),
    )


def fleet_health(star: StarSchema, day: date) -> DataFrame:
    """Compute the percentage of bikes that are in service, charged and not due for maintenance."""
    metric_exprs = [
        f"count_if({predicate}) AS {name}" for name, predicate in FLEET_METRICS.items()
    ]
    return _select_fleet_columns(
        _with_snapshot_date(
            star.current(DIM_BIKE).selectExpr("count(*) AS total_bikes", *metric_exprs),
            day,
        )
    )


def fleet_health_history(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Reconstruct fleet health snapshots for ``days``, counting each bike version over its effective date range."""
    deltas = spans_to_deltas(
        star.versions(DIM_BIKE),
        *_EFFECTIVE_DATE_EXPRS,
        total_bikes="1",
        **FLEET_METRICS,
    )
    return _select_fleet_columns(running_totals(deltas, days))


def _select_fleet_columns(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: expr(f"if(total_bikes > 0, {name}, NULL)") for name in FLEET_METRICS}
    ).select(
        "snapshot_date",
        "total_bikes",
        "healthy_bikes",
        percentage("healthy_bikes", "total_bikes").alias("health_index"),
        "ebikes_low_battery",
        "bikes_overdue_service",
    )


def revenue_by_channel(star: StarSchema, day: date) -> DataFrame:
    """Compute rental count, total revenue and average revenue per channel and plan.

    Null channels and plans form separate groups, labelled as unknown.
    """
    return _select_revenue_columns(
        _with_snapshot_date(star.totals("channel", "plan_type"), day)
    )


def revenue_by_channel_history(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Reconstruct revenue snapshots by forward-filling running totals per channel and plan between load dates."""
    cumulative_window = Window.partitionBy("channel", "plan_type").orderBy("loaded_on")
    facts = star.facts("channel", "plan_type", "price", "_curated_at").withColumn(
        "loaded_on", to_date("_curated_at")
    )
    totals = (
        aggregate_totals(facts, ["channel", "plan_type", "loaded_on"])
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("rentals", *PARTIAL_SUM_COLUMNS)
            }
        )
        .withColumn("next_loaded_on", lead("loaded_on").over(cumulative_window))
    )
    return _select_revenue_columns(
        explode_spans_by_day(totals, days, "loaded_on", "next_loaded_on")
    )


def _select_revenue_columns(totals: DataFrame) -> DataFrame:
    return totals.fillna(UNKNOWN_LABEL, ["channel", "plan_type"]).select(
        "snapshot_date",
        "channel",
        "plan_type",
        expr("rentals AS total_rentals"),
        finalize_partial_sums().alias("total_revenue"),
        finalize_partial_sums(per="rentals").alias("avg_rental_rev"),
    )


@dataclass(frozen=True)
class Kpi:
    """A KPI definition: its table name, source domains, and snapshot and history functions."""

    name: str
    sources: tuple[Domain, ...]
    snapshot: Callable[[StarSchema, date], DataFrame]
    history: Callable[[StarSchema, Sequence[date]], DataFrame]

    @property
    def domain(self) -> Domain:
        """The domain recorded for this KPI in the audit log."""
        return self.sources[0]


ANOMALOUS_RENTAL = Kpi(
    "kpi_anomalous_rental", (RENTALS,), anomalous_rental, anomalous_rental_history
)
STATION_AVAILABILITY = Kpi(
    "kpi_station_availability",
    (STATIONS, RENTALS),
    station_availability,
    station_availability_history,
)
RIDER_ENGAGEMENT = Kpi(
    "kpi_rider_engagement", (USERS, RENTALS), rider_engagement, rider_engagement_history
)
FLEET_HEALTH = Kpi("kpi_fleet_health", (BIKES,), fleet_health, fleet_health_history)
REVENUE_BY_CHANNEL = Kpi(
    "kpi_arr_by_channel", (RENTALS,), revenue_by_channel, revenue_by_channel_history
)

KPIS = (
    ANOMALOUS_RENTAL,
    STATION_AVAILABILITY,
    RIDER_ENGAGEMENT,
    FLEET_HEALTH,
    REVENUE_BY_CHANNEL,
)
