"""Dashboard reports over KPI snapshots and the audit log.

Trend reports take the full snapshot history; rankings and summaries take a single snapshot date.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, expr, lag, lead, lit

from spokehouse.functions.numeric import exact_mean, money_difference, sum_money
from spokehouse.operators.frames import cross_join_all, union_all

LOW_AVAILABILITY_PERCENT = 50

_AVAILABILITY_COLUMNS = [
    "station_id",
    "city_zone",
    "pct_time_available",
    "avg_bikes_available",
    "avg_docks_free",
]


def _build_trend(snapshots: DataFrame) -> DataFrame:
    """Sort snapshots by date and flag the latest. Expects one row per day."""
    is_latest = lead("snapshot_date").over(Window.orderBy("snapshot_date")).isNull()
    return (
        snapshots.drop("_computed_at")
        .withColumn("is_latest", is_latest)
        .orderBy("snapshot_date")
    )


def anomaly_trend(snapshots: DataFrame) -> DataFrame:
    """Return the percentage of flagged rentals over time and its change from the previous snapshot."""
    return _build_trend(
        snapshots.withColumn(
            "previous", lag("anomaly_probability").over(Window.orderBy("snapshot_date"))
        )
        .withColumn("delta", money_difference("anomaly_probability", "previous"))
        .drop("previous", "top_rules_hit")
    )


def engagement_trend(snapshots: DataFrame) -> DataFrame:
    """Return rider engagement over time."""
    return _build_trend(snapshots)


def fleet_trend(snapshots: DataFrame) -> DataFrame:
    """Return fleet health over time, flagging days when bikes were overdue for service."""
    return _build_trend(
        snapshots.withColumn(
            "service_warning", expr("(bikes_overdue_service > 0) IS TRUE")
        )
    )


def availability_ranking(snapshot: DataFrame) -> DataFrame:
    """Sort stations by ascending availability. The id tiebreaker avoids skew from the many ties at 100 percent."""
    return snapshot.select("snapshot_date", *_AVAILABILITY_COLUMNS).orderBy(
        "pct_time_available", "station_id"
    )


def low_availability_stations(snapshot: DataFrame) -> DataFrame:
    """Return the stations that need rebalancing, sorted by ascending availability."""
    below_threshold = snapshot.filter(
        f"pct_time_available < {LOW_AVAILABILITY_PERCENT}"
    )
    return availability_ranking(below_threshold).drop("snapshot_date")


def availability_summary(snapshot: DataFrame) -> DataFrame:
    """Return the station count, mean availability and number of stations that need rebalancing."""
    return snapshot.agg(
        expr("count(*) AS stations_monitored"),
        exact_mean("pct_time_available", decimals=1).alias("avg_availability"),
        expr(
            f"count_if(pct_time_available < {LOW_AVAILABILITY_PERCENT}) AS stations_below_50"
        ),
    )


def revenue_ranking(snapshot: DataFrame) -> DataFrame:
    """Sort channels and plans by descending revenue, with nulls (no priced rentals) first."""
    return snapshot.drop("_computed_at").orderBy(
        desc_nulls_first("total_revenue"), "channel", "plan_type"
    )


def revenue_totals(snapshot: DataFrame) -> DataFrame:
    """Return revenue, rental count and revenue per rental across all channels and plans, filling nulls with 0."""
    return snapshot.agg(
        sum_money("total_revenue").alias("total_revenue"),
        F.sum("total_rentals").alias("total_rentals"),
        exact_mean("total_revenue", per="sum(total_rentals)").alias("avg_per_rental"),
    ).fillna(0)


def revenue_by_channel_and_plan(snapshot: DataFrame) -> DataFrame:
    """Aggregate revenue separately by channel and by plan."""
    unpivoted = snapshot.unpivot(
        "total_revenue", ["channel", "plan_type"], "breakdown", "label"
    )
    return (
        unpivoted.groupBy("breakdown", "label")
        .agg(sum_money("total_revenue").alias("revenue"))
        .fillna(0)
    )


def headline(snapshots: Mapping[str, DataFrame], day: date) -> DataFrame:
    """Return one row with the main metrics of all five KPIs for ``day``. ``snapshots`` is keyed by table name."""
    day_snapshots = {
        name: df.filter(col("snapshot_date") == day) for name, df in snapshots.items()
    }
    metric_dfs = [
        day_snapshots["kpi_anomalous_rental"].select(
            "total_rentals", "flagged_rentals", "anomaly_probability"
        ),
        day_snapshots["kpi_rider_engagement"].select(
            "total_registered", "active_last_30d", "engagement_ratio"
        ),
        day_snapshots["kpi_fleet_health"].select(
            "total_bikes", "healthy_bikes", "health_index"
        ),
        day_snapshots["kpi_station_availability"].selectExpr(
            "count(*) AS stations",
            "coalesce(sum(bigint(avg_docks_free)), 0) AS station_starts",
        ),
        revenue_totals(day_snapshots["kpi_arr_by_channel"]).select("total_revenue"),
    ]
    return cross_join_all(metric_dfs).select(lit(day).alias("snapshot_date"), "*")


def control_totals(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and sum the main metric per snapshot table and date, to detect duplicate or missing rows."""
    metric_columns = {
        "kpi_anomalous_rental": "flagged_rentals",
        "kpi_station_availability": "avg_docks_free",
        "kpi_rider_engagement": "active_last_30d",
        "kpi_fleet_health": "healthy_bikes",
        "kpi_arr_by_channel": "total_revenue",
    }
    metrics = union_all(
        df.selectExpr(
            f"'{name}' AS kpi",
            "snapshot_date",
            f"double({metric_columns[name]}) AS figure",
        )
        for name, df in snapshots.items()
    )
    by_kpi_and_date = metrics.groupBy("kpi", "snapshot_date")
    return by_kpi_and_date.agg(
        expr("count(*) AS row_count"), sum_money("figure").alias("total")
    ).fillna(0)


def audit_recent(audit_log: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most recently started pipeline steps, newest first."""
    detail_columns = [
        "layer",
        "domain",
        "operation",
        "rows_processed",
        "rows_inserted",
        "status",
        "error_message",
    ]
    recent_steps = audit_log.orderBy(desc("started_at"), desc("log_id")).limit(limit)
    return recent_steps.selectExpr(
        "log_id", "to_date(started_at) AS run_date", *detail_columns
    )


def audit_summary(audit_log: DataFrame) -> DataFrame:
    """Summarize step counts, row counts and durations per layer, domain and status."""
    return audit_log.groupBy("layer", "domain", "status").agg(
        expr("count(*) AS step_count"),
        expr("coalesce(sum(rows_processed), 0) AS rows_processed"),
        expr("coalesce(sum(rows_inserted), 0) AS rows_inserted"),
        expr("avg(duration_sec) AS avg_duration_sec"),
        expr("max(duration_sec) AS max_duration_sec"),
        expr("max(started_at) AS last_started_at"),
    )
