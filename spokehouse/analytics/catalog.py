"""Dashboard report registry. Runs reports by name against a persisted warehouse with role-based access control."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame

from spokehouse.analytics import (
    estimates,
    forecast,
    integrity,
    kpi_reports,
    kpis,
    network,
    quality,
    reports,
)
from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS
from spokehouse.functions.times import utc_now
from spokehouse.governance import GovernedStarSchema, read_as
from spokehouse.operators.batch import Batch
from spokehouse.operators.frames import union_all
from spokehouse.warehouse import Warehouse

_STAR_REPORTS = {
    report.__name__: report
    for report in (
        reports.overview_counts,
        reports.rentals_per_day,
        reports.revenue_per_day,
        reports.revenue_trend_by_channel,
        reports.flagged_rentals,
        reports.rider_activity,
        reports.bike_status_distribution,
        reports.ebike_battery_levels,
        reports.bikes_needing_attention,
        reports.station_version_history,
        reports.user_version_history,
        reports.bike_version_history,
        reports.ride_time_versions,
        reports.rentals_by_weekday,
        reports.rentals_by_month,
        reports.rentals_weekday_weekend,
        reports.rentals_by_quarter,
        reports.rentals_on_holidays,
        reports.calendar_coverage,
        quality.late_rentals_per_day,
        integrity.star_integrity,
        estimates.rolling_riders,
        estimates.trip_percentiles,
        network.service_areas,
        network.flow_shares,
    )
}
_STAR_REPORTS["dimension_change_causes"] = lambda star: union_all(
    quality.change_causes(star.versions(dimension), dimension)
    for dimension in DIMENSIONS.values()
)

_DATED_STAR_REPORTS = {
    "engagement_by_durable_id": reports.engagement_by_durable_id,
    "station_net_flow": network.net_flow,
    "station_time_availability": lambda star, day: network.time_availability(
        star, [day]
    ),
    "station_demand_forecast": lambda star, day: forecast.forecast_starts(
        star, day + timedelta(days=1)
    ),
}


def _union_across_domains(report_fn):
    return lambda raw_tables: union_all(
        report_fn(Batch(domain, df)) for domain, df in raw_tables.items()
    )


_RAW_REPORTS = {
    "upload_summary": _union_across_domains(
        lambda batch: quality.upload_summary(batch.rows, batch.domain)
    ),
    "cast_profile": _union_across_domains(quality.cast_profile),
    "dq_flag_counts": _union_across_domains(quality.flag_counts),
    "dq_pass_rate_by_day": _union_across_domains(quality.pass_rate_by_day),
    "layer_reconciliation": _union_across_domains(quality.layer_reconciliation),
    "orphan_references": lambda raw_tables: quality.orphan_references(
        Batch(RENTALS, raw_tables[RENTALS]), raw_tables
    ),
    "ignored_corrections": lambda raw_tables: quality.ignored_corrections(
        Batch(RENTALS, raw_tables[RENTALS])
    ),
}

_SNAPSHOT_HISTORY_REPORTS = {
    "anomaly_trend": (kpis.ANOMALOUS_RENTAL, kpi_reports.anomaly_trend),
    "engagement_trend": (kpis.RIDER_ENGAGEMENT, kpi_reports.engagement_trend),
    "fleet_trend": (kpis.FLEET_HEALTH, kpi_reports.fleet_trend),
}
_LATEST_SNAPSHOT_REPORTS = {
    "availability_latest": (
        kpis.STATION_AVAILABILITY,
        kpi_reports.availability_ranking,
    ),
    "availability_summary": (
        kpis.STATION_AVAILABILITY,
        kpi_reports.availability_summary,
    ),
    "low_availability_stations": (
        kpis.STATION_AVAILABILITY,
        kpi_reports.low_availability_stations,
    ),
    "revenue_latest": (kpis.REVENUE_BY_CHANNEL, kpi_reports.revenue_ranking),
    "revenue_totals": (kpis.REVENUE_BY_CHANNEL, kpi_reports.revenue_totals),
    "revenue_by_channel_and_plan": (
        kpis.REVENUE_BY_CHANNEL,
        kpi_reports.revenue_by_channel_and_plan,
    ),
}
_AUDIT_LOG_REPORTS = {
    "audit_recent": kpi_reports.audit_recent,
    "audit_summary": kpi_reports.audit_summary,
}


def names() -> list[str]:
    return [
        *_STAR_REPORTS,
        *_DATED_STAR_REPORTS,
        *_RAW_REPORTS,
        *_SNAPSHOT_HISTORY_REPORTS,
        *_LATEST_SNAPSHOT_REPORTS,
        *_AUDIT_LOG_REPORTS,
    ]


def report(
    warehouse: Warehouse, name: str, role: str, day: date | None = None
) -> DataFrame:
    """Build the named report from the rows and values visible to ``role``. Raw-layer reports require raw access.

    Single-day reports use ``day``, which defaults to today. The forecast covers the seven days after ``day``.
    """
    if name in _RAW_REPORTS:
        return _RAW_REPORTS[name](
            {
                domain: read_as(warehouse, f"raw/{domain.name}", role)
                for domain in DOMAINS
            }
        )
    if name in _DATED_STAR_REPORTS:
        return _DATED_STAR_REPORTS[name](
            GovernedStarSchema(warehouse, role), day or utc_now().date()
        )
    if name in _STAR_REPORTS:
        return _STAR_REPORTS[name](GovernedStarSchema(warehouse, role))
    if name in _SNAPSHOT_HISTORY_REPORTS:
        kpi, report_fn = _SNAPSHOT_HISTORY_REPORTS[name]
        return report_fn(warehouse.snapshots[kpi.name].read())
    if name in _LATEST_SNAPSHOT_REPORTS:
        kpi, report_fn = _LATEST_SNAPSHOT_REPORTS[name]
        return report_fn(warehouse.snapshots[kpi.name].latest())
    return _AUDIT_LOG_REPORTS[name](warehouse.audit_log.read())
