from dataclasses import replace

import pytest

from spokehouse.analytics import kpis
from spokehouse.analytics.star import (
    PointInTimeStarSchema,
    LiveStarSchema,
    ReplayedStarSchema,
    StoredStarSchema,
)
from spokehouse.domains import DIM_STATION, DOMAINS, STATIONS
from spokehouse.operators.frames import union_all
from spokehouse.plans.audit import FAILED, SUCCESS, require_success
from spokehouse.plans.curate import curate_loads
from spokehouse.plans.maintenance import tag_anomalies
from spokehouse.plans.snapshots import backfill_snapshots, refresh_snapshots
from spokehouse.warehouse import Warehouse
from tests.builders import (
    row_multiset,
    make_batch,
    bike,
    frames_by_domain,
    march,
    outage,
    rental,
    make_star,
    station,
    user,
    values,
)
from tests.extracts import edge_case_tables


@pytest.fixture(scope="module")
def curated(spark, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("curated")))
    tables = edge_case_tables()
    rows = [row for domain in DOMAINS for row in tables[f"raw_{domain.name}"]]
    require_success(curate_loads(warehouse, frames_by_domain(spark, rows)))
    return warehouse


@pytest.mark.parametrize("kpi", kpis.KPIS, ids=lambda kpi: kpi.name)
def test_history_matches_end_of_day_snapshots(curated, kpi):
    days = [-30, 15, 31]
    snapshots = [
        kpi.snapshot(PointInTimeStarSchema(curated, march(day + 1)), march(day).date())
        for day in days
    ]
    assert row_multiset(
        kpi.history(StoredStarSchema(curated), [march(day).date() for day in days])
    ) == row_multiset(union_all(snapshots))


def test_availability_counts_rental_starts_for_current_version_and_can_be_negative(
    spark,
):
    stations = [station(), station(loaded=march(2, 12), capacity="2"), station("idle")]
    rentals = [rental("R0", march(2, 9)), rental("R1"), rental("R2"), rental("R3")]
    star = make_star(
        spark, [*stations, *rentals, rental("eve", start_time="2025-03-01 23:59:59")]
    )

    def get_availability(**kwargs):
        snapshot_df = kpis.station_availability(star, march(2).date(), **kwargs)
        return values(
            snapshot_df,
            "station_id",
            "pct_time_available",
            "avg_bikes_available",
            "avg_docks_free",
        )

    assert get_availability() == [("S1", -50.0, -1.0, 3.0), ("idle", 100.0, 20.0, 0.0)]
    assert get_availability(by_id=True)[0] == ("S1", -100.0, -2.0, 4.0)


def test_replayed_star_schema_reuses_stored_surrogate_keys(spark, curated):
    star = ReplayedStarSchema(
        spark, [make_batch(spark, [rental()])], {STATIONS: curated.curated[STATIONS]}
    )
    keys = values(
        kpis.station_availability(star, march(2).date()), "station_id", "station_sk"
    )
    assert keys == values(
        StoredStarSchema(curated).current(DIM_STATION), "station_id", "station_sk"
    )


def test_engagement_looks_back_30_full_days_and_excludes_earlier_versions(spark):
    riders = [
        user("in time"),
        user("too early"),
        user("moved"),
        user("moved", march(9), city="Elsewhere"),
    ]
    rentals = [
        rental("R1", user_id="in time", start_time="2025-03-01 00:00:00"),
        rental("R2", user_id="too early", start_time="2025-02-28 23:59:59"),
        rental("R3", user_id="moved"),
    ]
    star = make_star(spark, riders + rentals)
    snapshot_date = march(31).date()
    assert values(
        kpis.rider_engagement(star, snapshot_date),
        "active_last_30d",
        "engagement_ratio",
    ) == [(1, 33.33)]
    assert values(
        kpis.rider_engagement(star, snapshot_date, by_id=True),
        "active_last_30d",
        "engagement_ratio",
    ) == [(2, 66.67)]


def test_fleet_health_thresholds(spark):
    bikes = [
        bike("just charged", battery_level="25", odometer_km="49999.9"),
        bike("classic", bike_type="classic", battery_level="0", status="Maintenance"),
        bike("flat", battery_level="24"),
        bike("worn", odometer_km="50000"),
        bike("in the shop", status="maintenance"),
        bike("silent", status=None),
    ]
    assert kpis.fleet_health(make_star(spark, bikes), march(1).date()).first()[1:] == (
        6,
        2,
        33.33,
        1,
        1,
    )


def test_null_channel_is_labeled_unknown_but_grouped_separately(spark):
    rentals = [
        rental("R1", channel=None),
        rental("R2", channel=None, price=None),
        rental("R3", channel="unknown"),
    ]
    snapshot_df = kpis.revenue_by_channel(make_star(spark, rentals), march(2).date())
    assert values(snapshot_df, "channel", "total_rentals", "avg_rental_rev") == [
        ("unknown", 1, 4.2),
        ("unknown", 2, 2.1),
    ]


def test_refresh_overwrites_its_date_and_isolates_snapshot_failures(curated):
    first_date = march(30).date()
    second_date = march(31).date()
    require_success(
        backfill_snapshots(
            curated, [first_date, second_date], march(32), [kpis.FLEET_HEALTH]
        )
    )
    failing_kpi = replace(kpis.RIDER_ENGAGEMENT, snapshot=outage)
    steps = refresh_snapshots(
        curated, second_date, march(33), [failing_kpi, kpis.FLEET_HEALTH]
    )

    assert [step.status for step in steps] == [FAILED, SUCCESS]
    stored_df = curated.snapshots[kpis.FLEET_HEALTH.name].read()
    assert values(stored_df, "snapshot_date", "_computed_at") == [
        (first_date, march(32)),
        (second_date, march(33)),
    ]


def test_all_time_snapshots_refresh_incrementally_until_existing_facts_change(
    spark, warehouse
):
    all_time_kpis = [kpis.ANOMALOUS_RENTAL, kpis.REVENUE_BY_CHANNEL]

    def refresh_and_read() -> list:
        require_success(
            refresh_snapshots(warehouse, march(9).date(), march(9), all_time_kpis)
        )
        return [warehouse.snapshots[kpi.name].read().first() for kpi in all_time_kpis]

    curate_loads(
        warehouse,
        frames_by_domain(spark, [rental("old", price="-1.004", is_flagged="true")]),
    )
    refresh_and_read()
    old_files = set(warehouse.facts.read().inputFiles())
    curate_loads(
        warehouse, frames_by_domain(spark, [rental("new", march(3), price="-1.004")])
    )
    assert old_files.isdisjoint(
        LiveStarSchema(warehouse).totals("channel").inputFiles()
    )

    anomalies, revenue = refresh_and_read()
    assert (
        anomalies.anomaly_probability,
        anomalies.top_rules_hit,
        revenue.total_revenue,
    ) == (50, None, -2.01)
    tag_anomalies(warehouse)
    anomalies, revenue = refresh_and_read()
    assert (
        anomalies.total_rentals,
        anomalies.top_rules_hit,
        revenue.total_revenue,
    ) == (2, ["NEGATIVE_PRICE"], -2.01)
