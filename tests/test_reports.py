"""Tests for reports, using small datasets with hand-computed results. The invalid values are synthetic."""

from datetime import date

import pytest

from spokehouse.analytics import network, quality, reports
from spokehouse.domains import DIM_STATION
from spokehouse.operators.calendar import build_calendar
from tests.builders import (
    make_batch,
    bike,
    frames_by_domain,
    make_df,
    march,
    rental,
    make_star,
    station,
    user,
    values,
)


def report_rows(report_df) -> list[tuple]:
    return values(
        report_df, *[column for column in report_df.columns if column != "domain"]
    )


@pytest.fixture(scope="module")
def bikes(spark):
    """Build a batch of bike records with data quality issues.

    B1 is updated and then becomes invalid. B2 has two rows tied on load time, and the tie-break picks the
    lexicographically greater, invalid value. B3 fails validation without a quality flag.
    """
    rows = [bike("B1", march(1), battery_level="80")] * 2 + [
        bike("B1", march(1, 9), battery_level="8e1")
    ]
    rows += [
        bike("B1", march(2), battery_level="70"),
        bike("B1", march(3), battery_level="101", odometer_km="-1"),
    ]
    rows += [
        bike("B2", march(1), battery_level="80"),
        bike("B2", march(1), battery_level="999"),
    ]
    rows += [
        bike("B3", march(2), battery_level=None),
        bike("B3", march(3), battery_level="full"),
    ]
    return make_batch(spark, [*rows, bike("B4", march(3), battery_level="-0")])


@pytest.fixture(scope="module")
def rides(spark):
    """Build a star schema with two Saturday rides, a Monday ride in each of two years, and one outside the calendar."""
    prices_by_start = {
        "2025-03-01 00:00:00": "1.005",
        "2025-03-01 23:59:59": None,
        "2025-03-31 08:00:00": "-2",
        "2024-04-01 08:00:00": None,
        "1970-01-01 00:00:00": "9",
    }
    return make_star(
        spark,
        [
            rental(start, march(2), start_time=start, price=price)
            for start, price in prices_by_start.items()
        ],
    )


def test_cast_profile_counts_distinct_values_after_casting(bikes):
    assert report_rows(quality.cast_profile(bikes))[0] == ("battery_level", 1, 1, 8, 5)


def test_flag_counts_use_latest_record_per_id(bikes):
    expected = [
        ("BATTERY_OUT_OF_RANGE", 2, 50.0),
        ("NEGATIVE_ODOMETER", 1, 25.0),
        ("NO_FLAG", 1, 25.0),
    ]
    assert report_rows(quality.flag_counts(bikes)) == expected


def test_pass_rates_deduplicate_by_id_and_load(bikes):
    assert report_rows(quality.pass_rate_by_day(bikes)) == [
        (date(2025, 3, 1), 5, 3, 2, 66.67),
        (date(2025, 3, 2), 2, 2, 1, 50.0),
        (date(2025, 3, 3), 3, 3, 1, 33.33),
    ]


def test_reconciliation_counts_rows_across_layers(bikes):
    assert report_rows(quality.layer_reconciliation(bikes)) == [(10, 4, 1, 3, 2, 1)]


def test_upload_summary_counts_first_seen_ids_per_source_file(spark):
    second_day_rows = [
        bike("B1", march(2)),
        bike("b1", march(2)),
        bike("B1", march(2), "master"),
    ]
    batch = make_batch(spark, [bike("B1"), bike("B1"), bike(None), *second_day_rows])
    summary_df = quality.upload_summary(batch.rows, batch.domain)
    assert [row[1:] for row in report_rows(summary_df)] == [
        (march(1), 3, 1),
        (march(2), 2, 1),
        (march(2), 1, 1),
    ]


def test_orphan_references_check_latest_records_against_all_ingested_ids(spark):
    rentals = [rental("R1", march(1), user_id="corrected"), rental("R1", bike_id="b1")]
    rentals += [rental("R2", bike_id="b1", user_id=None, start_time="soon")]
    raw_dfs = frames_by_domain(spark, [station(), bike(), user(email=None)])
    orphans_df = quality.orphan_references(make_batch(spark, rentals), raw_dfs)
    assert report_rows(orphans_df) == [("bike_id", "b1", 2, march(2, 8))]


def test_ignored_corrections_include_only_valid_updates_to_existing_facts(spark):
    prices = {
        "cheaper": ["4.20", "4.105"],
        "filled": [None, "1"],
        "changed back": ["1", "2", "1.0"],
    }
    rows = [
        rental(rental_id, march(day), price=price)
        for rental_id, history in prices.items()
        for day, price in enumerate(history, 1)
    ]
    rows += [
        rental("faulty", march(1)),
        rental("faulty", march(2), price="9", duration_sec="-1"),
    ]
    assert report_rows(quality.ignored_corrections(make_batch(spark, rows))) == [
        ("cheaper", 4.2, 4.105, -0.1, False, False, march(2)),
        ("filled", None, 1.0, None, False, False, march(2)),
    ]


def test_change_causes_identify_single_column_changes_and_treat_null_as_empty(spark):
    rows = [
        station(status=None),
        station(loaded=march(2), status="", capacity="9"),
        station(loaded=march(3)),
    ]
    causes_df = quality.change_causes(
        make_star(spark, rows).versions(DIM_STATION), DIM_STATION
    )
    expected = [
        ("capacity", 2, 1, 1),
        ("city_zone", 0, 0, 0),
        ("station_name", 0, 0, 0),
        ("status", 1, 0, 1),
    ]
    assert report_rows(causes_df) == expected


def test_rental_is_late_if_loaded_after_ride_date(rides):
    late_df = quality.late_rentals_per_day(rides).filter("year(ride_date) = 2025")
    assert report_rows(late_df) == [
        (date(2025, 3, 1), 2, 2, 1, 1.01),
        (date(2025, 3, 31), 1, 0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (reports.rentals_by_weekday, [(1, "Monday", 2), (6, "Saturday", 2)]),
        (reports.rentals_by_month, [(3, "March", 3), (4, "April", 1)]),
        (reports.rentals_weekday_weekend, [("Weekday", 2, -2.0), ("Weekend", 2, 1.01)]),
        (
            reports.rentals_by_quarter,
            [(2024, 2, "2024 Q2", 1, None), (2025, 1, "2025 Q1", 3, -1.0)],
        ),
        (
            reports.calendar_coverage,
            [(4018, date(2020, 1, 1), date(2030, 12, 31), 4, 1)],
        ),
    ],
)
def test_calendar_reports_exclude_rides_outside_calendar_range(rides, report, expected):
    assert report_rows(report(rides)) == expected


def test_weekend_holiday_counts_as_holiday(spark, rides):
    calendar_df = build_calendar(
        spark, make_df(spark, "holiday_date date", [(date(2025, 3, 1),)] * 2)
    )
    expected = [("Holiday", 1, 2, 2.0, 1.01), ("Workday", 2, 2, 1.0, -2.0)]
    assert report_rows(reports.rentals_on_holidays(rides, calendar_df)) == expected


def test_rider_activity_counts_rentals_of_current_user_version(spark):
    riders = [user(), user(loaded=march(3), region="South"), user("idle")]
    rentals = [
        rental("before", march(2)),
        rental("tie", march(3), price="0.125"),
        rental("free", march(4), price=None),
    ]
    activity_df = reports.rider_activity(make_star(spark, riders + rentals))
    assert activity_df.collect() == [
        ("U1", "South", 2, date(2025, 3, 2), 0.13),
        ("idle", "North", 0, None, None),
    ]


def test_bikes_needing_attention_lists_all_applicable_reasons(spark):
    rows = [
        bike("sound", battery_level="25"),
        bike("classic", bike_type="classic", battery_level="0"),
    ]
    rows += [
        bike("all", status="maintenance", battery_level="24", odometer_km="5e4"),
        bike("silent", status=None),
    ]
    assert values(
        reports.bikes_needing_attention(make_star(spark, rows)), "bike_id", "reasons"
    ) == [
        ("all", ["IN_MAINTENANCE", "LOW_BATTERY", "OVERDUE_SERVICE"]),
        ("silent", ["UNKNOWN_STATUS"]),
    ]


def test_net_flow_counts_departures_by_start_date_and_arrivals_by_end_date(spark):
    rows = [
        station("S1"),
        station("S2", capacity="3"),
        station("S3"),
        rental("across", end_station_id="S2"),
    ]
    rows += [
        rental("lost", end_station_id=None),
        rental("overnight", end_station_id="S2", end_time=str(march(3))),
    ]
    flow_df = network.net_flow(make_star(spark, rows), date(2025, 3, 2))
    expected = [("S1", 3, 0, -15.0), ("S2", 0, 1, 33.33), ("S3", 0, 0, 0.0)]
    assert (
        values(flow_df, "station_id", "departures", "arrivals", "pct_of_capacity")
        == expected
    )
