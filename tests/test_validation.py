"""Tests for loading raw rows into the validated layer. The invalid values are synthetic."""

import random

import pytest

from spokehouse.domains import BIKES, RENTALS, STATIONS
from spokehouse.operators.dedup import ID_HASH
from spokehouse.operators.validation import validate
from spokehouse.plans.audit import FAILED, SKIPPED, SUCCESS, StepCounts
from spokehouse.plans.validate import (
    drain_raw,
    pending_raw,
    validate_all,
    validate_batch,
    validate_domain,
)
from tests.builders import (
    row_multiset,
    make_batch,
    bike,
    append_raw,
    march,
    outage,
    rental,
    station,
    user,
    values,
)
from tests.extracts import edge_case_tables

VALIDATION_CASES = {
    "stations": [
        (station("sound"), True, []),
        (station("fraction", capacity="0.5", latitude="999", city_zone=" "), True, []),
        (station("no docks", capacity="0"), False, ["INVALID_CAPACITY"]),
        (
            station("unreadable", capacity="abc", longitude=""),
            False,
            ["INVALID_LONGITUDE", "INVALID_CAPACITY"],
        ),
        (
            station("", city_zone=None),
            False,
            ["MISSING_STATION_ID", "MISSING_CITY_ZONE"],
        ),
        (station("nowhere", latitude=None), False, ["INVALID_LATITUDE"]),
    ],
    "bikes": [
        (bike("full", battery_level="100.4", odometer_km="0"), True, []),
        (bike("no battery", bike_type="classic", battery_level=None), False, []),
        (bike("no type", bike_type=None), False, []),
        (
            bike("odd", bike_type="Ebike", battery_level="101"),
            False,
            ["INVALID_BIKE_TYPE", "BATTERY_OUT_OF_RANGE"],
        ),
        (bike(None, odometer_km="-1"), False, ["MISSING_BIKE_ID", "NEGATIVE_ODOMETER"]),
    ],
    "users": [
        (user("sloppy", dob="never", email=" "), True, []),
        (
            user("", region="", email=None),
            False,
            ["MISSING_USER_ID", "MISSING_REGION", "MISSING_EMAIL"],
        ),
    ],
    "rentals": [
        (rental("", user_id="", end_station_id=None, price="-1"), True, []),
        (rental("under way", duration_sec=None), False, []),
        (
            rental("late", start_time="soon", distance_km="-1"),
            False,
            ["INVALID_START_TIME", "NEGATIVE_DISTANCE"],
        ),
        (
            rental("back", start_station_id=None, duration_sec="-1"),
            False,
            ["MISSING_START_STN", "NEGATIVE_DURATION"],
        ),
        (
            rental(None, user_id=None, bike_id=None),
            False,
            ["MISSING_RENTAL_ID", "MISSING_USER_ID", "MISSING_BIKE_ID"],
        ),
    ],
}


@pytest.mark.parametrize("domain_name", VALIDATION_CASES)
def test_data_quality_rules_set_expected_status_and_flags(spark, domain_name):
    cases = VALIDATION_CASES[domain_name]
    batch = make_batch(spark, [row for row, _, _ in cases])
    dq_results = {
        key: result
        for key, *result in values(
            validate(batch), batch.domain.id, "_dq_passed", "_dq_flags"
        )
    }
    assert dq_results == {
        row[batch.domain.id]: [passed, flags] for row, passed, flags in cases
    }


def test_deduplication_keeps_latest_by_load_time_then_file_type_then_raw_text(spark):
    rows = [
        station("by time", march(1), capacity="9"),
        station("by time", march(2), "master", capacity="0"),
        station("by kind", kind="master", capacity="9"),
        station("by kind", kind="inc", capacity="1"),
        station("by text", capacity="10"),
        station("by text", capacity="9"),
        station("by text", capacity=None),
    ]
    capacity_by_station = dict(
        values(validate(make_batch(spark, rows)), "station_id", "capacity")
    )
    assert capacity_by_station == {"by time": 0, "by kind": 1, "by text": 9}


def test_incremental_validation_matches_single_batch(spark, warehouse):
    rows = edge_case_tables()["raw_bikes"]
    random.Random(0).shuffle(rows)
    for batch_rows in (rows[:60], rows[60:120], rows[100:]):
        validate_batch(warehouse, make_batch(spark, batch_rows), march(32))
    expected_df = validate(make_batch(spark, rows)).drop(ID_HASH)
    assert row_multiset(
        warehouse.validated[BIKES].read().select(expected_df.columns)
    ) == row_multiset(expected_df)


def test_foreign_key_checks_allow_invalid_parent_rows_and_ignore_end_station(warehouse):
    rentals = [
        rental("known", end_station_id="S9"),
        rental("lower case", bike_id="b1"),
        rental("null", user_id=None),
    ]
    append_raw(warehouse, station(), bike(), user(email=None), user(None), *rentals)
    validate_all(warehouse, march(3))
    ref_checks = dict(
        values(warehouse.validated[RENTALS].read(), "rental_id", "_ref_checks_passed")
    )
    assert ref_checks == {"known": True, "lower case": False, "null": False}


def test_each_run_processes_only_pending_rows_and_reports_counts(warehouse):
    append_raw(warehouse, bike("B1", march(2)), bike("B2", march(2)))
    validate_domain(warehouse, "bikes", march(2))
    append_raw(
        warehouse,
        bike("B1", march(3), battery_level="-5"),
        bike("B2", march(1)),
        bike("B3", march(3)),
    )
    validate_step, truncate_step = validate_domain(warehouse, "bikes", march(3))

    assert validate_step.counts == StepCounts(
        rows_processed=3, rows_inserted=1, rows_updated=1, rows_skipped=1, dq_failures=1
    )
    assert truncate_step.counts == StepCounts(rows_processed=3)
    assert [step.status for step in validate_domain(warehouse, "bikes", march(4))] == [
        SKIPPED
    ]
    assert (
        values(warehouse.audit_log.read(), "operation")
        == ["TRUNCATE_RAW"] * 2 + ["VALIDATE"] * 2
    )


def test_rows_arriving_during_run_stay_pending(warehouse, monkeypatch):
    original_upsert = warehouse.validated[BIKES].upsert

    def upsert_with_concurrent_append(df, **metrics):
        append_raw(warehouse, bike("late", march(2)))
        return original_upsert(df, **metrics)

    append_raw(warehouse, bike("early"))
    monkeypatch.setattr(
        warehouse.validated[BIKES], "upsert", upsert_with_concurrent_append
    )
    validate_domain(warehouse, "bikes", march(2))
    assert values(pending_raw(warehouse, BIKES), "bike_id") == ["late"]


def test_failed_domain_is_logged_and_stays_pending_without_blocking_others(
    warehouse, monkeypatch
):
    append_raw(warehouse, station(), bike())
    monkeypatch.setattr(warehouse.validated[STATIONS], "upsert", outage)
    steps = validate_all(warehouse, march(2))

    assert [step.status for step in steps] == [
        FAILED,
        SUCCESS,
        SUCCESS,
        SKIPPED,
        SKIPPED,
    ]
    assert values(pending_raw(warehouse, STATIONS), "station_id") == ["S1"]
    failures_df = warehouse.audit_log.read().filter("status = 'FAILED'")
    assert values(failures_df, "domain", "error_code", "error_message") == [
        ("stations", "OSError", "made-up outage")
    ]
    assert values(warehouse.ledger.read(), "domain", "status") == [
        ("bikes", SUCCESS),
        ("stations", FAILED),
    ]


def test_drain_raw_rejects_unknown_domain_without_side_effects(warehouse):
    with pytest.raises(ValueError, match="unknown domain"):
        drain_raw(warehouse, "scooters", warehouse.ledger.read(), march(1))
    assert not any(table.head() for table in warehouse.tables.values())
