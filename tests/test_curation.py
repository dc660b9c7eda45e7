import hashlib

import pytest

from spokehouse.analytics.integrity import star_integrity
from spokehouse.analytics.star import StoredStarSchema
from spokehouse.domains import DIM_BIKE, DIM_STATION, RENTALS, STATIONS, USERS
from spokehouse.plans.audit import FAILED, SKIPPED, SUCCESS, require_success
from spokehouse.plans.curate import curate_loads, curate_validated, rebuild_calendar
from spokehouse.plans.maintenance import compact, repair_late_keys
from spokehouse.plans.validate import validate_all
from tests.builders import (
    row_multiset,
    bike,
    frames_by_domain,
    append_raw,
    make_df,
    march,
    outage,
    rental,
    make_star,
    station,
    user,
    values,
)
from tests.extracts import edge_case_tables


def curate(warehouse, *rows):
    return require_success(
        curate_loads(warehouse, frames_by_domain(warehouse.spark, rows))
    )


def test_only_valid_changes_to_tracked_columns_create_scd2_versions(spark):
    rows = [
        station(loaded=march(1), status=None),
        station(loaded=march(2), status="", capacity="2e1", latitude="1"),
        station(loaded=march(3), city_zone="South"),
        station(loaded=march(4), city_zone=None),
        station(loaded=march(5), kind="master", city_zone="East"),
        station(loaded=march(5), capacity="0"),
        station(loaded=march(6), status=None, latitude="2"),
    ]
    versions = make_star(spark, rows).versions(DIM_STATION)
    assert values(
        versions,
        "effective_from",
        "effective_to",
        "is_current",
        "latitude",
        "_hash_diff",
    ) == [
        (
            march(1),
            march(3),
            False,
            12.9,
            hashlib.md5(b"Mill Lane|20|North|").hexdigest(),
        ),
        (
            march(3),
            march(6),
            False,
            12.9,
            hashlib.md5(b"Mill Lane|20|South|active").hexdigest(),
        ),
        (march(6), None, True, 2.0, hashlib.md5(b"Mill Lane|20|North|").hexdigest()),
    ]


def test_detects_bike_change_when_concatenated_values_collide(spark):
    unchanged_fields = {"battery_level": "1", "odometer_km": "1"}
    rows = [
        bike(
            loaded=march(1),
            status="a|1|1.0|b",
            firmware_version="c",
            **unchanged_fields
        ),
        bike(
            loaded=march(2),
            status="a",
            firmware_version="b|1|1.0|c",
            **unchanged_fields
        ),
    ]
    assert make_star(spark, rows).versions(DIM_BIKE).count() == 2


def test_incremental_merge_matches_full_replay(spark, warehouse):
    tables = edge_case_tables()
    rows = tables["raw_stations"] + tables["raw_rentals"]
    curate(warehouse, *[row for row in rows if row["_loaded_at"] < march(15, 12)])
    initial_keys = row_multiset(
        warehouse.curated[STATIONS]
        .read()
        .select("station_sk", "station_id", "effective_from")
    )
    curate(warehouse, *[row for row in rows if row["_loaded_at"] >= march(15, 12)])

    stored = StoredStarSchema(warehouse)
    replayed = make_star(spark, rows)
    columns = [*DIM_STATION.columns, "effective_from", "effective_to", "is_current"]
    assert row_multiset(stored.versions(DIM_STATION).select(columns)) == row_multiset(
        replayed.versions(DIM_STATION).select(columns)
    )
    columns = [*RENTALS.columns, "_curated_at"]
    assert row_multiset(stored.facts().select(columns)) == row_multiset(
        replayed.facts(*columns).select(columns)
    )
    assert initial_keys <= row_multiset(
        stored.versions(DIM_STATION).select(
            "station_sk", "station_id", "effective_from"
        )
    )
    assert set(
        values(
            star_integrity(stored).filter("constraint_name != 'known_date_sk'"),
            "violations",
        )
    ) == {0}

    rerun_steps = curate(warehouse, *rows)
    assert {
        (step.status, step.counts.rows_inserted, step.counts.rows_updated)
        for step in rerun_steps
    } == {(SUCCESS, 0, 0)}


def test_fact_uses_first_valid_record_and_dimension_versions_as_of_load_time(warehouse):
    curate(
        warehouse,
        user(loaded=march(1)),
        user(loaded=march(4), region="South"),
        user(loaded=march(5), region="East"),
        rental(loaded=march(3), duration_sec=None, price=None),
        rental(loaded=march(4), price="5"),
        rental(loaded=march(6), price="6"),
    )
    facts = values(
        warehouse.facts.read(),
        "price",
        "_curated_at",
        "user_from",
        "bike_sk",
        "date_sk",
    )
    assert facts == [(5.0, march(4), march(4), None, 20250302)]


def test_late_arriving_keys_are_repaired_once_and_survive_compaction(warehouse):
    curate(
        warehouse,
        station("S1"),
        rental("late", end_station_id="S2"),
        rental("never", end_station_id="S9"),
    )
    curate(
        warehouse,
        station("S2", march(5)),
        *[station(name, march(6), capacity="9") for name in ("S1", "S2")]
    )
    assert repair_late_keys(warehouse).counts.rows_updated == 1
    assert repair_late_keys(warehouse).status == SKIPPED

    require_success(compact(warehouse))
    assert (
        len(warehouse.facts.live_commits())
        == len(warehouse.curated[STATIONS].live_commits())
        == 1
    )
    curate(
        warehouse,
        rental("late", march(7)),
        rental("new", march(7), end_station_id="S2"),
    )
    assert values(
        warehouse.facts.read(), "rental_id", "start_station_from", "end_station_from"
    ) == [
        ("late", march(1), march(5)),
        ("never", march(1), None),
        ("new", march(6), march(6)),
    ]
    assert len(set(values(warehouse.facts.read(), "rental_sk"))) == 3


def test_failed_merge_leaves_dimension_unchanged_and_blocks_fact_load(
    spark, warehouse, monkeypatch
):
    curate(warehouse, user())
    monkeypatch.setattr(warehouse.curated[USERS].folder, "rename", outage)
    steps = curate_loads(
        warehouse,
        frames_by_domain(spark, [user(loaded=march(2), region="South"), rental()]),
    )

    assert [step.status for step in steps] == [FAILED]
    assert values(warehouse.curated[USERS].read(), "region", "is_current") == [
        ("North", True)
    ]
    assert warehouse.facts.head() == 0


def test_table_without_valid_rows_is_skipped(warehouse):
    assert [step.status for step in curate(warehouse, user(email=None))] == [SKIPPED]
    assert warehouse.audit_log.read().isEmpty()


@pytest.mark.parametrize(("strict", "status"), [(False, SUCCESS), (True, SKIPPED)])
def test_rental_with_unknown_references_is_excluded_only_in_strict_mode(
    warehouse, strict, status
):
    append_raw(warehouse, rental())
    validate_all(warehouse, march(3), [RENTALS])
    assert (
        curate_validated(warehouse, march(3), [RENTALS], strict_references=strict)[
            0
        ].status
        == status
    )


def test_integrity_checks_detect_duplicate_versions_and_orphan_keys(warehouse):
    curate(warehouse, user(), rental(start_time="1970-01-01 00:00:00"))
    warehouse.curated[USERS].append(warehouse.curated[USERS].read())
    warehouse.facts.append(warehouse.facts.read().replace({"R1": "R2", "U1": "U2"}))
    report = star_integrity(StoredStarSchema(warehouse)).filter("violations > 0")
    assert values(report, "table_name", "constraint_name", "violations") == [
        ("dim_user", "unbroken_history", 1),
        ("dim_user", "unique_user_sk", 2),
        ("fact_rental", "known_date_sk", 2),
        ("fact_rental", "known_user_sk", 1),
        ("fact_rental", "unique_rental_sk", 2),
    ]


def test_rebuild_calendar_overwrites_existing_rows(spark, warehouse):
    rebuild_calendar(warehouse)
    rebuild_calendar(
        warehouse,
        make_df(
            spark,
            "holiday_date date",
            [(march(1).date(),), (march(1).date(),), (None,)],
        ),
    )
    assert values(warehouse.calendar.read(), "count(*)", "count_if(is_holiday)") == [
        (4018, 1)
    ]
