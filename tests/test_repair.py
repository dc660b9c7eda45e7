"""Tests for repairing a legacy star schema. The corrupt records are synthetic."""

from spokehouse.domains import RENTALS, USERS
from spokehouse.plans.audit import StepCounts
from spokehouse.plans.repair import StarRepair
from spokehouse.sources.extract import Extract
from tests.builders import march, values


def user_version_row(user_sk, user_id, day, **overrides) -> dict:
    return {
        "user_sk": user_sk,
        "user_id": user_id,
        "effective_from": day and march(day),
        "is_current": True,
        **overrides,
    }


def fact_row(rental_sk, rental_id, user_sk, date_sk=20250301) -> dict:
    return {
        "rental_sk": rental_sk,
        "rental_id": rental_id,
        "user_sk": user_sk,
        "date_sk": date_sk,
        "price": float(rental_sk),
    }


def test_repair_deduplicates_rebuilds_scd2_intervals_and_quarantines_invalid_rows(
    spark, warehouse, extract_of
):
    users = [
        user_version_row(1, "A", 1),
        user_version_row(1, "A", 1),
        user_version_row(2, "A", 1, region="South"),
        user_version_row(3, "A", 5),
    ]
    users += [
        user_version_row(4, "B", 1),
        user_version_row(4, "C", 1),
        user_version_row(5, None, 1),
        user_version_row(6, "", None),
    ]
    facts = [
        fact_row(1, "R1", 2),
        fact_row(2, "R1", 3),
        fact_row(3, "R2", 4, 20230230),
        fact_row(4, "", 99),
        fact_row(5, None, 1),
    ]
    extract = Extract(
        spark, extract_of(legacy_dim_user=users, legacy_fact_rental=facts)
    )
    repair = StarRepair(warehouse, extract.legacy_star())
    steps = repair.run()

    repaired_rows = values(
        repair.repaired[USERS].read(), "user_sk", "region", "effective_to", "is_current"
    )
    assert repaired_rows == [(1, None, march(5), False), (3, None, None, True)]
    repaired_rows = values(
        repair.repaired[RENTALS].read(), "rental_sk", "user_sk", "date_sk", "price"
    )
    assert repaired_rows == [
        (1, 1, 20250301, 1.0),
        (3, None, None, 3.0),
        (4, None, 20250301, 4.0),
    ]
    assert values(repair.quarantined[USERS].read(), "user_sk", "reason") == [
        (4, "SHARED_SURROGATE_KEY"),
        (4, "SHARED_SURROGATE_KEY"),
        (5, "MISSING_USER_ID"),
        (6, "MISSING_EFFECTIVE_FROM"),
    ]
    assert [step.counts for step in steps[2:]] == [
        StepCounts(8, 2, 0, 2, 4),
        StepCounts(5, 3, 0, 1, 1),
    ]
    assert values(warehouse.audit_log.read(), "operation") == ["REPAIR"] * 4
