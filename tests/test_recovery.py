"""Tests for pipeline failure recovery: no rows are lost, duplicated or linked to the wrong dimension version."""

import pytest

from spokehouse.domains import BIKES, DOMAINS, RENTALS, USERS
from spokehouse.plans.audit import FAILED, SUCCESS, require_success
from spokehouse.plans.chain import run_pipeline
from spokehouse.plans.curate import curate_loads, curate_validated
from spokehouse.plans.maintenance import compact, tag_anomalies
from spokehouse.plans.validate import pending_raw, validate_all
from tests.builders import (
    bike,
    frames_by_domain,
    append_raw,
    march,
    outage,
    rental,
    user,
    values,
)


def merge_bikes(warehouse, run_time, *rows):
    append_raw(warehouse, *rows)
    require_success(validate_all(warehouse, run_time, [BIKES]))
    return curate_validated(warehouse, run_time, [BIKES])[0]


@pytest.mark.parametrize(
    ("table", "write"),
    [
        ("validated/rentals", "upsert"),
        ("validated/users", "upsert"),
        ("curated/dim_user", "advance"),
    ],
)
def test_rerun_after_failure_resolves_correct_surrogate_keys(
    warehouse, monkeypatch, table, write
):
    append_raw(warehouse, user(), rental())
    with monkeypatch.context() as patch:
        patch.setattr(warehouse.tables[table], write, outage)
        steps = run_pipeline(warehouse, march(3))
    assert [step.table_name for step in steps if step.status == FAILED] == [
        warehouse.tables[table].name
    ]
    assert [step.status for step in steps if step.operation == "KPI"] == [SUCCESS] * 5
    assert warehouse.facts.read().count() == 0

    require_success(run_pipeline(warehouse, march(4)))
    assert (
        values(warehouse.facts.read(), "user_sk")
        == values(warehouse.curated[USERS].read(), "user_sk")
        != [None]
    )
    assert values(
        warehouse.snapshots["kpi_rider_engagement"].latest(), "active_last_30d"
    ) == [1]
    assert all(pending_raw(warehouse, domain).isEmpty() for domain in DOMAINS)


def test_non_increasing_run_time_fails_and_defers_change_to_next_run(warehouse):
    merge_bikes(warehouse, march(3), bike(battery_level="10"))
    assert (
        merge_bikes(
            warehouse, march(3), bike(loaded=march(2), battery_level="90")
        ).status
        == FAILED
    )
    assert merge_bikes(warehouse, march(4)).status == SUCCESS
    versions_df = warehouse.curated[BIKES].read()
    assert values(versions_df, "battery_level", "effective_to") == [
        (10, march(4)),
        (90, None),
    ]


def test_fact_load_fails_if_run_time_precedes_dimension_versions(warehouse):
    merge_bikes(warehouse, march(5), bike(), rental())
    validate_all(warehouse, march(5), [RENTALS])
    assert [
        curate_validated(warehouse, march(day), [RENTALS])[0].status for day in (4, 5)
    ] == [FAILED, SUCCESS]
    assert values(warehouse.facts.read(), "bike_from") == [march(5)]


def test_rows_are_not_reprocessed_after_compaction_or_noop_merge(warehouse):
    merge_bikes(warehouse, march(1), bike("B1"), bike("B2"))
    assert (
        merge_bikes(warehouse, march(2), bike("B1", march(2))).counts.rows_skipped == 1
    )
    assert merge_bikes(warehouse, march(3)).counts.rows_processed == 0
    require_success(compact(warehouse))
    assert merge_bikes(warehouse, march(4)).counts.rows_processed == 0
    assert (
        merge_bikes(warehouse, march(5), bike("B3", march(5))).counts.rows_processed
        == 1
    )
    assert len(set(values(warehouse.curated[BIKES].read(), "bike_sk"))) == 3


def test_fact_overwrite_fails_on_concurrent_insert_without_data_loss(
    spark, warehouse, monkeypatch
):
    original_overwrite = warehouse.facts.overwrite

    def overwrite_after_concurrent_insert(*args, **kwargs):
        curate_loads(
            warehouse, frames_by_domain(spark, [rental("meanwhile", march(3))])
        )
        return original_overwrite(*args, **kwargs)

    curate_loads(warehouse, frames_by_domain(spark, [rental("refund", price="-1")]))
    monkeypatch.setattr(warehouse.facts, "overwrite", overwrite_after_concurrent_insert)
    assert tag_anomalies(warehouse).status == FAILED
    assert values(warehouse.curated[RENTALS].read(), "rental_id") == [
        "meanwhile",
        "refund",
    ]
