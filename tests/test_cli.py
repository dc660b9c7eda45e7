"""End-to-end tests of routine warehouse operations through the CLI."""

from functools import partial

import pytest

from spokehouse.analytics import catalog
from spokehouse.cli import main
from spokehouse.session import run_concurrently
from spokehouse.sources.table import Table
from spokehouse.warehouse import Warehouse
from tests.builders import (
    bike,
    march,
    outage,
    rental,
    station,
    upload_increments,
    user,
    values,
)
from tests.extracts import write_extract


@pytest.fixture(scope="module")
def installation(spark, tmp_path_factory):
    """Return a warehouse with one ingested file per domain, and its landing folder."""
    landing = tmp_path_factory.mktemp("landing")
    root = str(tmp_path_factory.mktemp("warehouse"))
    upload_increments(landing, station(), bike(), user(), rental())
    assert (
        main(
            [root, "--run-time", "2025-03-02T23:00", "run", "--landing", str(landing)],
            spark,
        )
        == 0
    )
    return Warehouse(spark, root), str(landing)


def test_rerun_without_new_files_is_idempotent(spark, installation):
    warehouse, landing = installation
    tables = [
        table
        for name, table in warehouse.tables.items()
        if name.startswith(("validated", "curated"))
    ]
    versions_before = [table.head() for table in [*tables, *warehouse.raw.values()]]
    assert (
        main(
            [warehouse.root, "run", "--landing", landing, "--date", "2025-03-02"], spark
        )
        == 0
    )

    assert [
        table.head() for table in [*tables, *warehouse.raw.values()]
    ] == versions_before
    availability = warehouse.snapshots["kpi_station_availability"].read()
    assert values(availability, "snapshot_date", "pct_time_available") == [
        (march(2).date(), 95.0)
    ]


def test_show_sql_and_report_commands_apply_role_policy(
    spark, installation, capsys, tmp_path
):
    root = installation[0].root
    main([root, "show", "validated/rentals", "--role", "INTERN"], spark)
    main(
        [root, "sql", "SELECT email FROM curated_dim_user", "--role", "ANALYST"], spark
    )
    output = capsys.readouterr().out
    assert "R1" in output and "77.6" not in output and "ro***@example.org" in output

    main(
        [
            root,
            "report",
            "revenue_totals",
            "--role",
            "ANALYST",
            "--output",
            str(tmp_path / "report"),
        ],
        spark,
    )
    assert tuple(spark.read.parquet(str(tmp_path / "report")).first()) == (4.2, 1, 4.2)


def test_every_report_runs_on_a_stored_warehouse(spark, installation):
    def is_empty(name: str) -> bool:
        return not catalog.report(
            installation[0], name, "PIPELINE", march(2).date()
        ).collect()

    results = run_concurrently(
        spark, [partial(is_empty, name) for name in catalog.names()]
    )
    empty_reports = {
        name for name, result in zip(catalog.names(), results, strict=True) if result
    }
    exception_reports = {
        "flagged_rentals",
        "bikes_needing_attention",
        "orphan_references",
        "ignored_corrections",
    }
    assert empty_reports == exception_reports | {
        "dq_flag_counts",
        "bike_version_history",
        "low_availability_stations",
    }
    with pytest.raises(PermissionError):
        catalog.report(installation[0], "cast_profile", "OPS_NORTH")


def test_failed_step_is_reported_in_output_and_exit_code(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(Table, "replace", outage)
    assert main([str(tmp_path), "calendar"], spark) == 1
    assert (
        "FAILED  REBUILD      CURATED.DIM_DATE made-up outage"
        in capsys.readouterr().out
    )


def test_adopted_history_is_curated_load_by_load(spark, tmp_path):
    history_dir = write_extract(
        tmp_path, {"raw_bikes": [bike(), bike(loaded=march(2), status="retired")]}
    )
    root = str(tmp_path / "warehouse")
    assert (
        main(
            [
                root,
                "--adopt",
                "raw/bikes",
                str(history_dir / "raw_bikes.parquet"),
                "curate",
                "--by-load",
            ],
            spark,
        )
        == 0
    )
    assert values(
        Warehouse(spark, root).tables["curated/dim_bike"].read(), "effective_from"
    ) == [march(1), march(2)]
