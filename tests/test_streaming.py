from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse import schemas
from spokehouse.domains import BIKES, DOMAINS, FOREIGN_KEYS, RENTALS
from spokehouse.plans.chain import run_from_landing
from spokehouse.plans.validate import pending_raw
from spokehouse.streaming import jobs
from spokehouse.streaming.jobs import (
    AVAILABLE_NOW,
    start_chain,
    start_curation,
    start_ingestion,
    start_outage_tracking,
    start_pipeline,
    start_validation,
)
from spokehouse.warehouse import Warehouse
from tests.builders import (
    row_multiset,
    bike,
    append_raw,
    make_df,
    march,
    outage,
    rental,
    station,
    upload_increments,
    user,
    values,
)


def table_heads(warehouse) -> dict[str, int]:
    commits = {name: table.head() for name, table in warehouse.tables.items()}
    return commits | {"log": warehouse.audit_log.read().count()}


def crash_after(steps):
    """Simulate a failure after a micro-batch is written but before it is checkpointed."""
    outage(list(steps))


def test_ingestion_loads_each_file_exactly_once_across_restarts(warehouse, tmp_path):
    def land_and_ingest(*bike_ids: str) -> None:
        for bike_id in bike_ids:
            folder = Path(tmp_path, "landing", bike_id)
            folder.mkdir(parents=True)
            (folder / "bikes_inc.csv").write_text(
                f"header\n{bike_id},ebike,,,,1,2,v3\n"
            )
        start_ingestion(
            warehouse, str(tmp_path / "landing"), AVAILABLE_NOW
        ).awaitTermination()

    land_and_ingest("B1", "B2")
    land_and_ingest()
    land_and_ingest("B3")
    loaded_rows = values(warehouse.raw[BIKES].read(), "bike_id", "_source_file")
    assert loaded_rows == [
        (bike_id, f"{bike_id}/bikes_inc.csv") for bike_id in ("B1", "B2", "B3")
    ]


def test_stream_does_not_overwrite_newer_rows_with_late_data(warehouse):
    append_raw(warehouse, bike("B1", march(9), battery_level="9"))
    query = start_validation(warehouse, BIKES, cadence="200 milliseconds")
    try:
        query.processAllAvailable()
        append_raw(
            warehouse,
            bike("B1", march(1), battery_level="1"),
            bike("B2", march(-300), battery_level="2"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.validated[BIKES].read(), "bike_id", "battery_level") == [
        ("B1", 9),
        ("B2", 2),
    ]


@pytest.mark.parametrize(
    ("start", "domain"),
    [(start_validation, BIKES), (start_curation, BIKES), (start_curation, RENTALS)],
)
def test_batch_replay_after_crash_is_idempotent(warehouse, monkeypatch, start, domain):
    rows = [
        bike(loaded=march(day), battery_level=level)
        for day, level in [(1, "10"), (2, "20"), (3, "10")]
    ]
    append_raw(warehouse, *(rows if domain == BIKES else [rental()]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "require_success", crash_after)
        start(warehouse, domain, AVAILABLE_NOW).awaitTermination()
    heads_before = table_heads(warehouse)
    assert heads_before["log"] == 1

    restarted_query = start(warehouse, domain, AVAILABLE_NOW)
    restarted_query.awaitTermination()
    assert restarted_query.recentProgress[0].numInputRows > 0
    assert table_heads(warehouse) == heads_before


def test_chain_stops_on_failure_recovers_and_is_noop_on_rerun(warehouse, monkeypatch):
    def process_available():
        start_chain(warehouse, AVAILABLE_NOW, march(2).date()).awaitTermination()

    append_raw(warehouse, station(), rental())
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(warehouse.tables["curated/dim_station"], "advance", outage)
        process_available()
    assert warehouse.facts.head() == 0

    process_available()
    assert values(
        warehouse.snapshots["kpi_station_availability"].read(), "avg_docks_free"
    ) == [1.0]
    assert values(
        warehouse.audit_log.read().filter("operation = 'TRUNCATE_RAW'"), "domain"
    ) == ["rentals", "stations"]
    assert all(pending_raw(warehouse, domain).isEmpty() for domain in DOMAINS)
    heads_before = table_heads(warehouse)
    process_available()
    assert table_heads(warehouse) == heads_before


def test_streaming_matches_batch_run_with_late_arriving_dimensions(
    spark, warehouse, tmp_path
):
    def process_available():
        start_pipeline(
            warehouse, f"{tmp_path}/landing", AVAILABLE_NOW, clock=lambda: march(2, 23)
        ).awaitTermination()

    late_arrival = {"loaded": march(2, 13)}
    upload_increments(
        tmp_path / "landing",
        rental(),
        station(**late_arrival),
        bike(**late_arrival),
        user(**late_arrival),
    )
    batch_warehouse = Warehouse(spark, str(tmp_path / "batch"))
    run_from_landing(batch_warehouse, str(tmp_path / "landing"), march(2, 23))
    process_available()

    assert values(
        warehouse.facts.read(), *[fk.version_start for fk in FOREIGN_KEYS]
    ) == [(march(2, 23),) * 4]
    for name in [
        "curated/fact_rental",
        *(f"analytics/{snapshot}" for snapshot in warehouse.snapshots),
    ]:
        assert row_multiset(warehouse.tables[name].read()) == row_multiset(
            batch_warehouse.tables[name].read()
        )
    assert all(pending_raw(warehouse, domain).isEmpty() for domain in DOMAINS)
    heads_before = table_heads(warehouse)
    process_available()
    assert table_heads(warehouse) == heads_before


def test_existing_data_is_processed_by_pipeline_but_rejected_by_commit_stream(
    spark, tmp_path, extract_of
):
    existing_paths = {
        "raw/bikes": f"{extract_of(raw_bikes=[bike()])}/raw_bikes.parquet"
    }
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), existing_paths)
    with pytest.raises(ValueError, match="existing data"):
        start_chain(warehouse)
    upload_increments(tmp_path / "landing")
    start_pipeline(
        warehouse, str(tmp_path / "landing"), AVAILABLE_NOW
    ).awaitTermination()
    assert values(warehouse.curated[BIKES].read(), "bike_id") == ["B1"]


def test_backlog_is_processed_in_bounded_batches_without_splitting_loads(warehouse):
    levels_by_day = {1: "12", 2: "3", 3: "4567", 4: "8"}
    append_raw(
        warehouse,
        *[
            bike(loaded=march(day), battery_level=level)
            for day, levels in levels_by_day.items()
            for level in levels
        ],
    )
    start_curation(warehouse, BIKES, AVAILABLE_NOW, batch_rows=3).awaitTermination()
    assert [
        row_count
        for _, row_count in values(
            warehouse.audit_log.read(), "started_at", "rows_processed"
        )
    ] == [3, 4, 1]
    assert values(warehouse.curated[BIKES].read(), "battery_level") == [2, 3, 7, 8]


def test_outage_stays_open_across_batches_and_replay_does_not_double_count(
    warehouse, tmp_path, monkeypatch
):
    def process_readings(*readings: tuple[int, int, int]):
        rows = [("S1", march(day), bikes, docks) for day, bikes, docks in readings]
        make_df(warehouse.spark, schemas.DOCK_READINGS, rows).coalesce(1).write.parquet(
            f"{tmp_path}/in", "append"
        )
        start_outage_tracking(
            warehouse, f"{tmp_path}/in", AVAILABLE_NOW
        ).awaitTermination()
        return values(
            warehouse.outages.read(), "started_at", "ended_at", "state", "readings"
        )

    assert process_readings((1, 0, 9), (1, 1, 0), (2, 0, 9)) == [
        (march(1), march(2), "full", 1),
        (march(2), None, "empty", 1),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(jobs, "require_success", crash_after)
        process_readings((3, 0, 8), (4, -1, 8))
    assert process_readings((5, 0, 9), (6, 2, 7))[1:] == [
        (march(2), march(6), "empty", 3)
    ]
