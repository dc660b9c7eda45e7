"""Structured Streaming jobs.

Each job passes its micro-batches to the batch jobs, so state is stored in the warehouse tables and no watermark
drops late rows. Checkpoints are stored under the warehouse root. A failed step is logged and stops the query
before the micro-batch is committed; a restart replays that batch, which is safe because the jobs are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse import schemas
from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS, Domain
from spokehouse.functions.times import utc_now
from spokehouse.operators.batch import Batch
from spokehouse.operators.validation import judged_once
from spokehouse.plans.audit import BatchLabel, Step, require_success
from spokehouse.plans.chain import run_pipeline
from spokehouse.plans.curate import curate_batch
from spokehouse.plans.ingest import ingest, loaded_files
from spokehouse.plans.outages import track_outages
from spokehouse.plans.snapshots import refresh_snapshots
from spokehouse.plans.validate import drain_batch, validate_batch
from spokehouse.session import run_concurrently
from spokehouse.sources.folder import Folder
from spokehouse.sources.landing import open_landing
from spokehouse.streaming.loads import (
    MAX_BATCH_ROWS,
    read_raw_stream,
    split_micro_batch,
)
from spokehouse.warehouse import Warehouse

TRIGGER_INTERVAL = "5 minutes"
# Pass as ``cadence`` to process all available data and then stop.
AVAILABLE_NOW = None


def start_pipeline(
    warehouse: Warehouse,
    landing_path: str,
    cadence: str | None = TRIGGER_INTERVAL,
    snapshot_date: date | None = None,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Start a query that processes each trigger's new landing files as one load, from ingestion to snapshots.

    It runs the same pipeline as batch mode, so fact keys do not depend on file arrival order and external raw
    rows are included. The pipeline is skipped if it has already completed since the last append to the raw tables.
    """
    completion_markers = Folder(warehouse.spark, warehouse.progress_folder("completed"))

    def process_batch(batch_df: DataFrame, _: BatchLabel) -> list[Step]:
        steps = require_success(ingest(warehouse, landing_path, batch=batch_df))
        raw_versions = [
            table.head() + bool(table.existing) for table in warehouse.raw.values()
        ]
        if any(raw_versions) and not completion_markers.exists(
            marker := "-".join(map(str, raw_versions))
        ):
            steps += require_success(run_pipeline(warehouse, clock(), snapshot_date))
            # Register the new files now so that an idle trigger has nothing to write.
            loaded_files(warehouse)
            completion_markers.make(marker)
        return steps

    return _start_query(
        warehouse,
        "pipeline",
        open_landing(warehouse.spark, landing_path).stream(),
        process_batch,
        cadence,
    )


def start_ingestion(
    warehouse: Warehouse, landing_path: str, cadence: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that ingests existing and new landing files into the four raw tables."""
    stream_df = open_landing(warehouse.spark, landing_path).stream()
    return _start_query(
        warehouse,
        "ingest",
        stream_df,
        lambda df, _: ingest(warehouse, landing_path, batch=df),
        cadence,
    )


def start_validation(
    warehouse: Warehouse,
    domain: Domain,
    cadence: str | None = TRIGGER_INTERVAL,
    batch_rows: int = MAX_BATCH_ROWS,
) -> StreamingQuery:
    """Start a query that updates a domain's validated table from its raw table. Rows may arrive in any order."""

    def upsert_batch(batch_df: DataFrame, label: BatchLabel) -> Iterator[Step]:
        for batches, chunk_label in split_micro_batch(
            warehouse, batch_df, label, batch_rows
        ):
            yield validate_batch(warehouse, batches[domain], utc_now(), chunk_label)

    return _start_query(
        warehouse,
        f"validate_{domain.name}",
        read_raw_stream(warehouse, [domain]),
        upsert_batch,
        cadence,
    )


def start_curation(
    warehouse: Warehouse,
    domain: Domain,
    cadence: str | None = TRIGGER_INTERVAL,
    batch_rows: int = MAX_BATCH_ROWS,
) -> StreamingQuery:
    """Start a query that merges raw rows into a dimension or fact table. Loads must be complete and in time order."""

    def merge_batch(batch_df: DataFrame, label: BatchLabel) -> Iterator[Step]:
        for batches, chunk_label in split_micro_batch(
            warehouse, batch_df, label, batch_rows
        ):
            yield curate_batch(warehouse, batches[domain], chunk_label)

    return _start_query(
        warehouse,
        f"curate_{domain.name}",
        read_raw_stream(warehouse, [domain]),
        merge_batch,
        cadence,
    )


def start_chain(
    warehouse: Warehouse,
    cadence: str | None = TRIGGER_INTERVAL,
    snapshot_date: date | None = None,
    batch_rows: int = MAX_BATCH_ROWS,
) -> StreamingQuery:
    """Start a query that validates, drains and curates new raw rows, then refreshes snapshots (today's by default).

    Each load takes effect at its own load time, so loads must arrive complete and in time order across all raw tables.
    """

    def process_batch(batch_df: DataFrame, label: BatchLabel) -> Iterator[Step]:
        for batches, chunk_label in split_micro_batch(
            warehouse, batch_df, label, batch_rows
        ):
            yield from _process_loads(warehouse, batches, chunk_label)
        now = utc_now()
        yield from refresh_snapshots(
            warehouse, snapshot_date or now.date(), now, batch_label=label
        )

    return _start_query(
        warehouse, "chain", read_raw_stream(warehouse, DOMAINS), process_batch, cadence
    )


def start_outage_tracking(
    warehouse: Warehouse, readings_path: str, cadence: str | None = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start a query that updates station outages from Parquet dock readings, which must arrive in time order."""
    readings_df = warehouse.spark.readStream.schema(schemas.DOCK_READINGS).parquet(
        readings_path, recursiveFileLookup=True
    )
    return _start_query(
        warehouse,
        "outages",
        readings_df,
        lambda df, label: [track_outages(warehouse, df, label)],
        cadence,
    )


def _process_loads(
    warehouse: Warehouse, batches: Mapping[Domain, Batch], label: BatchLabel
) -> list[Step]:
    """Validate, drain and curate complete loads. Phases run in order because each writes lookup tables for the next."""
    run_time = utc_now()
    validate, drain = (
        partial(job, run_time=run_time) for job in (validate_batch, drain_batch)
    )
    phases: Sequence[Sequence[tuple[Callable[..., Step], Domain]]] = [
        [(validate, domain) for domain in DIMENSIONS],
        [
            (validate, RENTALS),
            *[(job, domain) for domain in DIMENSIONS for job in (drain, curate_batch)],
        ],
        [(drain, RENTALS), (curate_batch, RENTALS)],
    ]
    steps = []
    with ExitStack() as stack:
        checked_batches = {
            domain: stack.enter_context(judged_once(batch))
            for domain, batch in batches.items()
        }
        for phase in phases:
            jobs = [
                partial(job, warehouse, checked_batches[domain], batch_label=label)
                for job, domain in phase
                if domain in checked_batches
            ]
            steps += require_success(run_concurrently(warehouse.spark, jobs))
    return steps


def _start_query(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchLabel], Iterable[Step]],
    cadence: str | None,
) -> StreamingQuery:
    checkpoint_dir = Folder(warehouse.spark, warehouse.progress_folder(name))

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID and offsets are checkpointed before the batch runs, so a replayed batch gets the same label.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        first_attempt_date = checkpoint_dir.modified_at(f"offsets/{batch_id}").date()
        require_success(
            process_batch(batch_df, BatchLabel(query_id, batch_id, first_attempt_date))
        )

    writer = stream_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_dir.path
    )
    return (
        writer.trigger(processingTime=cadence)
        if cadence
        else writer.trigger(availableNow=True)
    ).start()
