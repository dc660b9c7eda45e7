"""Backfill historical data through the streaming jobs in chunks.

A stream started on months of data would process it as one micro-batch, and a single failure would lose all progress.
Instead, the history is split into time ranges and delivered one chunk at a time. For each chunk, the stream resumes
from its checkpoint, processes the available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.domains import Domain
from spokehouse.operators.frames import union_all
from spokehouse.session import run_concurrently
from spokehouse.sources.folder import Folder
from spokehouse.sources.scratch import create_scratch_folder
from spokehouse.streaming.jobs import (
    AVAILABLE_NOW,
    start_ingestion,
    start_outage_tracking,
    start_pipeline,
)
from spokehouse.warehouse import Warehouse

BACKFILL_CHUNKS = 3


def backfill_raw(
    warehouse: Warehouse,
    history: Mapping[Domain, DataFrame],
    start_stream: Callable[..., StreamingQuery],
    num_chunks: int = BACKFILL_CHUNKS,
) -> None:
    """Append historical raw data in chronological chunks, running the stream after each one.

    All domains share the same chunk boundaries, and a load is never split across chunks.
    """
    for period_filter in _build_period_filters(
        history.values(), "_loaded_at", num_chunks
    ):
        append_jobs = [
            partial(warehouse.raw[domain].append, df.filter(period_filter))
            for domain, df in history.items()
        ]
        run_concurrently(warehouse.spark, append_jobs)
        start_stream(cadence=AVAILABLE_NOW).awaitTermination()


def backfill_landing(
    warehouse: Warehouse, lines_df: DataFrame, num_chunks: int = BACKFILL_CHUNKS
) -> None:
    """Replay archived lines through streaming ingestion in arrival order, without splitting files across chunks."""
    archive_path = f"{create_scratch_folder(warehouse.spark)}/landing.parquet"
    for index, period_filter in enumerate(
        _build_period_filters([lines_df], "arrived_at", num_chunks)
    ):
        _filter_files_by_period(lines_df, period_filter).write.parquet(
            f"{archive_path}/instalment-{index}"
        )
        start_ingestion(warehouse, archive_path, AVAILABLE_NOW).awaitTermination()


def backfill_uploads(
    warehouse: Warehouse, lines_df: DataFrame, last_run_at: datetime
) -> dict[date, datetime]:
    """Replay archived uploads through the full pipeline one day at a time and return each day's run timestamp.

    Each run is timestamped at the end of its day or one second after the previous run, whichever is later.
    ``last_run_at`` is the latest timestamp already stored, which the first run must follow.
    """
    scratch = Folder(warehouse.spark, create_scratch_folder(warehouse.spark))
    archive_path = f"{scratch.path}/landing.parquet"
    run_times = {}
    # Partition the lines by day in a single pass, then move the partitions into the landing archive one at a time.
    file_days_df = _files(lines_df).selectExpr(
        "file_path", "to_date(arrived_at) AS day"
    )
    lines_df.join(file_days_df, "file_path").write.partitionBy("day").parquet(
        f"{scratch.path}/waiting"
    )
    scratch.make("landing.parquet")
    for partition_dir in scratch.glob("waiting/day=*"):
        day = date.fromisoformat(partition_dir.rpartition("=")[2])
        scratch.rename(partition_dir, f"landing.parquet/{day}")
        last_run_at = run_times[day] = max(
            datetime.combine(day, time.max, UTC), last_run_at + timedelta(seconds=1)
        )
        start_pipeline(
            warehouse, archive_path, AVAILABLE_NOW, day, partial(run_times.get, day)
        ).awaitTermination()
    return run_times


def backfill_readings(
    warehouse: Warehouse, readings: DataFrame, num_chunks: int = BACKFILL_CHUNKS
) -> None:
    """Replay dock readings through outage tracking in event-time order, skipping those with a null ``reported_at``."""
    input_path = f"{create_scratch_folder(warehouse.spark)}/readings"
    for index, period_filter in enumerate(
        _build_period_filters([readings], "reported_at", num_chunks)
    ):
        readings.filter(period_filter).write.parquet(f"{input_path}/instalment-{index}")
        start_outage_tracking(warehouse, input_path, AVAILABLE_NOW).awaitTermination()


def _files(lines_df: DataFrame) -> DataFrame:
    return lines_df.groupBy("file_path").agg(F.min("arrived_at").alias("arrived_at"))


def _filter_files_by_period(lines_df: DataFrame, period_filter: str) -> DataFrame:
    """Return all lines of the files whose earliest arrival time matches ``period_filter``."""
    return lines_df.join(
        _files(lines_df).filter(period_filter), "file_path", "left_semi"
    )


def _build_period_filters(
    dfs: Iterable[DataFrame], time: str, num_periods: int
) -> list[str]:
    """Build SQL predicates that split the range of the ``time`` column across all ``dfs`` into equal periods."""
    timestamps_df = union_all(
        df.selectExpr(f"unix_micros({time}) AS micros") for df in dfs
    )
    min_micros, max_micros = timestamps_df.selectExpr(
        "min(micros)", "max(micros)"
    ).first()
    if min_micros is None:
        return []
    period_micros = (max_micros - min_micros) // num_periods + 1
    return [
        f"{time} >= timestamp_micros({start}L) AND {time} < timestamp_micros({start + period_micros}L)"
        for start in range(min_micros, max_micros + 1, period_micros)
    ]
