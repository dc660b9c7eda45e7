"""Stream the raw tables in size-limited batches that never split a load.

Spark can limit a micro-batch only at file granularity, which would split loads and let tables get out of sync. The
stream therefore holds only each row's domain, commit and load time, and a backlog is chunked by load time across tables.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spokehouse.domains import DOMAINS, Domain
from spokehouse.operators.batch import Batch
from spokehouse.operators.frames import union_all
from spokehouse.plans.audit import BatchLabel
from spokehouse.session import run_concurrently
from spokehouse.warehouse import Warehouse

MAX_BATCH_ROWS = 200_000_000


def read_raw_stream(warehouse: Warehouse, domains: Sequence[Domain]) -> DataFrame:
    """Union the load metadata of the domains' raw tables into one stream with a single checkpoint.

    Rentals are listed first so that anything loaded before them falls in the same or an earlier micro-batch.
    """
    return union_all(
        warehouse.raw[domain]
        .stream()
        .selectExpr(f"'{domain.name}' AS domain", "_commit", "_loaded_at")
        for domain in reversed(domains)
    )


def split_micro_batch(
    warehouse: Warehouse, batch_df: DataFrame, label: BatchLabel, batch_rows: int
) -> Iterator[tuple[dict[Domain, Batch], BatchLabel]]:
    """Split a ``read_raw_stream`` micro-batch into time-ordered chunks of at most ``batch_rows`` rows or a single load."""
    loads_df = batch_df.groupBy("domain", expr("unix_micros(_loaded_at) AS time")).agg(
        count("*").alias("rows"),
        F.min("_commit").alias("first_commit"),
        F.max("_commit").alias("last_commit"),
    )
    for chunk_index, chunk in enumerate(
        _chunk_loads(sorted(loads_df.collect(), key=lambda load: load.time), batch_rows)
    ):
        loads_by_domain = {
            domain: [load for load in chunk if load.domain == domain.name]
            for domain in DOMAINS
        }
        jobs = [
            _read_batch(warehouse, domain, loads).measured
            for domain, loads in loads_by_domain.items()
            if loads
        ]
        yield {
            batch.domain: batch for batch in run_concurrently(warehouse.spark, jobs)
        }, replace(label, part=chunk_index)


def _chunk_loads(loads: Sequence[Row], batch_rows: int) -> Iterator[list[Row]]:
    chunk, chunk_rows = [], 0
    for _, same_time_loads in groupby(loads, key=lambda load: load.time):
        same_time_loads = list(same_time_loads)
        group_rows = sum(load.rows for load in same_time_loads)
        if chunk and chunk_rows + group_rows > batch_rows:
            yield chunk
            chunk, chunk_rows = [], 0
        chunk += same_time_loads
        chunk_rows += group_rows
    if chunk:
        yield chunk


def _read_batch(warehouse: Warehouse, domain: Domain, loads: Sequence[Row]) -> Batch:
    first_commit = min(load.first_commit for load in loads)
    last_commit = max(load.last_commit for load in loads)
    time_filter = f"_loaded_at BETWEEN timestamp_micros({loads[0].time}L) AND timestamp_micros({loads[-1].time}L)"
    return Batch.with_links(
        domain,
        warehouse.raw[domain]
        .read(after=first_commit - 1, until=last_commit)
        .filter(time_filter),
    )
