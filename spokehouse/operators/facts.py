"""Rows of the rental fact table."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from spokehouse.domains import FOREIGN_KEYS, RENTALS, ForeignKey
from spokehouse.functions.numeric import money_partial_sums, merge_partial_sums
from spokehouse.functions.times import date_key, date_key_sql, timestamp_literal_sql
from spokehouse.operators.batch import SAMPLE_FRACTION, Batch, BatchProfile
from spokehouse.operators.dedup import keep_first
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import TASK, join_as_of, join_on_id

# New facts are spread over all cores, as far as that keeps each writing task within these sizes.
MIN_FACTS_PER_TASK = 20_000
MAX_FACTS_PER_TASK = 300_000


def build_facts(offers: DataFrame) -> DataFrame:
    """Valid rentals with their date keys and blank anomaly columns, not yet tied to any dimension."""
    return offers.selectExpr(
        "* EXCEPT (_loaded_at)",
        "_loaded_at AS _curated_at",
        f"{date_key_sql('start_time')} AS date_sk",
        "int(date_sk DIV 100) AS start_month",
        "0D AS anomaly_score",
        "CAST(NULL AS ARRAY<STRING>) AS anomaly_rules_hit",
    )


def assign_tasks_by_month(facts: DataFrame, batch: Batch) -> tuple[DataFrame, int]:
    """The facts of a batch, each with the ``TASK`` that is to write it, and the number of tasks.

    The months are laid end to end and cut into equal parts, so a large month is split and small ones share a task.
    Their sizes come from a sample, which only steers the layout. A month that it misses is small and stays whole.
    """
    rows = batch.profile.rows
    cores = facts.sparkSession.sparkContext.defaultParallelism
    tasks = max(
        math.ceil(rows / MAX_FACTS_PER_TASK), min(rows // MIN_FACTS_PER_TASK, cores), 1
    )
    starts = batch.rows.select("start_time").sample(fraction=SAMPLE_FRACTION, seed=0)
    starts = starts.selectExpr("try_cast(start_time AS TIMESTAMP) AS start_time")
    months = (
        starts.selectExpr(f"({date_key_sql('start_time')}) DIV 100 AS month")
        .groupBy("month")
        .count()
    )
    sizes = (
        {month: size for month, size in months.collect() if month is not None}
        if tasks > 1
        else {}
    )
    task = f"pmod(start_month, {tasks})"
    parts = []
    total = 0
    # A map is searched from its start, so the largest months come first.
    for month in sorted(sizes, key=lambda month: (-sizes[month], month)):
        parts.append(f"{month}, array({total * tasks}L, {sizes[month] * tasks}L)")
        total += sizes[month]
    if parts:
        part = f"map({', '.join(parts)})[start_month]"
        task = f"coalesce(({part}[0] + pmod(xxhash64({RENTALS.id}), {part}[1])) DIV {total}, {task})"
    return facts.selectExpr("*", f"int({task}) AS {TASK}"), tasks


def join_dimension_versions(
    facts: DataFrame,
    versions: Mapping[ForeignKey, DataFrame],
    profile: BatchProfile,
    tasks: int | None = None,
) -> DataFrame:
    """Add, per link, the key and start of the version that was current at ``_curated_at``; null without one.

    Facts that are ``dealt_by_month`` to ``tasks`` end up in those.
    """
    # Versions closed before the batch began cannot match, and Parquet skips their files.
    candidates = {
        link.id: table.filter(
            f"effective_to IS NULL OR effective_to > {timestamp_literal_sql(profile.first_load)}"
        ).selectExpr(
            f"{link.dimension.id} AS {link.id}",
            f"{link.dimension.surrogate_key} AS {link.surrogate_key}",
            f"effective_from AS {link.version_start}",
            "effective_from",
            "effective_to",
        )
        for link, table in versions.items()
    }
    return join_as_of(facts, candidates, "_curated_at", profile, tasks)


def has_unresolved_key() -> Column:
    """Whether a fact names a rider, bike or station but is tied to no version of it."""
    return expr(
        " OR ".join(
            f"({link.surrogate_key} IS NULL AND {link.id} IS NOT NULL)"
            for link in FOREIGN_KEYS
        )
    )


def find_late_keys(
    facts: DataFrame, versions: Mapping[ForeignKey, DataFrame], profile: BatchProfile
) -> DataFrame:
    """Per fact with a null key whose entity has arrived since: its id, its month and those entities' first versions.

    Only the open references travel, and only as ids.
    """
    found, columns = [], []
    for link, table in versions.items():
        dimension = link.dimension
        key = f"_first_{link.surrogate_key}"
        start = f"_first_{link.version_start}"
        first = keep_first(table, [dimension.id], ["effective_from"]).selectExpr(
            f"{dimension.id} AS {link.id}",
            f"{dimension.surrogate_key} AS {key}",
            f"effective_from AS {start}",
        )
        untied = facts.filter(f"{link.surrogate_key} IS NULL").select(
            RENTALS.id, "start_month", link.id
        )
        found.append(
            join_on_id(untied, first, link.id, profile)
            .filter(f"{key} IS NOT NULL")
            .drop(link.id)
        )
        columns += [key, start]
    return (
        union_all(found)
        .groupBy(RENTALS.id, "start_month")
        .agg(*[F.max(name).alias(name) for name in columns])
    )


def fill_late_keys(facts: DataFrame, late: DataFrame) -> DataFrame:
    """Tie each null key to the version that ``late_keys`` found for it, if any."""
    columns = [
        column
        for link in FOREIGN_KEYS
        for column in (link.surrogate_key, link.version_start)
    ]
    filled = {
        column: coalesce(column, first)
        for column in columns
        if (first := f"_first_{column}") in late.columns
    }
    return (
        facts.join(late, [RENTALS.id, "start_month"], "left")
        .withColumns(filled)
        .select(*facts.columns)
    )


def aggregate_totals(facts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Per group, the number of ``rentals`` and their unrounded revenue as ``MONEY_PARTS``."""
    return facts.groupBy(*groups).agg(
        expr("count(*) AS rentals"), *money_partial_sums("price")
    )


def roll_up_totals(totals: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add up the rows of ``totals_of`` that agree in these columns."""
    return totals.groupBy(*groups).agg(
        expr("sum(rentals) AS rentals"), *merge_partial_sums()
    )


def clustered_by_date(facts: DataFrame) -> DataFrame:
    """Lay out facts for writing: few, evenly sized files per month, ordered by day and id."""
    return sort_by_date(facts.hint("rebalance", "start_month"))


def sort_by_date(facts: DataFrame) -> DataFrame:
    """Lay out facts that are read from stored months, and so need no regrouping."""
    return facts.sortWithinPartitions("start_month", "date_sk", RENTALS.id)


def started_on(day: date) -> Column:
    """Filter for the facts of one day, stated so that it prunes partitions and row groups."""
    key = date_key(day)
    return expr(f"start_month = {key // 100} AND date_sk = {key}")


def started_since(day: date) -> Column:
    """Filter for the facts from ``day`` on, stated so that it prunes partitions and row groups."""
    key = date_key(day)
    return expr(f"start_month >= {key // 100} AND date_sk >= {key}")
