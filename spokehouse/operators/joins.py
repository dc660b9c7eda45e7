"""Skew-aware joins from rentals to the riders, bikes and stations they reference.

Lookup tables have no broadcast hint: Spark broadcasts those that are small enough. Otherwise the rows of a hot key
are salted across as many buckets as its row count requires, and its lookup rows are replicated for each salt.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from spokehouse.domains import RENTALS, ForeignKey
from spokehouse.operators.batch import Batch, BatchProfile
from spokehouse.operators.frames import union_all

# Ids that differ only in this many trailing characters are stored close together in a table sorted by id.
SERIAL_DIGITS = 4
MAX_ID_RANGES = 64

# Roughly the number of ids that fit within Spark's default 10 MB broadcast threshold.
SMALL_BATCH_ROWS = 250_000

# Column holding the task (partition id) that a rental is assigned to.
TASK = "_task"


def join_on_id(
    rentals: DataFrame, lookup: DataFrame, key: str, profile: BatchProfile
) -> DataFrame:
    """Add the non-key columns of ``lookup`` with a salted left join. ``lookup`` must be unique on ``key``."""
    value_cols = [column for column in lookup.columns if column != key]
    salted_lookup = lookup.selectExpr(
        f"{key} AS _id", explode_salts_sql(key, profile), *value_cols
    )
    join_condition = expr(f"{key} = _id AND {assign_salt_sql(key, profile)} = _lane")
    return rentals.join(salted_lookup, join_condition, "left").drop("_id", "_lane")


def join_as_of(
    rentals: DataFrame,
    versions: Mapping[str, DataFrame],
    time_col: str,
    profile: BatchProfile,
    num_tasks: int | None = None,
) -> DataFrame:
    """As-of join each table in ``versions`` on its key, matching ``effective_from <= time_col < effective_to``.

    Rental ids must be unique. The lookup shuffles only their ids and timestamps: these are unioned with the versions
    and forward-filled, so the cost is linear however many versions an id has. The matches for all keys are then
    joined back to the rentals at once. If the rentals are assigned to ``num_tasks`` tasks of bounded size, that join
    is partitioned by ``TASK``, so one shuffle serves both the join and the output layout.
    """
    rentals = rentals.filter(f"{RENTALS.id} IS NOT NULL")
    join_keys = [RENTALS.id, TASK] if num_tasks else [RENTALS.id]
    probe_exprs, version_dfs, output_cols = [], [], []
    for index, (key, table) in enumerate(versions.items()):
        value_cols = [
            column
            for column in table.columns
            if column not in (key, "effective_from", "effective_to")
        ]
        version_sql = f"struct(effective_to, {', '.join(value_cols)}) AS _version"
        key_exprs = [
            f"{index} AS _key",
            f"{key} AS _id",
            explode_salts_sql(key, profile),
            "effective_from AS _time",
        ]
        probe_exprs.append(f"{index}, {key}, {assign_salt_sql(key, profile)}")
        version_dfs.append(table.selectExpr(*key_exprs, version_sql))
        output_cols += value_cols
    stack_sql = (
        f"stack({len(probe_exprs)}, {', '.join(probe_exprs)}) AS (_key, _id, _lane)"
    )
    probes = rentals.selectExpr(*join_keys, f"{time_col} AS _time", stack_sql).filter(
        "_id IS NOT NULL"
    )

    # The hash only speeds up the sort. It does not compress, so it is computed after the shuffle.
    partition_sql = "xxhash64(_key, _id, _lane), _key, _id, _lane"
    window_sql = f"PARTITION BY {partition_sql} ORDER BY _time, _version IS NULL ROWS UNBOUNDED PRECEDING"
    matches = (
        union_all([*version_dfs, probes])
        .repartition("_key", "_id", "_lane")
        .selectExpr(
            *join_keys, "_time", f"last(_version, true) OVER ({window_sql}) AS _found"
        )
        .filter(
            f"{RENTALS.id} IS NOT NULL AND (_time < _found.effective_to) IS NOT FALSE"
        )
        .select(*join_keys, *[f"_found.{column}" for column in output_cols])
    )
    # A rental's matches come from different tasks, so map-side aggregation would gain almost nothing.
    aggs = [F.max(column).alias(column) for column in output_cols]
    if num_tasks:
        matches = (
            matches.repartitionById(num_tasks, TASK).groupBy(*join_keys).agg(*aggs)
        )
        return (
            rentals.repartitionById(num_tasks, TASK)
            .join(matches.hint("shuffle_hash"), join_keys, "left")
            .drop(TASK)
        )
    return rentals.join(
        matches.repartition(RENTALS.id).groupBy(RENTALS.id).agg(*aggs),
        RENTALS.id,
        "left",
    )


def lookup_ids(batch: Batch, fk: ForeignKey | None = None) -> DataFrame:
    """Return the batch's ``ids`` for a semi or anti join, with a broadcast hint if the batch is small.

    Without the hint, Spark only detects that they are small after shuffling the whole table on the other side.
    """
    return (
        broadcast(batch.ids(fk))
        if batch.profile.rows <= SMALL_BATCH_ROWS
        else batch.ids(fk).distinct()
    )


def filter_by_ids(existing: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter ``existing`` with a null-safe semi join on the single-column DataFrame ``ids``.

    With the ``lookup_ids`` of a small batch, a downstream join shuffles only the rows that the batch affects.
    """
    (column,) = ids.columns
    return existing.join(ids.toDF("_named"), expr(f"{column} <=> _named"), "left_semi")


def prefilter_for_batch(
    existing: DataFrame, batch: Batch, fk: ForeignKey | None = None
) -> DataFrame:
    """Return a superset of the existing rows that match the batch's ids, or its ``fk`` values if given.

    Filtering is only worthwhile for a small batch, or for a dimension much larger than the batch. Otherwise it
    would just add a shuffle of both sides before the downstream join.
    """
    num_rows = batch.profile.rows
    if num_rows <= SMALL_BATCH_ROWS or (fk and existing.count() > 2 * num_rows):
        return filter_by_ids(existing, lookup_ids(batch, fk))
    return existing


def prefilter_by_id_ranges(existing: DataFrame, ids: DataFrame) -> DataFrame:
    """Return a superset of the existing rows whose id is null or in ``ids``, using Parquet predicate pushdown.

    A batch's sequential ids fall into a few prefix ranges, which exclude most of a long history. If the batch
    spans many ranges, data skipping would gain little, so all rows are returned.
    """
    (column,) = ids.columns
    prefix_sql = f"if(length({column}) > {SERIAL_DIGITS}, left({column}, length({column}) - {SERIAL_DIGITS}), {column})"
    prefixes = ids.dropna().selectExpr(prefix_sql).distinct().take(MAX_ID_RANGES + 1)
    if len(prefixes) > MAX_ID_RANGES:
        return existing
    predicates = [
        col(column).startswith(prefix) if prefix else col(column) == ""
        for (prefix,) in prefixes
    ]
    return existing.filter(reduce(or_, predicates, col(column).isNull()))


def assign_salt_sql(key: str, profile: BatchProfile) -> str:
    """Return SQL that assigns a rental to one of the salt buckets of its ``key`` value."""
    return f"pmod(hash({RENTALS.id}), {profile.lanes_sql(key)})"


def explode_salts_sql(key: str, profile: BatchProfile) -> str:
    """Return SQL that replicates a row once per salt (``_lane``) of its ``key`` value."""
    return f"explode(sequence(0, {profile.lanes_sql(key)} - 1)) AS _lane"
