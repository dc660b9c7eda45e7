"""Cast raw rows and validate them against their domain's data quality rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr

from spokehouse.domains import RENTALS, Domain, ForeignKey, Rule
from spokehouse.functions.casts import split_part_sql
from spokehouse.functions.times import timestamp_literal_sql
from spokehouse.operators.batch import Batch, BatchProfile
from spokehouse.operators.dedup import (
    ID_HASH,
    get_latest_per_id,
    get_latest_per_load,
    get_latest_per_load_with_lineage,
    recency_order_sql,
    id_window_sql,
)
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import join_on_id

# Unknown ids are broadcast as long as the combined size of their hash tables is within this limit.
MAX_UNKNOWN_BYTES = 128 << 20
UNKNOWN_BYTES_SQL = "coalesce(sum(octet_length(id) + 64), 0)"


def cast_fields(raw: DataFrame, domain: Domain, keep: Sequence[str] = ()) -> DataFrame:
    """Select the domain's fields cast to their types, followed by the SQL expressions in ``keep``."""
    if split_fields := [field for field in domain.fields if field.piece_of]:
        raw = raw.selectExpr(
            "*",
            *[
                f"{split_part_sql(f.piece_of, f.piece)} AS {f.name}"
                for f in split_fields
            ],
        )
    return raw.selectExpr(
        *[f"{field.cast.sql(field.name)} AS {field.name}" for field in domain.fields],
        *keep,
    )


def flags_sql(rules: Iterable[Rule]) -> str:
    """Return SQL for an array of the flags of all violated rules, in rule order."""
    flags = ", ".join(f"if({rule.condition}, '{rule.flag}', NULL)" for rule in rules)
    # Unlike array_compact, concat_ws and split support whole-stage code generation.
    return f"array_remove(split(concat_ws(',', {flags}), ','), '')"


def judged(df: DataFrame, domain: Domain) -> DataFrame:
    """Add ``_dq_passed`` and ``_dq_flags`` to typed rows. A missing required value fails a row without a flag."""
    rule_checks = [f"({rule.condition}) IS NOT TRUE" for rule in domain.rules]
    not_null_checks = [f"{column} IS NOT NULL" for column in domain.required]
    passed_sql = " AND ".join(rule_checks + not_null_checks)
    return df.selectExpr(
        "*", f"{passed_sql} AS _dq_passed", f"{flags_sql(domain.rules)} AS _dq_flags"
    )


def validate(batch: Batch) -> DataFrame:
    """Cast and validate the latest row per id, including its lineage columns. Failing rows are retained."""
    if batch.judged is not None:
        return batch.judged.filter("_is_newest")
    return judged(
        cast_fields(
            get_latest_per_id(batch), batch.domain, keep=_lineage_columns(batch.domain)
        ),
        batch.domain,
    )


@contextmanager
def judged_once(batch: Batch) -> Iterator[Batch]:
    """Cache the deduplicated, typed and validated batch within the context, for reuse by validation and curation."""
    metadata = [*_lineage_columns(batch.domain), "_next_load IS NULL AS _is_newest"]
    batch.judged = judged(
        cast_fields(get_latest_per_load_with_lineage(batch), batch.domain, metadata),
        batch.domain,
    ).persist()
    try:
        yield batch
    finally:
        batch.judged.unpersist()
        batch.judged = None


def _lineage_columns(domain: Domain) -> list[str]:
    source_text = f"struct({', '.join(domain.converted_columns)}) AS _source_text"
    return ["_source_file", "_loaded_at", "_load_id", source_text, ID_HASH]


def validate_per_load(batch: Batch, wanted: Iterable[str] | None = None) -> DataFrame:
    """Cast and validate one row per id and load. ``_is_newest`` marks the latest row for each id.

    If ``wanted`` lists a subset of columns, columns that cannot affect them are neither read nor returned.
    """
    if batch.judged is not None:
        return batch.judged
    domain = batch.domain if wanted is None else batch.domain.up_to(wanted)
    latest = get_latest_per_load(batch, domain.raw_columns)
    return judged(
        cast_fields(
            latest,
            domain,
            keep=["_loaded_at", ID_HASH, "_next_load IS NULL AS _is_newest"],
        ),
        domain,
    )


def get_valid_updates(batch: Batch) -> DataFrame:
    """Return the updates for the star schema: the latest row per id and load, if that row passes validation."""
    return validate_per_load(batch).filter("_dq_passed")


def get_first_valid_updates(
    batch: Batch, wanted: Iterable[str] | None = None
) -> DataFrame:
    """Return the earliest valid update for each id."""
    # Use a running count of valid rows, because filtering first would evaluate the casts twice.
    running_count_sql = f"count_if(_dq_passed) OVER ({id_window_sql(batch.domain.id, '_loaded_at')} ROWS UNBOUNDED PRECEDING)"
    counted = validate_per_load(batch, wanted).selectExpr(
        "*", f"{running_count_sql} AS _valid_so_far"
    )
    return counted.filter("_dq_passed AND _valid_so_far = 1")


def find_unknown_ids(
    batch: Batch, ref_tables: Mapping[ForeignKey, DataFrame]
) -> DataFrame:
    """Return the ``role`` and ``id`` of each foreign key value in the batch that its validated table lacks."""
    return union_all(
        batch.ids(fk)
        .distinct()
        .join(table, fk.dimension.id, "left_anti")
        .selectExpr(f"'{fk.role}' AS role", f"{fk.dimension.id} AS id")
        for fk, table in ref_tables.items()
    )


def check_references(
    rentals: DataFrame,
    ref_tables: Mapping[ForeignKey, DataFrame],
    profile: BatchProfile,
    unknown_ids: DataFrame | None = None,
) -> DataFrame:
    """Add ``_ref_checks_passed``: whether every foreign key exists in its validated table, even on a failing row.

    If ``unknown_ids`` (from ``find_unknown_ids``) is given, it must be small enough to broadcast, and the rentals are
    read once without a shuffle. Otherwise the lookups use only the id columns, and only the orphaned rentals are
    joined back to the full rows.
    """
    if unknown_ids is not None:
        joined = rentals
        for fk in ref_tables:
            ids = unknown_ids.filter(f"role = '{fk.role}'").selectExpr(
                f"id AS _unknown_{fk.role}"
            )
            joined = joined.join(
                broadcast(ids), expr(f"{fk.id} = _unknown_{fk.role}"), "left"
            )
        passed_sql = " AND ".join(
            f"{fk.id} IS NOT NULL AND _unknown_{fk.role} IS NULL" for fk in ref_tables
        )
        return joined.selectExpr(
            *rentals.columns, f"{passed_sql} AS _ref_checks_passed"
        )
    rental_keys = rentals.select(RENTALS.id, *[fk.id for fk in ref_tables])
    for fk, table in ref_tables.items():
        ids = table.selectExpr(
            f"{fk.dimension.id} AS {fk.id}", f"true AS _known_{fk.role}"
        )
        rental_keys = join_on_id(rental_keys, ids, fk.id, profile)
    orphans = rental_keys.filter(
        " OR ".join(f"_known_{fk.role} IS NULL" for fk in ref_tables)
    )
    orphans = orphans.selectExpr(f"{RENTALS.id} AS _orphan_id", "true AS _is_orphan")
    joined = rentals.join(orphans, _null_safe_equals(RENTALS.id, "_orphan_id"), "left")
    return joined.selectExpr(
        "* EXCEPT (_orphan_id, _is_orphan)", "_is_orphan IS NULL AS _ref_checks_passed"
    )


def get_rows_to_upsert(
    incoming: DataFrame, existing: DataFrame, domain: Domain, first_load: datetime
) -> DataFrame:
    """Return the validated rows to upsert, with ``_is_update`` true where the id already exists.

    Both sides are ranked using their raw text, so the result does not depend on how rows were split into batches.
    Existing rows loaded before ``first_load``, the earliest load time in ``incoming``, are always superseded by a
    matching row, so only their ids are read.
    """
    raw_cols = [
        f"_source_text.{name}" if name in domain.converted_columns else name
        for name in domain.raw_columns[1:]
    ]
    rank = f"struct({', '.join(recency_order_sql(raw_cols))})"
    id_exprs = [f"{domain.id} AS _stored_id", "true AS _is_update"]
    older = existing.filter(
        f"_loaded_at < {timestamp_literal_sql(first_load)}"
    ).selectExpr(*id_exprs)
    recent = existing.filter(
        f"_loaded_at >= {timestamp_literal_sql(first_load)}"
    ).selectExpr(*id_exprs, f"{rank} AS _stored_rank")
    return (
        incoming.join(
            union_all([recent, older]),
            _null_safe_equals(domain.id, "_stored_id"),
            "left",
        )
        .filter(f"_stored_rank IS NULL OR {rank} > _stored_rank")
        .drop("_stored_id", "_stored_rank")
    )


def _null_safe_equals(left_col: str, right_col: str) -> Column:
    """Build a null-safe equality without ``<=>``, so the only join key is the hash the rows are already sorted by."""
    return expr(
        f"{ID_HASH} = xxhash64({right_col}) AND coalesce({left_col} = {right_col}, {left_col} IS NULL AND {right_col} IS NULL)"
    )
