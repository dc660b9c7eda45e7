"""Type 2 slowly changing dimensions (SCD2): one row per version of an entity, valid in ``[from, to)``.

Any number of loads can be applied in one pass. Updates are unique per id and load, so an id's window partition
holds at most one row per load, however many raw rows that id has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.domains import Dimension
from spokehouse.functions.casts import NUMBER, TEXT
from spokehouse.operators.dedup import ID_HASH, id_window_sql, with_id_hash
from spokehouse.operators.frames import union_all


def tracked_text_sql(dimension: Dimension, column: str) -> str:
    """Return SQL that normalizes a tracked column to a string for comparison: null equals empty, and -0 equals 0."""
    value = (
        f"{column} + 0D" if dimension.domain.field(column).cast is NUMBER else column
    )
    return f"coalesce(string({value}), '')"


def change_hash_sql(dimension: Dimension) -> str:
    """Return SQL for the MD5 hash of the tracked values, joined with ``|``."""
    parts = []
    for column in dimension.tracked:
        text = tracked_text_sql(dimension, column)
        if dimension.escape_separator and dimension.domain.field(column).cast is TEXT:
            text = f"replace(replace({text}, '%', '%25'), '|', '%7C')"
        parts.append(text)
    return f"md5(concat_ws('|', {', '.join(parts)}))"


def build_versions(updates: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the versions for a dimension's initial load. The value sequence A, B, A produces three versions."""
    return _build_validity_intervals(_candidates(updates, dimension), dimension)


def merge_versions(
    current: DataFrame, updates: DataFrame, ids: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge ``updates`` into ``current``, closing changed versions and adding new ones with a null surrogate key.

    The merge is idempotent: updates at or before the start of an id's current version are ignored, and later ones
    that were already merged equal that version. ``ids`` must include every id in ``updates``.
    """
    is_existing = f"{dimension.surrogate_key} IS NOT NULL"
    window_sql = f"{id_window_sql(dimension.id, 'effective_from')} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    # Shuffle only the versions whose id may have an update.
    affected, unaffected = (
        current.join(ids, dimension.id, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    existing = with_id_hash(affected.drop("effective_to", "is_current"), dimension.id)
    candidates = (
        union_all([existing, _candidates(updates, dimension)])
        .selectExpr(
            "*",
            f"max(if({is_existing}, effective_from, NULL)) OVER ({window_sql}) AS _current_since",
        )
        .filter(
            f"{is_existing} OR _current_since IS NULL OR effective_from > _current_since"
        )
    )
    return union_all([unaffected, _build_validity_intervals(candidates, dimension)])


def _candidates(updates: DataFrame, dimension: Dimension) -> DataFrame:
    return with_id_hash(updates, dimension.id).selectExpr(
        ID_HASH,
        *dimension.columns,
        "_loaded_at AS effective_from",
        f"{change_hash_sql(dimension)} AS _hash_diff",
    )


def _build_validity_intervals(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Drop candidates unchanged from the previous version, and close each remaining one at the start of the next."""
    window_sql = id_window_sql(dimension.id, "effective_from")
    return (
        candidates.selectExpr(
            "*", f"lag(_hash_diff) OVER ({window_sql}) AS _previous_hash"
        )
        .filter("_hash_diff IS DISTINCT FROM _previous_hash")
        .selectExpr(
            "* EXCEPT (_previous_hash)",
            f"lead(effective_from) OVER ({window_sql}) AS effective_to",
        )
        .selectExpr("*", "effective_to IS NULL AS is_current")
    )
