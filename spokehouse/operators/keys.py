"""Surrogate key generation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def generate_surrogate_key(column: str, existing: DataFrame | None = None) -> Column:
    """Generate a key that is unique among the new rows and greater than every ``column`` value in ``existing``.

    Each task numbers its rows in a separate range, so unlike a 64-bit hash the keys cannot collide at any
    scale. Apply it after the last shuffle before the write, so that a retried task replaces its whole range.
    """
    key = expr("monotonically_increasing_id() + 1")
    return (
        key
        if existing is None
        else key + existing.selectExpr(f"coalesce(max({column}), 0)").scalar()
    )
