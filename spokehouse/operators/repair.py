"""Repair star schema tables whose declared key constraints were not enforced."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull

from spokehouse.domains import Dimension


def with_quarantine_reason(
    df: DataFrame, key: str, natural_key: Sequence[str]
) -> DataFrame:
    """Drop exact duplicates and add a quarantine ``reason``, which is null unless the row shares its surrogate
    ``key`` with a different row or has a null in ``key`` or ``natural_key``."""
    df = df.distinct()
    duplicate_keys = (
        df.groupBy(key).agg(expr("count(*) > 1 AS _is_shared")).filter("_is_shared")
    )
    null_cases = " ".join(
        f"WHEN {column} IS NULL THEN 'MISSING_{column.upper()}'"
        for column in [key, *natural_key]
    )
    reason = expr(f"CASE WHEN _is_shared THEN 'SHARED_SURROGATE_KEY' {null_cases} END")
    return (
        df.join(duplicate_keys, key, "left")
        .withColumn("reason", reason)
        .drop("_is_shared")
    )


def with_survivor_key(df: DataFrame, key: str, natural_key: Sequence[str]) -> DataFrame:
    """Add the ``survivor`` that each row merges into: the smallest ``key`` among rows with the same natural key."""
    return df.join(
        df.groupBy(*natural_key).agg(F.min(key).alias("survivor")), list(natural_key)
    )


def with_unbroken_history(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Close each version at the start of the next one for its id, and mark only the latest as current."""
    next_start = expr(
        f"lead(effective_from) OVER (PARTITION BY {dimension.id} ORDER BY effective_from)"
    )
    return versions.withColumn("effective_to", next_start).withColumn(
        "is_current", isnull("effective_to")
    )


def with_mended_keys(facts: DataFrame, survivors: Mapping[str, DataFrame]) -> DataFrame:
    """Remap each foreign key using its ``key`` to ``survivor`` mapping table. Unmatched keys become null.

    Unless one side is small, each join gets its own shuffle on both sides, so AQE can split skewed partitions.
    """
    for column, key_mapping in survivors.items():
        facts = facts.join(
            key_mapping.selectExpr(f"key AS {column}", "survivor AS _mended"),
            column,
            "left",
        )
        facts = facts.drop(column).withColumnRenamed("_mended", column)
    return facts
