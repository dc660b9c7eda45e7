"""Integrity checks for star schema constraints that Parquet cannot enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull

from spokehouse.analytics.star import StoredStarSchema
from spokehouse.domains import DIMENSIONS, FOREIGN_KEYS, RENTALS, Dimension
from spokehouse.operators.frames import union_all
from spokehouse.operators.joins import explode_salts_sql, assign_salt_sql

FACT_TABLE = "fact_rental"

# Size partitions by row count: keys compress so well that sizing by shuffle bytes would put many millions in a task.
KEYS_PER_TASK = 1_000_000


def star_integrity(star: StoredStarSchema) -> DataFrame:
    """Count checked rows and violations per table and constraint. Empty tables are omitted."""
    facts = star.facts()
    row_count, dimension_counts = facts.count(), {
        dimension: star.versions(dimension).count() for dimension in DIMENSIONS.values()
    }
    checks = [
        _check_uniqueness(facts, row_count, FACT_TABLE, column)
        for column in ("rental_sk", RENTALS.id)
    ]
    checks += [
        _check_foreign_keys(
            star, sum(row_count + dimension_counts[fk.dimension] for fk in FOREIGN_KEYS)
        ),
        _check_date_keys(star),
    ]
    for dimension, row_count in dimension_counts.items():
        versions = star.versions(dimension)
        checks.append(
            _check_uniqueness(
                versions, row_count, dimension.name, dimension.surrogate_key
            )
        )
        checks.append(
            _check_version_continuity(
                _repartition_by_keys(versions, row_count, dimension.id), dimension
            )
        )
    by_constraint = union_all(checks).groupBy("table_name", "constraint_name")
    return by_constraint.agg(
        F.sum("checked").alias("rows_checked"), F.sum("violating").alias("violations")
    )


def _build_check_result(
    rows: DataFrame,
    table: str,
    constraint_name_sql: str,
    checked: str,
    violation_sql: str,
) -> DataFrame:
    return rows.selectExpr(
        f"'{table}' AS table_name",
        f"{constraint_name_sql} AS constraint_name",
        f"{checked} AS checked",
        f"if({violation_sql}, {checked}, 0) AS violating",
    )


def _repartition_by_keys(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    return rows.repartition(size // KEYS_PER_TASK + 2, *keys)


def _check_uniqueness(rows: DataFrame, size: int, table: str, column: str) -> DataFrame:
    key_counts = (
        _repartition_by_keys(rows.filter(isnotnull(column)), size, column)
        .groupBy(column)
        .count()
    )
    key_counts = key_counts.unionByName(
        rows.filter(isnull(column)).selectExpr(column, "1L AS count")
    )
    return _build_check_result(
        key_counts,
        table,
        f"'unique_{column}'",
        "count",
        f"count > 1 OR {column} IS NULL",
    )


def _check_version_continuity(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Check that each SCD2 version ends exactly when the next starts and that only the latest is current."""
    next_effective_from = expr(
        f"lead(effective_from) OVER (PARTITION BY {dimension.id} ORDER BY effective_from)"
    )
    violation_sql = "NOT (effective_to <=> successor AND is_current <=> (successor IS NULL)) OR successor = effective_from"
    return _build_check_result(
        versions.withColumn("successor", next_effective_from),
        dimension.name,
        "'unbroken_history'",
        "1L",
        violation_sql,
    )


def _check_foreign_keys(star: StoredStarSchema, size: int) -> DataFrame:
    """Check that each non-null foreign key references a dimension version with the same natural key as the fact.

    Hot keys are salted to reduce skew.
    """
    profile = star.profile(FOREIGN_KEYS)
    stack_args = []
    dimension_keys = []
    for fk_index, fk in enumerate(FOREIGN_KEYS):
        stack_args.append(
            f"{fk_index}, {fk.surrogate_key}, {fk.id}, {assign_salt_sql(fk.id, profile)}"
        )
        versions = star.versions(fk.dimension).withColumnRenamed(fk.dimension.id, fk.id)
        key_exprs = [
            f"{fk_index} AS link",
            f"{fk.dimension.surrogate_key} AS key",
            f"{fk.id} AS id",
        ]
        dimension_keys.append(
            versions.selectExpr(
                *key_exprs, explode_salts_sql(fk.id, profile), "true AS is_version"
            )
        )
    fact_keys = star.facts().selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (link, key, id, _lane)"
    )
    group_keys = ["link", "key", "id", "_lane"]
    count_exprs = [
        expr("count_if(is_version IS NULL) AS facts"),
        expr("count(is_version) AS versions"),
    ]
    key_counts = (
        _repartition_by_keys(
            union_all([fact_keys.dropna(subset="key"), *dimension_keys]),
            size,
            *group_keys,
        )
        .groupBy(*group_keys)
        .agg(*count_exprs)
    )
    constraint_names_sql = ", ".join(
        f"'known_{fk.surrogate_key}'" for fk in FOREIGN_KEYS
    )
    return _build_check_result(
        key_counts.filter("facts > 0"),
        FACT_TABLE,
        f"array({constraint_names_sql})[link]",
        "facts",
        "versions = 0",
    )


def _check_date_keys(star: StoredStarSchema) -> DataFrame:
    """Check that each non-null date key in the fact table exists in the date dimension."""
    key_counts = star.facts().filter("date_sk IS NOT NULL").groupBy("date_sk").count()
    calendar_keys = star.calendar().selectExpr("date_sk", "true AS is_day").distinct()
    return _build_check_result(
        key_counts.join(calendar_keys, "date_sk", "left"),
        FACT_TABLE,
        "'known_date_sk'",
        "count",
        "is_day IS NULL",
    )
