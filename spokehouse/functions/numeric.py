"""Monetary sums and percentages that do not depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Amounts below this limit are summed as decimals. Larger doubles have no cent precision to preserve.
_DECIMAL_LIMIT = "1e15D"
_DECIMAL_TYPE = "DECIMAL(27, 12)"
_MAX_DECIMAL_TYPE = "DECIMAL(38, 12)"

PARTIAL_SUM_COLUMNS = ("_exact_sum", "_oversize_sum")


def _partial_sums_sql(amount: str) -> tuple[str, str]:
    return (
        f"sum(if(abs({amount}) < {_DECIMAL_LIMIT}, CAST({amount} AS {_DECIMAL_TYPE}), NULL))",
        f"sum(if(abs({amount}) >= {_DECIMAL_LIMIT}, {amount}, NULL))",
    )


def _combine_and_round(
    exact_sum: str, oversize_sum: str, per: str, decimals: int
) -> Column:
    """Add the partial sums as max-precision decimals, divide by ``per`` and round. Fall back to double on overflow."""
    total = f"try_add(try_cast({oversize_sum} AS {_MAX_DECIMAL_TYPE}), coalesce({exact_sum}, 0))"
    decimal_result = f"double(round(try_divide(if({oversize_sum} IS NULL, {exact_sum}, {total}), {per}), {decimals}))"
    return expr(
        f"coalesce({decimal_result}, round(try_divide({oversize_sum}, {per}), {decimals}))"
    )


def sum_money(amount: str) -> Column:
    """Aggregate: return the exact sum, rounded half away from zero to cents, or null if all amounts are null."""
    return _combine_and_round(*_partial_sums_sql(amount), "1", 2)


def exact_mean(amount: str, per: str = "count(*)", decimals: int = 2) -> Column:
    """Aggregate: divide the exact sum by the aggregate ``per``, then round half away from zero."""
    return _combine_and_round(*_partial_sums_sql(amount), per, decimals)


def money_partial_sums(amount: str) -> list[Column]:
    """Aggregate: return unrounded partial sums as ``PARTIAL_SUM_COLUMNS``, which can be re-aggregated."""
    return [
        expr(f"{total} AS {name}")
        for total, name in zip(
            _partial_sums_sql(amount), PARTIAL_SUM_COLUMNS, strict=True
        )
    ]


def merge_partial_sums() -> list[Column]:
    """Aggregate: sum each of ``PARTIAL_SUM_COLUMNS``, keeping the column names."""
    return [expr(f"sum({name}) AS {name}") for name in PARTIAL_SUM_COLUMNS]


def total_partial_sums() -> Column:
    """Aggregate: return the total of ``PARTIAL_SUM_COLUMNS``, rounded half away from zero to cents."""
    return _combine_and_round(*[f"sum({name})" for name in PARTIAL_SUM_COLUMNS], "1", 2)


def finalize_partial_sums(per: str = "1") -> Column:
    """Combine a row's ``PARTIAL_SUM_COLUMNS``, divide by ``per`` and round half away from zero to cents."""
    return _combine_and_round(*PARTIAL_SUM_COLUMNS, per, 2)


def money_difference(left: str, right: str) -> Column:
    """Return the exact difference ``left - right``, rounded half away from zero to cents."""
    exact_diff = f"try_subtract(try_cast({left} AS {_MAX_DECIMAL_TYPE}), try_cast({right} AS {_MAX_DECIMAL_TYPE}))"
    return expr(f"coalesce(double(round({exact_diff}, 2)), round({left} - {right}, 2))")


def percentage(numerator: str, denominator: str) -> Column:
    """Return the exact percentage of two counts, rounded half away from zero to 2 decimals; null if dividing by 0."""
    return expr(
        f"double(round(try_divide(CAST({numerator} AS DECIMAL(19, 0)) * 100, {denominator}), 2))"
    )
