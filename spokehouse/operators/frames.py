"""DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *[f"max({column}) AS {column}" for column in unioned.columns]
    )
