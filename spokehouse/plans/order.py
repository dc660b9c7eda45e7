"""Dependency ordering for per-domain jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import SparkSession

from spokehouse.domains import DIMENSIONS, RENTALS, Domain
from spokehouse.session import run_concurrently

T = TypeVar("T")


def run_in_dependency_order(
    spark: SparkSession, domains: Sequence[Domain], job: Callable[[Domain], T]
) -> list[T]:
    """Run ``job`` concurrently for stations, bikes and users, then for the rentals that reference them."""
    results = run_concurrently(
        spark, [partial(job, domain) for domain in domains if domain in DIMENSIONS]
    )
    return [*results, job(RENTALS)] if RENTALS in domains else results
