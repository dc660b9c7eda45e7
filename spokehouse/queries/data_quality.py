"""Data quality reports across all domains of an extract."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import integrity, quality
from spokehouse.analytics.star import StoredStarSchema
from spokehouse.domains import DIMENSIONS, DOMAINS, RENTALS
from spokehouse.operators.batch import Batch
from spokehouse.operators.frames import union_all
from spokehouse.queries.common import curated_warehouse, build_replayed_star
from spokehouse.session import run_concurrently
from spokehouse.sources.extract import Extract


def _report_per_domain(
    spark: SparkSession, data_dir: str, report_fn: Callable[[Batch], DataFrame]
) -> DataFrame:
    extract = Extract(spark, data_dir)
    return union_all(
        run_concurrently(
            spark, [partial(report_fn, extract.batch(domain)) for domain in DOMAINS]
        )
    )


def cast_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per typed column, the raw strings that cast safely and those that would silently become null."""
    return _report_per_domain(spark, data_dir, quality.cast_profile)


def dq_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the validated rows that violate each data quality rule, and those that fail without a flag."""
    return _report_per_domain(spark, data_dir, quality.flag_counts)


def dq_pass_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data quality pass rate of raw records per domain and load date."""
    return _report_per_domain(spark, data_dir, quality.pass_rate_by_day)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each domain's row counts across the raw, validated and curated layers."""
    return _report_per_domain(spark, data_dir, quality.layer_reconciliation)


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riders, bikes and start stations that rentals reference but that are missing from the raw data."""
    extract = Extract(spark, data_dir)
    return quality.orphan_references(
        extract.batch(RENTALS), {domain: extract.raw(domain) for domain in DIMENSIONS}
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and flag corrections that were never applied because the fact table is insert-only."""
    return quality.ignored_corrections(Extract(spark, data_dir).batch(RENTALS))


def dimension_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tracked columns trigger new versions in each dimension."""
    star = build_replayed_star(spark, data_dir, *DIMENSIONS)
    return union_all(
        quality.change_causes(star.versions(dimension), dimension)
        for dimension in DIMENSIONS.values()
    )


def late_rentals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per ride date, the late-arriving rentals that missed that day's snapshots."""
    return quality.late_rentals_per_day(build_replayed_star(spark, data_dir, RENTALS))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and count the stored rows that violate key constraints or leave gaps in a version history."""
    return integrity.star_integrity(
        StoredStarSchema(curated_warehouse(Extract(spark, data_dir)))
    )
