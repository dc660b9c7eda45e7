"""Queries that apply role-based column masking and row-level security to riders and rentals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokehouse.domains import DIM_USER, RENTALS, RIDER_FK, USERS
from spokehouse.governance import (
    ANALYST,
    POSITION_COLUMNS,
    REGIONAL_ROLES,
    TRUSTED_ROLES,
    apply_access_policies,
)
from spokehouse.operators.validation import validate
from spokehouse.queries.common import build_replayed_star
from spokehouse.sources.extract import Extract

# Placeholder for any role not listed in a policy.
OTHER_ROLE = "OTHER"

_RENTAL_COLUMNS = ("rental_id", "user_id", "start_station_id", "start_time")


def masked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated riders for each role, with email and phone masked by policy."""
    riders = validate(Extract(spark, data_dir).batch(USERS))
    columns = ["user_id", "customer_name", "region", "email", "phone"]
    return apply_access_policies(
        riders.select(*columns), [*TRUSTED_ROLES, ANALYST, OTHER_ROLE]
    )


def masked_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated rentals for one role with access to coordinates and one without."""
    rentals = validate(Extract(spark, data_dir).batch(RENTALS))
    return apply_access_policies(
        rentals.select(*_RENTAL_COLUMNS, *POSITION_COLUMNS), [ANALYST, OTHER_ROLE]
    )


def region_access_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each regional operations role, return the rider versions in its region, with PII masked."""
    columns = [
        "user_id",
        "effective_from",
        "is_current",
        "customer_name",
        "region",
        "email",
        "phone",
    ]
    return apply_access_policies(
        build_replayed_star(spark, data_dir, USERS).versions(DIM_USER).select(*columns),
        list(REGIONAL_ROLES),
    )


def region_access_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each regional operations role, return the rentals by riders in its region, with coordinates masked."""
    star = build_replayed_star(spark, data_dir, USERS, RENTALS)
    facts = star.facts_as_of(
        star.tied_at(RIDER_FK),
        [*_RENTAL_COLUMNS, "price", *POSITION_COLUMNS],
        {RIDER_FK: ["region"]},
    )
    return apply_access_policies(facts, list(REGIONAL_ROLES)).drop("region")
