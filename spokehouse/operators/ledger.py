"""Track which raw rows have been consumed. A batch is consumed once the load ledger records a successful attempt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from spokehouse.domains import Domain


def _filter_attempts(ledger: DataFrame, domain: Domain, status: str) -> DataFrame:
    attempts = ledger.filter(f"domain = '{domain.name}' AND status = '{status}'")
    return attempts.selectExpr("load_id AS _load_id", "attempted_at")


def get_consumed_rows(raw: DataFrame, ledger: DataFrame, domain: Domain) -> DataFrame:
    return raw.join(
        _filter_attempts(ledger, domain, "SUCCESS"), "_load_id", "left_semi"
    )


def get_pending_rows(raw: DataFrame, ledger: DataFrame, domain: Domain) -> DataFrame:
    return raw.join(
        _filter_attempts(ledger, domain, "SUCCESS"), "_load_id", "left_anti"
    )


def summarize_backlog(
    pending: DataFrame, ledger: DataFrame, domain: Domain
) -> DataFrame:
    """Return one row per pending batch with its row count, load time and number of failed attempts."""
    failures = (
        _filter_attempts(ledger, domain, "FAILED")
        .groupBy("_load_id")
        .agg(expr("count(DISTINCT attempted_at) AS n"))
    )
    return (
        pending.groupBy("_load_id")
        .agg(F.min("_loaded_at").alias("loaded_at"), count("*").alias("pending_rows"))
        .join(failures, "_load_id", "left")
        .selectExpr(
            f"'{domain.name}' AS domain",
            "_load_id AS load_id",
            "loaded_at",
            "pending_rows",
            "coalesce(n, 0) AS failed_attempts",
        )
    )
