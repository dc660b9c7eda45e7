"""Timestamp and date-key helpers. A naive ``datetime`` is treated as UTC throughout the library."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_now() -> datetime:
    return datetime.now(UTC)


def to_utc(timestamp: datetime) -> datetime:
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal_sql(timestamp: datetime) -> str:
    """Return a SQL timestamp literal that does not depend on the system time zone."""
    return f"TIMESTAMP'{to_utc(timestamp).isoformat()}'"


def timestamp_literal(timestamp: datetime) -> Column:
    return expr(timestamp_literal_sql(timestamp))


def date_key_sql(column: str) -> str:
    """Convert a date or timestamp column to an integer yyyymmdd date key."""
    return f"year({column}) * 10000 + month({column}) * 100 + day({column})"


def date_key(day: date) -> int:
    return day.year * 10000 + day.month * 100 + day.day
