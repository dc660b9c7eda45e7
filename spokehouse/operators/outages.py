"""Derive station states from dock readings: available, or in an outage (empty, full or closed).

Readings with a null or negative count are ignored. Readings are deduplicated by station and timestamp, keeping the
one with the most bikes, then the most free docks. A state lasts until the next reading in a different state,
regardless of reporting gaps. Consecutive readings in the same state are first merged within each day, to avoid skew
from stations that report very often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.functions.numeric import percentage

OUTAGE_STATES = ("empty", "full", "closed")

_STATE = (
    "CASE WHEN stock = 0 THEN 'closed' WHEN stock >> 32 = 0 THEN 'empty' "
    "WHEN stock << 32 = 0 THEN 'full' ELSE 'available' END AS state"
)
_RUN_COLUMNS = ("station_id", "started_at", "state", "readings")
_NEXT_START = "lead(started_at) OVER (PARTITION BY station_id ORDER BY started_at)"


def update_outages(open_outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Extend or close ``open_outages`` using later ``readings``, and add any new outages."""
    runs = _merge_state_runs(
        _daily_state_runs(readings).unionByName(open_outages.select(*_RUN_COLUMNS)),
        ["station_id"],
    )
    intervals = runs.selectExpr("*", f"{_NEXT_START} AS ended_at")
    return intervals.filter("state != 'available'").selectExpr(
        "*", "ended_at IS NULL AS is_open"
    )


def compute_daily_availability(readings: DataFrame) -> DataFrame:
    """Compute the seconds in each outage state and the percentage of time available, per station and day.

    A station is available when it has both a bike and a free dock. It is observed from its first reading until
    the end of the day of its last reading.
    """
    start = "greatest(started_at, timestamp(day))"
    end = "least(ended_at, timestamp(day + 1))"
    seconds_by_state = {
        state: f"sum(if(state = '{state}', seconds, 0))"
        for state in ("available", *OUTAGE_STATES)
    }
    return (
        _daily_state_runs(readings)
        .selectExpr(
            "*",
            f"coalesce({_NEXT_START}, timestamp(to_date(started_at) + 1)) AS ended_at",
        )
        .selectExpr(
            "*",
            "explode(sequence(to_date(started_at), to_date(ended_at - INTERVAL 1 MICROSECOND))) AS day",
        )
        .selectExpr("*", f"unix_seconds({end}) - unix_seconds({start}) AS seconds")
        .groupBy("station_id", "day")
        .agg(
            F.sum("seconds").alias("observed_seconds"),
            *[
                expr(f"{seconds_by_state[state]} AS {state}_seconds")
                for state in OUTAGE_STATES
            ],
            percentage(seconds_by_state["available"], "sum(seconds)").alias(
                "pct_time_available"
            ),
        )
    )


def _daily_state_runs(readings: DataFrame) -> DataFrame:
    states = (
        readings.dropna(subset=["station_id", "reported_at"])
        .filter("bikes_available >= 0 AND docks_free >= 0")
        .groupBy("station_id", "reported_at")
        # Pack both counts into one bigint so that max() avoids a sort-based aggregation.
        .agg(expr("max((bigint(bikes_available) << 32) + docks_free) AS stock"))
        .selectExpr(
            "station_id",
            "to_date(reported_at) AS day",
            "reported_at AS started_at",
            _STATE,
            "1L AS readings",
        )
    )
    return _merge_state_runs(states, ["station_id", "day"])


def _merge_state_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive rows with the same state for each key (gaps and islands)."""
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY started_at)"
    return (
        df.selectExpr(
            "*", f"state IS DISTINCT FROM lag(state) {over_clause} AS is_first"
        )
        .selectExpr("*", f"count_if(is_first) {over_clause} AS run")
        .groupBy(*keys, "run", "state")
        .agg(
            F.min("started_at").alias("started_at"), F.sum("readings").alias("readings")
        )
        .select(*_RUN_COLUMNS)
    )
