"""Approximate aggregates using fixed-size sketches, which are merged before the shuffle regardless of group size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    hll_sketch_agg,
    percentile_approx,
    to_date,
    xxhash64,
)

from spokehouse.analytics.kpis import ENGAGEMENT_DAYS
from spokehouse.analytics.star import StarSchema
from spokehouse.sources.scratch import checkpoint_frame

# 2^14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2000

_LARGEST_EXACT_DOUBLE = 2**53


def rolling_riders(star: StarSchema) -> DataFrame:
    """Estimate daily and rolling 30-day distinct rider counts for each ride date.

    One HyperLogLog sketch is built per day and merged into every rolling window that includes that day.
    """
    return (
        star.facts("start_time", "user_id")
        .groupBy(to_date("start_time").alias("day"))
        # Hash the ids because the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64("user_id"), SKETCH_BITS).alias("sketch"))
        .selectExpr(
            "*", f"explode(sequence(day, day + {ENGAGEMENT_DAYS})) AS ride_date"
        )
        .groupBy("ride_date")
        .agg(
            expr(
                "max(if(day = ride_date, hll_sketch_estimate(sketch), NULL)) AS riders_day"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS riders_30d"),
        )
        .filter("riders_day IS NOT NULL")
        .orderBy("ride_date")
    )


def trip_percentiles(star: StarSchema) -> DataFrame:
    """Estimate the median and 99th percentile of ride duration and distance per channel and plan.

    Each percentile is an observed value from the group.
    """
    trips = star.facts("channel", "plan_type", "duration_sec", "distance_km")
    percentiles = checkpoint_frame(
        trips.groupBy("channel", "plan_type")
        .agg(
            expr("count(*) AS rentals"),
            percentile_approx("duration_sec", [0.5, 0.99], QUANTILE_ACCURACY).alias(
                "duration"
            ),
            percentile_approx("distance_km", [0.5, 0.99], QUANTILE_ACCURACY).alias(
                "distance"
            ),
        )
        .selectExpr(
            "channel",
            "plan_type",
            "rentals",
            "duration[0] AS duration_p50",
            "duration[1] AS duration_p99",
            "distance[0] AS distance_p50",
            "distance[1] AS distance_p99",
        )
    )
    if not percentiles.filter(f"duration_p99 >= {_LARGEST_EXACT_DOUBLE}").isEmpty():
        for column in ("duration_p50", "duration_p99"):
            percentiles = _with_exact_duration(percentiles, trips, column)
    return percentiles


def _with_exact_duration(
    percentiles: DataFrame, trips: DataFrame, column: str
) -> DataFrame:
    """Replace rounded durations in ``column`` with their exact values from ``trips``.

    The sketch stores doubles, which can lose precision on corrupt durations of 16 or more digits.
    """
    group_key = "struct(channel, plan_type)"
    exact_durations = (
        trips.filter(f"duration_sec >= {_LARGEST_EXACT_DOUBLE}")
        .groupBy(
            expr(f"{group_key} AS _group"), expr("double(duration_sec) AS _rounded")
        )
        .agg(expr("min(duration_sec) AS _real"))
    )
    joined = percentiles.join(
        exact_durations,
        expr(f"{group_key} = _group AND double({column}) = _rounded"),
        "left",
    )
    return joined.withColumn(column, coalesce("_real", column)).select(
        percentiles.columns
    )
