"""Top-down forecast of daily rental starts per station.

Most stations have too few daily rides to estimate their own trend or weekly seasonality. Both are fitted on
network-wide daily totals, and each station is allocated a share of the network forecast. Station-level seasonality
is shrunk towards the network's when data is sparse. All past rides contribute, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from spokehouse.analytics.star import StarSchema
from spokehouse.sources.scratch import checkpoint_frame

WEEK = 7
HALF_LIFE_DAYS = 21
# Minimum window for estimating a new station's share, so one early ride is not extrapolated to one ride per day.
MIN_EXPOSURE_DAYS = 2 * WEEK
# Ride count per weekday at which station and network seasonality are weighted equally.
SEASONALITY_PRIOR_RIDES = 50
# Days exceeding the baseline by more than this fraction are treated as events and capped when fitting the trend.
EVENT_UPLIFT_THRESHOLD = 0.5
# Ridge penalty that keeps the trend flat when there are only a few days of history.
SLOPE_PENALTY = 50.0


def forecast_starts(
    star: StarSchema, first_day: date, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Return predicted and actual daily starts per station for the week beginning on ``first_day``.

    Predictions use only rides before ``first_day``, and stations without any are omitted. Actual starts are 0 for
    future dates.
    """
    # Age 0 is the last observed day; forecast days have ages -1 to -7.
    daily_starts = checkpoint_frame(
        star.facts("start_station_id", "start_time")
        .selectExpr(
            "start_station_id", f"datediff(DATE'{first_day}', start_time) - 1 AS age"
        )
        .filter(f"age >= -{WEEK}")
        .groupBy("start_station_id", "age")
        .agg(expr("count(*) AS starts"))
    )
    # Safe to collect: one row per calendar day, regardless of ride volume.
    totals_by_age = dict(
        daily_starts.filter("age >= 0").groupBy("age").sum("starts").collect()
    )
    totals = np.zeros(max(totals_by_age, default=0) + 1)
    totals[list(totals_by_age)] = list(totals_by_age.values())

    weighted_rides_sql = f"if(age >= 0, starts * pow(0.5, age / {half_life_days}), 0)"
    forecast_days_sql = ", ".join(
        f"struct({offset} AS lead, {float(network_total)!r}D AS network, sum(if(age = {-1 - offset}, starts, 0)) AS actual,"
        f" sum(if(pmod(-1 - age, {WEEK}) = {offset}, {weighted_rides_sql}, 0)) AS weekday_rides)"
        for offset, network_total in enumerate(
            forecast_network_totals(totals, half_life_days)
        )
    )
    seasonality_sql = f"(weekday_rides + {SEASONALITY_PRIOR_RIDES}) / (share * weekday_exposure[lead] + {SEASONALITY_PRIOR_RIDES})"
    return (
        daily_starts.groupBy("start_station_id")
        .agg(
            F.max("age").alias("oldest"),
            expr(f"sum({weighted_rides_sql}) AS rides"),
            expr(f"array({forecast_days_sql}) AS days"),
        )
        .join(
            star.spark.createDataFrame(_compute_exposures(totals, half_life_days)),
            "oldest",
        )
        .selectExpr(
            "*", "coalesce(try_divide(rides, exposure), 0) AS share", "inline(days)"
        )
        .selectExpr(
            "start_station_id",
            f"DATE'{first_day}' + lead AS forecast_date",
            "actual AS actual_starts",
            f"share * network * {seasonality_sql} AS predicted_starts",
        )
    )


def forecast_network_totals(
    totals: np.ndarray, half_life_days: float = HALF_LIFE_DAYS
) -> np.ndarray:
    """Forecast the next seven daily totals as a linear trend times a weekday factor. ``totals`` is newest first.

    Days are downweighted by age and by how far their weekly level is from the current level. This lets the trend
    adapt to a level shift, such as a launch in new towns, without mistaking it for growth.
    """
    ages = np.arange(len(totals))
    offsets = _age_to_forecast_offset(ages)
    weights = 0.5 ** (ages / half_life_days)
    level = _rolling_weekly_median(totals)
    ratios = (totals + 1) / (level + 1)
    median_ratios = np.ones(WEEK)
    for offset in np.unique(offsets):
        median_ratios[offset] = np.quantile(
            ratios[offsets == offset],
            0.5,
            weights=weights[offsets == offset],
            method="inverted_cdf",
        )
    capped_totals = np.minimum(
        totals,
        level * median_ratios[offsets]
        + _outlier_tolerance(level * median_ratios[offsets]),
    )
    seasonality = (np.bincount(offsets, weights * capped_totals, WEEK) + 1) / (
        np.bincount(offsets, weights * level, WEEK) + 1
    )

    level_similarity = 1 / (
        1 + ((level - level[0]) / _outlier_tolerance(np.minimum(level, level[0]))) ** 4
    )
    design = np.stack([seasonality[offsets], seasonality[offsets] * ages])
    weighted_design = design * weights * level_similarity
    intercept, slope = np.linalg.solve(
        weighted_design @ design.T + np.diag([0, SLOPE_PENALTY]),
        weighted_design @ capped_totals,
    )
    return np.maximum(intercept + slope * (-1 - np.arange(WEEK)), 0) * seasonality


def _compute_exposures(totals: np.ndarray, half_life_days: float) -> pa.Table:
    """Sum weighted network rides since each possible first-ride age (``oldest``), in total and by weekday."""
    ages = np.arange(len(totals))
    first_ride_ages = np.flatnonzero(totals)
    weighted_totals = totals * 0.5 ** (ages / half_life_days)
    cumulative_totals = np.cumsum(
        weighted_totals[:, None]
        * (_age_to_forecast_offset(ages)[:, None] == np.arange(WEEK)),
        axis=0,
    )
    exposure = cumulative_totals[
        np.minimum(np.maximum(first_ride_ages, MIN_EXPOSURE_DAYS - 1), ages[-1])
    ]
    weekday_exposure = pa.array(exposure.tolist(), pa.list_(pa.float64()))
    return pa.table(
        {
            "oldest": first_ride_ages,
            "exposure": exposure.sum(axis=1),
            "weekday_exposure": weekday_exposure,
        }
    )


def _rolling_weekly_median(totals: np.ndarray) -> np.ndarray:
    """Return the centered seven-day rolling median, padded at both ends with the nearest value."""
    window_size = min(WEEK, len(totals))
    medians = np.median(sliding_window_view(totals, window_size), axis=1)
    return np.pad(medians, ((window_size - 1) // 2, window_size // 2), mode="edge")


def _outlier_tolerance(baseline: np.ndarray) -> np.ndarray:
    """Return the number of extra rides allowed above ``baseline``, with a margin for Poisson noise at low counts."""
    return EVENT_UPLIFT_THRESHOLD * baseline + 3 * np.sqrt(baseline + 1)


def _age_to_forecast_offset(ages: np.ndarray) -> np.ndarray:
    """Map each age to the zero-based offset of the forecast day that falls on the same weekday."""
    return (-1 - ages) % WEEK
