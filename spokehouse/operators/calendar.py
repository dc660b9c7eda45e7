"""The calendar dimension."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, expr, lit

from spokehouse.functions.times import date_key_sql

FIRST_DAY = date(2020, 1, 1)
LAST_DAY = date(2030, 12, 31)


def build_calendar(
    spark: SparkSession,
    holidays: DataFrame | None = None,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Build one row per day, with ISO weeks and Monday as day 1. ``holidays`` must have a ``holiday_date`` column."""
    days = spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("full_date")
    )
    if holidays is None:
        days = days.withColumn("holiday_date", lit(None))
    else:
        days = days.join(
            holidays.select("holiday_date").distinct(),
            expr("full_date = holiday_date"),
            "left",
        )
    return days.selectExpr(
        f"{date_key_sql('full_date')} AS date_sk",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        "weekofyear(full_date) AS week_of_year",
        "weekday(full_date) + 1 AS day_of_week",
        "date_format(full_date, 'EEEE') AS day_name",
        "weekday(full_date) >= 5 AS is_weekend",
        "holiday_date IS NOT NULL AS is_holiday",
    )
