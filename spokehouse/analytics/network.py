"""Bike flow analytics on the station graph, used for rebalancing."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, to_date

from spokehouse.analytics.kpis import stations_by_day
from spokehouse.analytics.star import StarSchema
from spokehouse.domains import DIM_STATION
from spokehouse.functions.numeric import percentage
from spokehouse.operators.graph import (
    connected_components,
    compute_stationary_distribution,
)
from spokehouse.sources.scratch import checkpoint_frame

MIN_TRIPS_PER_LINK = 2
DAMPING_FACTOR = 0.85
SHARE_TOLERANCE = 0.001

_MINUTES_PER_DAY = 24 * 60


def _build_station_graph(
    star: StarSchema, source: Column, target: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the graph's nodes (current stations) and edges (routes weighted by trip count)."""
    stations = checkpoint_frame(
        star.current(DIM_STATION).selectExpr("station_id AS node")
    )
    trips = star.facts("start_station_id", "end_station_id").filter(
        "end_station_id IS NOT NULL"
    )
    routes = trips.groupBy(source.alias("source"), target.alias("target")).agg(
        expr("count(*) AS weight")
    )
    for endpoint in ("source", "target"):
        routes = routes.join(stations.withColumnRenamed("node", endpoint), endpoint)
    return stations, routes


def service_areas(star: StarSchema) -> DataFrame:
    """Assign each station a service area: its connected component over routes that meet the minimum trip count."""
    endpoints = ("start_station_id", "end_station_id")
    stations, routes = _build_station_graph(
        star, least(*endpoints), greatest(*endpoints)
    )
    areas = connected_components(
        stations, routes.filter(f"weight >= {MIN_TRIPS_PER_LINK}")
    )
    return areas.selectExpr(
        "node AS station_id", "component AS area_id", "size AS area_stations"
    )


def flow_shares(star: StarSchema) -> DataFrame:
    """Return each station's trip counts and its steady-state share of bikes under the observed trip patterns."""
    stations, routes = _build_station_graph(
        star, col("start_station_id"), col("end_station_id")
    )
    routes = checkpoint_frame(routes)
    traffic = (
        routes.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
        )
        .groupBy("node")
        .agg(F.sum("leaving").alias("trips_out"), F.sum("arriving").alias("trips_in"))
    )
    shares = compute_stationary_distribution(
        stations, routes, DAMPING_FACTOR, SHARE_TOLERANCE
    )
    return shares.join(traffic, "node", "left").selectExpr(
        "node AS station_id",
        "coalesce(trips_out, 0) AS trips_out",
        "coalesce(trips_in, 0) AS trips_in",
        "share",
    )


def _get_bike_movements(star: StarSchema) -> DataFrame:
    """Unpivot each rental into a departure (-1) and, if the bike was returned, an arrival (+1)."""
    stack_sql = "stack(2, start_station_id, start_time, -1, end_station_id, end_time, 1) AS (station_id, moved_at, bikes)"
    movements = star.facts(
        "start_station_id", "start_time", "end_station_id", "end_time"
    ).selectExpr(stack_sql)
    return movements.filter("station_id IS NOT NULL AND moved_at IS NOT NULL")


def net_flow(star: StarSchema, day: date) -> DataFrame:
    """Return departures and arrivals per station on ``day``, with the surplus that rebalancing must remove."""
    count_exprs = [
        expr("count_if(bikes < 0) AS departures"),
        expr("count_if(bikes > 0) AS arrivals"),
    ]
    traffic = (
        _get_bike_movements(star)
        .filter(to_date("moved_at") == day)
        .groupBy("station_id")
        .agg(*count_exprs)
    )
    return (
        star.current(DIM_STATION)
        .select("station_id", "city_zone", "capacity")
        .join(traffic, "station_id", "left")
        .fillna(0, ["departures", "arrivals"])
        .withColumn("surplus", expr("arrivals - departures"))
        .withColumn("pct_of_capacity", percentage("surplus", "capacity"))
    )


def time_availability(star: StarSchema, days: Sequence[date]) -> DataFrame:
    """Return the percentage of minutes with both a bike and a free dock, and the mean stock, per station and day.

    Docks do not report their stock, so it is estimated: a station starts each day half full, loses a bike with
    each departure and gains one with each arrival, clamped between zero and capacity. Movements are
    pre-aggregated per minute, which caps the collected array at 1440 entries per station and day.
    """
    daily_movements = (
        _get_bike_movements(star)
        .groupBy(
            "station_id",
            expr("to_date(moved_at) AS snapshot_date"),
            expr("hour(moved_at) * 60 + minute(moved_at) AS minute"),
        )
        .agg(F.sum("bikes").alias("bikes"))
        .groupBy("station_id", "snapshot_date")
        .agg(expr("sort_array(collect_list(struct(minute, bikes))) AS moves"))
    )
    stock_simulation_sql = f"""
        aggregate(
            concat(coalesce(moves, array()), array(struct({_MINUTES_PER_DAY} AS minute, 0L AS bikes))),
            struct(0 AS since, capacity DIV 2 AS stock, 0 AS usable_minutes, 0D AS bike_minutes),
            (day, move) -> struct(
                move.minute AS since,
                greatest(least(day.stock + move.bikes, capacity), 0) AS stock,
                day.usable_minutes + if(day.stock > 0 AND day.stock < capacity, move.minute - day.since, 0)
                    AS usable_minutes,
                day.bike_minutes + double(day.stock) * (move.minute - day.since) AS bike_minutes
            )
        )"""
    return (
        stations_by_day(star, days)
        .join(daily_movements, ["station_id", "snapshot_date"], "left")
        .withColumn("day", expr(stock_simulation_sql))
        .select(
            "snapshot_date",
            "station_id",
            "city_zone",
            "capacity",
            percentage("day.usable_minutes", str(_MINUTES_PER_DAY)).alias(
                "pct_time_available"
            ),
            expr(f"day.bike_minutes / {_MINUTES_PER_DAY} AS avg_bikes_available"),
            expr(f"capacity - day.bike_minutes / {_MINUTES_PER_DAY} AS avg_docks_free"),
        )
    )
