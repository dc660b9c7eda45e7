"""Tests for queries with no SQL equivalent, using brute-force results and held-out data. All rides are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from spokehouse.analytics.forecast import forecast_starts, forecast_network_totals
from spokehouse.analytics.risk import CrossFittedModel, RiskModel, train_risk_model
from spokehouse.domains import RENTALS
from spokehouse.plans.audit import SKIPPED
from spokehouse.plans.curate import curate_loads
from spokehouse.plans.maintenance import score_rentals, tag_anomalies
from spokehouse.queries import models
from spokehouse.queries.common import build_replayed_star
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize
from tests.builders import frames_by_domain, march, rental, make_star, station, values

# Field overrides for the default rental, paired with the anomaly rules they trigger.
RULE_CASES = [
    ({"start_gps": "1e308,x", "end_time": None}, None),
    ({"distance_km": "8"}, ["IMPOSSIBLE_SPEED"]),
    (
        {"distance_km": "26", "price": "-1"},
        ["IMPOSSIBLE_SPEED", "OUT_OF_RANGE", "NEGATIVE_PRICE"],
    ),
    (
        {"duration_sec": str(2**63 - 1), "price": "-1"},
        ["OVERLONG_RIDE", "CLOCK_MISMATCH", "NEGATIVE_PRICE"],
    ),
    ({"end_station_id": None, "price": "-1"}, ["NOT_RETURNED", "NEGATIVE_PRICE"]),
    (
        {"start_time": "1970-01-01 00:00:00", "end_time": None, "end_gps": "13,78"},
        ["POSITION_JUMP", "CLOCK_RESET"],
    ),
]
RULE_RENTALS = [
    rental(str(i), **overrides) for i, (overrides, _) in enumerate(RULE_CASES)
]


def area_under_curve(scores) -> float:
    positives, negatives = (
        np.array([score for flag, score in scores if flag is label])
        for label in (True, False)
    )
    return np.mean(np.sign(positives[:, None] - negatives) + 1) / 2


def test_approx_active_riders_is_close_to_exact_counts(spark, extract_of):
    rng = random.Random(0)
    rides = [
        (rng.choice([1, 2, 31, 32, 33, 70]), f"U{rng.randrange(9000)}")
        for _ in range(20_000)
    ]
    rides += [(-500, rider) for rider in ("", " ", "u1", "U1", "U1")]
    rows = [
        rental(f"R{i}", user_id=rider, start_time=str(march(day)))
        for i, (day, rider) in enumerate(rides)
    ]

    def count_riders(first_day: int, last_day: int):
        return pytest.approx(
            len({rider for day, rider in rides if first_day <= day <= last_day}),
            rel=0.05,
        )

    days = sorted({day for day, _ in rides})
    result = models.approx_active_riders(spark, extract_of(raw_rentals=rows)).collect()
    assert result == [
        (march(day).date(), count_riders(day, day), count_riders(day - 30, day))
        for day in days
    ]


def test_approx_percentiles_are_group_values_within_rank_tolerance(spark, extract_of):
    rng = random.Random(0)
    durations = {
        "app": [rng.randrange(10**6) for _ in range(20_000)],
        "App": [5],
        None: [0, 0, 2**62 + 1],
    }
    rides = [
        (channel, duration)
        for channel, samples in durations.items()
        for duration in samples
    ]
    rows = [
        rental(f"R{i}", channel=c, duration_sec=str(d), distance_km=str(d))
        for i, (c, d) in enumerate(rides)
    ]

    groups = models.approx_trip_percentiles(
        spark, extract_of(raw_rentals=rows)
    ).collect()
    assert {group.channel: group.rentals for group in groups} == {
        c: len(samples) for c, samples in durations.items()
    }
    for group in groups:
        ranked = list(enumerate(sorted(durations[group.channel]), start=1))
        for quantile, suffix in [(0.5, "p50"), (0.99, "p99")]:
            allowed = {
                value
                for rank, value in ranked
                if abs(rank - quantile * len(ranked)) <= 1 + len(ranked) / 200
            }
            assert group[f"duration_{suffix}"] in allowed
            assert group[f"distance_{suffix}"] in map(float, allowed)


def test_risk_score_meets_auc_threshold_on_held_out_rentals(spark, sample_data):
    scores = values(
        models.anomaly_score_model(spark, str(sample_data / "sf0.01")),
        "is_flagged",
        "anomaly_score",
    )
    assert all(0 <= score <= 100 for _, score in scores)
    assert area_under_curve(scores) >= 0.70


def test_risk_score_is_calibrated(spark, sample_data):
    facts_df, _ = materialize(
        build_replayed_star(spark, str(sample_data / "sf0.01"), RENTALS).facts(
            "is_flagged"
        )
    )
    scored_df = facts_df.filter("is_flagged IS NOT NULL").withColumn(
        "score", train_risk_model(facts_df).score()
    )
    bins = (
        scored_df.groupBy(expr("score > 10"))
        .agg(avg("score"), expr("100 * avg(int(is_flagged))"))
        .collect()
    )
    assert len(bins) == 2
    for _, predicted, observed in bins:
        assert predicted == pytest.approx(observed, rel=0.1)


def test_risk_score_has_no_label_leakage_and_handles_edge_cases(spark, extract_of):
    train_rows = [
        rental(
            f"P{i}",
            start_time=str(march(0)),
            duration_sec="30" if i % 5 else "900",
            is_flagged=str(i % 5 > 0),
        )
        for i in range(200)
    ]

    def compute_scores(flag: str) -> dict[str, float]:
        edge_case = {
            "duration_sec": "0",
            "distance_km": "1e308",
            "price": None,
            "end_station_id": None,
        }
        holdout_rows = [
            rental("short", duration_sec="30", is_flagged=flag),
            rental("usual", duration_sec="900"),
            rental(**edge_case),
        ]
        scored_df = models.anomaly_score_model(
            spark, extract_of(raw_rentals=train_rows + holdout_rows)
        )
        return dict(values(scored_df, "rental_id", "anomaly_score"))

    baseline = compute_scores("true")
    assert (
        baseline["short"] > 90 > 10 > baseline["usual"] and 0 <= baseline["R1"] <= 100
    )
    assert compute_scores("false") == pytest.approx(baseline)


def test_risk_scores_are_equal_without_positive_training_labels(spark, extract_of):
    rows = [
        rental("past", start_time=str(march(0))),
        rental("R1", is_flagged="true"),
        rental("R2", duration_sec="1"),
    ]
    first, second = values(
        models.anomaly_score_model(spark, extract_of(raw_rentals=rows)), "anomaly_score"
    )
    assert first == second


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, extract_of):
    rng = np.random.default_rng(0)
    starts = Counter({("long gone", -300): 1, ("not yet open", 18): 3})
    for i in range(30):
        for day in range(-40, 24):
            starts[f"S{i}", day] = rng.poisson(
                20 / (i + 1) * (2 if march(day).weekday() > 4 else 1)
            )
    rides = [
        rental(f"R{i}", start_station_id=station_id, start_time=str(march(day)))
        for i, (station_id, day) in enumerate(starts.elements())
    ]

    def run_forecast(rows):
        forecast_df = models.station_demand_forecast(
            spark, extract_of(raw_rentals=list(rows))
        )
        return values(
            forecast_df,
            "start_station_id",
            "day(forecast_date)",
            "actual_starts",
            "predicted_starts",
        )

    forecast = run_forecast(rides)
    known_ids = sorted({station_id for station_id, day in +starts if day < 17})
    assert [row[:3] for row in forecast] == [
        (station_id, day, starts[station_id, day])
        for station_id in known_ids
        for day in range(17, 24)
    ]
    assert min(predicted for *_, predicted in forecast) >= 0
    squared_error = sum(
        (actual - predicted) ** 2 for _, _, actual, predicted in forecast
    )
    assert squared_error < 0.8 * sum(
        (actual - starts[station_id, day - 7]) ** 2
        for station_id, day, actual, _ in forecast
    )
    train_only_forecast = run_forecast(
        ride for ride in rides if ride["start_time"] < str(march(17))
    )
    assert [row[3] for row in train_only_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_200_day_old_ride_contributes_to_forecast(spark):
    rides = [rental(f"R{day}", start_time=str(march(day))) for day in range(1, 17)]
    rides.append(
        rental("old", start_station_id="quiet", start_time=str(march(17 - 200)))
    )
    forecast_df = forecast_starts(make_star(spark, rides), march(17).date())
    assert (
        min(
            values(forecast_df.filter("start_station_id = 'quiet'"), "predicted_starts")
        )
        > 0
    )


@pytest.mark.parametrize("days", [1, 3, 9, 400])
def test_network_forecast_matches_constant_demand_for_any_history_length(days):
    assert forecast_network_totals(np.full(days, 50.0)) == pytest.approx([50] * 7)


@pytest.mark.parametrize(("busy_days", "factor"), [(0, 1), (1, 1), (7, 5), (21, 5)])
def test_network_forecast_ignores_spike_but_tracks_level_shift(busy_days, factor):
    weekly_pattern = np.array([700.0, 700, 700, 700, 700, 400, 400])
    totals_latest_first = np.tile(weekly_pattern, 8)[::-1].copy()
    totals_latest_first[:busy_days] *= 5
    assert forecast_network_totals(totals_latest_first) == pytest.approx(
        factor * weekly_pattern, rel=0.2
    )


def test_time_availability_matches_per_minute_simulation(spark, extract_of):
    rng = random.Random(0)
    capacities = {"S1": 4, "S2": 7, "single dock": 1, "idle": 10}
    stations = [
        station(station_id, march(2), capacity=str(capacity))
        for station_id, capacity in capacities.items()
    ]
    rows = [rental(None, march(1)), rental(None, march(3))]
    net_flow = defaultdict(int)
    for i in range(120):
        start_id = rng.choice(["S1", "S2", "single dock"])
        end_id = rng.choice(["S1", "S2", "unknown", None])
        start_time = march(2) + timedelta(minutes=rng.randrange(0, 1440, 20))
        end_time = start_time + timedelta(minutes=rng.choice([0, 20, 300]))
        net_flow[start_id, start_time] -= 1
        net_flow[end_id, end_time] += 1
        times = {"start_time": str(start_time), "end_time": str(end_time)}
        rows.append(
            rental(f"R{i}", start_station_id=start_id, end_station_id=end_id, **times)
        )

    result = models.station_time_availability(
        spark, extract_of(raw_stations=stations, raw_rentals=rows)
    ).collect()
    assert len(result) == 2 * len(capacities)
    for row in result:
        capacity, bike_counts = capacities[row.station_id], []
        for minute in range(1440):
            change = net_flow[
                row.station_id, march(row.snapshot_date.day) + timedelta(minutes=minute)
            ]
            bike_counts.append(
                min(
                    max(
                        (bike_counts[-1] if bike_counts else capacity // 2) + change, 0
                    ),
                    capacity,
                )
            )
        assert row.pct_time_available == pytest.approx(
            100 * np.mean([0 < n < capacity for n in bike_counts]), abs=0.0051
        )
        assert (
            row.avg_bikes_available
            == pytest.approx(np.mean(bike_counts))
            == capacity - row.avg_docks_free
        )


def test_anomaly_rule_hits_returns_per_rental_and_top_rules(spark, extract_of):
    hits_df = models.anomaly_rule_hits(spark, extract_of(raw_rentals=RULE_RENTALS * 2))
    top_rules = ["NEGATIVE_PRICE", "IMPOSSIBLE_SPEED", "CLOCK_MISMATCH"]
    assert values(hits_df, "int(rental_id)", "anomaly_rules_hit", "top_rules_hit") == [
        (i, rules or [], top_rules) for i, (_, rules) in enumerate(RULE_CASES)
    ]


def test_fact_rules_and_scores_are_updated_only_when_changed(spark, warehouse):
    curate_loads(warehouse, frames_by_domain(spark, RULE_RENTALS))
    assert tag_anomalies(warehouse).counts.rows_updated == 5
    for model in (RiskModel(1.0, {}), RiskModel(0.0, {})):
        assert score_rentals(warehouse, model).counts.rows_updated == 6
    assert (
        tag_anomalies(warehouse).status
        == score_rentals(warehouse, RiskModel(0.0, {})).status
        == SKIPPED
    )

    facts = values(
        warehouse.facts.read(), "int(rental_id)", "anomaly_score", "anomaly_rules_hit"
    )
    assert facts == [(i, 50.0, rules) for i, (_, rules) in enumerate(RULE_CASES)]


def test_cross_fitted_score_is_independent_of_own_label(spark):
    def compute_scores(flag: str) -> list[float]:
        rows = [rental("R0", is_flagged=flag), *[rental(f"R{i}") for i in range(1, 9)]]
        facts_df, _ = materialize(make_star(spark, rows).facts(*RENTALS.columns))
        return [
            row[1]
            for row in sorted(
                facts_df.select(
                    "rental_id", CrossFittedModel.train(facts_df, 2).score()
                ).collect()
            )
        ]

    unlabeled_scores = compute_scores(None)
    unflagged_scores = compute_scores("false")
    assert (
        unlabeled_scores[0] == unflagged_scores[0]
        and unlabeled_scores != unflagged_scores
    )


def test_empty_tables_give_empty_results(spark, extract_of):
    extract_dir = extract_of()
    queries = [
        models.anomaly_rule_hits,
        models.anomaly_score_model,
        models.approx_active_riders,
        models.approx_trip_percentiles,
        models.station_demand_forecast,
        models.station_flow_share,
        models.station_time_availability,
    ]
    results = run_concurrently(
        spark,
        [lambda query=query: query(spark, extract_dir).collect() for query in queries],
    )
    assert results == [[]] * len(queries)
