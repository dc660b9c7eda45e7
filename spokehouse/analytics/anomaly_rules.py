"""Rule-based anomaly detection for rentals, complementing the source system's flag and the model score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from spokehouse.domains import Rule
from spokehouse.operators.calendar import FIRST_DAY
from spokehouse.operators.validation import flags_sql

MAX_SPEED_KMH = 45
MAX_RIDE_HOURS = 2
MAX_RIDE_KM = 25
CLOCK_TOLERANCE_SEC = 60
POSITION_TOLERANCE_KM = 1
TOP_RULES = 3

_EARTH_RADIUS_KM = 6371
_HAVERSINE = (
    "pow(sin(radians(end_lat - start_lat) / 2), 2)"
    " + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lon - start_lon) / 2), 2)"
)
_STRAIGHT_LINE_KM = f"nanvl({2 * _EARTH_RADIUS_KM} * asin(sqrt({_HAVERSINE})), NULL)"
_ELAPSED_SEC = "double(unix_seconds(end_time) - unix_seconds(start_time))"

ANOMALY_RULES = (
    Rule("IMPOSSIBLE_SPEED", f"distance_km > {MAX_SPEED_KMH} * (duration_sec / 3600)"),
    Rule("OVERLONG_RIDE", f"duration_sec > {MAX_RIDE_HOURS * 3600}"),
    Rule("OUT_OF_RANGE", f"distance_km > {MAX_RIDE_KM}"),
    Rule("NOT_RETURNED", "coalesce(end_station_id, '') = ''"),
    Rule(
        "POSITION_JUMP", f"{_STRAIGHT_LINE_KM} > distance_km + {POSITION_TOLERANCE_KM}"
    ),
    Rule(
        "CLOCK_MISMATCH", f"abs({_ELAPSED_SEC} - duration_sec) > {CLOCK_TOLERANCE_SEC}"
    ),
    Rule(
        "CLOCK_RESET",
        f"start_time < DATE'{FIRST_DAY}' OR start_time > _curated_at + INTERVAL 1 DAY",
    ),
    Rule("NEGATIVE_PRICE", "price < 0"),
)


def get_triggered_rules() -> Column:
    """Return the names of the rules triggered by a fact row, in rule order."""
    return expr(flags_sql(ANOMALY_RULES))


def top_rules_hit(weight: str) -> Column:
    """Return an aggregate of the top rules in ``anomaly_rules_hit``, ranked by total ``weight``.

    Ties are broken by name. The result is null if no rule was triggered.
    """
    rule_totals_sql = ", ".join(
        f"struct(-sum(if(array_contains(anomaly_rules_hit, '{name}'), {weight}, 0)) AS rank, '{name}' AS rule)"
        for name in (rule.flag for rule in ANOMALY_RULES)
    )
    top_rules_sql = f"slice(filter(sort_array(array({rule_totals_sql})), tally -> tally.rank < 0), 1, {TOP_RULES}).rule"
    return expr(f"if(count_if(size(anomaly_rules_hit) > 0) > 0, {top_rules_sql}, NULL)")
