"""A learned risk score for rentals: logistic regression of the source's flag on banded features of the ride."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, to_date, when

from spokehouse.analytics.star import StarSchema
from spokehouse.sources.scratch import checkpoint_frame, materialize


@dataclass(frozen=True)
class Feature:
    """A SQL value cut into bands at ``edges``. Band 0 stands for null, so any rental can be scored."""

    value: str
    edges: tuple[float, ...]

    @property
    def bands(self) -> int:
        return len(self.edges) + 2

    @property
    def band(self) -> str:
        return f"coalesce(1 + {' + '.join(f'int({self.value} >= {edge})' for edge in self.edges)}, 0)"


FEATURES = {
    "minutes": Feature("duration_sec / 60", (1, 10, 30, 60, 180)),
    "distance": Feature("distance_km", (0.2, 3, 8, 15)),
    "speed": Feature(
        "try_divide(distance_km * 3600, duration_sec)", (2, 5, 20, 30, 45)
    ),
    "fare": Feature("price", (0, 10, 60, 150)),
    "hour": Feature("hour(start_time)", (5, 22)),
    "not_returned": Feature("int(end_station_id IS NULL)", (1,)),
}
FEATURE_COLUMNS = (
    "start_time",
    "end_station_id",
    "duration_sec",
    "distance_km",
    "price",
)

# Keeps the weights of rarely seen bands near zero.
RIDGE_PENALTY = 0.001


@dataclass(frozen=True)
class RiskModel:
    """Log-odds of a flag: an intercept plus, per feature, the weight of the rental's band."""

    intercept: float
    weights: Mapping[str, Sequence[float]]

    def score(self) -> Column:
        """The chance of a flag in percent, as a plain expression over a fact's columns."""
        terms = [
            f"array({', '.join(f'{weight!r}D' for weight in weights)})[{FEATURES[name].band}]"
            for name, weights in self.weights.items()
        ]
        return expr(
            f"100 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
        )


@dataclass(frozen=True)
class CrossFittedModel:
    """A model for each fold of the rentals, learned from the other folds, so no rental's own flag shapes its score."""

    models: Sequence[RiskModel]

    @classmethod
    def train(cls, facts: DataFrame, folds: int = 3) -> CrossFittedModel:
        return cls(
            [
                train_risk_model(facts.filter(_assign_fold(folds) != fold))
                for fold in range(folds)
            ]
        )

    def score(self) -> Column:
        own_fold = _assign_fold(len(self.models))
        return coalesce(
            *[
                when(own_fold == fold, model.score())
                for fold, model in enumerate(self.models)
            ]
        )


def _assign_fold(folds: int) -> Column:
    return expr(f"pmod(xxhash64(rental_id), {folds})")


def train_risk_model(facts: DataFrame) -> RiskModel:
    """Fit the model to all facts with a flag. If they lack either class, it gives every rental the same score.

    Rentals with the same bands are counted in one pass and enter the fit as one weighted row with their share of
    flags. That loses nothing, and the iterations take the same time at any scale.
    """
    cells = checkpoint_frame(
        facts.filter("is_flagged IS NOT NULL")
        .groupBy(
            [expr(f"{feature.band} AS {name}") for name, feature in FEATURES.items()]
        )
        .agg(expr("count(*) AS rentals"), expr("count_if(is_flagged) AS flagged"))
    )
    flagged, rentals = cells.selectExpr(
        "coalesce(sum(flagged), 0)", "coalesce(sum(rentals), 0)"
    ).first()
    if flagged in (0, rentals):
        return RiskModel(math.log((flagged + 1) / (rentals - flagged + 1)), {})

    indicators = [
        f"double({name} = {band})"
        for name, feature in FEATURES.items()
        for band in range(feature.bands)
    ]
    features = array_to_vector(expr(f"array({', '.join(indicators)})"))
    examples = cells.withColumns(
        {"features": features, "label": expr("flagged / rentals")}
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="rentals", regParam=RIDGE_PENALTY, tol=1e-3
    )
    fitted = regression.fit(examples)
    coefficients = iter(fitted.coefficients.toArray().tolist())
    weights = {
        name: [next(coefficients) for _ in range(feature.bands)]
        for name, feature in FEATURES.items()
    }
    return RiskModel(float(fitted.intercept), weights)


def score_held_out(star: StarSchema, cutoff: date) -> DataFrame:
    """Learn from the rentals that start before ``cutoff`` and score all others, whose flags play no part."""
    columns = ["rental_id", "is_flagged", *FEATURE_COLUMNS]
    facts, _ = materialize(star.facts(*columns).select(columns))
    is_past = to_date("start_time") < cutoff
    model = train_risk_model(facts.filter(is_past))
    return facts.filter(~is_past).select(
        "rental_id", "is_flagged", model.score().alias("anomaly_score")
    )
