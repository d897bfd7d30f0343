"""Trip distribution models: matrix balancing, a gravity model and destination choice."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tripmesh.functions.points import great_circle_km
from tripmesh.functions.sql import (
    extend,
    literal,
    create_local_df,
    summarize,
    collect_aggregates,
)
from tripmesh.functions.time import PACIFIC_BUCKETING, TimeBucketing
from tripmesh.models.iteration import bounded_iterations
from tripmesh.operators import od
from tripmesh.operators.demand import collect_observed_dates
from tripmesh.operators.matrix import pair_totals
from tripmesh.schemas import ZONE_PAIR
from tripmesh.session import materialize

GRAVITY_TERMS = ("intercept", "origin_exponent", "destination_exponent", "decay")

_PAIR_KEY = ["flow", *ZONE_PAIR]
_BALANCE_TOLERANCE = 1e-10
_SCALINGS_PER_PASS = 5
_MAX_NEWTON_STEPS = 100
_SINGULARITY_TOLERANCE = 1e-12
# Candidate prior strengths for the destination choice model, measured in trips.
_PRIOR_STRENGTHS = tuple(2.0**power for power in range(11))


class FitResult(NamedTuple):
    """A model's output and the fitted parameters to persist."""

    result: DataFrame
    model: DataFrame


def balance_matrix(
    trips: DataFrame,
    recent_days: int = 7,
    floor: float = 0.1,
    bucketing: TimeBucketing = PACIFIC_BUCKETING,
    max_passes: int = 2_000,
) -> DataFrame:
    """Scale each flow's base matrix, plus `floor` per pair, to the origin and destination totals of the last `recent_days`.

    Uses the Furness method (iterative proportional fitting), which scales rows and columns alternately.
    Each window partition holds at most one matrix row or column.
    """
    pairs = materialize(
        _split_by_date(
            materialize(_daily_pair_totals(trips, bucketing)),
            recent_days,
            "base_trips",
            "recent_trips",
        )
    )
    cells = extend(
        _densify_matrix(pairs, "recent_trips"),
        balanced_trips=f"base_trips + {literal(floor)}",
    )
    for _ in bounded_iterations("matrix balancing", max_passes):
        for end in "od" * _SCALINGS_PER_PASS:
            factor = f"try_divide(total_{end}, sum(balanced_trips) OVER (PARTITION BY flow, centroidid_{end}))"
            cells = extend(
                extend(cells, factor=factor), balanced_trips="balanced_trips * factor"
            )
        cells = materialize(cells)
        if cells.filter(
            f"factor IS NULL OR abs(factor - 1) > {literal(_BALANCE_TOLERANCE)}"
        ).isEmpty():
            return cells.select(*_PAIR_KEY, "base_trips", "balanced_trips")


def fit_gravity_model(trips: DataFrame, centroids: DataFrame) -> FitResult:
    """Fit trips between city zones as exp(a + b ln O + c ln D + decay * km) by Poisson maximum likelihood.

    O and D are the origin and destination totals. The coefficients and fitted values are null unless
    a unique, finite solution exists.
    """
    pairs = materialize(
        pair_totals(
            trips.filter("flow = 'int_int' AND centroidid_o != centroidid_d"), ["flow"]
        )
    )
    cells = _densify_matrix(pairs, "trips").filter("centroidid_o != centroidid_d")
    points = materialize(centroids.select("centroidid", "centroid_x", "centroid_y"))
    for end in "od":
        cells = cells.join(
            points.toDF(f"centroidid_{end}", f"x_{end}", f"y_{end}"),
            f"centroidid_{end}",
        )
    cells = materialize(
        extend(cells, distance_km=great_circle_km("x_o", "y_o", "x_d", "y_d"))
    )

    terms = ["1D", "ln(total_o)", "ln(total_d)", "distance_km"]
    coefficients = _fit_poisson_regression(cells, terms)
    return FitResult(
        cells.selectExpr(
            *ZONE_PAIR,
            "trips",
            "distance_km",
            f"exp({_weighted_sum_sql(coefficients, terms)}) AS fitted_trips",
            f"double({literal(coefficients[-1])}) AS decay",
        ),
        create_local_df(
            trips.sparkSession,
            zip(GRAVITY_TERMS, coefficients),
            "term string, coefficient double",
        ),
    )


def fit_destination_choice(
    od_rows: DataFrame, test_days: int = 7, bucketing: TimeBucketing = PACIFIC_BUCKETING
) -> FitResult:
    """Estimate the probability of each destination given flow and origin, holding out the last `test_days`.

    Each origin's counts are smoothed towards its flow's overall destination shares. The prior strength
    is chosen to maximize the leave-one-out likelihood of the training trips. The fitted probabilities
    are then used to impute trips with a missing destination.
    """
    bucketed = extend(
        od.with_bucket(od_rows.filter("centroidid_o IS NOT NULL"), bucketing),
        trips="1L",
    )
    daily = materialize(_daily_pair_totals(bucketed, bucketing))
    valid_daily = daily.filter("centroidid_d IS NOT NULL AND local_date IS NOT NULL")
    pairs = materialize(
        _split_by_date(valid_daily, test_days, "train_trips", "test_trips")
    )
    overall_share = "total_d / sum(total_d) OVER (PARTITION BY flow, centroidid_o)"
    cells = materialize(
        extend(_densify_matrix(pairs, "train_trips"), prior=overall_share)
    )

    candidates = extend(
        cells.filter("train_trips > 0"),
        strength=f"explode({literal(list(_PRIOR_STRENGTHS))})",
    )
    loo_log_likelihood = "sum(train_trips * ln((train_trips - 1 + strength * prior) / (total_o - 1 + strength)))"
    log_likelihoods = summarize(
        candidates, ["flow", "strength"], fit=f"round({loo_log_likelihood}, 6)"
    )
    best_strengths = summarize(
        log_likelihoods, ["flow"], strength="max(struct(fit, strength)).strength"
    )

    unmatched_totals = summarize(
        daily.filter("centroidid_d IS NULL"),
        ["flow", "centroidid_o"],
        unzoned="sum(trips)",
    )
    model = extend(
        cells.join(best_strengths, "flow"),
        probability="(train_trips + strength * prior) / (total_o + strength)",
    )
    scored = materialize(model.join(unmatched_totals, ["flow", "centroidid_o"], "left"))
    return FitResult(
        scored.selectExpr(
            *_PAIR_KEY,
            "train_trips",
            "test_trips",
            "probability",
            "probability * coalesce(unzoned, 0) AS imputed_trips",
        ),
        scored.select(*_PAIR_KEY, "probability", "strength"),
    )


def _daily_pair_totals(trips: DataFrame, bucketing: TimeBucketing) -> DataFrame:
    return pair_totals(
        trips, ["flow", f"{bucketing.local_date('bucket_utc')} AS local_date"]
    )


def _split_by_date(
    daily: DataFrame, last_days: int, earlier_col: str, later_col: str
) -> DataFrame:
    is_later = f"array_contains({literal(collect_observed_dates(daily)[-last_days:], 'array<date>')}, local_date)"
    period_totals = {
        earlier_col: f"sum(IF({is_later}, 0, trips))",
        later_col: f"sum(IF({is_later}, trips, 0))",
    }
    return summarize(daily, _PAIR_KEY, **period_totals)


def _densify_matrix(pairs: DataFrame, count_col: str) -> DataFrame:
    """Return each flow's zero-filled matrix over the origins and destinations with positive `count_col` totals.

    The models return a row for every such cell, so the size depends on the number of zones, not the number of legs.
    """
    origins, destinations = (
        summarize(
            pairs.filter(f"{count_col} > 0"),
            ["flow", f"centroidid_{end}"],
            **{f"total_{end}": f"sum({count_col})"},
        )
        for end in "od"
    )
    return origins.join(destinations, "flow").join(pairs, _PAIR_KEY, "left").na.fill(0)


def _weighted_sum_sql(weights: Sequence[float | None], terms: Sequence[str]) -> str:
    return " + ".join(
        f"{literal(weight)} * {term}" for weight, term in zip(weights, terms)
    )


def _fit_poisson_regression(
    cells: DataFrame, terms: Sequence[str]
) -> Sequence[float | None]:
    """Fit a Poisson regression using Newton's method with step halving.

    Each evaluation is one aggregation over the cells. The first term must be the constant 1 (the intercept).
    """
    n_terms = len(terms)
    agg_exprs = [
        *(f"sum(mean * {row} * {column})" for row in terms for column in terms),
        *(f"sum((trips - mean) * {term})" for term in terms),
        "sum(trips * predictor - mean)",
    ]

    def evaluate(coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        fitted = extend(
            extend(cells, predictor=_weighted_sum_sql(coefficients.tolist(), terms)),
            mean="exp(least(predictor, 100))",
        )
        sums = np.array(
            collect_aggregates(
                fitted,
                sums=f"transform(array({', '.join(agg_exprs)}), sum -> coalesce(sum, 0))",
            ).sums
        )
        return (
            sums[: n_terms * n_terms].reshape(n_terms, n_terms),
            sums[n_terms * n_terms : -1],
            sums[-1],
        )

    weights = np.zeros(n_terms)
    total_trips, n_pairs = collect_aggregates(
        cells, trips="sum(trips)", pairs="count(*)"
    )
    weights[0] = np.log(total_trips / n_pairs) if total_trips else 0
    information, gradient, log_likelihood = evaluate(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        # Collinear terms make the Fisher information matrix singular immediately; a diverging fit does so eventually.
        norms = np.sqrt(np.diag(information))
        if (
            not norms.all()
            or np.linalg.eigvalsh(information / np.outer(norms, norms))[0]
            < _SINGULARITY_TOLERANCE
        ):
            break
        step = np.linalg.solve(information, gradient)
        if np.abs(step).max() < 1e-8:
            return (weights + step).tolist()
        while (candidate := evaluate(weights + step))[2] < log_likelihood - 1e-9 * abs(
            log_likelihood
        ):
            step /= 2
        weights, (information, gradient, log_likelihood) = weights + step, candidate
    return [None] * n_terms
