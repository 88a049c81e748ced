"""The BG/NBD model of repeat purchases and customer dropout.

Each customer buys at their own constant rate and may churn permanently after each repeat purchase
(Fader, Hardie and Lee, "Counting your customers the easy way", Marketing Science, 2005).
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Callable
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import days_since
from tillsight.storage import materialize

log = logging.getLogger(__name__)

PARAMETERS = ("shape_r", "scale_alpha", "dropout_a", "dropout_b")

# Log odds that a repeat buyer dropped out after their last purchase, versus still being active.
_DROPOUT_LOG_ODDS = """(ln(dropout_a / (dropout_b + repeat_days - 1))
    + (shape_r + repeat_days) * ln((scale_alpha + age) / (scale_alpha + last_repeat_age)))"""

# The time-dependent terms of a customer's log-likelihood.
_LOG_LIKELIHOOD_TIME_TERMS = """-(shape_r + repeat_days) * ln(scale_alpha + age)
    + if(repeat_days = 0, 0, greatest(gone, 0) + log1p(exp(-abs(gone))))"""

_DROPOUT_LOG_ODDS_COLUMN = f"if(repeat_days = 0, NULL, {_DROPOUT_LOG_ODDS}) AS gone"


def purchase_histories(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute `repeat_days`, `last_repeat_age` and `age` per customer from sales before `as_of`."""
    return (
        lines.filter(F.col("order_date") < as_of)
        .groupBy("customer_id")
        .agg(
            F.expr("int(count(DISTINCT order_date) - 1) AS repeat_days"),
            F.expr("datediff(max(order_date), min(order_date)) AS last_repeat_age"),
            days_since(F.min("order_date"), as_of).alias("age"),
        )
    )


def with_probability_alive(histories: DataFrame) -> DataFrame:
    """Add the fitted `PARAMETERS` and `p_alive`, the probability the customer is still active."""
    histories = materialize(histories)
    param_exprs = [
        f"{value}D AS {name}" for name, value in zip(PARAMETERS, fit(histories))
    ]
    return (
        histories.selectExpr("*", *param_exprs)
        .selectExpr("*", _DROPOUT_LOG_ODDS_COLUMN)
        .selectExpr("* EXCEPT (gone)", "coalesce(1 / (1 + exp(gone)), 1) AS p_alive")
    )


def fit(histories: DataFrame) -> np.ndarray:
    """Return the maximum likelihood estimates of `PARAMETERS`.

    Identical purchase histories are aggregated first. Each optimizer step then evaluates the
    likelihood at all the parameter points it needs in a single pass over the aggregated rows.
    """
    history_counts = materialize(
        histories.groupBy("repeat_days", "last_repeat_age", "age").count()
    )
    # Safe to collect: the distinct `repeat_days` values are bounded by the number of calendar days.
    counts_by_repeats = dict(
        history_counts.groupBy("repeat_days").sum("count").collect()
    )
    if not counts_by_repeats:
        return np.ones(len(PARAMETERS))
    num_customers = sum(counts_by_repeats.values())
    histogram = np.bincount(
        list(counts_by_repeats), weights=list(counts_by_repeats.values())
    )
    repeats = np.arange(len(histogram))
    tail_fraction = 1 - np.cumsum(histogram) / num_customers

    def mean_log_likelihood(log_points: np.ndarray) -> np.ndarray:
        points = np.exp(log_points)
        sums = dict(
            history_counts.selectExpr("*", _inline_points_sql(points))
            .selectExpr("*", _DROPOUT_LOG_ODDS_COLUMN)
            .groupBy("point")
            .agg(F.expr(f"sum(count * ({_LOG_LIKELIHOOD_TIME_TERMS}))"))
            .collect()
        )
        # The gamma and beta functions reduce to one factor per repeat purchase.
        r, alpha, a, b = points.T[:, :, None]
        repeat_terms = (
            np.log((r + repeats) * (b + repeats) / (a + b + repeats)) @ tail_fraction
        )
        time_terms = (
            np.array([sums[index] for index in range(len(points))]) / num_customers
        )
        return time_terms + repeat_terms + (r * np.log(alpha))[:, 0]

    return np.exp(_maximize(mean_log_likelihood, np.log([0.5, 30.0, 1.0, 2.0])))


def _inline_points_sql(points: np.ndarray) -> str:
    """Build SQL that explodes a row into one row per parameter vector, indexed by `point`."""
    structs = ", ".join(
        f"struct({index}, {', '.join(f'{value}D' for value in point)})"
        for index, point in enumerate(points)
    )
    return f"inline(array({structs})) AS (point, {', '.join(PARAMETERS)})"


def _maximize(
    objective: Callable[[np.ndarray], np.ndarray],
    initial_point: np.ndarray,
    tolerance: float = 1e-6,
    max_steps: int = 60,
) -> np.ndarray:
    """Maximize a vectorized objective using Newton's method with a bounded step size."""
    best_point, best_value = initial_point, -np.inf
    step = np.zeros_like(initial_point)
    for _ in range(max_steps):
        value, gradient, hessian = _derivatives(objective, best_point + step)
        if not value > best_value:
            step /= 4
            continue
        best_point, best_value = best_point + step, value
        # Absolute eigenvalues give an ascent direction even where the objective isn't concave.
        eigvals, eigvecs = np.linalg.eigh(hessian)
        step = eigvecs @ (eigvecs.T @ gradient / np.maximum(np.abs(eigvals), tolerance))
        step /= max(1.0, np.abs(step).max())
        if gradient @ step < tolerance:
            return best_point
    log.warning("the likelihood had not settled after %d steps", max_steps)
    return best_point


def _derivatives(
    objective: Callable[[np.ndarray], np.ndarray],
    point: np.ndarray,
    step_size: float = 1e-3,
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the value, gradient and Hessian at `point`, using finite differences."""
    size = len(point)
    deltas = np.eye(size) * step_size
    pairs = list(itertools.combinations(range(size), 2))
    offsets = [
        np.zeros(size),
        *deltas,
        *-deltas,
        *[deltas[i] + deltas[j] for i, j in pairs],
    ]
    (center,), forward, backward, mixed = np.split(
        objective(point + offsets), [1, size + 1, 2 * size + 1]
    )
    second_diffs = np.diag(forward + backward - 2 * center)
    for (i, j), value in zip(pairs, mixed):
        second_diffs[i, j] = second_diffs[j, i] = (
            value - forward[i] - forward[j] + center
        )
    return center, (forward - backward) / (2 * step_size), second_diffs / step_size**2
