"""Optimize a logistic regression with Newton's method, regardless of feature scale.

A single extreme value, such as a sensor's 3.4e38 sentinel for "no reading", dominates a feature's
variance and the Hessian of the loss, causing an optimizer to stall far from the optimum. To avoid
this, each iteration also tries search directions computed from the inliers alone. Every candidate
is evaluated on the unmodified loss over all rows. Each iteration runs two aggregations.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A value is an outlier if its distance from the median exceeds this multiple of the spread.
OUTLIER_THRESHOLD = 1e4

_QUANTILES = (0.0001, 0.01, 0.25, 0.5, 0.75, 0.99, 0.9999)
_STEP_LENGTHS = (4, 2, 1, 1 / 2, 1 / 4, 1 / 16, 1 / 128)


@dataclass(frozen=True)
class FeatureRange:
    """A feature's median, robust spread and maximum distance from the median (``reach``)."""

    name: str
    median: float
    spread: float
    reach: float

    @staticmethod
    def aggregate(name: str) -> Column:
        """Return an aggregate of the minimum, approximate quantiles and maximum, for ``of``."""
        value = F.col(name).cast("double")
        quantiles = F.percentile_approx(value, list(_QUANTILES), 1000)
        return F.concat(F.array(F.min(value)), quantiles, F.array(F.max(value)))

    @classmethod
    def of(cls, name: str, quantiles: Sequence[float]) -> "FeatureRange":
        """Build from quantiles, using their smallest nonzero distance from the median as spread."""
        median = quantiles[len(quantiles) // 2]
        distances = [abs(value - median) for value in quantiles if value != median] or [
            1.0
        ]
        return cls(name, median, min(distances), max(distances))

    @property
    def has_far_values(self) -> bool:
        return self.reach > OUTLIER_THRESHOLD * self.spread

    @property
    def unit(self) -> float:
        """Return a scale factor that keeps squared inliers and outliers within a double's range."""
        return math.sqrt(self.spread) * math.sqrt(self.reach)


def maximize_likelihood(
    df: DataFrame,
    ranges: Sequence[FeatureRange],
    label: str,
    initial_coefs: np.ndarray,
    max_iterations: int,
) -> np.ndarray | None:
    """Optimize the coefficients (intercept first) until convergence.

    Returns None if they do not converge within ``max_iterations``. If ``initial_coefs`` is already
    optimal, it is returned as is after one aggregation.
    """
    medians, scales = np.array([(stats.median, stats.unit) for stats in ranges]).T
    is_inlier = F.lit(True)
    for stats in ranges:
        is_inlier &= (
            F.abs(F.col(stats.name) - stats.median) <= OUTLIER_THRESHOLD * stats.spread
        )
    sign = 2.0 * F.col(label) - 1
    terms = [
        sign,
        *(sign * (F.col(stats.name) - stats.median) / stats.unit for stats in ranges),
    ]
    term_names = [f"term_{i}" for i in range(len(terms))]
    signed_df = df.select(*terms, is_inlier).toDF(*term_names, "is_usual")

    coefs, weights = initial_coefs, np.append(
        initial_coefs[0] + initial_coefs[1:] @ medians, initial_coefs[1:] * scales
    )
    for _ in range(max_iterations):
        steps, tolerance = _compute_candidate_steps(signed_df, weights)
        if not steps:
            return coefs
        candidates = [
            weights,
            *(weights + size * step for step in steps for size in _STEP_LENGTHS),
        ]
        losses = signed_df.agg(
            *(F.sum(_logistic_loss(_margin(w))) for w in candidates)
        ).first()
        best_index = int(np.nanargmin(losses))
        if losses[0] - losses[best_index] <= tolerance / 4:
            return coefs
        weights = candidates[best_index]
        coefs = np.append(
            weights[0] - weights[1:] / scales @ medians, weights[1:] / scales
        )
    return None


def _margin(weights: np.ndarray) -> Column:
    """Return the log-odds of each row's true label."""
    return sum(F.col(f"term_{i}") * weight for i, weight in enumerate(weights.tolist()))


def _logistic_loss(margin: Column) -> Column:
    return F.greatest(-margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin)))


def _compute_candidate_steps(
    signed_df: DataFrame, weights: np.ndarray
) -> tuple[list[np.ndarray], float]:
    """Return candidate Newton steps and the convergence tolerance.

    The candidates are a full step over all rows and, if there are outliers, one step per feature
    over the inliers. Steps with negligible expected improvement are omitted.
    """
    num_weights = len(weights)
    terms = [F.col(f"term_{i}") for i in range(num_weights)]
    residual = F.col("miss")
    derivatives = [residual * a for a in terms] + [
        residual * (1 - residual) * a * b for a in terms for b in terms
    ]
    totals_df = (
        signed_df.withColumn("miss", 1 / (1 + F.exp(_margin(weights))))
        .groupBy("is_usual")
        .agg(F.array(F.count("*").cast("double"), *map(F.sum, derivatives)))
    )
    group_totals = {
        is_inlier: np.array(totals) for is_inlier, totals in totals_df.collect()
    }
    overall_totals = sum(group_totals.values())
    subproblems = [(overall_totals, list(range(num_weights)))]
    if len(group_totals) == 2:
        subproblems += [(group_totals[True], [0, i]) for i in range(1, num_weights)]

    steps = []
    tolerance = min(1e-10 * overall_totals[0], 1e-4)
    for totals, free_indices in subproblems:
        gradient = totals[1 : num_weights + 1][free_indices]
        hessian = totals[num_weights + 1 :].reshape(num_weights, num_weights)[
            np.ix_(free_indices, free_indices)
        ]
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        step = np.zeros(num_weights)
        scaled_hessian = hessian / scale / scale[:, None]
        step[free_indices] = (
            np.linalg.lstsq(scaled_hessian, gradient / scale, rcond=1e-12)[0] / scale
        )
        if gradient @ step[free_indices] > tolerance:
            steps.append(step)
    return steps, tolerance
