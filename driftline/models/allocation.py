"""Long-only minimum-variance portfolio allocation based on daily returns."""

import numpy as np
from pyspark.sql import DataFrame

from driftline.functions.rowwise import numpy_udf

GAP_TOLERANCE = 1e-5
"""Maximum optimality gap in variance, as a fraction of the equal-weight portfolio's variance."""


def least_risk_weights(matrices: DataFrame) -> DataFrame:
    """Return the minimum-variance `weight` for each `slot` of each portfolio in `comovement.return_matrices`.

    `best_variance` and `equal_variance` are the portfolio variances under optimal and equal weights, respectively.
    """
    allocate_udf = numpy_udf(
        "weights array<double>, best_variance double, equal_variance double"
    )(_allocate)
    return matrices.withColumn(
        "allocation", allocate_udf("returns", "n_dates")
    ).selectExpr(
        "portfolio_id",
        "n_dates",
        "posexplode(allocation.weights) AS (slot, weight)",
        "allocation.best_variance",
        "allocation.equal_variance",
    )


def _allocate(returns: np.ndarray, n_dates: int) -> tuple[np.ndarray, float, float]:
    return_matrix = returns.reshape(n_dates, -1)
    equal_weight_var = return_matrix.mean(axis=1).var(ddof=1)
    weights = _solve_min_variance(
        np.atleast_2d(np.cov(return_matrix, rowvar=False)),
        GAP_TOLERANCE * equal_weight_var,
    )
    return weights, (return_matrix @ weights).var(ddof=1), equal_weight_var


def _solve_min_variance(covariance: np.ndarray, tolerance: float) -> np.ndarray:
    """Solve for the minimum-variance weights using Wolfe's method (1976).

    Start from the lowest-variance asset and repeatedly add the asset with the lowest gradient to the active set.
    Variance is convex, so its gradient bounds the optimality gap and provides the stopping criterion.
    """

    def compute_duality_gap(weights: np.ndarray) -> float:
        half_gradient = covariance @ weights
        return 2 * (weights @ half_gradient - half_gradient.min())

    equal_weights = np.full(len(covariance), 1 / len(covariance))
    if compute_duality_gap(equal_weights) <= tolerance:
        return equal_weights
    weights = np.zeros(len(covariance))
    weights[covariance.diagonal().argmin()] = 1
    while compute_duality_gap(weights) > tolerance:
        next_weights = _add_to_active_set(
            covariance, weights, newcomer=(covariance @ weights).argmin()
        )
        if next_weights @ covariance @ next_weights >= weights @ covariance @ weights:
            break  # the remaining gap is floating-point noise
        weights = next_weights
    return min(
        weights, equal_weights, key=lambda candidate: candidate @ covariance @ candidate
    )


def _add_to_active_set(
    covariance: np.ndarray, weights: np.ndarray, newcomer: int
) -> np.ndarray:
    """Add asset `newcomer` to the active set and step towards its optimum, dropping assets whose weight reaches 0."""
    active = np.union1d(np.flatnonzero(weights), [newcomer])
    active_weights = weights[active]
    while True:
        active_cov = covariance[np.ix_(active, active)]
        target = np.linalg.lstsq(active_cov + active_cov.max(), np.ones(len(active)))[0]
        target /= target.sum()
        if (target >= 0).all():
            return np.bincount(active, target, len(weights))
        step_sizes = np.divide(
            active_weights,
            active_weights - target,
            out=np.full(len(active), np.inf),
            where=target < 0,
        )
        active_weights = np.maximum(
            active_weights + step_sizes.min() * (target - active_weights), 0
        )
        active = np.delete(active, step_sizes.argmin())
        active_weights = np.delete(active_weights, step_sizes.argmin())
