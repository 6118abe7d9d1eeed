"""Per-symbol location-scale Student's t distribution for modelling fat-tailed shocks."""

import math

import numpy as np
from pyspark.sql import DataFrame

from driftline.functions.rowwise import numpy_udf
from driftline.operators.history import collect_return_series
from driftline.operators.skew import repartition_for_compute

MIN_DOF, MAX_DOF = 2.0, 50.0

_GRID_POINTS = 9
_GRID_REFINEMENTS = 4
_MAX_STEPS = 2000
_TOLERANCE = 1e-4


def fit_student_t(returns: DataFrame, min_returns: int = 60) -> DataFrame:
    """Return each symbol's maximum-likelihood `location`, `scale` and degrees of freedom, with the log-likelihood.

    A symbol is excluded if one value makes up at least half of its returns, as the scale would collapse to zero.
    """
    fit_udf = numpy_udf(
        "array<struct<location double, scale double, dof double, log_likelihood double>>"
    )(_fit_series)
    series = repartition_for_compute(
        collect_return_series(returns, min_returns), "symbol"
    ).withColumn("fits", fit_udf("returns"))
    return series.selectExpr("symbol", "n_returns", "inline_outer(fits)").filter(
        "scale IS NOT NULL"
    )


def _fit_series(returns: np.ndarray) -> list[tuple[float, float, float, float]]:
    """Return the best fit, if any, by refining a grid over 1 / dof, in which the likelihood is nearly quadratic."""
    if 2 * np.unique(returns, return_counts=True)[1].max() >= len(returns):
        return []
    location = np.median(returns)
    scale = np.median(np.abs(returns - location))
    low, high = 1 / MAX_DOF, 1 / MIN_DOF
    for _ in range(_GRID_REFINEMENTS):
        grid = np.linspace(low, high, _GRID_POINTS)
        dofs = 1 / grid
        locations, scales = _locate(returns, dofs, location, scale)
        log_likelihoods = _log_likelihoods(returns, locations, scales, dofs)
        best_idx = log_likelihoods.argmax()
        location = locations[best_idx]
        scale = scales[best_idx]
        low = grid[max(best_idx - 1, 0)]
        high = grid[min(best_idx + 1, _GRID_POINTS - 1)]
    return [(location, scale, dofs[best_idx], log_likelihoods[best_idx])]


def _locate(
    returns: np.ndarray, dofs: np.ndarray, location: float, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate location and scale for each of `dofs` by iterative reweighting (Kent, Tyler and Vardi, 1994)."""
    locations = np.full(len(dofs), location)
    variances = np.full(len(dofs), scale**2)
    squared_residuals = (returns - locations[:, None]) ** 2
    for _ in range(_MAX_STEPS):
        weights = 1 / ((dofs * variances)[:, None] + squared_residuals)
        weight_sums = weights.sum(axis=1)
        previous_locations = locations
        previous_variances = variances
        locations = weights @ returns / weight_sums
        squared_residuals = (returns - locations[:, None]) ** 2
        variances = (weights * squared_residuals).sum(axis=1) / weight_sums
        squared_deltas = (locations - previous_locations) ** 2 / variances + (
            previous_variances / variances - 1
        ) ** 2
        if squared_deltas.max() < _TOLERANCE**2:
            break
    return locations, np.sqrt(variances)


def _log_likelihoods(
    returns: np.ndarray, locations: np.ndarray, scales: np.ndarray, dofs: np.ndarray
) -> np.ndarray:
    log_normalisers = [
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
        for dof in dofs
    ]
    residual_terms = np.log1p(
        (returns - locations[:, None]) ** 2 / (dofs * scales**2)[:, None]
    ).sum(axis=1)
    return (
        len(returns) * (log_normalisers - np.log(scales))
        - (dofs + 1) / 2 * residual_terms
    )
