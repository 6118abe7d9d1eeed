"""GARCH(1,1) model of volatility clustering (Bollerslev, 1986), with variance targeting.

With `e` the demeaned returns and `V` their sample variance, `h[1] = V` and
`h[t+1] = V * (1 - alpha - beta) + alpha * e[t]**2 + beta * h[t]`.
"""

import math

import numpy as np
from pyspark.sql import DataFrame

from driftline.functions.rowwise import numpy_udf
from driftline.operators.history import collect_return_series
from driftline.operators.skew import repartition_for_compute

MAX_PERSISTENCE = 0.999
MIN_VARIANCE = 1e-12
GRID_STEP = 0.02
REFINED_STEP = 0.004


def fit_garch(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Return each symbol's maximum-likelihood `alpha` and `beta`, log-likelihood and next-day volatility."""
    series = collect_return_series(returns, min_returns).filter(
        f"variance > {MIN_VARIANCE}"
    )
    fit_udf = numpy_udf(
        "alpha double, beta double, log_likelihood double, next_volatility double"
    )(_fit_series)
    return (
        repartition_for_compute(series, "symbol")
        .withColumn("fit", fit_udf("returns"))
        .select("symbol", "n_returns", "fit.*")
    )


def _fit_series(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Search a coarse grid over all valid pairs, as the likelihood may have local maxima, then refine the best."""
    variance = returns.var(ddof=1)
    squared_residuals = (returns - returns.mean()) ** 2 / variance
    coarse_grid = np.arange(0, 1, GRID_STEP)
    _, alpha, beta, _ = _grid_search(squared_residuals, coarse_grid, coarse_grid)
    fine_offsets = np.arange(-4, 5) * REFINED_STEP
    loss, alpha, beta, next_variance_ratio = _grid_search(
        squared_residuals, alpha + fine_offsets, beta + fine_offsets
    )
    log_likelihood = -0.5 * (len(returns) * math.log(2 * math.pi * variance) + loss)
    return alpha, beta, log_likelihood, math.sqrt(next_variance_ratio * variance)


def _grid_search(
    squared_residuals: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the minimum `sum(ln h + e**2 / h)`, its alpha and beta, and the final h, with variances in units of V.

    `h[t] = 1 + alpha * decayed_sum[t]`, where the decayed sum depends only on beta. The recurrence therefore
    runs once, vectorised over betas, and evaluating each alpha needs only array arithmetic.
    """
    alphas = alphas[alphas >= 0]
    betas = betas[betas >= 0]
    decayed_sums = np.zeros((len(squared_residuals) + 1, len(betas)))
    for t, excess_variance in enumerate(squared_residuals - 1):
        decayed_sums[t + 1] = betas * decayed_sums[t] + excess_variance

    candidates = []
    for beta, decayed_sum in zip(betas, np.ascontiguousarray(decayed_sums.T)):
        valid_alphas = alphas[alphas + beta <= MAX_PERSISTENCE]
        if len(valid_alphas):
            variance_ratios = 1 + np.outer(valid_alphas, decayed_sum[:-1])
            losses = (
                np.log(variance_ratios) + squared_residuals / variance_ratios
            ).sum(axis=1)
            alpha = valid_alphas[losses.argmin()]
            candidates.append((losses.min(), alpha, beta, 1 + alpha * decayed_sum[-1]))
    return min(candidates)
