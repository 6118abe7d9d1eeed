"""Estimate drift and volatility with sigma clipping to exclude outliers caused by stock splits and bad prices."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from driftline.functions.rowwise import numpy_udf
from driftline.operators.calibration import drift
from driftline.operators.history import collect_return_series


class _ClippedStats(NamedTuple):
    n_rounds: int
    n_kept: int
    n_dropped: int
    mean: float
    stddev: float


def calibrate_clipped(returns: DataFrame, n_sigma: float = 4.0) -> DataFrame:
    """Calibrate each symbol after iteratively dropping returns over `n_sigma` standard deviations from the mean.

    Clipping repeats until no outliers remain. Symbols converge after different numbers of iterations, so each
    series is iterated independently within its task.
    """

    @numpy_udf(
        "n_rounds int, n_kept bigint, n_dropped bigint, mean double, stddev double"
    )
    def sigma_clip(values: np.ndarray) -> _ClippedStats:
        inliers, n_rounds = values, 0
        while inliers.min() < inliers.max():
            mean, stddev = inliers.mean(), inliers.std(ddof=1)
            is_inlier = np.abs(inliers - mean) <= n_sigma * stddev
            if is_inlier.all():
                return _ClippedStats(
                    n_rounds, len(inliers), len(values) - len(inliers), mean, stddev
                )
            inliers = inliers[is_inlier]
            n_rounds = n_rounds + 1
        return _ClippedStats(
            n_rounds, len(inliers), len(values) - len(inliers), inliers[0], 0.0
        )

    if n_sigma < 1:
        raise ValueError(
            f"a limit below one deviation could drop every return: {n_sigma}"
        )
    fitted = (
        collect_return_series(returns, min_returns=2)
        .withColumn("fit", sigma_clip("returns"))
        .select("symbol", "fit.*")
    )
    return fitted.withColumn("drift", drift(col("mean"), expr("stddev * stddev")))
