"""Large simulations that keep only what they need from each path, never the paths themselves."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from driftline.functions.draws import DEFAULT_SEED, generator_seed
from driftline.functions.rowwise import numpy_udf
from driftline.operators.scenarios import PERCENTS
from driftline.operators.simulation import DEFAULT_DAYS
from driftline.operators.skew import repartition_for_compute


def simulate_price_risk(
    models: DataFrame,
    days: int = DEFAULT_DAYS,
    paths: int = 2000,
    dip_level: float = 0.9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Per symbol, percentiles of the last day's price, and the share of paths that dip on any day.

    A path dips if it reaches `dip_level` times the last close. Each symbol has a generator of its own.
    """

    @numpy_udf("growth array<double>, dip_share double")
    def outcome(drift: float, stddev: float, stream: int) -> tuple[np.ndarray, float]:
        generator = np.random.default_rng(stream)
        position = np.zeros(paths)
        lowest = np.zeros(paths)
        for _ in range(days - 1):
            position += generator.normal(drift, stddev, paths)
            np.minimum(lowest, position, out=lowest)
        return np.exp(nearest_rank_percentiles(position, PERCENTS)), np.mean(
            lowest <= math.log(dip_level)
        )

    stream = generator_seed(seed, "symbol")
    simulated = repartition_for_compute(models, "symbol").withColumn(
        "outcome", outcome("drift", "stddev", stream)
    )
    points = [
        f"last_close * outcome.growth[{index}] AS p{percent:02d}"
        for index, percent in enumerate(PERCENTS)
    ]
    return simulated.selectExpr(
        "symbol", "last_close", f"{paths}L AS n_paths", *points, "outcome.dip_share"
    )


def simulate_portfolio_losses(
    matrices: DataFrame,
    days: int = DEFAULT_DAYS,
    trials: int = 5000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """The 95% and the median loss of each portfolio of `comovement.return_matrices`, held for `days` days.

    Members' daily log growths are jointly normal with their past covariances, which may be singular.
    A sum of such steps is normal too, so one draw per trial covers the whole horizon.
    """
    steps = days - 1

    @numpy_udf("array<double>")
    def loss_shares(returns: np.ndarray, n_dates: int, stream: int) -> np.ndarray:
        history = returns.reshape(n_dates, -1)
        covariance = np.atleast_2d(np.cov(history, rowvar=False))
        drift = history.mean(axis=0) - 0.5 * covariance.diagonal()
        log_growth = np.random.default_rng(stream).multivariate_normal(
            steps * drift,
            steps * covariance,
            trials,
            check_valid="ignore",
            method="eigh",
        )
        return nearest_rank_percentiles(1 - np.exp(log_growth).mean(axis=1), (95, 50))

    shares = loss_shares("returns", "n_dates", generator_seed(seed, "portfolio_id"))
    return matrices.withColumn("shares", shares).selectExpr(
        "portfolio_id",
        "n_dates",
        "funds",
        "funds * shares[0] AS value_at_risk",
        "funds * shares[1] AS median_loss",
    )


def nearest_rank_percentiles(values: np.ndarray, percents: Sequence[int]) -> np.ndarray:
    """Nearest-rank percentiles of an array, for use inside a task."""
    return np.sort(values)[
        [math.ceil(len(values) * percent / 100) - 1 for percent in percents]
    ]
