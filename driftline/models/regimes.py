"""Low (`calm`) and high (`stormy`) volatility regimes, and regime-switching price forecasts (after Hamilton, 1989).

Spark aggregates all returns to one turbulence value per date. A two-state hidden Markov model is fitted to
that series, whose length depends only on the number of dates. The regime probabilities are then joined back
in Spark as weights for each symbol's volatility in each regime.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, sqrt, try_divide

from driftline.functions.draws import DEFAULT_SEED, generator_seed
from driftline.functions.rowwise import numpy_udf
from driftline.operators.calibration import calibrate
from driftline.operators.monte_carlo import nearest_rank_percentiles
from driftline.operators.scenarios import PERCENTS
from driftline.operators.simulation import DEFAULT_DAYS
from driftline.operators.skew import repartition_for_compute

MAX_STANDARDISED_MOVE = 5.0  # in mean absolute returns; stops one stock split from looking like market turbulence
PRIOR_RETURNS = 20  # number of returns a symbol needs to outweigh the market-wide prior

_MAX_STEPS = 200
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class RegimeModel:
    """A fitted market regime model; index 0 is low volatility (`calm`) and 1 is high volatility (`stormy`).

    `dates` holds each `trade_date` with its `stormy` probability. `levels` is the mean turbulence in each
    regime, `stay` is each regime's daily self-transition probability, and `stormy_now` is the
    high-volatility probability for the latest date.
    """

    dates: DataFrame
    levels: tuple[float, float]
    stay: tuple[float, float]
    stormy_now: float


def market_turbulence(returns: DataFrame) -> DataFrame:
    """Average the absolute returns per date, each normalised by its symbol's mean absolute return and capped."""
    mean_abs_return = avg(F.abs("log_returns")).over(Window.partitionBy("symbol"))
    normalised_returns = returns.withColumn(
        "surprise", try_divide(F.abs("log_returns"), mean_abs_return)
    )
    return (
        normalised_returns.filter("surprise IS NOT NULL")
        .groupBy("trade_date")
        .agg(
            expr(f"avg(least(surprise, {MAX_STANDARDISED_MOVE}D)) AS turbulence"),
            expr("count(*) AS n_symbols"),
        )
    )


def fit_regimes(turbulence: DataFrame) -> RegimeModel:
    """Fit the two regimes to `market_turbulence` by expectation maximisation."""
    series = turbulence.toArrow().sort_by("trade_date")
    observed = series["turbulence"].to_numpy()
    # Each observation is an average, so its variance falls as more symbols trade, down to a common floor.
    noise = 1 / series["n_symbols"].to_numpy() + 1 / PRIOR_RETURNS

    means = np.array([0.8, 1.5])
    transitions = np.array([[0.95, 0.05], [0.1, 0.9]])
    posterior = np.zeros((len(observed), 2))
    regime_variances = means**2
    for _ in range(_MAX_STEPS if len(observed) > 1 else 0):
        variances = np.outer(noise, regime_variances)
        loss = (observed[:, None] - means) ** 2 / variances + np.log(variances)
        posterior, transition_counts = _forward_backward(
            np.exp(-0.5 * (loss - loss.min(axis=1, keepdims=True))), transitions
        )
        transition_counts += [
            [9, 1],
            [1, 9],
        ]  # weak prior for persistent regimes; also prevents zero probabilities
        transitions = transition_counts / transition_counts.sum(axis=1, keepdims=True)
        weights = posterior / noise[:, None]
        previous_means = means
        means = (observed @ weights + 1) / (weights.sum(axis=0) + 1)
        regime_variances = (
            ((observed[:, None] - means) ** 2 * weights).sum(axis=0) + 1
        ) / (posterior.sum(axis=0) + 1)
        if np.abs(means - previous_means).max() < _CONVERGENCE_TOLERANCE:
            break

    order = np.argsort(means)
    high_vol_probs = posterior[:, order[1]]
    return RegimeModel(
        dates=turbulence.sparkSession.createDataFrame(
            series.append_column("stormy", pa.array(high_vol_probs))
        ),
        levels=tuple(means[order].tolist()),
        stay=tuple(transitions.diagonal()[order].tolist()),
        stormy_now=float(high_vol_probs[-1]) if len(high_vol_probs) else 0.0,
    )


def calibrate_by_regime(returns: DataFrame, regimes: RegimeModel) -> DataFrame:
    """Calibrate each forecastable symbol and add its `calm_stddev` and `stormy_stddev`.

    Estimates with few observations in a regime are shrunk towards the market-wide ratio between the regimes.
    """
    # One row per calendar date, so the broadcast doesn't grow with the number of symbols.
    weighted_returns = returns.filter("log_returns IS NOT NULL").join(
        broadcast(regimes.dates), "trade_date", "left"
    )
    regime_sums = (
        weighted_returns.selectExpr(
            "symbol",
            "log_returns * log_returns AS square",
            "coalesce(stormy, 0) AS stormy",
        )
        .groupBy("symbol")
        .agg(
            expr("sum(1 - stormy) AS calm_days"),
            expr("sum(stormy) AS stormy_days"),
            expr("sum((1 - stormy) * square) AS calm_squares"),
            expr("sum(stormy * square) AS stormy_squares"),
        )
    )
    low_vol_scale, high_vol_scale = (level**2 for level in regimes.levels)
    base_variance = expr("calm_squares + stormy_squares") / (
        col("calm_days") * low_vol_scale + col("stormy_days") * high_vol_scale
    )
    stddev_cols = [
        sqrt(
            (col(f"{name}_squares") + PRIOR_RETURNS * scale * base_variance)
            / (col(f"{name}_days") + PRIOR_RETURNS)
        ).alias(f"{name}_stddev")
        for name, scale in (("calm", low_vol_scale), ("stormy", high_vol_scale))
    ]
    return (
        calibrate(returns)
        .filter("forecastable")
        .join(regime_sums.select("symbol", *stddev_cols), "symbol")
    )


def forecast_with_regimes(
    models: DataFrame,
    regimes: RegimeModel,
    days: int = DEFAULT_DAYS,
    n_paths: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Forecast percentiles of each symbol's last-day price, with `stormy_probability` for the latest date.

    All symbols share one set of simulated regime sequences, since regimes are market-wide. Given a
    sequence, a symbol's log growth is normally distributed, so each path needs only one more draw.
    """
    steps = days - 1
    rng = np.random.default_rng(seed % 2**64)
    is_high_vol, high_vol_steps = rng.random(n_paths) < regimes.stormy_now, np.zeros(
        n_paths
    )
    for _ in range(steps):
        is_high_vol ^= rng.random(n_paths) >= np.where(
            is_high_vol, regimes.stay[1], regimes.stay[0]
        )
        high_vol_steps += is_high_vol

    @numpy_udf("array<double>")
    def simulate_growth(
        mean: float, low_vol: float, high_vol: float, symbol_seed: int
    ) -> np.ndarray:
        variance = (steps - high_vol_steps) * low_vol**2 + high_vol_steps * high_vol**2
        log_growth = np.random.default_rng(symbol_seed).normal(
            steps * mean - 0.5 * variance, np.sqrt(variance)
        )
        return np.exp(nearest_rank_percentiles(log_growth, PERCENTS))

    symbol_seed = generator_seed(seed, "symbol")
    simulated = repartition_for_compute(models, "symbol").withColumn(
        "growth", simulate_growth("mean", "calm_stddev", "stormy_stddev", symbol_seed)
    )
    return simulated.selectExpr(
        "symbol",
        "last_close",
        "calm_stddev",
        "stormy_stddev",
        f"{regimes.stormy_now!r}D AS stormy_probability",
        f"{n_paths}L AS n_paths",
        *(
            f"last_close * growth[{index}] AS p{percent:02d}"
            for index, percent in enumerate(PERCENTS)
        ),
    )


def _forward_backward(
    likelihoods: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each date's posterior regime probabilities and the expected transition counts."""
    forward = _forward_filter(likelihoods, transitions)
    backward = _forward_filter(likelihoods[::-1], transitions.T)[::-1]
    joint_probs = forward[:-1, :, None] * transitions * backward[1:, None, :]
    joint_probs /= joint_probs.sum(axis=(1, 2), keepdims=True)
    return np.vstack((joint_probs.sum(axis=2), forward[-1])), joint_probs.sum(axis=0)


def _forward_filter(likelihoods: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each date's regime probabilities, conditioned on observations up to and including that date."""
    (low_to_low, low_to_high), (high_to_low, high_to_high) = transitions.tolist()
    prior_low = 0.5
    prior_high = 0.5
    high_vol_probs = []
    for likelihood_low, likelihood_high in likelihoods.tolist():
        high_vol_prob = (
            prior_high
            * likelihood_high
            / (prior_low * likelihood_low + prior_high * likelihood_high)
        )
        high_vol_probs.append(high_vol_prob)
        prior_low = (1 - high_vol_prob) * low_to_low + high_vol_prob * high_to_low
        prior_high = (1 - high_vol_prob) * low_to_high + high_vol_prob * high_to_high
    return np.column_stack((1 - np.array(high_vol_probs), high_vol_probs))
