"""Goodness-of-fit diagnostics that test the price model's assumptions against historical returns."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lag,
    lead,
    percentile_approx,
    year,
)

from driftline.operators.calibration import NEGLIGIBLE_STDDEV
from driftline.operators.history import date_window

JARQUE_BERA_LIMIT = (
    5.991  # 95th percentile of the chi-squared distribution with two degrees of freedom
)
TAIL_PERCENTS = (1, 5, 50, 95, 99)


def compute_band_coverage(
    rolling_stats: DataFrame, days: int = 20, confidence: float = 0.9
) -> DataFrame:
    """Compute, per symbol, how often the close on the last of `days` days falls within the prediction interval.

    A backtest starts at every row of `rolling_stats` with a valid calibration, so test windows overlap.
    """
    steps = days - 1
    half_width = (
        NormalDist().inv_cdf((1 + confidence) / 2) * col("stddev") * math.sqrt(steps)
    )
    expected_return = steps * col("drift")
    realized_return = expr("ln(double(later_close) / close_price)")
    return (
        rolling_stats.withColumn(
            "later_close", lead("close_price", steps).over(date_window())
        )
        .filter(f"stddev > {NEGLIGIBLE_STDDEV} AND close_price > 0 AND later_close > 0")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_tests"),
            count_if(realized_return < expected_return - half_width).alias("n_below"),
            count_if(realized_return > expected_return + half_width).alias("n_above"),
        )
        .withColumn("coverage", expr("(n_tests - n_below - n_above) / n_tests"))
    )


def compute_jarque_bera(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Run the Jarque-Bera normality test for each symbol with at least `min_returns` log returns, not all equal."""
    return (
        returns.groupBy("symbol")
        .agg(
            expr("count(log_returns) AS n_returns"),
            expr("skewness(log_returns) AS skewness"),
            expr("kurtosis(log_returns) AS excess_kurtosis"),
            expr("min(log_returns) < max(log_returns) AS varies"),
        )
        .filter(f"varies AND n_returns >= {min_returns}")
        .drop("varies")
        .withColumn(
            "jarque_bera",
            expr("n_returns / 6 * (pow(skewness, 2) + pow(excess_kurtosis, 2) / 4)"),
        )
        .withColumn("looks_normal", col("jarque_bera") <= JARQUE_BERA_LIMIT)
    )


def find_outliers(rolling_stats: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Find returns whose absolute z-score exceeds `z_threshold`.

    Each return is scored against the previous row's calibration, which excludes that return.
    """
    lagged_stats = {name: lag(name).over(date_window()) for name in ("mean", "stddev")}
    return (
        rolling_stats.withColumns(lagged_stats)
        .withColumn(
            "z_score",
            expr(
                f"IF(stddev > {NEGLIGIBLE_STDDEV}, (log_returns - mean) / stddev, NULL)"
            ),
        )
        .filter(F.abs("z_score") > z_threshold)
        .select("symbol", "trade_date", "close_price", "log_returns", "z_score")
    )


def compute_yearly_percentiles(returns: DataFrame) -> DataFrame:
    """Compute approximate percentiles of market-wide log returns per year, using mergeable sketches."""
    probabilities = [percent / 100 for percent in TAIL_PERCENTS]
    yearly_stats = (
        returns.filter("log_returns IS NOT NULL")
        .groupBy(year("trade_date").alias("trade_year"))
        .agg(
            expr("count(*) AS n_returns"),
            expr(
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(symbol), 14)) AS n_symbols"
            ),
            percentile_approx("log_returns", probabilities).alias("points"),
        )
    )
    percentile_exprs = [
        f"points[{index}] AS p{percent:02d}"
        for index, percent in enumerate(TAIL_PERCENTS)
    ]
    return yearly_stats.selectExpr(
        "trade_year", "n_returns", "n_symbols", *percentile_exprs
    )
