"""Drift and volatility estimates from historical returns, used as inputs to the price simulation."""

from collections.abc import Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lag,
    lit,
    row_number,
    sqrt,
    struct,
    var_pop,
    var_samp,
    when,
    zeroifnull,
)

from driftline.functions.ragged import list_offsets, list_values, iter_list_positions
from driftline.operators.history import (
    date_window,
    series_endpoint_aggs,
    with_returns,
    with_returns_since,
)

MODEL_COLUMNS = (
    "n_returns",
    "stddev",
    "drift",
    "last_close",
    "last_date",
    "forecastable",
)
"""Columns stored for each symbol in a calibration table."""

NEGLIGIBLE_STDDEV = 1e-9
"""A standard deviation this small is floating-point noise on constant returns, and is unsafe as a divisor."""

_FORECASTABLE = "coalesce(n_returns >= 2 AND last_close > 0, false)"


def drift(mean: Column, variance: Column) -> Column:
    """Return the daily drift of geometric Brownian motion."""
    return mean - 0.5 * variance


def calibrate(
    returns: DataFrame,
    series_keys: Sequence[str] = ("symbol",),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the log return moments, drift and last non-null close for each series.

    A series is `forecastable` if it has at least two returns, hence a variance, and a positive last close.
    `also` lists additional aggregates to compute in the same pass.
    """
    priced_date_sql = "IF(close_price IS NULL, NULL, trade_date)"
    models = returns.groupBy(*series_keys).agg(
        expr("count(trade_date) AS n_dates"),
        expr("count(log_returns) AS n_returns"),
        expr("var_samp(log_returns) AS variance"),
        expr("sqrt(var_samp(log_returns)) AS stddev"),
        expr("avg(log_returns) AS mean"),
        drift(avg("log_returns"), var_samp("log_returns")).alias("drift"),
        expr(f"double(max_by(close_price, {priced_date_sql})) AS last_close"),
        expr(f"max({priced_date_sql}) AS last_date"),
        *also,
    )
    return models.withColumn("forecastable", expr(_FORECASTABLE))


def calibrate_quarters(closes: DataFrame) -> DataFrame:
    """Calibrate each symbol and `quarter` independently, keeping its first and last close for `merge_quarters`."""
    series_keys = ["symbol", "quarter"]
    return calibrate(
        with_returns(closes, series_keys), series_keys, also=series_endpoint_aggs()
    )


def merge_quarters(quarterly_stats: DataFrame) -> DataFrame:
    """Merge the output of `calibrate_quarters` into full-history MODEL_COLUMNS for each symbol.

    Includes the returns within each quarter and the return across each quarter boundary.
    """
    previous_close = lag("last_row.close_price").over(
        Window.partitionBy("symbol").orderBy("quarter")
    )
    with_boundary_returns = with_returns_since(
        quarterly_stats.select("*", "first_row.close_price"), previous_close
    )
    count_sql = "n_returns + nvl2(log_returns, 1, 0)"
    sum_sql = "n_returns * nvl(mean, 0) + nvl(log_returns, 0)"
    overall_mean_sql = f"try_divide(sum({sum_sql}) OVER (PARTITION BY symbol), sum({count_sql}) OVER (PARTITION BY symbol))"
    sum_squares_sql = """nvl((n_returns - 1) * variance, 0)
        + nvl(n_returns * pow(mean - overall, 2), 0) + nvl(pow(log_returns - overall, 2), 0)"""
    merged = (
        with_boundary_returns.withColumn("overall", expr(overall_mean_sql))
        .groupBy("symbol")
        .agg(
            expr(f"sum({count_sql}) AS n_returns"),
            expr("max(overall) AS mean"),
            expr(
                f"IF(sum({count_sql}) > 1, sum({sum_squares_sql}) / (sum({count_sql}) - 1), NULL) AS variance"
            ),
            expr("max_by(last_close, last_date) AS last_close"),
            expr("max(last_date) AS last_date"),
        )
    )
    derived_cols = {
        "stddev": sqrt("variance"),
        "drift": drift(col("mean"), col("variance")),
        "forecastable": expr(_FORECASTABLE),
    }
    return merged.withColumns(derived_cols).select("symbol", *MODEL_COLUMNS)


def describe_columns(returns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, sample variance, standard deviation and mean per symbol and column, ignoring nulls."""

    def describe(name: str) -> Column:
        values = col(name).cast("double")
        return struct(
            lit(name).alias("column_name"),
            count(values).alias("n_values"),
            var_samp(values).alias("variance"),
            sqrt(var_samp(values)).alias("stddev"),
            avg(values).alias("mean"),
        )

    column_stats = returns.groupBy("symbol").agg(
        array(*map(describe, columns)).alias("described")
    )
    return column_stats.select("symbol", inline("described"))


def with_rolling_calibration(
    returns: DataFrame, window_rows: int = 60, min_returns: int = 30
) -> DataFrame:
    """Add `n_returns`, `mean`, `stddev` and `drift` over a trailing window that includes the current row.

    The three statistics are null while the window holds fewer than `min_returns` log returns.

    Spark recomputes a sliding frame for every row. To avoid that, the history is split into window-sized
    blocks, so that any window is the tail of one block and the head of the next. Both are running
    aggregates, and merging their moments (Chan, Golub and LeVeque, 1979) takes constant time per row.
    """

    def compute_running_moments(order: Column) -> Column:
        running_window = (
            Window.partitionBy("symbol", "_block")
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        aggregates = {"n": count, "mean": avg, "variance": var_pop}
        return struct(
            *(
                zeroifnull(f("log_returns").over(running_window)).alias(name)
                for name, f in aggregates.items()
            )
        )

    empty_moments = expr("named_struct('n', 0L, 'mean', 0D, 'variance', 0D)")
    spans_two_blocks = expr(f"_block > 0 AND (_row + 1) % {window_rows} > 0")
    previous_tail = when(
        spans_two_blocks, lag("_tail", window_rows - 1).over(date_window())
    ).otherwise(empty_moments)
    sum_squares_sql = """_head.n * _head.variance + _tail.n * _tail.variance
        + pow(_head.mean - _tail.mean, 2) * _head.n * _tail.n / n_returns"""
    has_min_returns = f"n_returns >= {max(min_returns, 2)}"
    statistics = {
        "mean": expr(
            f"IF({has_min_returns}, (_head.n * _head.mean + _tail.n * _tail.mean) / n_returns, NULL)"
        ),
        "stddev": expr(
            f"IF({has_min_returns}, sqrt(({sum_squares_sql}) / (n_returns - 1)), NULL)"
        ),
    }
    return (
        returns.withColumn("_row", row_number().over(date_window()) - 1)
        .withColumn("_block", expr(f"_row div {window_rows}"))
        .withColumn("_tail", compute_running_moments(desc("_row")))
        .withColumn("_head", compute_running_moments(asc("_row")))
        .withColumn("_tail", previous_tail)
        .withColumn("n_returns", expr("_head.n + _tail.n"))
        .withColumns(statistics)
        .withColumn("drift", drift(col("mean"), expr("stddev * stddev")))
        .drop("_row", "_block", "_head", "_tail")
    )


def weighted_volatility(series: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute exponentially weighted (EWMA) volatility for every date of `history.collect_return_series`.

    The variance is initialised to the first squared return, and each update weights its previous value by `decay`.
    """

    @arrow_udf("array<double>")
    def compute_ewma_volatility(returns: pa.Array) -> pa.Array:
        offsets = list_offsets(returns)
        squared_returns = list_values(returns) ** 2
        variance = squared_returns.copy()
        for _, indices in islice(iter_list_positions(offsets), 1, None):
            variance[indices] = (
                decay * variance[indices - 1] + (1 - decay) * squared_returns[indices]
            )
        return pa.ListArray.from_arrays(offsets, np.sqrt(variance))

    volatility_series = series.select(
        "symbol",
        col("dates").alias("trade_date"),
        compute_ewma_volatility("returns").alias("volatility"),
    )
    return volatility_series.selectExpr(
        "symbol", "inline(arrays_zip(trade_date, volatility))"
    )


def stress_volatility(models: DataFrame, percentages: Sequence[int]) -> DataFrame:
    """Replicate each row per `volatility_pct`, scaling `stddev` and recomputing `drift`."""
    return (
        models.withColumn("volatility_pct", explode(lit(list(percentages))))
        .withColumn("stddev", expr("stddev * (volatility_pct / 100)"))
        .withColumn("drift", drift(col("mean"), expr("stddev * stddev")))
    )
