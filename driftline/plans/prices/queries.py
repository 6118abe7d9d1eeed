"""Price histories, returns and their statistics, computed from the `daily_prices` table."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.operators import diagnostics, history, listings, splits
from driftline.operators.calibration import (
    calibrate,
    describe_columns,
    weighted_volatility,
    with_rolling_calibration,
)
from driftline.plans import inputs
from driftline.sources.catalog import read_table
from driftline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's closes, numbered oldest first. Keeps the latest version per date, even if it is null."""
    return history.with_row_numbers(inputs.load_closes(spark, data_dir))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each close with its change, fractional change and log return relative to the symbol's previous row."""
    return inputs.returns(spark, data_dir)


def monthly_returns(
    spark: SparkSession, data_dir: str, *, view: str = "daily_returns"
) -> DataFrame:
    """Register the daily returns as a temporary `view` and query it for monthly growth and volatility per symbol."""
    daily_returns(spark, data_dir).createOrReplaceTempView(view)
    log.info(
        "view %s has this schema:\n%s", view, spark.table(view).schema.treeString()
    )
    return spark.sql(
        """
        SELECT symbol,
               trunc(trade_date, 'month') AS month_start,
               count(*) AS n_days,
               count(log_returns) AS n_returns,
               exp(sum(log_returns)) AS growth,
               stddev_samp(log_returns) AS stddev,
               max_by(close_price, trade_date) FILTER (WHERE close_price IS NOT NULL) AS last_close
        FROM IDENTIFIER(:view)
        GROUP BY symbol, month_start
        """,
        args={"view": view},
    )


def history_preview(spark: SparkSession, data_dir: str, *, rows: int = 5) -> DataFrame:
    """Return the first `rows` daily returns per symbol as a preview of the loaded data."""
    earliest = price_history(spark, data_dir).filter(col("row_no") <= rows)
    return history.with_returns(earliest).select(
        "symbol", "row_no", "trade_date", *history.RETURN_COLUMNS
    )


def split_adjusted_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Adjust each close for subsequent stock splits, so that splits don't appear as price drops.

    Writes `adjusted_history`, the detected `splits` and a per-symbol `calibration` based on the adjusted returns.
    """
    warehouse = Warehouse(spark, out_dir)
    bars = history.latest_bars(
        read_table(spark, data_dir, "daily_prices"), history.PRICE_COLUMNS
    )
    adjusted = splits.with_adjusted_closes(splits.with_split_ratios(bars))
    columns = (
        *history.BAR_KEY,
        "close_price",
        "split_ratio",
        "adjusted_close",
        "log_returns",
    )
    published = warehouse.publish("adjusted_history", adjusted.select(*columns))
    warehouse.publish(
        "splits",
        published.filter("split_ratio != 1").select(*history.BAR_KEY, "split_ratio"),
    )
    warehouse.publish(
        "calibration",
        calibrate(published.withColumn("close_price", col("adjusted_close"))),
    )
    return published


def column_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = history.RETURN_COLUMNS
) -> DataFrame:
    """Compute per-symbol count, variance, standard deviation and mean for the given daily return `columns`."""
    return describe_columns(daily_returns(spark, data_dir), columns)


def calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simulation inputs (drift, volatility and last close) from each symbol's full history."""
    return calibrate(daily_returns(spark, data_dir)).drop("n_dates")


def rolling_calibration(
    spark: SparkSession, data_dir: str, *, window_rows: int = 60, min_returns: int = 30
) -> DataFrame:
    """Compute drift and volatility as of each date over a trailing window of `window_rows` rows."""
    rolling = with_rolling_calibration(
        daily_returns(spark, data_dir), window_rows, min_returns
    )
    return rolling.select(
        "symbol", "trade_date", "n_returns", "mean", "stddev", "drift"
    )


def ewma_volatility(
    spark: SparkSession, data_dir: str, *, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted volatility for each date that has a return."""
    return weighted_volatility(
        history.collect_return_series(daily_returns(spark, data_dir)), decay
    )


def history_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicates, revisions, invalid prices and gaps that would distort each symbol's calibration."""
    return history.build_quality_report(read_table(spark, data_dir, "daily_prices"))


def symbol_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile companies, prices and portfolios to find unknown symbols and missing downloads."""
    priced_symbols = calibrate(daily_returns(spark, data_dir))
    return listings.coverage(
        read_table(spark, data_dir, "companies"),
        priced_symbols,
        inputs.members(spark, data_dir),
    )


def forecast_coverage(
    spark: SparkSession, data_dir: str, *, days: int = 20, confidence: float = 0.9
) -> DataFrame:
    """Backtest the price model by measuring how often the close at the horizon fell within its prediction interval."""
    return diagnostics.compute_band_coverage(
        with_rolling_calibration(daily_returns(spark, data_dir)), days, confidence
    )


def return_normality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Jarque-Bera test per symbol to check the simulation's assumption that log returns are normal."""
    return diagnostics.compute_jarque_bera(daily_returns(spark, data_dir))


def return_outliers(
    spark: SparkSession, data_dir: str, *, z_limit: float = 5.0
) -> DataFrame:
    """Find outlier returns (splits, bad prices or shocks) by z-score against the preceding 60 rows."""
    return diagnostics.find_outliers(
        with_rolling_calibration(daily_returns(spark, data_dir)), z_limit
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate market-wide quantiles of daily log returns per year, including the tails."""
    return diagnostics.compute_yearly_percentiles(daily_returns(spark, data_dir))
