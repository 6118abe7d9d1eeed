"""Transform raw daily bars into clean price histories and returns.

Bars are first deduplicated by symbol and date. This limits each symbol to one row per calendar day,
however often it was downloaded, which keeps per-symbol windows and arrays bounded in size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    isnotnull,
    lag,
    log1p,
    max_by,
    row_number,
    struct,
    try_divide,
)

from driftline.functions.numeric import finite_or_null
from driftline.operators.versions import latest_per_key

BAR_KEY = ("symbol", "trade_date")
BAR_VERSION_COLUMNS = ("fetched_at", "bar_id")
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
RETURN_COLUMNS = ("close_price", "change", "pct_change", "log_returns")


def date_window(series_key: Sequence[str] = ("symbol",)) -> WindowSpec:
    """Return a window partitioned by `series_key` and ordered by ascending `trade_date`."""
    return Window.partitionBy(*series_key).orderBy("trade_date")


def clean_bars(
    bars: DataFrame, value_columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Select the key, version and value columns, dropping undated bars and setting NaN and infinite prices to null."""
    dated_bars = bars.filter("trade_date IS NOT NULL").select(
        *BAR_KEY, *value_columns, *BAR_VERSION_COLUMNS
    )
    return dated_bars.withColumns(
        {name: finite_or_null(name) for name in value_columns if name in PRICE_COLUMNS}
    )


def latest_bars(
    bars: DataFrame, value_columns: Sequence[str] = BAR_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest clean bar per symbol and date by fetch time, breaking ties by load order."""
    return latest_per_key(clean_bars(bars, value_columns), BAR_KEY, BAR_VERSION_COLUMNS)


def get_closing_prices(bars: DataFrame) -> DataFrame:
    """Return `symbol, trade_date, close_price` for the latest version of each bar, even if its close is null."""
    return latest_bars(bars, ["close_price"]).drop(*BAR_VERSION_COLUMNS)


def with_row_numbers(closes: DataFrame) -> DataFrame:
    """Add `row_no`, a one-based row number per symbol in date order."""
    return closes.withColumn("row_no", row_number().over(date_window()))


def with_quarter(df: DataFrame) -> DataFrame:
    """Add `quarter`, the number of whole calendar quarters from the start of year 0 to `trade_date`."""
    return df.withColumn(
        "quarter", expr("year(trade_date) * 4 + quarter(trade_date) - 1")
    )


def with_returns(
    closes: DataFrame, series_key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add `change`, `pct_change` (a fraction) and `log_returns` relative to the previous row of the series.

    Calendar gaps are ignored and null closes aren't skipped. `change` has the same type as the close;
    both returns are doubles, and null where undefined.
    """
    return with_returns_since(closes, lag("close_price").over(date_window(series_key)))


def with_returns_since(closes: DataFrame, previous_close: Column) -> DataFrame:
    """Add the same columns as `with_returns`, relative to `previous_close`."""
    return (
        closes.withColumn("_previous", previous_close)
        .withColumn("change", expr("close_price - _previous"))
        .withColumn("pct_change", try_divide("change", "_previous"))
        .withColumn("log_returns", log1p("pct_change"))
        .drop("_previous")
    )


def series_endpoint_aggs() -> list[Column]:
    """Return aggregate expressions for a series' `first_row` and `last_row`, each a struct of date and close."""
    return [
        expr(
            f"struct({agg}(trade_date) AS trade_date, {agg}_by(close_price, trade_date) AS close_price) AS {name}"
        )
        for name, agg in (("first_row", "min"), ("last_row", "max"))
    ]


def collect_return_series(returns: DataFrame, min_returns: int = 1) -> DataFrame:
    """Aggregate each symbol's log returns into their moments and date-ordered `dates` and `returns` arrays.

    Symbols with fewer than `min_returns` non-null log returns are dropped.
    """
    return (
        returns.filter("log_returns IS NOT NULL")
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_returns"),
            expr("avg(log_returns) AS mean"),
            expr("var_samp(log_returns) AS variance"),
            expr("sort_array(collect_list(struct(trade_date, log_returns))) AS points"),
        )
        .filter(col("n_returns") >= min_returns)
        .selectExpr(
            "* EXCEPT (points)",
            "points.trade_date AS dates",
            "points.log_returns AS returns",
        )
    )


def build_quality_report(bars: DataFrame) -> DataFrame:
    """Summarize duplicates, revisions, invalid prices and date gaps in each symbol's raw bars."""
    price_columns = ("high_price", "low_price", "close_price")
    daily_stats = (
        bars.withColumns({name: finite_or_null(name) for name in price_columns})
        .groupBy(*BAR_KEY)
        .agg(
            expr("count(*) AS n_versions"),
            expr("min(close_price) < max(close_price) AS revised"),
            max_by(struct(*price_columns), struct(*BAR_VERSION_COLUMNS)).alias("bar"),
        )
        .withColumn("dated", isnotnull("trade_date"))
        .withColumn(
            "gap", datediff("trade_date", lag("trade_date").over(date_window()))
        )
    )
    return daily_stats.groupBy("symbol").agg(
        expr("sum(n_versions) AS n_rows"),
        expr("sum(IF(dated, 0, n_versions)) AS n_undated"),
        expr("count_if(dated) AS n_dates"),
        expr("count_if(dated AND revised) AS n_revised"),
        expr("count_if(dated AND coalesce(bar.close_price <= 0, true)) AS n_bad_close"),
        expr("count_if(dated AND bar.high_price < bar.low_price) AS n_bad_range"),
        expr("max(gap) AS longest_gap"),
        expr("min(trade_date) AS first_date"),
        expr("max(trade_date) AS last_date"),
    )
