"""Stock split detection in unadjusted prices, and back-adjustment of earlier closes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    last,
    least,
    lit,
    log,
    product,
    when,
)

from driftline.operators.history import date_window

MAX_RATIO = 10
TOLERANCE = 0.05


def with_split_ratios(bars: DataFrame) -> DataFrame:
    """Add `split_ratio` to `history.latest_bars`: k for a k-for-1 split, 1 / k for a reverse split, and 1 otherwise.

    A split is an overnight move by a near-integer factor. Only bars whose open and close lie within their low-high
    range are compared, so that a mistyped price isn't detected as a split.
    """
    is_valid_bar = expr(
        "low_price > 0 AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price"
    )
    valid_open, valid_close = (
        when(is_valid_bar, col(name).cast("double"))
        for name in ("open_price", "close_price")
    )
    prev_close = last(valid_close, ignorenulls=True).over(
        date_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    is_split = (col("_whole") >= 2) & (
        F.abs(expr("_move - _whole")) <= TOLERANCE * col("_whole")
    )
    return (
        bars.withColumns({"_opened": valid_open, "_before": prev_close})
        .withColumn("_move", expr("greatest(_opened / _before, _before / _opened)"))
        .withColumn("_whole", F.round(least("_move", lit(MAX_RATIO))))
        .withColumn(
            "split_ratio",
            when(is_split, expr("IF(_opened < _before, _whole, 1 / _whole)")).otherwise(
                1.0
            ),
        )
        .drop("_opened", "_before", "_move", "_whole")
    )


def with_adjusted_closes(bars: DataFrame) -> DataFrame:
    """Add `adjusted_close`, the close adjusted for later splits, and its `log_returns` to rows with a `split_ratio`."""
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("trade_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positive_close = expr("IF(adjusted_close > 0, adjusted_close, NULL)")
    adjustment_factor = coalesce(
        product("split_ratio").over(later_bars_window), lit(1.0)
    )
    adjusted = bars.withColumn("adjusted_close", col("close_price") / adjustment_factor)
    return adjusted.withColumn(
        "log_returns", log(positive_close / lag(positive_close).over(date_window()))
    )
