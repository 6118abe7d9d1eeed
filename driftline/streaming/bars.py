"""Incremental returns, calibration and weekly bars from daily bars that may arrive out of order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, expr, inline, lag, lit

from driftline.operators.calibration import calibrate_quarters, merge_quarters
from driftline.operators.history import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    BAR_VERSION_COLUMNS,
    RETURN_COLUMNS,
    date_window,
    clean_bars,
    series_endpoint_aggs,
    with_returns,
)
from driftline.sources.warehouse import Warehouse
from driftline.streaming.closes import CloseLog
from driftline.streaming.live import LiveTable, start, upsert_aggregates

_QUARTER_KEY = ("symbol", "quarter")


def start_returns_stream(
    bars_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `returns`. A new or corrected close updates its row and the symbol's next row.

    Each batch reads only the quarters it changes. Adjacent rows outside those quarters, regardless of the gap,
    come from `quarter_ends`, which stores the first and last row per symbol and quarter.
    """
    close_log = CloseLog(warehouse, "returns_closes")
    endpoints_table = warehouse.table("quarter_ends", _QUARTER_KEY)
    returns_table = warehouse.table("returns", BAR_KEY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        closes_df = close_log.changed_quarters(batch_df, batch_id)
        endpoints_df = endpoints_table.add(
            closes_df.groupBy(*_QUARTER_KEY).agg(
                *series_endpoint_aggs(), lit(batch_id).alias("batch_no")
            ),
            batch_id,
        )
        boundary_df = (
            endpoints_table.read(only=endpoints_df.select("symbol").distinct())
            .filter(col("batch_no") < batch_id)
            .selectExpr(
                "symbol",
                "inline(array_distinct(array(first_row, last_row)))",
                "false AS is_new",
            )
        )
        combined_df = closes_df.selectExpr(
            *BAR_KEY, "close_price", f"changed_in = {batch_id} AS is_new"
        ).unionByName(boundary_df)
        returns_df = with_returns(combined_df).withColumn(
            "affected", col("is_new") | lag("is_new").over(date_window())
        )
        returns_table.add(
            returns_df.filter("affected").select(*BAR_KEY, *RETURN_COLUMNS), batch_id
        )

    return LiveTable(
        start(bars_df, process_batch, returns_table, trigger_interval),
        returns_table.read,
    )


def start_calibration_stream(
    bars_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that updates `calibration` for symbols whose closes change.

    Each batch recomputes only the quarters it changes and merges them with the stored `quarter_moments`.
    """
    close_log = CloseLog(warehouse, "calibration_closes")
    moments_table = warehouse.table("quarter_moments", _QUARTER_KEY)
    calibration_table = warehouse.table("calibration", ["symbol"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        moments_df = moments_table.add(
            calibrate_quarters(close_log.changed_quarters(batch_df, batch_id)), batch_id
        )
        calibration_table.add(
            merge_quarters(
                moments_table.read(only=moments_df.select("symbol").distinct())
            ),
            batch_id,
        )

    return LiveTable(
        start(bars_df, process_batch, calibration_table, trigger_interval),
        calibration_table.read,
    )


def start_weekly_bars_stream(
    bars_df: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `weekly_bars`. A late or corrected bar updates only its own week."""
    weekly_table = warehouse.table("weekly_bars", ["symbol", "week_start"])

    def merge_weekly_bars(partial_weeks_df: DataFrame) -> DataFrame:
        return weekly_bars(partial_weeks_df.select("symbol", inline("days")))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_aggregates(
            weekly_table, weekly_bars(batch_df), merge_weekly_bars, batch_id
        )

    return LiveTable(
        start(bars_df, process_batch, weekly_table, trigger_interval),
        lambda: weekly_table.read().drop("days"),
    )


def weekly_bars(bars_df: DataFrame) -> DataFrame:
    """Aggregate raw daily bars into weeks starting on Monday, keeping each bar's latest version in `days`.

    A single aggregation selects the latest version per weekday, so repeated downloads are deduplicated map-side
    before the only shuffle.
    """

    def latest_bar_agg(weekday: int) -> Column:
        return expr(f"max(IF(weekday = {weekday}, bar, NULL))")

    weeks_df = (
        clean_bars(bars_df)
        .selectExpr(
            "symbol",
            "date_sub(trade_date, weekday(trade_date)) AS week_start",
            "weekday(trade_date) AS weekday",
            f"struct({', '.join((*BAR_VERSION_COLUMNS, *BAR_VALUE_COLUMNS))}, trade_date) AS bar",
        )
        .groupBy("symbol", "week_start")
        .agg(array_compact(array(*map(latest_bar_agg, range(7)))).alias("days"))
    )
    return weeks_df.selectExpr(
        "symbol",
        "week_start",
        "bigint(size(days)) AS n_days",
        "get(array_compact(days.open_price), 0) AS open_price",
        "array_max(days.high_price) AS high_price",
        "array_min(days.low_price) AS low_price",
        "try_element_at(array_compact(days.close_price), -1) AS close_price",
        "aggregate(days.volume, bigint(NULL), (total, day) -> coalesce(total + day, total, day)) AS volume",
        "days",
    )
