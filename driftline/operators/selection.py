"""Walk-forward backtest of selecting symbols by forecast. Each month's ranking uses only earlier prices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    exp,
    expr,
    isnotnull,
    lead,
    lit,
    product,
    struct,
    trunc,
    unix_date,
)

from driftline.operators.simulation import DEFAULT_DAYS
from driftline.operators.skew import rank_within
from driftline.sources.workspace import materialize

N_GROUPS = 5


def rank_symbols_by_month(calibrations: DataFrame) -> DataFrame:
    """Rank symbols per `month_start` by the `drift` at their last close of the previous month, highest first.

    `calibrations` comes from `calibration.with_rolling_calibration`. Each symbol gets its `rank`, its `quintile` and
    the `growth` of its price over the month, which is null if it has no close that month. Months with fewer than
    N_GROUPS symbols are excluded.
    """
    month_ends = materialize(
        calibrations.filter("close_price > 0")
        .groupBy("symbol", trunc("trade_date", "month").alias("month"))
        .agg(
            expr("double(max_by(close_price, trade_date)) AS entry"),
            expr("max_by(drift, trade_date) AS drift"),
        )
    )
    latest_month = month_ends.agg(F.max(unix_date("month"))).first()[0]
    next_month_end = lead(struct("month", "entry")).over(
        Window.partitionBy("symbol").orderBy("month")
    )
    candidates = (
        month_ends.withColumns(
            {"month_start": add_months("month", 1), "following": next_month_end}
        )
        .filter(isnotnull("drift") & (unix_date("month") < lit(latest_month)))
        .selectExpr(
            "month_start",
            "symbol",
            "drift",
            "-round(drift, 9) AS _order",
            "IF(following.month = month_start, following.entry / entry, NULL) AS growth",
        )
    )
    ranked = rank_within(candidates, ["month_start"], ["_order", "symbol"]).filter(
        col("group_size") >= N_GROUPS
    )
    quintile = expr(f"int(1 + {N_GROUPS} * (rank - 1) div group_size)")
    return ranked.withColumn("quintile", quintile).drop("_order", "group_size")


def backtest_quintiles(
    rankings: DataFrame, funds: float, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Return forecast growth over `days` days, realized growth and compounded `funds` per month and quintile."""
    monthly_stats = rankings.groupBy("month_start", "quintile").agg(
        expr("count(*) AS n_symbols"),
        expr("count_if(growth IS NULL) AS n_unpriced"),
        avg(exp((days - 1) * col("drift"))).alias("forecast_growth"),
        expr("avg(coalesce(growth, 1D)) AS realized_growth"),
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("month_start")
    return monthly_stats.withColumn(
        "equity", funds * product("realized_growth").over(cumulative_window)
    )
