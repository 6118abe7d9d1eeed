"""Reports on trade ledgers, whether just computed by `trading.ledger` or read from storage."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    dense_rank,
    explode,
    expr,
    greatest,
    lead,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from driftline.functions.arrays import array_sum, sorted_percentile
from driftline.functions.numeric import nearest_rank, total_share_count
from driftline.operators.trading import with_profit

BREAK_EVEN_PCT = -1e-6  # a smaller loss than this is floating-point noise
TAIL_PERCENT = 5


def compute_account_totals(
    ledger: DataFrame, account_col: str = "portfolio_id", day: str = "day_no"
) -> DataFrame:
    """Compute each account's symbol, row and trade counts, day range, final cash and profit."""
    totals = ledger.groupBy(account_col).agg(
        expr("int(count_if(is_liquidation)) AS n_symbols"),
        expr("count(*) AS ledger_rows"),
        expr("count_if(quantity != 0) AS n_trades"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        expr("max(funds) AS funds"),
        expr("max_by(remaining_funds, seq) AS final_cash"),
    )
    return with_profit(totals)


def with_positions(ledger: DataFrame, account_col: str = "portfolio_id") -> DataFrame:
    """Add the running `shares_held` per account and symbol, and their `position_value` at each entry's price."""
    shares_held = F.sum("quantity").over(
        _cumulative_window(_member_window(account_col))
    )
    return ledger.withColumn("shares_held", shares_held).withColumn(
        "position_value", expr("shares_held * price")
    )


def compute_member_totals(
    ledger: DataFrame, account_col: str = "portfolio_id"
) -> DataFrame:
    """Aggregate purchases, sales, liquidation proceeds and profit per account and symbol."""
    totals = ledger.groupBy(account_col, "symbol").agg(
        expr("count_if(quantity > 0) AS n_buys"),
        total_share_count(expr("greatest(quantity, 0)")).alias("shares_bought"),
        expr("count_if(quantity < 0 AND NOT is_liquidation) AS n_sales"),
        expr("sum(IF(quantity > 0, market_cost, 0)) AS buy_cost"),
        expr(
            "sum(IF(quantity < 0 AND NOT is_liquidation, market_cost, 0)) AS sale_proceeds"
        ),
        expr("sum(IF(is_liquidation, market_cost, 0)) AS liquidation_proceeds"),
    )
    return totals.withColumn(
        "profit", expr("sale_proceeds + liquidation_proceeds - buy_cost")
    )


def aggregate_order_flow(
    ledger: DataFrame, account_col: str = "portfolio_id"
) -> DataFrame:
    """Aggregate buy and sell volume and value across all accounts, per symbol and day."""
    return ledger.groupBy("symbol", "day_no").agg(
        # An account has one entry per symbol and day, plus an optional liquidation entry.
        expr("count_if(NOT is_liquidation) AS n_portfolios"),
        expr(f"count(DISTINCT IF(quantity != 0, {account_col}, NULL)) AS n_trading"),
        total_share_count(expr("greatest(quantity, 0)")).alias("shares_bought"),
        total_share_count(expr("greatest(-quantity, 0)")).alias("shares_sold"),
        expr("sum(IF(quantity > 0, market_cost, 0)) AS buy_value"),
        expr("sum(IF(quantity < 0, market_cost, 0)) AS sell_value"),
    )


def compute_daily_equity(
    ledger: DataFrame, account_col: str = "portfolio_id"
) -> DataFrame:
    """Compute each account's end-of-day cash, holdings, equity and drawdown.

    Each member's entry is forward-filled until its next one, to cover days without a price.
    """
    day_window = Window.partitionBy(account_col).orderBy("day_no")
    running_window = _cumulative_window(day_window)
    valid_until = coalesce(
        lead("since").over(_member_window(account_col)) - 1,
        F.max("since").over(Window.partitionBy(account_col)),
    )
    return (
        with_positions(
            ledger.filter("NOT is_liquidation").repartition(account_col), account_col
        )
        .withColumn("since", dense_rank().over(day_window))
        .withColumn("until", valid_until)
        .withColumn("nth_day", explode(sequence("since", "until")))
        .groupBy(account_col, "nth_day", "funds")
        .agg(
            expr("max(day_no) AS day_no"),
            expr("max_by(remaining_funds, seq) AS cash"),
            expr("sum(position_value) AS holdings"),
        )
        .withColumn("equity", expr("cash + holdings"))
        .withColumn("peak", greatest("funds", F.max("equity").over(running_window)))
        .selectExpr(
            account_col,
            "day_no",
            "cash",
            "holdings",
            "equity",
            "peak",
            "(peak - equity) / peak AS drawdown",
        )
    )


def get_round_trips(ledger: DataFrame, account_col: str = "portfolio_id") -> DataFrame:
    """Return one row per round trip (consecutive buys of a symbol and the closing sale), numbered by `trip_no`."""
    preceding_window = _member_window(account_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ledger.filter("quantity != 0")
        .withColumn(
            "trip_no",
            (count_if(col("quantity") < 0).over(preceding_window) + 1).cast("int"),
        )
        .groupBy(account_col, "symbol", "trip_no")
        .agg(
            expr("min(day_no) AS entry_day"),
            expr("max(day_no) AS exit_day"),
            expr("count_if(quantity > 0) AS n_buys"),
            total_share_count(expr("greatest(quantity, 0)")).alias("shares"),
            expr("sum(IF(quantity > 0, market_cost, 0)) AS cost"),
            expr("sum(IF(quantity < 0, market_cost, 0)) AS proceeds"),
            expr("bool_or(is_liquidation) AS by_liquidation"),
        )
    )


def compute_loss_risk(trial_results: DataFrame) -> DataFrame:
    """Compute summary and lower-tail statistics of `profit_pct` per portfolio, from one row per portfolio and trial."""
    stats = trial_results.groupBy("portfolio_id").agg(
        expr("avg(profit_pct) AS mean_pct"),
        expr("stddev_samp(profit_pct) AS stddev_pct"),
        count_if(col("profit_pct") < BREAK_EVEN_PCT).alias("n_losses"),
        expr("min(profit_pct) AS worst_pct"),
        expr("sort_array(collect_list(profit_pct)) AS ascending"),
    )
    tail_size = nearest_rank(size("ascending"), TAIL_PERCENT).cast("int")
    # Average the offsets from the minimum so that the mean is exact when all tail values are equal.
    tail_offsets = transform(
        F.slice("ascending", 1, tail_size),
        lambda profit_pct: profit_pct - col("worst_pct"),
    )
    tail_metrics = {
        "p05_pct": sorted_percentile("ascending", TAIL_PERCENT),
        "tail_pct": col("worst_pct") + array_sum(tail_offsets) / tail_size,
    }
    return stats.withColumns(tail_metrics).drop("ascending")


def top_by_mean(risks: DataFrame, n: int) -> DataFrame:
    """Return the top `n` rows of `compute_loss_risk` with `rank_no`, by mean to six decimals, then by lowest id."""
    scored = risks.withColumn("_score", -F.round("mean_pct", 6))
    top_n = scored.orderBy("_score", "portfolio_id").limit(n)
    collected = top_n.agg(
        sort_array(collect_list(struct("_score", *risks.columns))).alias("rows")
    )
    return (
        collected.select(posexplode("rows"))
        .selectExpr("pos + 1 AS rank_no", "col.*")
        .drop("_score")
    )


def _member_window(account_col: str) -> WindowSpec:
    return Window.partitionBy(account_col, "symbol").orderBy("seq")


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, 0)
