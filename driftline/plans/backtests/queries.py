"""Backtests of the `portfolios` table, using the input scenario paths unless a job states otherwise.

A portfolio is traded only if all of its symbols have prices. See `driftline.operators.signals` and
`driftline.operators.trading` for the momentum rule.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, date_from_unix_date, explode, expr, lit

from driftline.functions.draws import DEFAULT_SEED
from driftline.functions.symbols import parse_symbol_list
from driftline.operators import (
    exits,
    ledgers,
    matrices,
    order_rows,
    picks,
    portfolios,
    signals,
    trading,
)
from driftline.operators.paths import pack_valid_paths, build_historical_paths
from driftline.operators.simulation import DEFAULT_DAYS, DEFAULT_PATHS
from driftline.plans import inputs
from driftline.sources.catalog import read_sheets, read_table
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize

DEFAULT_FUNDS = 10_000.0
DEFAULT_TRIALS = 100

_ORDER_COLUMNS = (
    "portfolio_id",
    "seq",
    "day_no",
    "symbol",
    "price",
    "quantity",
    "market_cost",
    "remaining_funds",
)


def portfolio_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each funded portfolio's raw symbol list into normalized members, numbered in trading order."""
    return inputs.members(spark, data_dir).select(
        "portfolio_id", "symbol", "slot", "n_symbols", "funds"
    )


def random_portfolios(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 3,
    funds: float = DEFAULT_FUNDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one candidate portfolio per forecastable symbol, each with `size` random forecastable symbols."""
    candidates = portfolios.sample_candidates(
        inputs.load_models(spark, data_dir), size, seed
    )
    return candidates.withColumn("funds", lit(float(funds)))


def pick_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 10,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Uniformly sample one path per symbol for each trial of a portfolio.

    Writes `left_out_portfolios`, listing each excluded portfolio and its symbols that have no path.
    """
    members = inputs.members(spark, data_dir)
    numbered_paths = picks.number_paths(_load_held_paths(spark, data_dir))
    unmatched_portfolios = portfolios.find_unmatched_portfolios(
        members, picks.count_paths(numbered_paths)
    )
    Warehouse(spark, out_dir).publish("left_out_portfolios", unmatched_portfolios)
    return picks.pick(members, numbered_paths, trials, seed).select(
        "portfolio_id", "trial", "symbol", "n_paths", "path_id"
    )


def momentum_signals(
    spark: SparkSession, data_dir: str, *, rule: str = signals.MOMENTUM
) -> DataFrame:
    """Compute the daily changes, signal and BUY or SELL outlook along each member's sampled path."""
    observations = signals.observations(_build_tracks(spark, data_dir), rule)
    return observations.select(
        "portfolio_id",
        "symbol",
        "day_no",
        "path_id",
        *signals.Signals._fields,
        "outlook",
    )


def last_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's final observation, with its liquidation price and last outlook."""
    observations = signals.get_last_observations(_build_tracks(spark, data_dir))
    return observations.select(
        "portfolio_id",
        "symbol",
        "day_no",
        "n_days",
        "price",
        "mean_pct_change",
        "outlook",
    )


def backtest_ledger(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Trade each portfolio using the momentum rule, then liquidate it. Writes the full `ledger`."""
    entries = _build_ledger_entries(spark, data_dir).select(
        "portfolio_id", "seq", "day_no", "symbol", *trading.ENTRY_COLUMNS
    )
    return Warehouse(spark, out_dir).publish("ledger", entries, file_format)


def buy_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all buy orders triggered by the rule, including those for zero shares."""
    return (
        _build_ledger_entries(spark, data_dir)
        .filter("outlook = 'BUY'")
        .select(*_ORDER_COLUMNS, "insufficient_funds")
    )


def sell_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sell orders triggered by a negative signal. Each sells the whole position, which may be empty."""
    return (
        _build_ledger_entries(spark, data_dir)
        .filter("outlook = 'SELL' AND NOT is_liquidation")
        .select(*_ORDER_COLUMNS)
    )


def liquidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's liquidation order, filled at its last price."""
    return (
        _build_ledger_entries(spark, data_dir)
        .filter("is_liquidation")
        .select(*_ORDER_COLUMNS)
    )


def rejected_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buy orders rejected because the cash was at most the price of one share."""
    rejected = _build_ledger(spark, data_dir).filter("insufficient_funds")
    return rejected.select(
        "portfolio_id", "seq", "day_no", "symbol", "price", "remaining_funds"
    )


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's shares held and position value after each ledger entry."""
    entries = trading.with_share_counts(
        ledgers.with_positions(_build_ledger(spark, data_dir))
    )
    return entries.select(
        "portfolio_id",
        "seq",
        "day_no",
        "symbol",
        "quantity",
        "shares_held",
        "position_value",
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each member's buys, sells, liquidation and contribution to portfolio profit."""
    return ledgers.compute_member_totals(_build_ledger(spark, data_dir))


def symbol_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys and sells across all portfolios by symbol and forecast day."""
    return ledgers.aggregate_order_flow(_build_ledger(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's end-of-day equity and drawdown from its running peak."""
    return ledgers.compute_daily_equity(_build_ledger(spark, data_dir))


def round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trades, each from the opening purchase to the sale of the whole position."""
    return ledgers.get_round_trips(_build_ledger(spark, data_dir))


def portfolio_pnl(
    spark: SparkSession, data_dir: str, *, rule: str = signals.MOMENTUM
) -> DataFrame:
    """Return each portfolio's starting funds, final cash and percent change."""
    results = trading.results(_accounts(spark, data_dir), rule)
    return results.select(
        "portfolio_id", "n_symbols", "funds", "final_cash", "profit_pct"
    )


def strategy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the momentum, true running mean and buy-and-hold strategies on the same paths."""
    accounts = materialize(_accounts(spark, data_dir))
    results = {rule: trading.results(accounts, rule) for rule in signals.SIGNAL_RULES}
    results["buy_and_hold"] = trading.buy_and_hold(accounts)
    labelled_results = (
        df.select(
            "portfolio_id",
            lit(strategy).alias("strategy"),
            "n_trades",
            "final_cash",
            "profit_pct",
        )
        for strategy, df in results.items()
    )
    return reduce(DataFrame.unionByName, labelled_results)


def funds_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    amounts: Sequence[int] = (100, 1_000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """Backtest each portfolio with each of the starting `amounts`. Returns vary as only whole shares are bought."""
    accounts = _accounts(spark, data_dir).withColumn(
        "funds", explode(lit(list(amounts)).cast("array<bigint>"))
    )
    return trading.results(accounts).drop("n_symbols")


def contribution_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the momentum backtest with scheduled cash `contributions`, which are excluded from profit."""
    tracks = materialize(_build_tracks(spark, data_dir))
    results = order_rows.backtest_with_contributions(
        tracks, read_table(spark, data_dir, "contributions")
    )
    return results.selectExpr(
        "portfolio_id",
        "n_payments",
        "funds",
        "paid_in",
        "final_cash",
        "final_cash - funds - paid_in AS profit",
    )


def exit_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_level: float = 0.95,
    plateau_days: int = 5,
) -> DataFrame:
    """Buy each member once and hold it until a stop-loss or plateau exit is triggered."""
    rule = exits.ExitRule(stop_level, plateau_days)
    return trading.with_share_counts(
        exits.hold_until_exit(
            _build_tracks(spark, data_dir), exits.equal_allocation(), rule
        )
    ).select(
        "portfolio_id",
        "symbol",
        "shares",
        "entry_price",
        "exit_reason",
        "exit_day",
        "exit_price",
        "profit",
    )


def random_reinvestment_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    stop_level: float = 0.95,
    plateau_days: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest reinvesting the proceeds of each stop-loss or plateau exit in a randomly chosen symbol."""
    members = inputs.members(spark, data_dir)
    paths = inputs.scenario_paths(spark, data_dir)
    legs = exits.reinvest_at_random(
        members, paths, exits.ExitRule(stop_level, plateau_days), seed
    )
    return trading.with_share_counts(legs)


def strategy_loss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = DEFAULT_TRIALS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each portfolio's loss risk under the momentum rule from `trials` backtests on sampled paths."""
    blocks = picks.build_trial_blocks(
        inputs.members(spark, data_dir), _load_held_paths(spark, data_dir), trials, seed
    )
    return ledgers.compute_loss_risk(trading.compute_trial_results(blocks))


def best_portfolios(
    spark: SparkSession, data_dir: str, *, count: int = 10, trials: int = DEFAULT_TRIALS
) -> DataFrame:
    """Return the top `count` portfolios by mean return over repeated backtests."""
    top_results = ledgers.top_by_mean(
        strategy_loss_risk(spark, data_dir, trials=trials), count
    )
    symbols = array_join(parse_symbol_list("symbols"), ",").alias("symbols")
    top_portfolios = read_table(spark, data_dir, "portfolios").join(
        top_results, "portfolio_id"
    )
    return top_portfolios.select(
        "rank_no", "portfolio_id", symbols, "mean_pct", "p05_pct"
    )


def every_path_backtest(
    spark: SparkSession, data_dir: str, *, funds: float = DEFAULT_FUNDS
) -> DataFrame:
    """Backtest each path independently and aggregate by symbol to show which symbols suit the momentum rule."""
    results = trading.results(
        trading.open_single_path_accounts(inputs.scenario_paths(spark, data_dir), funds)
    )
    return results.groupBy("symbol").agg(
        expr("count(*) AS n_paths"),
        expr("sum(n_trades) AS n_trades"),
        expr("avg(final_cash) AS mean_cash"),
        expr("min(final_cash) AS min_cash"),
        expr("max(final_cash) AS max_cash"),
    )


def sheet_backtest(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Backtest each portfolio on externally generated paths, sampling one `scenario_sheets` column per symbol."""
    cells = matrices.unpivot_sheets(read_sheets(spark, data_dir)).withColumnRenamed(
        "path_no", "column_no"
    )
    paths = pack_valid_paths(cells, ["sheet_id", "column_no"])
    tracks = picks.sample_tracks(inputs.members(spark, data_dir), paths, seed=seed)
    results = trading.results(trading.open_accounts(tracks, ["portfolio_id"]))
    return results.select(
        "portfolio_id", "n_symbols", "n_trades", "funds", "final_cash", "profit_pct"
    )


def portfolio_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Compute portfolio profit from `daily_prices`: calibrate, simulate, sample a path per symbol and trade.

    Writes `ledger`, and `left_out_portfolios` with the symbols that can't be forecast.
    """
    warehouse = Warehouse(spark, out_dir)
    members = inputs.members(spark, data_dir)
    models = materialize(inputs.load_models(spark, data_dir, held=True))
    warehouse.publish(
        "left_out_portfolios", portfolios.find_unmatched_portfolios(members, models)
    )
    tracks = picks.simulate_tracks(members, models, days, paths, seed)
    ledger = warehouse.publish(
        "ledger", trading.ledger(trading.open_accounts(tracks, ["portfolio_id"]))
    )
    totals = ledgers.compute_account_totals(ledger)
    return totals.select(
        "portfolio_id", "n_symbols", "n_trades", "funds", "final_cash", "profit_pct"
    )


def historical_backtest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Backtest the momentum rule on historical closes over each portfolio's date range. Writes the full `ledger`."""
    tracks = portfolios.build_historical_tracks(
        inputs.members(spark, data_dir), _load_held_history(spark, data_dir)
    )
    entries = trading.ledger(trading.open_accounts(tracks, ["portfolio_id"]))
    dated_entries = entries.withColumn(
        "day_no", date_from_unix_date("day_no")
    ).withColumnRenamed("day_no", "trade_date")
    totals = ledgers.compute_account_totals(
        Warehouse(spark, out_dir).publish("ledger", dated_entries), day="trade_date"
    )
    date_range_exprs = ("first_day AS first_date", "last_day AS last_date")
    return totals.selectExpr(
        "portfolio_id",
        *date_range_exprs,
        "n_trades",
        "funds",
        "final_cash",
        "profit_pct",
    )


def period_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's buy-and-hold gain over its portfolio's date range."""
    gains = portfolios.compute_holding_period_gains(
        inputs.members(spark, data_dir), _load_held_history(spark, data_dir)
    )
    return trading.with_share_counts(gains)


def _load_held_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_historical_paths(inputs.load_closes(spark, data_dir, held=True))


def _load_held_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.scenario_paths(spark, data_dir, held=True)


def _build_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return picks.sample_tracks(
        inputs.members(spark, data_dir), _load_held_paths(spark, data_dir)
    )


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.open_accounts(_build_tracks(spark, data_dir), ["portfolio_id"])


def _build_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.ledger(_accounts(spark, data_dir))


def _build_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return trading.with_share_counts(_build_ledger(spark, data_dir))
