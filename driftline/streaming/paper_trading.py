"""Momentum paper trading for all portfolios, driven by daily bars that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from driftline.operators import trading
from driftline.operators.paths import build_historical_paths
from driftline.operators.portfolios import build_historical_tracks, slice_to_period
from driftline.operators.skew import salted_join
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize
from driftline.streaming.closes import CloseLog
from driftline.streaming.live import LiveTable, start

_POSITION_EXPR = """struct(
    symbol, date_from_unix_date(day_no) AS last_date, price AS last_price, mean_pct_change, shares_held, cash, n_days
)"""


def start_accounts_stream(
    bars_df: DataFrame,
    members_df: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Start a stream that maintains each portfolio's open positions and cash in `paper_accounts`.

    An account is updated incrementally if all its new closes are after its last processed date. A late or
    corrected close affects every later trade, so its account is recomputed from the stored history.
    Each account is stored as one row, with null positions if a correction invalidates a member's only close.
    """
    close_log = CloseLog(warehouse, "paper_closes")
    accounts_table = warehouse.table("paper_accounts", ["portfolio_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes_df = close_log.record(batch_df, batch_id)
        if batch_id == 0:
            accounts_table.add(
                _collect_positions_by_portfolio(
                    _recompute_positions(members_df, changes_df)
                ),
                batch_id,
            )
            return
        earliest_changes_df = materialize(_get_earliest_changes(members_df, changes_df))
        stored_df = earliest_changes_df.join(
            accounts_table.read(only=earliest_changes_df.select("portfolio_id")),
            "portfolio_id",
            "left",
        )
        is_in_order = expr("coalesce(oldest > array_max(positions.last_date), false)")
        affected_df = materialize(stored_df.withColumn("in_order", is_in_order))
        members_to_recompute_df = members_df.join(
            affected_df.filter("NOT in_order"), "portfolio_id", "left_semi"
        )
        positions_df = _recompute_positions(
            members_to_recompute_df, close_log.histories(members_to_recompute_df)
        ).unionByName(
            _apply_closes_to_positions(
                affected_df.filter("in_order"), members_df, changes_df
            )
        )
        accounts_table.add(
            affected_df.select("portfolio_id").join(
                _collect_positions_by_portfolio(positions_df), "portfolio_id", "left"
            ),
            batch_id,
        )

    def read_current_positions() -> DataFrame:
        return trading.with_share_counts(
            accounts_table.read()
            .select("portfolio_id", inline("positions"))
            .drop("n_days")
        )

    return LiveTable(
        start(bars_df, process_batch, accounts_table, trigger_interval),
        read_current_positions,
    )


def _get_earliest_changes(members_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the earliest change date (`oldest`) for each portfolio whose date range overlaps the changes."""
    date_ranges_df = changes_df.groupBy("symbol").agg(
        expr("min(trade_date) AS oldest"), expr("max(trade_date) AS newest")
    )
    return (
        salted_join(members_df, date_ranges_df, ["symbol"], "portfolio_id")
        .filter(
            "coalesce(newest >= start_date, true) AND coalesce(oldest <= end_date, true)"
        )
        .groupBy("portfolio_id")
        .agg(expr("min(oldest) AS oldest"))
    )


def _recompute_positions(members_df: DataFrame, closes_df: DataFrame) -> DataFrame:
    return trading.get_open_positions(
        trading.open_accounts(
            build_historical_tracks(members_df, build_historical_paths(closes_df)),
            ["portfolio_id"],
        )
    )


def _apply_closes_to_positions(
    accounts_df: DataFrame, members_df: DataFrame, closes_df: DataFrame
) -> DataFrame:
    """Apply new closes to the stored accounts and return the updated positions."""
    positions_df = accounts_df.select("portfolio_id", inline("positions")).join(
        members_df, ["portfolio_id", "symbol"]
    )
    new_prices_df = slice_to_period(
        salted_join(
            positions_df,
            build_historical_paths(closes_df),
            ["symbol"],
            "portfolio_id",
            "left",
            members_df,
        )
    )
    tracks_df = new_prices_df.withColumns(
        {
            "days": expr("array(unix_date(last_date)) || coalesce(days, array())"),
            "prices": expr("array(last_price) || coalesce(prices, array())"),
        }
    )
    return trading.get_open_positions(
        trading.resume_accounts(tracks_df, ["portfolio_id"])
    )


def _collect_positions_by_portfolio(positions_df: DataFrame) -> DataFrame:
    return positions_df.groupBy("portfolio_id").agg(
        expr(f"collect_list({_POSITION_EXPR}) AS positions")
    )
