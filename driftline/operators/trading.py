"""Signal-driven trading simulation with one cash balance per account.

An account processes its members' prices ordered by day, then by slot. With N members and starting funds F:

* a signal below 0 sells the member's whole position;
* otherwise, if the cash is at most the price, the purchase is rejected;
* otherwise it buys whole shares for F / N if the signal is exactly 0, as on the first day, or for
  cash / N if it is above 0. The F / N case is not capped by the balance, so it can overdraw the account.

After the last day every member is liquidated at its last price, in slot order. Share counts are stored as doubles
to avoid integer overflow; `with_share_counts` casts them to integers for output.

Each purchase depends on the cash left by all earlier trades, so this cannot be expressed as a window function.
Accounts are independent, though: Spark builds one row per account, with size proportional to its symbol count
times its horizon, and each task processes a whole Arrow batch of accounts at once. Accounts of unbounded size are
handled by `driftline.operators.order_rows`.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from driftline.functions.numeric import percent_change, share_count, floor_shares
from driftline.operators.books import (
    ACCOUNT_INPUTS,
    MEMBER_INPUTS,
    TRIAL_INPUTS,
    Books,
    Columns,
    accounts_in_passes,
    trials_in_passes,
)
from driftline.operators.signals import MOMENTUM, outlook, validate_rule

ENTRY_COLUMNS = (
    "price",
    "change",
    "pct_change",
    "mean_pct_change",
    "quantity",
    "market_cost",
    "remaining_funds",
    "outlook",
    "insufficient_funds",
    "is_liquidation",
)
SHARE_COLUMNS = ("quantity", "shares", "shares_held")

_TOTALS_SCHEMA = "n_symbols int, n_trades bigint, n_rejected bigint, final_cash double"


def open_accounts(
    tracks: DataFrame, key_cols: Sequence[str], labels: Sequence[str] = ()
) -> DataFrame:
    """Group tracks by `key_cols` into one row per account, with its `funds` and its `members` in slot order.

    `labels` lists additional track columns to pass through to the ledger rows.
    """
    member = struct("slot", "symbol", *labels, "days", "prices")
    return tracks.groupBy(*key_cols, "funds").agg(
        sort_array(collect_list(member)).alias("members")
    )


def resume_accounts(tracks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Build accounts like `open_accounts`, resuming from the state returned by `get_open_positions`.

    Each track must include its position columns and start with the last traded observation.
    """
    opening_state = struct("n_days", "mean_pct_change", "shares_held", "cash")
    return open_accounts(
        tracks.withColumn("opening", opening_state), key_cols, labels=["opening"]
    )


def open_single_path_accounts(paths: DataFrame, funds: float) -> DataFrame:
    """Build one account per packed path, with that path as its only member."""
    members_expr = "array(struct(0 AS slot, days, prices)) AS members"
    return (
        paths.selectExpr("*", members_expr)
        .withColumn("funds", lit(float(funds)))
        .drop("days", "prices")
    )


def ledger(accounts: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Return each account's entries, numbered by `seq`: one per member and day, then one liquidation per member."""
    output_ddl = (
        "seq int, day_no int, price double, change double, pct_change double, mean_pct_change double, "
        "quantity double, remaining_funds double, insufficient_funds boolean, is_liquidation boolean"
    )
    return with_entry_columns(
        _trade_accounts(
            accounts,
            rule,
            Books.entries,
            _get_member_label_fields(accounts),
            output_ddl,
        )
    )


def with_entry_columns(filled_orders: DataFrame) -> DataFrame:
    """Add the `market_cost` and the `outlook` of each filled order."""
    return filled_orders.withColumns(
        {
            "market_cost": expr("abs(quantity) * price"),
            "outlook": when(col("is_liquidation"), "SELL").otherwise(outlook()),
        }
    )


def with_share_counts(df: DataFrame) -> DataFrame:
    """Cast the SHARE_COLUMNS of a final result to bigint; counts that overflow 64 bits become null."""
    return df.withColumns(
        {name: share_count(col(name)) for name in SHARE_COLUMNS if name in df.columns}
    )


def results(accounts: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Return one row of totals per account, aggregated within the task without emitting ledger rows."""
    return with_profit(
        _trade_accounts(accounts, rule, Books.totals, [], _TOTALS_SCHEMA)
    )


def compute_trial_results(blocks: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Compute `results` per trial. Each track lists the `trials` it belongs to within its portfolio's `block`.

    A block can hold thousands of paths. They are passed to Python as sorted rows of one path each, so that Spark's
    row limit per Arrow batch also bounds the batch's memory size.
    """
    block_cols = ["portfolio_id", "block", "funds"]
    starts_block = (
        row_number().over(Window.partitionBy(*block_cols).orderBy("slot", "symbol"))
        == 1
    )
    tracks = (
        blocks.withColumn("starts_block", starts_block)
        .sortWithinPartitions(*block_cols, "slot", "symbol")
        .select("portfolio_id", "funds", *TRIAL_INPUTS)
    )
    return with_profit(
        _trade_accounts(
            tracks,
            rule,
            Books.totals,
            [],
            f"trial int, {_TOTALS_SCHEMA}",
            trials_in_passes,
            TRIAL_INPUTS,
        )
    )


def get_open_positions(accounts: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Return each member's state just before liquidation: last observation, shares held and account cash."""
    output_ddl = "n_days bigint, day_no int, price double, mean_pct_change double, shares_held double, cash double"
    return _trade_accounts(
        accounts, rule, Books.positions, _get_member_label_fields(accounts), output_ddl
    )


def buy_and_hold(accounts: DataFrame) -> DataFrame:
    """Compute the result of investing F / N in each member on its first day and selling on its last."""

    def build_holding(member: Column) -> Column:
        first_price = member["prices"][0]
        last_price = element_at(member["prices"], -1)
        shares = floor_shares(col("funds") / size("members") / first_price)
        return struct(shares.alias("shares"), (last_price - first_price).alias("gain"))

    total_exprs = {
        "n_trades": expr("2L * size(filter(holdings, h -> h.shares > 0))"),
        "final_cash": expr(
            "aggregate(holdings, funds, (cash, h) -> cash + h.shares * h.gain)"
        ),
    }
    totals = accounts.withColumn(
        "holdings", transform("members", build_holding)
    ).withColumns(total_exprs)
    return with_profit(totals.drop("members", "holdings"))


def with_profit(totals: DataFrame) -> DataFrame:
    """Add `profit_pct`, the percent change from `funds` to `final_cash`."""
    return totals.withColumn(
        "profit_pct", percent_change(col("funds"), col("final_cash"))
    )


def _get_member_label_fields(accounts: DataFrame) -> list[StructField]:
    return [
        field
        for field in accounts.schema["members"].dataType.elementType
        if field.name not in MEMBER_INPUTS
    ]


def _trade_accounts(
    accounts: DataFrame,
    rule: str,
    build_output: Callable[[Books], Columns],
    member_label_fields: list[StructField],
    output_ddl: str,
    rebatch: Callable[
        [Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]
    ] = accounts_in_passes,
    input_cols: Sequence[str] = ACCOUNT_INPUTS,
) -> DataFrame:
    """Trade all accounts. `build_output` returns account labels, then member labels, then the `output_ddl` columns."""
    validate_rule(rule)

    def trade_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(build_output(Books(batch, rule)))

    labels = [field for field in accounts.schema if field.name not in input_cols]
    return accounts.mapInArrow(
        trade_partition,
        StructType([*labels, *member_label_fields, *StructType.fromDDL(output_ddl)]),
    )
