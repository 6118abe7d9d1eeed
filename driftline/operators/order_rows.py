"""Row-based trading for accounts that may have too many days or payments to fit in a single row.

Each order is a row, so Spark can sort them by account and spill as needed. A task fills each Arrow batch using the
rule in `driftline.operators.trading`, and carries the last account's cash and positions over to the next batch.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr
from pyspark.sql.types import StructType

from driftline.functions.numeric import is_positive_amount
from driftline.functions.ragged import list_parent_indices
from driftline.operators.fills import Fills, Orders, fill_orders
from driftline.operators.signals import observations
from driftline.operators.skew import salted_join, repartition_for_compute
from driftline.operators.trading import with_entry_columns

_FILL_SCHEMA = (
    "seq bigint, quantity double, remaining_funds double, insufficient_funds boolean"
)


class _AccountState(NamedTuple):
    name: int
    n_orders: int
    cash: float
    shares: np.ndarray


def build_ledger_from_rows(observations_df: DataFrame, account_col: str) -> DataFrame:
    """Build a ledger like `trading.ledger`, from one row per member and day.

    The input needs `account_col`, `funds`, `n_symbols`, `slot`, `day_no`, the member's `last_day` and signal columns.
    """
    return with_entry_columns(
        _fill_in_order(
            _with_liquidations(observations_df), account_col, ["day_no", "slot"]
        )
    )


def backtest_with_contributions(
    tracks: DataFrame, contributions: DataFrame
) -> DataFrame:
    """Backtest each portfolio with its contributions, returning `funds`, `n_payments`, `paid_in` and `final_cash`.

    Payments are deduplicated and filtered to positive amounts from day 1 to the account's last day. They are applied
    sequentially, by day and then by id, before the first trade on or after their day.
    """
    tracks = tracks.withColumn("last_day", element_at("days", -1))
    account_cols = ["portfolio_id", "funds", "n_symbols"]
    horizons = tracks.groupBy(account_cols).agg(F.max("last_day").alias("last_day"))
    valid_payments = contributions.filter(
        is_positive_amount("amount") & (col("day_no") >= 1)
    )
    payments = (
        salted_join(
            valid_payments.distinct(),
            horizons,
            ["portfolio_id"],
            "contribution_id",
            demand=valid_payments,
        )
        .filter("day_no <= last_day")
        .selectExpr(
            *account_cols,
            "day_no",
            "contribution_id",
            "amount AS deposit",
            "false AS is_liquidation"
        )
    )
    trades = _with_liquidations(observations(tracks))
    trades = trades.select(
        *account_cols, "day_no", "slot", "price", "mean_pct_change", "is_liquidation"
    )
    orders = trades.unionByName(payments, allowMissingColumns=True)
    return (
        _fill_in_order(orders, "portfolio_id", ["day_no", "slot", "contribution_id"])
        .groupBy("portfolio_id", "funds")
        .agg(
            expr("count(deposit) AS n_payments"),
            expr("coalesce(sum(deposit), 0D) AS paid_in"),
            expr("max_by(remaining_funds, seq) AS final_cash"),
        )
    )


def _with_liquidations(observations_df: DataFrame) -> DataFrame:
    liquidation_flags = expr(
        "explode(IF(day_no = last_day, array(false, true), array(false)))"
    )
    return observations_df.withColumn("is_liquidation", liquidation_flags).drop(
        "last_day"
    )


def _fill_in_order(
    orders: DataFrame, account_col: str, sort_cols: Sequence[str]
) -> DataFrame:
    """Fill orders sequentially, adding the `_FILL_SCHEMA` columns. A row with no `slot` only credits its `deposit`."""

    def fill_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            fill_columns, state = _fill_batch(
                batch, batch[account_col].to_numpy(), state
            )
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns)) | fill_columns
            )

    liquidation_sort_key = expr("IF(is_liquidation, slot, -1)")
    sorted_orders = repartition_for_compute(orders, account_col).sortWithinPartitions(
        account_col, liquidation_sort_key, *sort_cols
    )
    return sorted_orders.mapInArrow(
        fill_partition, StructType([*orders.schema, *StructType.fromDDL(_FILL_SCHEMA)])
    )


def _fill_batch(
    batch: pa.RecordBatch, account_ids: np.ndarray, state: _AccountState | None
) -> tuple[dict[str, np.ndarray], _AccountState]:
    starts = np.flatnonzero(np.append(True, account_ids[1:] != account_ids[:-1]))
    offsets = np.append(starts, len(account_ids))
    funds, n_symbols = (
        batch[name].to_numpy()[starts] for name in ("funds", "n_symbols")
    )
    # A payment is recorded as a sale of an extra placeholder member that never holds shares.
    member_offsets = np.append(0, np.cumsum(n_symbols + 1))
    cash = funds.copy()
    shares = np.zeros(member_offsets[-1])
    n_prior_orders = np.zeros(len(starts), np.int64)
    if state and state.name == account_ids[0]:
        n_prior_orders[0], cash[0], shares[: member_offsets[1]] = (
            state.n_orders,
            state.cash,
            state.shares,
        )

    account_indices = list_parent_indices(offsets)
    deposits = (
        batch["deposit"].fill_null(0).to_numpy()
        if "deposit" in batch.column_names
        else None
    )
    if batch["slot"].null_count == len(batch):
        # Every account ends with a liquidation, so a payments-only batch belongs to a single account.
        fills = Fills(
            np.zeros(len(batch)),
            np.append(cash, deposits).cumsum()[1:],
            np.zeros(len(batch), bool),
        )
    else:
        orders = Orders(
            member_offsets[account_indices]
            + batch["slot"].fill_null(-1).to_numpy()
            + 1,
            batch["price"].fill_null(1).to_numpy(),
            batch["mean_pct_change"].fill_null(-1).to_numpy(),
            batch["is_liquidation"].to_numpy(zero_copy_only=False),
        )
        fills = fill_orders(orders, offsets, funds, n_symbols, cash, shares, deposits)

    seq = np.arange(1, len(batch) + 1) + (n_prior_orders - starts)[account_indices]
    next_state = _AccountState(
        account_ids[-1],
        seq[-1],
        fills.remaining_funds[-1],
        shares[member_offsets[-2] :],
    )
    return {"seq": seq, **fills._asdict()}, next_state
