"""The trading rule of `driftline.operators.trading`, vectorized across accounts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from driftline.functions.ragged import list_parent_indices


class Orders(NamedTuple):
    """Parallel arrays with one element per order. Each account's orders are contiguous and chronological."""

    member: np.ndarray
    price: np.ndarray
    signal: np.ndarray
    is_liquidation: np.ndarray


class Fills(NamedTuple):
    """Parallel arrays with one element per order.

    Quantities are whole numbers stored as doubles to avoid integer overflow at very small prices.
    """

    quantity: np.ndarray
    remaining_funds: np.ndarray
    insufficient_funds: np.ndarray


def fill_orders(
    orders: Orders,
    offsets: np.ndarray,
    funds: np.ndarray,
    n_symbols: np.ndarray,
    cash: np.ndarray,
    shares: np.ndarray,
    deposits: np.ndarray | None = None,
) -> Fills:
    """Execute orders from the opening `cash` balances, updating each member's position in `shares` in place.

    `deposits` are credited just before the corresponding order. Step k processes the k-th order of every account.
    Accounts are sorted by descending order count and orders are arranged by step, so each step operates on
    contiguous slices and only the positions need a gather.
    """
    account_sort_indices = np.argsort(-np.diff(offsets), kind="stable")
    account_indices = list_parent_indices(offsets)
    step_indices = np.arange(len(account_indices)) - offsets[account_indices]
    step_offsets = np.append(0, np.bincount(step_indices).cumsum())
    permutation = (
        step_offsets[step_indices] + np.argsort(account_sort_indices)[account_indices]
    )

    def reorder_by_step(values: np.ndarray) -> np.ndarray:
        reordered = np.empty_like(values)
        reordered[permutation] = values
        return reordered

    is_sell = orders.is_liquidation | (orders.signal < 0)
    members, prices, sell_mask, neutral_mask = map(
        reorder_by_step, (orders.member, orders.price, is_sell, orders.signal == 0)
    )
    step_deposits = None if deposits is None else reorder_by_step(deposits)
    cash, funds, n_symbols = (
        values[account_sort_indices].astype(np.float64)
        for values in (cash, funds, n_symbols)
    )
    quantities = np.empty(len(permutation))
    balances = np.empty(len(permutation))
    for start, end in pairwise(step_offsets.tolist()):
        if end - start < len(cash):
            cash, funds, n_symbols = (
                cash[: end - start],
                funds[: end - start],
                n_symbols[: end - start],
            )
        if step_deposits is not None:
            cash = cash + step_deposits[start:end]
        member = members[start:end]
        price = prices[start:end]
        held_shares = shares[member]
        buy_quantity = np.floor(
            np.where(neutral_mask[start:end], funds, cash) / n_symbols / price
        )
        buy_quantity[cash <= price] = 0
        quantities[start:end] = quantity = np.where(
            sell_mask[start:end], -held_shares, buy_quantity
        )
        balances[start:end] = cash = cash - quantity * price
        shares[member] = held_shares + quantity

    quantities, balances = (
        quantities[permutation] + 0.0,
        balances[permutation],
    )  # + 0.0 normalizes -0.0 from zero-share sales
    return Fills(
        quantities, balances, ~is_sell & (quantities == 0) & (balances <= orders.price)
    )
