"""Executor-side trading simulation over Arrow batches of accounts; see `driftline.operators.trading` for the rule."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from driftline.functions.ragged import list_offsets, list_values, list_parent_indices
from driftline.operators.fills import Orders, fill_orders
from driftline.operators.signals import compute_path_signals

Columns = dict[str, pa.Array | np.ndarray]

# Account and member fields consumed by the simulation. All other fields are passed through as labels.
ACCOUNT_INPUTS = ("members",)
MEMBER_INPUTS = ("days", "prices", "opening")
TRIAL_INPUTS = ("starts_block", "trials", "days", "prices")

PRICES_PER_PASS = 100_000  # a chunk of this size uses about 20 MB in each of an executor's Python workers

_DAY_BITS = 34  # fits any 32-bit day, plus the liquidation sentinel that sorts last
_LIQUIDATION_DAY = 2**32


class Books:
    """Simulates trading for a batch of accounts and stores their ledger entries in flat arrays."""

    def __init__(self, accounts: pa.RecordBatch, rule: str) -> None:
        members = pa.RecordBatch.from_struct_array(accounts["members"].flatten())
        member_offsets = list_offsets(accounts["members"])
        price_offsets = list_offsets(members["prices"])
        self._accounts, self._members = accounts, members
        self._n_symbols = np.diff(member_offsets)
        self._n_days = np.diff(price_offsets)
        self._day = list_values(members["days"])

        funds = accounts["funds"].to_numpy().astype(np.float64)
        pending_idx = np.arange(len(self._day))
        if "opening" in members.column_names:
            n_days, signal, shares, cash = (
                field.to_numpy() for field in members["opening"].flatten()
            )
            self._signals = compute_path_signals(
                members["prices"], rule, n_days, signal
            )
            self._n_days += n_days - 1
            pending_idx = np.delete(pending_idx, price_offsets[:-1])
            cash = cash[member_offsets[:-1]]
            shares = shares.copy()
        else:
            self._signals = compute_path_signals(members["prices"], rule)
            shares, cash = np.zeros(members.num_rows), funds

        self._put_in_order(pending_idx, member_offsets, price_offsets)
        price = self._signals.price[self._observation]
        signal = self._signals.mean_pct_change[self._observation]
        orders = Orders(self._member, price, signal, self._is_liquidation)
        self._quantity, self._cash, self._rejected = fill_orders(
            orders, self._offsets, funds, self._n_symbols, cash, shares
        )
        self._opening_cash = cash

    def entries(self) -> Columns:
        """Return one row per ledger entry."""
        return {
            **_take_label_columns(self._accounts, self._account),
            **_take_label_columns(self._members, self._member),
            "seq": (
                np.arange(1, len(self._account) + 1) - self._offsets[self._account]
            ).astype(np.int32),
            "day_no": self._day[self._observation],
            **{
                name: values[self._observation]
                for name, values in self._signals._asdict().items()
            },
            "quantity": self._quantity,
            "remaining_funds": self._cash,
            "insufficient_funds": self._rejected,
            "is_liquidation": self._is_liquidation,
        }

    def totals(self) -> Columns:
        """Return one summary row per account."""
        return {
            **_take_label_columns(self._accounts, np.arange(self._accounts.num_rows)),
            "n_symbols": self._n_symbols.astype(np.int32),
            "n_trades": np.add.reduceat(
                self._quantity != 0, self._offsets[:-1], dtype=np.int64
            ),
            "n_rejected": np.add.reduceat(
                self._rejected, self._offsets[:-1], dtype=np.int64
            ),
            "final_cash": self._cash[self._offsets[1:] - 1],
        }

    def positions(self) -> Columns:
        """Return each member's position just before liquidation."""
        account_idx = self._account[self._is_liquidation]
        last_idx = self._observation[self._is_liquidation]
        liquidation_starts = self._offsets[1:] - self._n_symbols
        return {
            **_take_label_columns(self._accounts, account_idx),
            **_take_label_columns(self._members, self._member[self._is_liquidation]),
            "n_days": self._n_days,
            "day_no": self._day[last_idx],
            "price": self._signals.price[last_idx],
            "mean_pct_change": self._signals.mean_pct_change[last_idx],
            "shares_held": np.abs(self._quantity[self._is_liquidation]),
            "cash": np.where(
                liquidation_starts > self._offsets[:-1],
                self._cash[liquidation_starts - 1],
                self._opening_cash,
            )[account_idx],
        }

    def _put_in_order(
        self,
        pending_idx: np.ndarray,
        member_offsets: np.ndarray,
        price_offsets: np.ndarray,
    ) -> None:
        """Sort ledger entries by account and day, and store their account, member and observation indices."""
        observation_idx = np.concatenate((pending_idx, price_offsets[1:] - 1))
        member_idx = list_parent_indices(price_offsets)[observation_idx]
        account_idx = list_parent_indices(member_offsets)[member_idx]
        day = np.concatenate(
            (self._day[pending_idx], np.full(self._members.num_rows, _LIQUIDATION_DAY))
        )
        sort_keys = (account_idx << _DAY_BITS) + day
        order = np.argsort(
            sort_keys, kind="stable"
        )  # a stable sort keeps members in slot order within a day
        self._account, self._member, self._observation = (
            account_idx[order],
            member_idx[order],
            observation_idx[order],
        )
        self._offsets = np.searchsorted(self._account, np.arange(len(member_offsets)))
        self._is_liquidation = order >= len(pending_idx)


def in_passes(accounts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch of accounts into chunks of roughly `PRICES_PER_PASS` prices."""
    price_offsets = list_offsets(accounts["members"].flatten().field("prices"))
    for account_idx in _group_accounts_by_length(
        np.diff(price_offsets[list_offsets(accounts["members"])])
    ):
        yield accounts.take(account_idx)


def accounts_in_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split every batch of a partition into chunks using `in_passes`."""
    return chain.from_iterable(map(in_passes, batches))


def trials_in_passes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Group each block's price paths into one account per listed `trial`, then chunk like `accounts_in_passes`.

    A block's rows must be contiguous and in slot order, with `starts_block` set on the first.
    """
    for batch in _align_batches_to_blocks(batches):
        path_idx = list_parent_indices(list_offsets(batch["trials"]))
        trial = list_values(batch["trials"])
        block = np.cumsum(batch["starts_block"].to_numpy(zero_copy_only=False))[
            path_idx
        ]
        order = np.lexsort((path_idx, trial, block))
        path_idx = path_idx[order]
        trial = trial[order]
        block = block[order]
        starts = np.flatnonzero(
            (np.diff(block, prepend=-1) != 0) | (np.diff(trial, prepend=0) != 0)
        )
        accounts = pa.ListArray.from_arrays(np.append(starts, len(path_idx)), path_idx)

        labels = batch.drop_columns(TRIAL_INPUTS)
        paths = batch.select(["days", "prices"]).to_struct_array()
        for account_idx in _group_accounts_by_length(
            np.add.reduceat(np.diff(list_offsets(batch["prices"]))[path_idx], starts)
        ):
            chunk = accounts.take(account_idx)
            first_idx = starts[account_idx]
            members = pa.ListArray.from_arrays(
                list_offsets(chunk), paths.take(chunk.flatten())
            )
            yield pa.record_batch(
                {
                    **_take_label_columns(labels, path_idx[first_idx]),
                    "trial": trial[first_idx],
                    "members": members,
                }
            )


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on block boundaries, buffering the last block of each batch until it is complete."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch["starts_block"].to_numpy(zero_copy_only=False))
        if len(starts) and (buffer or starts[-1]):
            yield _concat_batches([*buffer, batch[: starts[-1]]])
            buffer = [batch[starts[-1] :]]
        else:
            buffer.append(batch)
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.concat_arrays([batch.to_struct_array() for batch in batches])
    )


def _group_accounts_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the account indices of each chunk, given the number of prices per account.

    A chunk takes one step per entry of its longest account, so accounts of similar length are grouped together.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    price_offsets = np.append(0, lengths[longest_first].cumsum())[:-1]
    starts = np.flatnonzero(np.diff(price_offsets // PRICES_PER_PASS, prepend=-1))
    for start, end in pairwise([*starts.tolist(), len(lengths)]):
        yield longest_first[start:end]


def _take_label_columns(batch: pa.RecordBatch, positions: np.ndarray) -> Columns:
    names = (
        name
        for name in batch.column_names
        if name not in ACCOUNT_INPUTS + MEMBER_INPUTS
    )
    return {name: batch[name].take(positions) for name in names}
