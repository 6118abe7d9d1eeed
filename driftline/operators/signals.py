"""Trading signals for packed price paths.

With `r[t]` the fractional change on a path's t-th row (0 on the first), there are two rules:

* `momentum`: `m[t] = (m[t-1] + r[t]) / t`. The previous signal is divided again every day, so the latest
  change dominates; despite its column name, `mean_pct_change`, it isn't a true mean.
* `running_mean`: `m[t] = (r[1] + ... + r[t]) / t`.

The outlook is BUY while the signal is at least 0, and SELL otherwise.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    element_at,
    explode_outer,
    expr,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from driftline.functions.ragged import list_offsets, list_values, iter_list_positions

MOMENTUM = "momentum"
RUNNING_MEAN = "running_mean"
SIGNAL_RULES = (MOMENTUM, RUNNING_MEAN)


class Signals(NamedTuple):
    """Flattened arrays with one value per price in a batch of paths."""

    price: np.ndarray
    change: np.ndarray
    pct_change: np.ndarray
    mean_pct_change: np.ndarray


def compute_path_signals(
    prices: pa.Array,
    rule: str,
    initial_t: np.ndarray | int = 1,
    initial_signal: np.ndarray | float = 0.0,
) -> Signals:
    """Compute the signal for a column of non-empty lists of positive prices.

    For lists that continue earlier paths, `initial_t` and `initial_signal` give the `t` and signal of their first row.
    """
    offsets = list_offsets(prices)
    price = list_values(prices)
    prev_price = np.roll(price, 1)
    prev_price[offsets[:-1]] = price[offsets[:-1]]
    change = price - prev_price
    pct_change = change / prev_price

    t = np.arange(len(price)) + np.repeat(initial_t - offsets[:-1], np.diff(offsets))
    signal = np.empty_like(price)
    signal[offsets[:-1]] = initial_signal
    acc = signal[offsets[:-1]] * (1 if rule == MOMENTUM else initial_t)
    for path_indices, positions in islice(iter_list_positions(offsets), 1, None):
        total = acc[path_indices] + pct_change[positions]
        signal[positions] = current_signal = total / t[positions]
        acc[path_indices] = current_signal if rule == MOMENTUM else total
    return Signals(price, change, pct_change, signal)


def validate_rule(rule: str) -> None:
    """Raise ValueError for an unknown `rule`, before any task runs."""
    if rule not in SIGNAL_RULES:
        raise ValueError(f"rule must be one of {SIGNAL_RULES}, not {rule!r}")


def outlook() -> Column:
    """Return BUY if the row's `mean_pct_change` is non-negative, and SELL otherwise."""
    return expr("IF(mean_pct_change >= 0, 'BUY', 'SELL')")


def observations(tracks: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Return one row per track and day, with `day_no`, `n_days`, the `Signals` columns and `outlook`."""
    # Tracks are never empty. A plain explode would still check for that, computing the signal a second time.
    return _to_observation_rows(
        _with_observations(tracks, rule), explode_outer("observations")
    )


def with_signals(prices: DataFrame, path_key: Sequence[str]) -> DataFrame:
    """Add the momentum `Signals` to unpacked paths of any length, whose `day_no` is consecutive from 1.

    Rows with the same `path_key` must be in one partition, as they are after a window partitioned by it.
    """
    signal_cols = Signals._fields[1:]

    def append_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_day, last_price, last_signal = 1, 1.0, 0.0
        for batch in batches:
            # Prepend the last row of the previous batch, since a path may span the batch boundary.
            day = np.append(last_day, batch["day_no"])
            price = np.append(last_price, batch["price"])
            starts = np.union1d(0, np.flatnonzero(day == 1))
            price_lists = pa.ListArray.from_arrays(np.append(starts, len(day)), price)
            signals = compute_path_signals(
                price_lists,
                MOMENTUM,
                day[starts],
                np.where(starts == 0, last_signal, 0.0),
            )
            last_day = day[-1]
            last_price = price[-1]
            last_signal = signals.mean_pct_change[-1]
            signal_arrays = [getattr(signals, name)[1:] for name in signal_cols]
            yield pa.record_batch(
                [*batch.columns, *signal_arrays], [*batch.column_names, *signal_cols]
            )

    schema = StructType(
        [*prices.schema, *(StructField(name, DoubleType()) for name in signal_cols)]
    )
    return prices.sortWithinPartitions(*path_key, "day_no").mapInArrow(
        append_signals, schema
    )


def get_last_observations(tracks: DataFrame, rule: str = MOMENTUM) -> DataFrame:
    """Return the last `observations` row of each track."""
    return _to_observation_rows(
        _with_observations(tracks, rule), element_at("observations", -1)
    )


def _with_observations(tracks: DataFrame, rule: str) -> DataFrame:
    validate_rule(rule)
    signal_cols = Signals._fields[1:]

    @arrow_udf(", ".join(f"{name} array<double>" for name in signal_cols))
    def compute_signal_lists(prices: pa.Array) -> pa.Array:
        offsets = list_offsets(prices)
        signal_lists = [
            pa.ListArray.from_arrays(offsets, values)
            for values in compute_path_signals(prices, rule)[1:]
        ]
        return pa.StructArray.from_arrays(signal_lists, signal_cols)

    array_cols = [col("days").alias("day_no"), col("prices").alias("price")]
    array_cols += [col(f"_signals.{name}").alias(name) for name in signal_cols]
    return (
        tracks.withColumn("_signals", compute_signal_lists("prices"))
        .withColumns(
            {
                "n_days": expr("bigint(size(days))"),
                "observations": arrays_zip(*array_cols),
            }
        )
        .drop("_signals", "days", "prices")
    )


def _to_observation_rows(tracks: DataFrame, observation: Column) -> DataFrame:
    flattened = (
        tracks.withColumn("observations", observation)
        .select("*", "observations.*")
        .drop("observations")
    )
    return flattened.withColumn("outlook", outlook())
