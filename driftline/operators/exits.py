"""Strategies that buy once and hold until an exit rule triggers, with a separate cash balance per slot."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from driftline.functions.draws import (
    DEFAULT_SEED,
    keyed_uniform,
    sample_path_rank,
    uniform_rank,
)
from driftline.functions.numeric import floor_shares
from driftline.operators.paths import slice_by_day_range
from driftline.operators.picks import number_paths, count_paths, pick
from driftline.operators.sizes import fits_broadcast
from driftline.operators.skew import rank_within, materialize_bucketed
from driftline.sources.workspace import materialize, materialize_and_count

_LEG_KEY = ("portfolio_id", "slot", "leg_no")
_LEG_COLUMNS = (
    *_LEG_KEY,
    "symbol",
    "entry_day",
    "exit_day",
    "exit_reason",
    "shares",
    "cash_after",
)
_EARLY_EXIT_CONDITION = "exit_reason != 'horizon'"


@dataclass(frozen=True)
class ExitRule:
    """Conditions for closing a position.

    `stop_loss`: the price is at most `stop_level` times the entry price.
    `plateau`: the price is above the entry price but has set no new high for `plateau_days` rows.
    `horizon`: the path ends before either condition triggers.
    """

    stop_level: float = 0.95
    plateau_days: int = 5

    def __post_init__(self) -> None:
        if not 0 <= self.stop_level <= 1 or self.plateau_days < 1:
            raise ValueError(
                f"stop_level must lie from 0 to 1 and plateau_days be at least 1: {self}"
            )

    def first_exit(self) -> Column:
        """Find the zero-based `position` and `reason` of the first exit in a single pass over `prices`."""
        return expr(f"""aggregate(
            slice(prices, 2, size(prices)),
            named_struct('position', 0, 'high', prices[0], 'since_high', 0, 'reason', 'horizon'),
            (held, price) -> IF(held.reason != 'horizon', held, named_struct(
                'position', held.position + 1,
                'high', greatest(held.high, price),
                'since_high', IF(price > held.high, 0, held.since_high + 1),
                'reason', CASE
                    WHEN price <= {float(self.stop_level)!r}D * prices[0] THEN 'stop_loss'
                    WHEN price > prices[0] AND price <= held.high
                         AND held.since_high + 1 >= {self.plateau_days} THEN 'plateau'
                    ELSE 'horizon'
                END
            ))
        )""")


def hold_until_exit(
    price_paths: DataFrame, cash: Column, rule: ExitRule = ExitRule()
) -> DataFrame:
    """Buy whole shares with `cash` at each path's first price, and sell them according to `rule`."""
    return (
        price_paths.withColumns({"_exit": rule.first_exit(), "_cash": cash})
        .selectExpr(
            "*",
            "days[0] AS entry_day",
            "prices[0] AS entry_price",
            "_exit.reason AS exit_reason",
            "days[_exit.position] AS exit_day",
            "prices[_exit.position] AS exit_price",
        )
        .withColumn("shares", floor_shares(expr("_cash / entry_price")))
        .withColumn("profit", expr("shares * (exit_price - entry_price)"))
        .withColumn("cash_after", expr("_cash + profit"))
        .drop("_exit", "_cash", "days", "prices")
    )


def equal_allocation() -> Column:
    """Return each symbol's equal-weight allocation of its portfolio's funds."""
    return expr("funds / n_symbols")


def reinvest_at_random(
    members: DataFrame,
    paths: DataFrame,
    rule: ExitRule = ExitRule(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate each slot's successive positions, reinvesting its cash in a random symbol after every early exit.

    Returns one row per position, numbered by `leg_no`. Each iteration advances all active slots by one leg,
    using uniformly sampled join keys. The paths are bucketed once, so each iteration shuffles only
    its orders. A leg that exits early spans at least two days, which guarantees termination.
    """
    paths = materialize(paths)
    bucketed_paths = materialize_bucketed(
        number_paths(paths).join(paths, ["symbol", "path_id"]), "symbol", "path_no"
    )
    ranked_symbols, n_symbols = materialize_and_count(
        rank_within(count_paths(bucketed_paths), [], ["symbol"])
    )
    next_symbol_rank = uniform_rank(keyed_uniform(seed, "next", *_LEG_KEY), n_symbols)
    next_path_no = sample_path_rank(seed, "portfolio_id", 1, col("n_paths"))

    entries = pick(members, bucketed_paths, seed=seed).withColumns(
        {"leg_no": lit(1), "cash": equal_allocation()}
    )
    legs = []
    while True:
        positions = hold_until_exit(entries, col("cash"), rule).select(*_LEG_COLUMNS)
        leg, n_early_exits = materialize_and_count(positions, _EARLY_EXIT_CONDITION)
        legs.append(leg)
        if not n_early_exits:
            return reduce(DataFrame.unionByName, legs)
        orders = (
            leg.filter(_EARLY_EXIT_CONDITION)
            .withColumn("rank", next_symbol_rank)
            .selectExpr(
                "portfolio_id",
                "slot",
                "leg_no + 1 AS leg_no",
                "rank",
                "cash_after AS cash",
                "exit_day",
            )
            .join(ranked_symbols, "rank")
            .withColumn("path_no", next_path_no)
        )
        # The materialized leg is an upper bound on size: at most one order per row, and fewer each iteration.
        orders = orders.hint("broadcast" if fits_broadcast(leg) else "shuffle_hash")
        order_paths = bucketed_paths.join(orders, ["symbol", "path_no"])
        remaining_paths = slice_by_day_range(
            order_paths, col("exit_day").cast("long") + 1, lit(None).cast("int")
        )
        entries = remaining_paths.filter("size(days) > 0").drop("exit_day")
