"""Portfolio members and their joins to the price history.

A member with a packed path is a *track*: a row with `slot`, `symbol`, `n_symbols`, `funds`, `days` and
`prices`. Popular symbols appear in a large share of all portfolios, so joins on symbol are salted to handle skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    sort_array,
    unix_date,
    when,
)

from driftline.functions.arrays import count_at_most
from driftline.functions.draws import DEFAULT_SEED, keyed_uniform, uniform_rank
from driftline.functions.numeric import is_positive_amount, floor_shares
from driftline.functions.symbols import parse_symbol_list
from driftline.operators.paths import slice_by_day_range
from driftline.operators.skew import rank_within, salted_join, repartition_for_compute


def members(portfolios: DataFrame) -> DataFrame:
    """Return one row per normalized symbol of each portfolio with positive funds."""
    funded = portfolios.filter(is_positive_amount("funds"))
    return explode_symbols(funded.withColumn("symbols", parse_symbol_list("symbols")))


def explode_symbols(df: DataFrame) -> DataFrame:
    """Explode the `symbols` array into one row per `symbol`, with its `slot` (0-based) and `n_symbols`."""
    with_counts = df.withColumn("n_symbols", F.size("symbols"))
    # With a non-outer explode, Spark would parse each list two more times to pre-filter the empty ones.
    exploded = with_counts.selectExpr(
        "*", "posexplode_outer(symbols) AS (slot, symbol)"
    )
    return exploded.filter("symbol IS NOT NULL").drop("symbols")


def match(members: DataFrame, symbol_lookup: DataFrame) -> DataFrame:
    """Join members to a lookup table with one row per symbol, dropping portfolios with any unmatched symbol."""
    return filter_complete_portfolios(
        salted_join(members, symbol_lookup, ["symbol"], "portfolio_id")
    )


def find_unmatched_portfolios(
    members: DataFrame, symbol_lookup: DataFrame
) -> DataFrame:
    """Return the portfolios that `match` drops, each with its `missing_symbols` in slot order."""
    known_symbols = symbol_lookup.selectExpr("symbol", "true AS known")
    unmatched = salted_join(
        members, known_symbols, ["symbol"], "portfolio_id", "left"
    ).filter("known IS NULL")
    missing_symbols = expr(
        "sort_array(collect_list(struct(slot, symbol))).symbol AS missing_symbols"
    )
    return unmatched.groupBy("portfolio_id").agg(missing_symbols)


def filter_complete_portfolios(members: DataFrame) -> DataFrame:
    """Keep only portfolios that still have all their members, so that partial portfolios are never traded."""
    member_count = count("*").over(Window.partitionBy("portfolio_id"))
    with_counts = repartition_for_compute(members, "portfolio_id").withColumn(
        "_present", member_count
    )
    return with_counts.filter("_present = n_symbols").drop("_present")


def build_historical_tracks(
    members: DataFrame, historical_paths: DataFrame
) -> DataFrame:
    """Join each member to its symbol's path from `paths.build_historical_paths`, sliced to the portfolio's period.

    A portfolio is dropped if any member has no closing price in the period.
    """
    joined = salted_join(
        repartition_for_compute(members, "portfolio_id"),
        historical_paths,
        ["symbol"],
        "portfolio_id",
        demand=members,
    )
    return filter_complete_portfolios(slice_to_period(joined).filter("size(days) > 0"))


def slice_to_period(tracks: DataFrame) -> DataFrame:
    """Slice historical tracks to their portfolio's period."""
    return slice_by_day_range(tracks, unix_date("start_date"), unix_date("end_date"))


def compute_holding_period_gains(
    members: DataFrame, historical_paths: DataFrame
) -> DataFrame:
    """Compute each member's buy-and-hold profit from `start_date` to `end_date`.

    Entry and exit use the latest close on or before their date; a null start uses the first close, a null end the last.
    """
    valid_members = members.filter("coalesce(start_date <= end_date, true)")
    joined = salted_join(
        valid_members, historical_paths, ["symbol"], "portfolio_id", "left"
    )
    entry_index = when(isnull("start_date"), 1).otherwise(
        count_at_most("days", unix_date("start_date"))
    )
    exit_index = when(isnull("end_date"), F.size("days")).otherwise(
        count_at_most("days", unix_date("end_date"))
    )
    return (
        joined.withColumns({"entry_at": entry_index, "exit_at": exit_index})
        .withColumns(
            {
                name: expr(f"IF(entry_at > 0 AND exit_at > 0, {name}, NULL)")
                for name in ("entry_at", "exit_at")
            }
        )
        .selectExpr(
            "portfolio_id",
            "symbol",
            "date_from_unix_date(element_at(days, entry_at)) AS entry_date",
            "date_from_unix_date(element_at(days, exit_at)) AS exit_date",
            "element_at(prices, entry_at) AS entry_price",
            "element_at(prices, exit_at) AS exit_price",
            "funds / n_symbols / element_at(prices, entry_at) AS shares",
        )
        .withColumn("shares", floor_shares(col("shares")))
        .withColumn("profit", expr("shares * (exit_price - entry_price)"))
    )


def sample_candidates(
    symbols: DataFrame, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample as many candidate lists as there are `symbols`, each of `size` symbols, uniformly without replacement."""
    ranked = rank_within(symbols.select("symbol"), [], ["symbol"])

    def sample_next_rank(used_ranks: Column, slot: Column) -> Column:
        u = keyed_uniform(seed, "candidate", "candidate_no", slot)
        rank_among_unused = uniform_rank(u, col("group_size") - slot)
        rank = aggregate(
            sort_array(used_ranks),
            rank_among_unused,
            lambda acc, x: acc + (acc >= x).cast("long"),
        )
        return array_append(used_ranks, rank)

    sampled_ranks = aggregate(
        lit(list(range(size))), array().cast("array<bigint>"), sample_next_rank
    )
    candidates = ranked.filter(col("group_size") >= size).withColumnRenamed(
        "rank", "candidate_no"
    )
    slots = candidates.select(
        "candidate_no", posexplode(sampled_ranks).alias("slot", "rank")
    )
    return slots.join(ranked.select("rank", "symbol"), "rank").select(
        "candidate_no", "slot", "symbol"
    )
