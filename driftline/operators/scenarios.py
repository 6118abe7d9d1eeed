"""Summaries of sets of price paths. Inputs are packed paths (see `driftline.operators.paths`) unless stated.

Each path is first reduced to a few statistics within its own row. Only those are combined per symbol,
using partial aggregation, so no task processes all paths of a symbol.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    element_at,
    expr,
    format_string,
    percentile_approx,
    row_number,
    sort_array,
    when,
)

from driftline.functions.arrays import sorted_percentile
from driftline.functions.draws import DEFAULT_SEED, keyed_uniform
from driftline.functions.numeric import nearest_rank, percent_change
from driftline.operators.paths import unpack_paths
from driftline.operators.skew import rank_within

PERCENTS = (5, 50, 95)
CASES = ("worst", "average", "best")
CASE_PRICES = tuple(f"{case}_price" for case in CASES)

# Format string and input columns for each line of the printed summary.
REPORT_LINES = (
    ("Simulation estimation summary for %s symbol.", "symbol"),
    ("Length of Simulation: %d", "n_days"),
    ("Number of iterations: %d", "n_paths"),
    ("Starting Price: %8.2f", "start_price"),
    ("Estimated Market Price (worst)  : %8.2f,%8.2f", "worst_price", "worst_pct"),
    ("Estimated Market Price (average): %8.2f,%8.2f", "average_price", "average_pct"),
    ("Estimated Market Price (best)   : %8.2f,%8.2f", "best_price", "best_pct"),
)


def with_path_percentiles(paths: DataFrame) -> DataFrame:
    """Add each path's `n_days`, `first_price` and its percentiles over time, `p05`, `p50` and `p95`."""
    percentiles = {
        f"p{percent:02d}": sorted_percentile("_ascending", percent)
        for percent in PERCENTS
    }
    path_stats = {
        "n_days": expr("bigint(size(prices))"),
        "first_price": expr("prices[0]"),
    }
    return (
        paths.withColumn("_ascending", sort_array("prices"))
        .withColumns(path_stats | percentiles)
        .drop("_ascending")
    )


def compute_percentiles_from_rows(prices: DataFrame, path: Sequence[str]) -> DataFrame:
    """Return one row per `path` with the `with_path_percentiles` columns, for paths that may be too long to pack.

    `prices` has one row for each `day_no` from 1 to the path's `last_day`. Spark's sort spills to disk if needed.
    """
    rank = row_number().over(Window.partitionBy(*path).orderBy("price"))
    ranks = {
        f"p{percent:02d}": nearest_rank(col("last_day"), percent)
        for percent in PERCENTS
    }
    percentiles = [
        F.max(when(col("rank") == target, col("price"))).alias(name)
        for name, target in ranks.items()
    ]
    path_stats = expr("count(*) AS n_days"), expr(
        "min_by(price, day_no) AS first_price"
    )
    return prices.withColumn("rank", rank).groupBy(*path).agg(*path_stats, *percentiles)


def describe_paths(
    paths: DataFrame, key: Sequence[str] = ("symbol", "path_id")
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and percentiles of each path's prices."""
    # Compute moments around the first price so that a constant path has a standard deviation of exactly 0.
    return (
        with_path_percentiles(paths)
        .withColumn(
            "shift",
            expr(
                "aggregate(prices, 0D, (total, p) -> total + (p - prices[0])) / n_days"
            ),
        )
        .withColumn(
            "squares",
            expr(
                "aggregate(prices, 0D, (total, p) -> total + pow(p - prices[0] - shift, 2))"
            ),
        )
        .selectExpr(
            *key,
            "n_days",
            "first_price + shift AS mean",
            "sqrt(try_divide(squares, n_days - 1)) AS stddev",
            "array_min(prices) AS min_price",
            "p05",
            "p50",
            "p95",
            "array_max(prices) AS max_price",
        )
    )


def aggregate_cases(
    percentiles: DataFrame, key: Sequence[str] = ("symbol",), path: str = "path_id"
) -> DataFrame:
    """Aggregate `with_path_percentiles` rows into the worst, average and best case for each `key`.

    Worst is the minimum 5th percentile of any path, average the minimum median (a conservative estimate, not a mean)
    and best the maximum 95th percentile. Percentiles are taken over time within a path, day 1 included: they are
    not percentiles of the terminal price. Percent changes are relative to the first price of the first path.
    """
    cases = percentiles.groupBy(*key).agg(
        expr("count(*) AS n_paths"),
        expr("max(n_days) AS n_days"),
        expr(f"min_by(first_price, {path}) AS start_price"),
        expr("min(p05) AS worst_price"),
        expr("min(p50) AS average_price"),
        expr("max(p95) AS best_price"),
    )
    start_price = col("start_price")
    return cases.withColumns(
        {
            f"{case}_pct": percent_change(start_price, col(f"{case}_price"))
            for case in CASES
        }
    )


def summarize(
    paths: DataFrame, key: Sequence[str] = ("symbol",), path: str = "path_id"
) -> DataFrame:
    """Return the path count, horizon, start price and three cases of each set of paths; see `aggregate_cases`."""
    return aggregate_cases(with_path_percentiles(paths), key, path)


def with_report(cases: DataFrame) -> DataFrame:
    """Add `lines`, the printed summary of each row of `summarize`."""
    return cases.withColumn(
        "lines", array(*(format_string(*line) for line in REPORT_LINES))
    )


def summarize_terminal_returns(paths: DataFrame, dip_level: float = 0.9) -> DataFrame:
    """Return exact percentiles of the paths' first-to-last percent changes, and loss and dip counts, per symbol.

    A path counts as a dip if any of its prices is at most `dip_level` times its first price.
    """
    first_price = expr("prices[0]")
    terminal_returns = paths.select(
        "symbol",
        "path_id",
        percent_change(first_price, element_at("prices", -1)).alias("result"),
        (array_min("prices") <= dip_level * first_price).alias("dips"),
    )
    rank = col("rank")
    group_size = col("group_size")
    return_pct = col("result")
    percentiles = [
        F.max(when(rank == nearest_rank(group_size, percent), return_pct)).alias(
            f"p{percent:02d}_pct"
        )
        for percent in PERCENTS
    ]
    return (
        rank_within(terminal_returns, ["symbol"], ["result", "path_id"])
        .groupBy("symbol")
        .agg(
            expr("count(*) AS n_paths"),
            expr("count_if(result < 0) AS n_losses"),
            expr("count_if(dips) AS n_dips"),
            *percentiles,
            avg(when(rank <= nearest_rank(group_size, PERCENTS[0]), return_pct)).alias(
                "tail_pct"
            ),
        )
    )


def compute_fan_bands(paths: DataFrame) -> DataFrame:
    """Return the mean price and approximate percentiles across paths per symbol and day (rank error 1 in 10,000)."""
    daily_stats = (
        unpack_paths(paths, "symbol")
        .groupBy("symbol", "day_no")
        .agg(
            expr("count(*) AS n_paths"),
            expr("avg(price) AS mean_price"),
            percentile_approx("price", [percent / 100 for percent in PERCENTS]).alias(
                "points"
            ),
        )
    )
    percentiles = [
        f"points[{index}] AS p{percent:02d}" for index, percent in enumerate(PERCENTS)
    ]
    return daily_stats.selectExpr(
        "symbol", "day_no", "n_paths", "mean_price", *percentiles
    )


def sample(
    paths: DataFrame, per_symbol: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample up to `per_symbol` paths per symbol, uniformly without replacement, adding `sample_no` and `n_paths`."""
    # Spark optimizes the rank filter into a per-task top-k before the shuffle.
    sample_window = Window.partitionBy("symbol").orderBy("_ticket", "path_id")
    sampled = (
        paths.withColumn("_ticket", keyed_uniform(seed, "sample", "symbol", "path_id"))
        .withColumn("_place", row_number().over(sample_window))
        .filter(col("_place") <= per_symbol)
        .withColumn(
            "sample_no",
            row_number().over(Window.partitionBy("symbol").orderBy("path_id")),
        )
        .drop("_ticket", "_place")
    )
    return sampled.join(
        paths.groupBy("symbol").agg(expr("count(*) AS n_paths")), "symbol"
    )
