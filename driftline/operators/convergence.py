"""Adaptive Monte Carlo simulation: add paths for each symbol until its mean price estimate converges.

Paths match those of `simulation.compute_price_rows` and are grouped into levels: level k covers the first
`first_paths * 2**k`. Each path is reduced to its excess return: its final price divided by the drift-only price,
minus 1. This is close to 0, so its sum and sum of squares can accumulate across iterations without precision loss.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expm1, expr, greatest, least, lit, log2

from driftline.functions.distributions import with_shock
from driftline.functions.draws import DEFAULT_SEED
from driftline.operators.simulation import DEFAULT_DAYS, DEFAULT_PATHS, with_draws
from driftline.operators.skew import repartition_for_compute
from driftline.sources.workspace import materialize_and_count

_RESULT_COLUMNS = ("symbol", "n_paths", "mean_price", "std_error", "converged")


def converge_mean_price(
    models: DataFrame,
    days: int = DEFAULT_DAYS,
    first_paths: int = DEFAULT_PATHS,
    max_doublings: int = 7,
    tolerance: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each symbol's mean final price at the first level whose relative standard error is within `tolerance`.

    The first iteration evaluates every level up to the one predicted by the model's variance. Each later
    iteration adds two levels for unconverged symbols, up to `max_doublings`. No path is simulated twice.
    """
    if days < 2 or first_paths < 2:
        raise ValueError("a standard error needs at least two days and two paths")
    required_paths = expm1((days - 1) * expr("stddev * stddev")) / tolerance**2
    expected_level = ceil(
        least(
            log2(greatest(required_paths / first_paths, lit(1.0))), lit(max_doublings)
        )
    )
    initial_state = {"level": lit(-1), "total": lit(0.0), "squares": lit(0.0)}
    pending = models.withColumns(initial_state).withColumn(
        "target", expected_level.cast("int")
    )

    is_pending = f"NOT converged AND level < {max_doublings}"
    results = []
    while True:
        levels = _with_estimates(
            _level_sums(pending, days, first_paths, seed), days, first_paths, tolerance
        )
        progress, n_pending = materialize_and_count(
            _select_stopping_level(levels), is_pending
        )
        results.append(progress.filter(f"NOT ({is_pending})").select(*_RESULT_COLUMNS))
        if not n_pending:
            return reduce(DataFrame.unionByName, results)
        pending = progress.filter(is_pending).withColumn(
            "target", expr(f"least(level + 2, {max_doublings})")
        )


def _level_sums(
    pending: DataFrame, days: int, first_paths: int, seed: int
) -> DataFrame:
    """Compute the running sum and sum of squares of excess returns per symbol, for each new level up to `target`."""
    state_columns = (
        "symbol",
        "drift",
        "stddev",
        "last_close",
        "target",
        "total",
        "squares",
    )
    new_paths = f"sequence(IF(level = 0, 0, shiftleft({first_paths}, level - 1)) + 1, shiftleft({first_paths}, level))"
    levels = pending.selectExpr(
        *state_columns, "explode(sequence(level + 1, target)) AS level"
    )
    grid = repartition_for_compute(
        levels.withColumn("path_no", expr(f"explode({new_paths})")), "symbol", "path_no"
    )
    cumulative_window = Window.partitionBy("symbol").orderBy("level")
    return (
        with_shock(with_draws(grid, days - 1, seed))
        .groupBy(*state_columns, "level", "path_no")
        .agg(expr("expm1(sum(stddev * shock)) AS excess"))
        .groupBy(*state_columns, "level")
        .agg(
            expr("sum(excess) AS new_total"),
            expr("sum(excess * excess) AS new_squares"),
        )
        .withColumns(
            {
                name: col(name) + F.sum(f"new_{name}").over(cumulative_window)
                for name in ("total", "squares")
            }
        )
    )


def _with_estimates(
    levels: DataFrame, days: int, first_paths: int, tolerance: float
) -> DataFrame:
    drift_only_price = f"last_close * exp({days - 1} * drift)"
    variance = "greatest(squares - total * total / n_paths, 0) / (n_paths - 1)"
    return (
        levels.withColumn("n_paths", expr(f"shiftleft({first_paths}, level)"))
        .withColumn("mean_price", expr(f"{drift_only_price} * (1 + total / n_paths)"))
        .withColumn(
            "std_error", expr(f"{drift_only_price} * sqrt({variance} / n_paths)")
        )
        .withColumn("converged", col("std_error") <= tolerance * col("mean_price"))
    )


def _select_stopping_level(levels: DataFrame) -> DataFrame:
    stopping_level = F.min(expr("IF(converged, level, target)")).over(
        Window.partitionBy("symbol")
    )
    return (
        levels.withColumn("_first", stopping_level)
        .filter("level = _first")
        .drop("_first")
    )
