"""Geometric Brownian motion price paths, generated and compounded entirely in the JVM.

A model is a row with `symbol`, `drift`, `stddev` and `last_close`, uniquely identified by its
`key` columns. The unit of work is one path, so three symbols with a million paths each parallelize
as well as a million symbols do. Counts and seeds may be constants or columns of the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    element_at,
    exp,
    explode,
    expr,
    lag,
    least,
    lit,
    product,
    sequence,
    size,
    when,
)

from driftline.functions.distributions import Quantile, with_shock
from driftline.functions.draws import DEFAULT_SEED, daily_uniform, uniform_rank
from driftline.operators.paths import pack_paths
from driftline.operators.skew import repartition_for_compute

DEFAULT_DAYS = 20
DEFAULT_PATHS = 10
PATHS_PER_BLOCK = 4096
DAYS_PER_BLOCK = 4096


def build_path_grid(
    models: DataFrame, paths: Column | int, key: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Return one row per model and `path_no` from 1 to `paths`, repartitioned across all tasks."""
    _validate_count("paths", paths)
    last_path_no = lit(paths)
    blocks = models.withColumn(
        "_first", explode(sequence(lit(1), last_path_no, lit(PATHS_PER_BLOCK)))
    )
    if isinstance(paths, Column) or paths > PATHS_PER_BLOCK:
        blocks = repartition_for_compute(blocks, *key, "_first")
    path_numbers = sequence(
        "_first", least(col("_first") + (PATHS_PER_BLOCK - 1), last_path_no)
    )
    return repartition_for_compute(
        blocks.withColumn("path_no", explode(path_numbers)).drop("_first"),
        *key,
        "path_no",
        in_order=True,
    )


def with_days(grid: DataFrame, days: Column | int) -> DataFrame:
    """Repeat every row for each `day_no` from 1 to `days`, exploding in blocks to limit array size."""
    _validate_count("days", days)
    blocks = grid.withColumn(
        "_first_day", explode(sequence(lit(1), lit(days), lit(DAYS_PER_BLOCK)))
    )
    day_numbers = sequence(
        "_first_day", least(col("_first_day") + (DAYS_PER_BLOCK - 1), lit(days))
    )
    return blocks.withColumn("day_no", explode(day_numbers)).drop("_first_day")


def with_draws(
    grid: DataFrame, days: Column | int, seed: Column | int = DEFAULT_SEED
) -> DataFrame:
    """Expand `grid` to one row per path and day, with a uniform random draw `u`."""
    return with_days(grid, days).withColumn("u", daily_uniform(seed))


def growth_factor(shock: Column) -> Column:
    """Return the daily price multiplier for `shock`, given the row's `drift` and `stddev`."""
    return exp(col("drift") + col("stddev") * shock)


def with_growth_factor(draws: DataFrame, quantile: Quantile | None = None) -> DataFrame:
    """Add `shock` and `factor` for each `u`; shocks are standard normal unless `quantile` is given."""
    return with_shock(draws, quantile).withColumn("factor", growth_factor(col("shock")))


def with_shocks(
    grid: DataFrame,
    days: Column | int,
    seed: Column | int = DEFAULT_SEED,
    quantile: Quantile | None = None,
) -> DataFrame:
    """Expand `grid` to one row per path and day, with that day's `shock` derived from the previous day's draw.

    Draws are deterministic per key, so simulating any subset of paths gives the same values as in a full run.
    """
    return with_shock(_with_previous_draws(grid, days, seed), quantile)


def compute_price_rows(
    shocks: DataFrame, key: Sequence[str] = ("symbol",), carry: Sequence[str] = ()
) -> DataFrame:
    """Compound `with_shocks` rows into `key`, `path_no`, the model's `carry` columns, `day_no` and `price`.

    Day 1 is the last close, so a horizon of n days has n - 1 random steps.
    """
    return _with_price(shocks, growth_factor(col("shock")), key).select(
        *key, "path_no", *carry, "day_no", "price"
    )


def with_prices(factors: DataFrame, key: Sequence[str] = ("symbol",)) -> DataFrame:
    """Add `price` to `with_growth_factor` rows, matching the result of `compute_price_rows`."""
    return _with_price(factors, lag("factor").over(_path_window(key)), key)


def compute_packed_paths(
    shocks: DataFrame, key: Sequence[str] = ("symbol",), carry: Sequence[str] = ()
) -> DataFrame:
    """Pack the result of `compute_price_rows` into one row per path, with `days` and `prices` arrays."""
    return pack_paths(compute_price_rows(shocks, key, carry), [*key, "path_no", *carry])


def resample(
    histories: DataFrame,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap rows like those of `compute_price_rows`, sampling each step uniformly from the symbol's `returns`.

    `histories` has one row per symbol, with its `last_close` and its historical `returns` in ascending order.
    """
    _validate_count("paths", paths)
    # Each history is shuffled once per block of paths; only the sampled return is passed downstream.
    blocks = histories.withColumn(
        "_first", expr(f"explode(sequence(1, {paths}, {PATHS_PER_BLOCK}))")
    )
    path_numbers = expr(
        f"explode(sequence(_first, least(_first + {PATHS_PER_BLOCK - 1}, {paths})))"
    )
    grid = repartition_for_compute(blocks, "symbol", "_first").withColumn(
        "path_no", path_numbers
    )
    sampled_return = element_at(
        "returns", uniform_rank(col("u"), size("returns")).cast("int")
    )
    prices = _with_price(
        _with_previous_draws(grid, days, seed),
        exp(sampled_return),
        ["symbol", "_first"],
    )
    return prices.select("symbol", "path_no", "day_no", "price")


def _with_previous_draws(
    grid: DataFrame, days: Column | int, seed: Column | int
) -> DataFrame:
    return with_days(grid, days).withColumn("u", daily_uniform(seed, col("day_no") - 1))


def _path_window(key: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*key, "path_no").orderBy("day_no")


def _with_price(steps: DataFrame, factor: Column, key: Sequence[str]) -> DataFrame:
    steps = steps.withColumn(
        "price", when(expr("day_no = 1"), col("last_close")).otherwise(factor)
    )
    cumulative_window = _path_window(key).rowsBetween(Window.unboundedPreceding, 0)
    return steps.withColumn("price", product("price").over(cumulative_window))


def _validate_count(name: str, count: Column | int) -> None:
    if not isinstance(count, Column) and count < 1:
        raise ValueError(f"{name} must be at least 1, not {count}")
