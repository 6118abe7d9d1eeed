"""Uniform, reproducible sampling of a price path for each portfolio member.

Paths are numbered and sampled by id only. Prices are joined last, so that only the prices of sampled
paths are passed downstream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    explode,
    expr,
    transform,
)

from driftline.functions.draws import DEFAULT_SEED, sample_path_rank
from driftline.operators.portfolios import match, filter_complete_portfolios
from driftline.operators.simulation import compute_packed_paths, with_shocks
from driftline.operators.sizes import fits_broadcast
from driftline.operators.skew import (
    rank_within,
    salted_join,
    repartition_for_compute,
    get_parallelism,
)
from driftline.sources.workspace import materialize

TRIALS_PER_BLOCK = 128
PICKS_PER_BLOCK = (
    2048  # a portfolio with many members gets smaller blocks, and therefore more tasks
)
PICKS_PER_TASK = 400_000  # each task sorts its blocks' paths, so scale the task count rather than the task size

_BLOCK_SIZE = f"int(least({TRIALS_PER_BLOCK}, ceil({PICKS_PER_BLOCK} / n_symbols)))"


def number_paths(paths: DataFrame) -> DataFrame:
    """Return the ids of packed paths with `path_no`, their rank within the symbol."""
    ranked = rank_within(paths.drop("days", "prices"), ["symbol"], _id_columns(paths))
    numbered_paths = ranked.withColumnRenamed("rank", "path_no").drop("group_size")
    # The ids are read twice, and are far smaller than the source rows that their size estimate is based on.
    return (
        numbered_paths
        if fits_broadcast(numbered_paths)
        else materialize(numbered_paths)
    )


def count_paths(numbered_paths: DataFrame) -> DataFrame:
    """Count the paths per `symbol` in the output of `number_paths`, as `n_paths`."""
    return numbered_paths.groupBy("symbol").agg(expr("count(*) AS n_paths"))


def pick(
    members: DataFrame,
    numbered_paths: DataFrame,
    trials: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one `numbered_paths` row per member and `trial`, for portfolios whose symbols all have paths."""
    samples = _draw_blocks(members, numbered_paths, trials, seed).selectExpr(
        *members.columns,
        "n_paths",
        "inline(arrays_zip(trials, numbers)) AS (trial, path_no)",
    )
    return _join_path_lookup(samples, numbered_paths, ["symbol", "path_no"])


def with_prices(samples: DataFrame, paths: DataFrame) -> DataFrame:
    """Build tracks by joining samples to the `days` and `prices` of their packed paths."""
    return _join_path_lookup(samples, paths, [*_id_columns(paths), "symbol"])


def sample_tracks(
    members: DataFrame, paths: DataFrame, trials: int = 1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Number the packed `paths`, sample them with `pick`, and join their prices. The paths are computed only once."""
    paths = materialize(paths)
    return with_prices(pick(members, number_paths(paths), trials, seed), paths)


def build_trial_blocks(
    members: DataFrame, paths: DataFrame, trials: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build the tracks of `sample_tracks` per portfolio and `block` of trials, for `trading.compute_trial_results`.

    Many trials sample the same path, so a block stores each path once, with the `trials` that use it.
    """
    paths = materialize(paths)
    numbered_paths = number_paths(paths)
    distinct_samples = (
        _draw_blocks(members, numbered_paths, trials, seed)
        .withColumn("path_no", explode(array_distinct("numbers")))
        .withColumn(
            "trials",
            expr("filter(trials, (trial, position) -> numbers[position] = path_no)"),
        )
        .selectExpr(
            "portfolio_id",
            "_first AS block",
            "slot",
            "symbol",
            "funds",
            "path_no",
            "trials",
        )
    )
    tracks = with_prices(
        _join_path_lookup(distinct_samples, numbered_paths, ["symbol", "path_no"]),
        paths,
    )
    tracks = tracks.select(
        "portfolio_id", "block", "funds", "slot", "symbol", "trials", "days", "prices"
    )
    n_partitions = max(
        get_parallelism(members.sparkSession),
        -(-members.count() * trials // PICKS_PER_TASK),
    )
    return tracks.repartition(n_partitions, "portfolio_id", "block")


def simulate_tracks(
    members: DataFrame,
    models: DataFrame,
    days: int,
    paths: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each member one of `paths` simulated paths for its symbol. Each sampled path is simulated once."""
    samples = members.withColumn(
        "path_no", sample_path_rank(seed, "portfolio_id", 1, paths).cast("int")
    )
    required_paths = (
        samples.select("symbol", "path_no").distinct().join(models, "symbol")
    )
    simulated = materialize(
        compute_packed_paths(
            with_shocks(
                repartition_for_compute(required_paths, "path_no", "symbol"), days, seed
            )
        )
    )
    return filter_complete_portfolios(
        salted_join(samples, simulated, ["symbol", "path_no"], "portfolio_id")
    )


def _id_columns(paths: DataFrame) -> list[str]:
    return [name for name in paths.columns if name not in ("symbol", "days", "prices")]


def _draw_blocks(
    members: DataFrame, numbered_paths: DataFrame, trials: int, seed: int
) -> DataFrame:
    """Return one row per tradable member and block of `trials` starting at `_first`, with sampled path `numbers`."""
    if trials < 1:
        raise ValueError(f"trials must be at least 1, not {trials}")
    block_starts = expr(f"explode(sequence(1, {trials}, {_BLOCK_SIZE}))")
    blocks = match(members, count_paths(numbered_paths)).withColumn(
        "_first", block_starts
    )
    if trials > 1:
        blocks = repartition_for_compute(blocks, "portfolio_id", "_first")
    block_trials = expr(
        f"sequence(_first, least(_first + {_BLOCK_SIZE} - 1, {trials}))"
    )
    path_numbers = transform(
        "trials",
        lambda trial: sample_path_rank(seed, "portfolio_id", trial, col("n_paths")),
    )
    return blocks.withColumn("trials", block_trials).withColumn("numbers", path_numbers)


def _join_path_lookup(
    samples: DataFrame, path_lookup: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    if fits_broadcast(path_lookup):
        return samples.join(broadcast(path_lookup), list(join_keys))
    # Materialize the samples to get their actual size and avoid computing them twice in a salted join.
    samples = materialize(samples)
    if fits_broadcast(samples):
        return broadcast(samples).join(path_lookup, list(join_keys))
    return salted_join(samples, path_lookup, join_keys, "portfolio_id")
