"""Pooled losses across all portfolios, where all holders of a symbol share the same path in each trial.

Each symbol's trial losses are stored as a single array, so no join, sort or aggregate holds symbols x trials rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    desc,
    element_at,
    expr,
    first,
    get,
    lit,
    posexplode,
    reverse,
    sort_array,
    struct,
    transform,
    when,
)

from driftline.functions.arrays import array_sum
from driftline.functions.draws import DEFAULT_SEED, sample_path_rank
from driftline.operators.listings import ALL
from driftline.operators.sizes import fits_broadcast
from driftline.operators.skew import repartition_for_compute
from driftline.sources.workspace import materialize

TAIL_PERCENT = 5

_POOL = 0  # shared account id used to sample paths for all portfolios


def compute_exposures(members: DataFrame) -> DataFrame:
    """Sum each symbol's exposure across all equally weighted portfolios. `members` must include `n_paths`."""
    return members.groupBy("symbol", "n_paths").agg(
        expr("sum(funds / n_symbols) AS exposure")
    )


def compute_trial_losses(
    exposures: DataFrame,
    numbered_paths: DataFrame,
    trials: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add per-trial `losses` to `compute_exposures` rows, from the first to the last price of each sampled path."""
    if trials < 1:
        raise ValueError(f"trials must be at least 1, not {trials}")

    def sample_path_no(trial: Column) -> Column:
        return sample_path_rank(seed, lit(_POOL), trial, col("n_paths"))

    # Collect all of a symbol's paths, or one sample per trial if that is fewer, to cap the array size at `trials`.
    collect_all_paths = col("n_paths") <= trials
    required_paths = (
        repartition_for_compute(exposures, "symbol")
        .selectExpr("*", f"explode(sequence(1, least(n_paths, {trials}))) AS place")
        .withColumn(
            "path_no",
            when(collect_all_paths, col("place")).otherwise(
                sample_path_no(col("place"))
            ),
        )
    )
    loss_fractions = numbered_paths.selectExpr(
        "symbol", "path_no", "1 - element_at(prices, -1) / prices[0] AS fall"
    )
    # The hint keeps Spark from broadcasting the exploded rows, whose size it underestimates.
    joined = required_paths.join(
        loss_fractions.hint("broadcast" if fits_broadcast(loss_fractions) else "merge"),
        ["symbol", "path_no"],
    )
    per_symbol = (
        repartition_for_compute(joined, "symbol")
        .groupBy("symbol")
        .agg(
            first(struct(*exposures.columns)).alias("held"),
            _listed("fall", by="place").alias("falls"),
        )
        .select("held.*", "falls")
    )

    def compute_loss(trial: Column) -> Column:
        index = when(collect_all_paths, sample_path_no(trial)).otherwise(trial)
        return col("exposure") * element_at("falls", index.cast("int"))

    return per_symbol.select(
        *exposures.columns,
        transform(expr(f"sequence(1, {trials})"), compute_loss).alias("losses"),
    )


def attribute(losses: DataFrame, trials: int) -> DataFrame:
    """Compute VaR, expected shortfall and contribution to total shortfall per symbol, per `sector` and overall."""
    n_tail = -(-trials * TAIL_PERCENT // 100)
    symbols = materialize(losses).selectExpr(
        "'symbol' AS grain", "symbol AS name", "exposure", "losses", "sector"
    )
    sectors = materialize(_aggregate_losses(symbols, "sector", col("sector")))
    total = _aggregate_losses(sectors, "total", lit(ALL))
    worst_trials = (
        total.select(posexplode("losses").alias("at", "loss"))
        .orderBy(desc("loss"), "at")
        .take(n_tail)
    )

    worst_trial_losses = transform(
        lit([row.at for row in worst_trials]).cast("array<int>"),
        lambda index: get("losses", index),
    )
    groups = symbols.drop("sector").unionByName(sectors).unionByName(total)
    return groups.withColumn(
        "tail", F.slice(reverse(sort_array("losses")), 1, n_tail)
    ).select(
        "grain",
        "name",
        "exposure",
        array_min("tail").alias("value_at_risk"),
        (array_sum("tail") / n_tail).alias("expected_shortfall"),
        (array_sum(worst_trial_losses) / n_tail).alias("contribution"),
    )


def _aggregate_losses(df: DataFrame, grain: str, group_key: Column) -> DataFrame:
    """Sum `exposure` and per-trial `losses` by `group_key`, with partial aggregation before the shuffle."""
    per_trial = (
        df.select(
            group_key.alias("name"),
            "exposure",
            posexplode("losses").alias("at", "loss"),
        )
        .groupBy("name", "at")
        .agg(expr("sum(exposure) AS exposure"), expr("sum(loss) AS loss"))
    )
    totals = per_trial.groupBy("name").agg(
        expr("max(exposure) AS exposure"), _listed("loss", by="at").alias("losses")
    )
    return totals.select(lit(grain).alias("grain"), "*")


def _listed(value_col: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, value_col)))[value_col]
