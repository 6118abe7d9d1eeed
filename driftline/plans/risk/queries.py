"""Risk from correlated symbols and overlapping portfolio holdings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftline.functions.draws import DEFAULT_SEED
from driftline.models.allocation import least_risk_weights
from driftline.operators import (
    comovement,
    correlations,
    groups,
    listings,
    monte_carlo,
    picks,
    pooling,
    portfolios,
    similarity,
)
from driftline.operators.simulation import DEFAULT_DAYS
from driftline.plans import inputs
from driftline.sources.catalog import read_table
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize


def holding_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return correlation for each pair of symbols held in the same portfolio."""
    return correlations.held_pair_correlations(
        inputs.members(spark, data_dir), _build_quarter_vectors(spark, data_dir)
    )


def correlation_groups(
    spark: SparkSession, data_dir: str, *, min_correlation: float = 0.4
) -> DataFrame:
    """Group held symbols into connected components of strongly correlated pairs to show concentration risk."""
    edges = holding_correlations(spark, data_dir).filter(
        col("correlation") >= min_correlation
    )
    return groups.find_connected_components(
        inputs.members(spark, data_dir).select("symbol").distinct(), edges
    )


def similar_symbols(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = 0.9,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find each symbol's nearest neighbour by return similarity per quarter, to flag pairs that diversify poorly."""
    return similarity.find_nearest_neighbours(
        inputs.returns(spark, data_dir), min_similarity, seed=seed
    )


def historical_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's one-day 95% value at risk from the dates on which all its holdings have a return."""
    vectors = _build_quarter_vectors(spark, data_dir, "pct_change")
    return comovement.historical_tail_risk(
        comovement.shared_dates(inputs.members(spark, data_dir), vectors)
    )


def correlated_portfolio_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    trials: int = 5000,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each portfolio's loss over `days` days by Monte Carlo simulation with historical correlations."""
    return monte_carlo.simulate_portfolio_losses(
        _build_return_matrices(spark, data_dir), days, trials, seed
    )


def min_variance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's minimum-variance weights, with the daily variance under these and equal weights."""
    weights = least_risk_weights(_build_return_matrices(spark, data_dir))
    symbol_weights = weights.join(
        inputs.members(spark, data_dir), ["portfolio_id", "slot"]
    )
    return symbol_weights.select(
        "portfolio_id", "symbol", "n_dates", "weight", "best_variance", "equal_variance"
    )


def pooled_loss_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    trials: int = 1000,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None
) -> DataFrame:
    """Aggregate losses across portfolios under shared scenarios and attribute the worst 5% to sectors and symbols.

    Writes the excluded portfolios to `left_out_portfolios`, each with its symbols that have no path.
    """
    members = inputs.members(spark, data_dir)
    paths = materialize(inputs.scenario_paths(spark, data_dir, held=True))
    numbered_paths = picks.number_paths(paths)
    path_counts = picks.count_paths(numbered_paths)
    Warehouse(spark, out_dir).publish(
        "left_out_portfolios",
        portfolios.find_unmatched_portfolios(members, path_counts),
    )
    exposures = pooling.compute_exposures(portfolios.match(members, path_counts))
    exposures = listings.with_groups(
        exposures, read_table(spark, data_dir, "companies"), "sector"
    )
    losses = pooling.compute_trial_losses(
        exposures, numbered_paths.join(paths, ["symbol", "path_id"]), trials, seed
    )
    return pooling.attribute(losses, trials)


def _build_quarter_vectors(
    spark: SparkSession, data_dir: str, column: str = "log_returns"
) -> DataFrame:
    return materialize(
        comovement.quarter_vectors(inputs.returns(spark, data_dir, held=True), column)
    )


def _build_return_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    aligned_returns = comovement.shared_dates(
        inputs.members(spark, data_dir), _build_quarter_vectors(spark, data_dir)
    )
    return comovement.return_matrices(aligned_returns)
