"""Monte Carlo price forecasts for every forecastable symbol in `daily_prices`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from driftline.functions.distributions import Quantile
from driftline.functions.draws import DEFAULT_SEED
from driftline.operators import (
    convergence,
    listings,
    monte_carlo,
    scenarios,
    selection,
    simulation,
)
from driftline.operators.calibration import (
    calibrate,
    stress_volatility,
    with_rolling_calibration,
)
from driftline.operators.simulation import DEFAULT_DAYS, DEFAULT_PATHS
from driftline.plans import inputs
from driftline.sources.catalog import read_table
from driftline.sources.warehouse import Warehouse


def market_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    iterations: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Forecast each symbol's worst, average and best price over the next `days` days, across `iterations` paths.

    Writes `calibration`, `forecasts`, and `unforecastable` for the symbols that lack a usable history.
    """
    warehouse = Warehouse(spark, out_dir)
    calibration = warehouse.publish(
        "calibration", calibrate(inputs.returns(spark, data_dir))
    )
    reason_expr = "IF(n_returns < 2, 'short_history', 'no_positive_close') AS reason"
    unforecastable = calibration.filter("NOT forecastable").selectExpr(
        "symbol", reason_expr, "n_returns", "last_close"
    )
    warehouse.publish("unforecastable", unforecastable)
    forecasts = _simulate_cases(
        calibration.filter("forecastable"), days, iterations, seed
    )
    return warehouse.publish("forecasts", forecasts.drop("n_paths", "n_days"))


def scenario_draws(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build the simulation grid: each symbol's drift and standard deviation, with a uniform draw per path and day."""
    draws = simulation.with_draws(
        simulation.build_path_grid(inputs.load_models(spark, data_dir), paths),
        days,
        seed,
    )
    return draws.select("symbol", "path_no", "day_no", "drift", "stddev", "u")


def growth_factors(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
    quantile: Quantile | None = None,
) -> DataFrame:
    """Compute the shock and daily growth factor for each symbol, path and day in the simulation grid."""
    draws = scenario_draws(spark, data_dir, days=days, paths=paths, seed=seed)
    return simulation.with_growth_factor(draws, quantile).select(
        "symbol", "path_no", "day_no", "shock", "factor"
    )


def price_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
    quantile: Quantile | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Simulate each symbol's prices by compounding random daily growth from its last close. Writes `paths`."""
    grid = simulation.build_path_grid(inputs.load_models(spark, data_dir), paths)
    prices = simulation.compute_price_rows(
        simulation.with_shocks(grid, days, seed, quantile)
    )
    return Warehouse(spark, out_dir).publish("paths", prices)


def bootstrap_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = DEFAULT_PATHS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Simulate prices by resampling each symbol's historical returns, without assuming a distribution."""
    sorted_returns = expr("sort_array(collect_list(log_returns)) AS returns")
    histories = calibrate(
        inputs.returns(spark, data_dir), also=[sorted_returns]
    ).filter("forecastable")
    return simulation.resample(histories, days, paths, seed)


def volatility_stress(
    spark: SparkSession,
    data_dir: str,
    *,
    percentages: Sequence[int] = (50, 100, 200, 300),
) -> DataFrame:
    """Forecast worst, average and best cases at these `percentages` of historical volatility, using the same draws."""
    shocks = simulation.with_shocks(
        simulation.build_path_grid(inputs.load_models(spark, data_dir), DEFAULT_PATHS),
        DEFAULT_DAYS,
    )
    key_cols = ["symbol", "volatility_pct"]
    model_cols = ["stddev", "drift"]
    paths = simulation.compute_packed_paths(
        stress_volatility(shocks, percentages), key_cols, carry=model_cols
    )
    return scenarios.summarize(paths, key_cols + model_cols, "path_no").select(
        *key_cols, *model_cols, *scenarios.CASE_PRICES
    )


def sector_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the symbol forecasts by industry, by sector and for the whole market."""
    forecasts = _simulate_cases(
        inputs.load_models(spark, data_dir), DEFAULT_DAYS, DEFAULT_PATHS, DEFAULT_SEED
    )
    return listings.roll_up_forecasts(
        forecasts, read_table(spark, data_dir, "companies")
    )


def simulated_price_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = DEFAULT_DAYS,
    paths: int = 2000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run a large simulation to estimate each symbol's final price range and chance of a 10% drop within the horizon."""
    return monte_carlo.simulate_price_risk(
        inputs.load_models(spark, data_dir), days, paths, seed=seed
    )


def simulate_until_converged(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerance: float = 0.01,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Double each symbol's path count, from 10 up to 1,280, until its mean day-20 price converges within `tolerance`."""
    return convergence.converge_mean_price(
        inputs.load_models(spark, data_dir), tolerance=tolerance, seed=seed
    )


def walk_forward_selection(
    spark: SparkSession,
    data_dir: str,
    *,
    funds: float = 10_000.0,
    out_dir: str | None = None,
) -> DataFrame:
    """Backtest forecast-based selection by holding each quintile of the monthly ranking and compounding its returns.

    Writes each month's `rankings`.
    """
    rankings = selection.rank_symbols_by_month(
        with_rolling_calibration(inputs.returns(spark, data_dir))
    )
    return selection.backtest_quintiles(
        Warehouse(spark, out_dir).publish("rankings", rankings), funds
    )


def _simulate_cases(models: DataFrame, days: int, paths: int, seed: int) -> DataFrame:
    shocks = simulation.with_shocks(
        simulation.build_path_grid(models, paths), days, seed
    )
    return scenarios.summarize(simulation.compute_packed_paths(shocks), path="path_no")
