"""Test price path simulation and Monte Carlo estimates."""

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, spark_partition_id

from driftline.operators import monte_carlo, simulation
from driftline.plans.forecasts.queries import market_forecast, simulated_price_risk
from driftline.sources.warehouse import Warehouse
from tests.support import run_reference_sql, create_df, collect_sorted_rows


@pytest.fixture
def models(spark):
    rows = [("A", 0.001, 0.02, 100.0), ("FLAT", 0.0, 0.0, 5.0)]
    return create_df(
        spark, rows, "symbol string, drift double, stddev double, last_close double"
    )


def prices(models, n_days, n_paths, **options):
    return simulation.compute_price_rows(
        simulation.with_shocks(
            simulation.build_path_grid(models, n_paths), n_days, **options
        )
    )


def test_growth_factor_matches_known_value(spark):
    rows = [(7.563548659245546e-5, 0.0327378789637775, 0.00626383329827962)]
    factors = simulation.with_growth_factor(
        create_df(spark, rows, "drift double, stddev double, u double")
    )
    assert factors.first().factor == 0.9215776135302319


def test_paths_start_at_last_close_and_flat_paths_stay_constant(models):
    prices_df = prices(models, 6, 4)
    assert prices_df.count() == 2 * 4 * 6
    assert set(
        collect_sorted_rows(
            prices_df.where("day_no = 1 OR symbol = 'FLAT'"), "symbol", "price"
        )
    ) == {("A", 100), ("FLAT", 5)}


def test_paths_depend_on_seed_but_not_partitioning_or_simulation_size(models):
    baseline_rows = collect_sorted_rows(prices(models.where("symbol = 'A'"), 4, 2))
    subset_df = prices(models.repartition(5), 9, 7).where(
        "symbol = 'A' AND path_no <= 2 AND day_no <= 4"
    )
    assert collect_sorted_rows(subset_df) == baseline_rows
    assert (
        collect_sorted_rows(prices(models.where("symbol = 'A'"), 4, 2, seed=43))
        != baseline_rows
    )


def test_single_symbol_paths_are_evenly_partitioned_and_match_model_moments(models):
    n_paths = 2 * simulation.PATHS_PER_BLOCK + 1
    steps = prices(models.where("symbol = 'A'"), 2, n_paths).where("day_no = 2")
    steps = steps.withColumn("task", spark_partition_id()).toPandas()
    log_returns = np.log(steps.price / 100)
    assert sorted(steps.path_no) == list(range(1, n_paths + 1))
    assert steps.task.value_counts().max() < n_paths / 6
    assert log_returns.mean() == pytest.approx(0.001, abs=4 * 0.02 / math.sqrt(n_paths))
    assert log_returns.std() == pytest.approx(0.02, rel=0.04)


def test_accepts_pandas_udf_as_quantile_function(models):
    @pandas_udf("double")
    def two_point_quantile(u: pd.Series) -> pd.Series:
        return np.sign(u - 0.5)

    second_day_df = prices(
        models.where("symbol = 'A'"), 2, 30, quantile=two_point_quantile
    ).where("day_no = 2")
    assert sorted({row.price for row in second_day_df.collect()}) == pytest.approx(
        100 * np.exp([-0.019, 0.021])
    )


@pytest.mark.parametrize(("days", "paths"), [(0, 1), (1, 0)])
def test_rejects_zero_days_or_paths(models, days, paths):
    with pytest.raises(ValueError, match="at least 1"):
        prices(models, days, paths)


def test_one_day_forecast_has_zero_change_and_records_excluded_symbols(
    spark, awkward_market, tmp_path
):
    forecasts = market_forecast(
        spark, awkward_market, days=1, iterations=3, seed=7, out_dir=tmp_path
    )
    assert set(
        collect_sorted_rows(forecasts, "worst_pct", "average_pct", "best_pct")
    ) == {(0, 0, 0)}
    exclusions = dict(
        collect_sorted_rows(
            Warehouse(spark, tmp_path).table("unforecastable").read(),
            "symbol",
            "reason",
        )
    )
    assert exclusions == dict.fromkeys(
        ("BLANK", "HOLES", "ONE", "ZERO"), "short_history"
    ) | {"SUNK": "no_positive_close"}


def test_simulated_price_risk_approximates_theoretical_values(spark, market):
    calibration = {
        row["symbol"]: row
        for row in run_reference_sql(market, "calibration").to_pylist()
        if row["forecastable"]
    }
    random_walks = np.random.default_rng(0).standard_normal((20_000, 19)).cumsum(axis=1)
    risks = simulated_price_risk(spark, market).collect()
    assert sorted(row.symbol for row in risks) == sorted(calibration)
    for row in risks:
        drift, stddev = (
            calibration[row.symbol]["drift"],
            calibration[row.symbol]["stddev"],
        )
        horizon_stddev = stddev * math.sqrt(19)
        expected = [
            19 * drift + horizon_stddev * NormalDist().inv_cdf(p)
            for p in (0.05, 0.5, 0.95)
        ]
        log_returns = np.log(np.array([row.p05, row.p50, row.p95]) / row.last_close)
        assert log_returns == pytest.approx(expected, abs=0.25 * horizon_stddev + 1e-9)
        min_log_returns = (stddev * random_walks + drift * np.arange(1, 20)).min(axis=1)
        assert row.dip_share == pytest.approx(
            np.mean(min_log_returns <= math.log(0.9)), abs=0.05
        )


def test_price_risk_is_deterministic_for_a_given_seed(models):
    baseline_rows = collect_sorted_rows(monte_carlo.simulate_price_risk(models))
    assert (
        collect_sorted_rows(monte_carlo.simulate_price_risk(models.repartition(3)))
        == baseline_rows
    )
    assert (
        collect_sorted_rows(monte_carlo.simulate_price_risk(models, seed=-1))
        != baseline_rows
    )
