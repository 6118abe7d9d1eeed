"""Tests for the scenario generation and summary jobs, using hand-computed values and a reference simulation."""

import hashlib
import math
import statistics

import pytest

from driftline.plans.forecasts import queries as forecasts
from driftline.plans.matrices import queries as matrices
from driftline.plans.scenarios import queries as scenarios
from tests.support import (
    append_parquet_file,
    make_price_bars,
    approx_rows,
    make_path_rows,
    collect_sorted_rows,
)

RETURNS = [math.log(17 / 16), math.log(16 / 17)]
STDDEV = statistics.stdev(RETURNS)
DRIFT = -(STDDEV**2) / 2


@pytest.fixture(scope="module")
def small_market(spark, tmp_path_factory):
    """Write a dataset where A moves from 16 to 17 and back (mean log return 0) and FLAT has a constant price."""
    data_dir = tmp_path_factory.mktemp("small")
    append_parquet_file(
        data_dir,
        "daily_prices",
        make_price_bars("A", {0: 16.0, 1: 17.0, 2: 16.0})
        + make_price_bars("FLAT", {0: 5.0, 1: 5.0, 2: 5.0}),
    )
    append_parquet_file(data_dir, "companies", [(1, "A", "A Ltd", " Energy ", "n/a")])
    append_parquet_file(
        data_dir,
        "random_draws",
        [(1, "A", 1, [0.5, 0.975, 1.0]), (1, "A", 5, [0.25]), (1, "A", 6, None)],
    )
    return str(data_dir)


def draw(path_no, day):
    return (
        int(hashlib.md5(f"42|draw|A|{path_no}|{day}".encode()).hexdigest()[:13], 16)
        + 0.5
    ) / 2**52


def factor(u, stddev=STDDEV):
    return math.exp(-(stddev**2) / 2 + stddev * statistics.NormalDist().inv_cdf(u))


def compute_reference_path(path_no, factor_fn=factor):
    return [
        16 * math.prod(factor_fn(draw(path_no, day)) for day in range(1, end_day))
        for end_day in range(1, 21)
    ]


def compute_reference_cases(stddev):
    sorted_paths = [
        sorted(compute_reference_path(path_no, lambda u: factor(u, stddev)))
        for path_no in range(1, 11)
    ]
    return (
        min(path[0] for path in sorted_paths),
        min(path[9] for path in sorted_paths),
        max(path[18] for path in sorted_paths),
    )


def test_bootstrap_paths_resample_historical_returns(spark, small_market):
    paths = [
        compute_reference_path(path_no, lambda u: 16 / 17 if u < 0.5 else 17 / 16)
        for path_no in range(1, 11)
    ]
    expected = [
        ("A", path_no, day, price)
        for path_no, prices in enumerate(paths, 1)
        for day, price in enumerate(prices, 1)
    ]
    assert collect_sorted_rows(
        forecasts.bootstrap_paths(spark, small_market).filter("symbol = 'A'")
    ) == approx_rows(expected)


def test_volatility_stress_scales_stddev_using_same_draws(spark, small_market):
    stressed_df = forecasts.volatility_stress(
        spark, small_market, percentages=[100, 300]
    )
    expected = [
        ("A", 100 * k, k * STDDEV, k * k * DRIFT, *compute_reference_cases(k * STDDEV))
        for k in (1, 3)
    ]
    assert collect_sorted_rows(stressed_df) == approx_rows(
        expected + [("FLAT", level, 0, 0, 5, 5, 5) for level in (100, 300)]
    )


def test_sector_outlook_rolls_up_to_market_level(spark, small_market):
    worst, average, best = (
        (price - 16) * 100 / 16 for price in compute_reference_cases(STDDEV)
    )
    assert collect_sorted_rows(
        forecasts.sector_outlook(spark, small_market)
    ) == approx_rows(
        [
            ("industry", "Energy", "Unknown", 1, worst, average, best),
            ("industry", "Unknown", "Unknown", 1, 0, 0, 0),
            ("market", "ALL", "ALL", 2, worst, average / 2, best),
            ("sector", "Energy", "ALL", 1, worst, average, best),
            ("sector", "Unknown", "ALL", 1, 0, 0, 0),
        ]
    )


def test_path_count_doubles_until_mean_converges(spark, small_market):
    final_prices = []
    while len(final_prices) < 10 or statistics.stdev(final_prices) / math.sqrt(
        len(final_prices)
    ) > 0.04 * statistics.mean(final_prices):
        final_prices = [
            compute_reference_path(i + 1)[-1]
            for i in range(max(2 * len(final_prices), 10))
        ]
    expected = (
        "A",
        len(final_prices),
        statistics.mean(final_prices),
        statistics.stdev(final_prices) / math.sqrt(len(final_prices)),
        True,
    )
    converged_df = forecasts.simulate_until_converged(
        spark, small_market, tolerance=0.04
    )
    assert collect_sorted_rows(converged_df) == approx_rows(
        [expected, ("FLAT", 10, 5, 0, True)]
    )
    assert len(final_prices) > 10


def test_factors_and_prices_are_computed_from_supplied_draws(spark, small_market):
    median = math.exp(DRIFT)
    high = math.exp(DRIFT + STDDEV * 1.959963984540054)
    factors = collect_sorted_rows(
        matrices.factor_arrays(spark, small_market),
        "day_no",
        "path_no",
        "n_paths",
        "factor",
    )
    assert factors == approx_rows(
        [(1, 1, 3, median), (1, 2, 3, high), (1, 3, 3, None), (5, 1, 1, factor(0.25))]
    )

    prices_by_day = {
        1: [16, 16, 16],
        5: [16 * median, 16 * high, None],
        6: [16 * median * factor(0.25), None, None],
    }
    expected = [
        (day, path_no, price)
        for day, prices in prices_by_day.items()
        for path_no, price in enumerate(prices, 1)
    ]
    assert collect_sorted_rows(
        matrices.price_arrays(spark, small_market), "day_no", "path_no", "price"
    ) == approx_rows(expected)


def test_heavy_tailed_shocks_at_lower_quartile(spark, small_market):
    factors_df = matrices.custom_distribution_factors(spark, small_market).filter(
        "day_no = 5"
    )
    shocks = {"laplace": -math.log(2), "logistic": -math.log(3)}
    expected = [
        (name, shock, math.exp(DRIFT + STDDEV * shock))
        for name, shock in shocks.items()
    ]
    assert collect_sorted_rows(
        factors_df, "distribution", "shock", "factor"
    ) == approx_rows(expected)


def test_path_summary_and_terminal_risk_for_three_paths(spark, tmp_path):
    for path_id, prices in enumerate(
        [[10.0, 9.0, None, 14.0, 15.0], [10.0, 9.5], [10.0]]
    ):
        append_parquet_file(
            tmp_path,
            "scenario_paths",
            make_path_rows("A", dict(enumerate(prices, 1)), path_id),
        )
    assert collect_sorted_rows(scenarios.path_summary(spark, tmp_path)) == approx_rows(
        [
            ("A", 0, 4, 12, math.sqrt(26 / 3), 9, 9, 10, 15, 15),
            ("A", 1, 2, 9.75, math.sqrt(1 / 8), 9.5, 9.5, 9.5, 10, 10),
            ("A", 2, 1, 10, None, 10, 10, 10, 10, 10),
        ]
    )
    assert collect_sorted_rows(scenarios.terminal_risk(spark, tmp_path)) == approx_rows(
        [("A", 3, 1, 1, -5, 0, 50, -5)]
    )
