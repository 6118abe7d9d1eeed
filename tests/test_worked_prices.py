"""Tests for the price history jobs, using series with hand-computed results."""

import math
from datetime import date
from itertools import accumulate

from driftline.plans.forecasts.queries import walk_forward_selection
from driftline.plans.prices import queries
from driftline.plans.risk.queries import historical_value_at_risk, holding_correlations
from driftline.sources.warehouse import Warehouse
from tests.support import (
    NOON,
    append_parquet_file,
    make_price_bars,
    approx_rows,
    day,
    collect_sorted_rows,
)

LN2 = math.log(2)


def make_power_of_two_bars(symbol, exponents):
    """Build bars that start at 1 and are multiplied by 2**exponent each day, so log returns are multiples of LN2."""
    return make_price_bars(
        symbol,
        {n: 2.0**total for n, total in enumerate(accumulate(exponents, initial=0))},
    )


def test_ewma_volatility_skips_null_returns(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "daily_prices",
        make_price_bars("A", {0: 1.0, 1: 2.0, 2: None, 3: 4.0, 4: 4.0, 5: 16.0}),
    )
    variances = {1: 1, 4: 0.94, 5: 0.94**2 + 0.06 * 4}
    expected = [
        ("A", day(n), LN2 * math.sqrt(variance)) for n, variance in variances.items()
    ]
    assert collect_sorted_rows(queries.ewma_volatility(spark, tmp_path)) == approx_rows(
        expected
    )


def test_quality_report_counts_each_issue_type(spark, tmp_path):
    null_date_bar = (90, "A", None, *[1.0] * 4, 1, NOON)
    inverted_range_bar = (91, "A", day(9), 1.0, 1.0, 2.0, 1.0, 1, NOON)
    bar_versions = make_price_bars("A", {0: 5.0, 1: 0.0, 2: 6.0}) + make_price_bars(
        "A", {0: 7.0, 2: math.nan}, hour=1
    )
    append_parquet_file(
        tmp_path,
        "daily_prices",
        [*bar_versions, null_date_bar, inverted_range_bar, inverted_range_bar],
    )
    assert collect_sorted_rows(queries.history_quality(spark, tmp_path)) == [
        ("A", 8, 1, 4, 1, 2, 1, 7, day(0), day(9))
    ]


def test_symbol_coverage_reports_presence_in_each_source(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "daily_prices",
        make_power_of_two_bars("A", [1, -1]) + make_power_of_two_bars("b", []),
    )
    append_parquet_file(
        tmp_path,
        "companies",
        [
            (n, *company, None, None)
            for n, company in enumerate([("A", "Old"), (" a", "New")])
        ],
    )
    append_parquet_file(
        tmp_path,
        "portfolios",
        [(*row, None, None) for row in [(1, "A,B", 1.0), (2, "a", 1.0), (3, "A", 0.0)]],
    )
    assert collect_sorted_rows(queries.symbol_coverage(spark, tmp_path)) == [
        ("A", True, "New", 3, 2, True),
        ("B", False, None, 0, 1, False),
        ("b", False, None, 1, 0, False),
    ]


def test_forecast_interval_covers_only_small_moves(spark, tmp_path):
    # After 30 returns of +/-1, the 19-step forecast interval is -6.8 +/- 7.3 in units of LN2.
    for symbol, move in {"DOWN": -15, "IN": 0, "UP": 1}.items():
        append_parquet_file(
            tmp_path,
            "daily_prices",
            make_power_of_two_bars(symbol, [1, -1] * 15 + [0] * 18 + [move]),
        )
    expected = [("DOWN", 1, 1, 0, 0), ("IN", 1, 0, 0, 1), ("UP", 1, 0, 1, 0)]
    assert collect_sorted_rows(queries.forecast_coverage(spark, tmp_path)) == expected


def test_normality_of_two_point_distributions(spark, tmp_path):
    histories = {
        "EVEN": [1, -1] * 15,
        "SKEWED": [1, 0, 0, 0, 0] * 6,
        "FLAT": [0] * 30,
        "SHORT": [1, -1] * 14,
    }
    for symbol, exponents in histories.items():
        append_parquet_file(
            tmp_path, "daily_prices", make_power_of_two_bars(symbol, exponents)
        )
    expected = [
        ("EVEN", 30, 0, -2, 5, True),
        ("SKEWED", 30, 1.5, 0.25, 5 * (1.5**2 + 0.25**2 / 4), False),
    ]
    assert collect_sorted_rows(
        queries.return_normality(spark, tmp_path)
    ) == approx_rows(expected)


def test_outliers_are_scored_against_prior_returns(spark, tmp_path):
    for symbol, exponents in {
        "JUMP": [1, -1] * 15 + [-6],
        "MILD": [1, -1] * 15 + [5],
        "NEW": [1, -1] * 14 + [9],
    }.items():
        append_parquet_file(
            tmp_path, "daily_prices", make_power_of_two_bars(symbol, exponents)
        )
    expected = [("JUMP", day(31), 1 / 64, -6 * LN2, -6 / math.sqrt(30 / 29))]
    assert collect_sorted_rows(queries.return_outliers(spark, tmp_path)) == approx_rows(
        expected
    )


def test_correlations_and_historical_var_for_square_wave_returns(spark, tmp_path):
    histories = {
        "A": [1, -1] * 20,
        "B": [-1, 1] * 20,
        "C": [1, 1, -1, -1] * 10,
        "D": [0] * 39 + [-2],
    }
    for symbol, exponents in histories.items():
        append_parquet_file(
            tmp_path, "daily_prices", make_power_of_two_bars(symbol, exponents)
        )
    append_parquet_file(
        tmp_path,
        "portfolios",
        [(n, s, 100.0, None, None) for n, s in enumerate(["A,B", "C,A", "D", "B,A,X"])],
    )
    assert collect_sorted_rows(holding_correlations(spark, tmp_path)) == approx_rows(
        [
            ("A", "B", 2, 40, -1),
            ("A", "C", 1, 40, 0),
            ("A", "X", 1, 0, None),
            ("B", "X", 1, 0, None),
        ]
    )
    # Each day one of A and B doubles and the other halves, so the portfolio gains 25%.
    assert collect_sorted_rows(
        historical_value_at_risk(spark, tmp_path)
    ) == approx_rows(
        [(0, 40, -25, -25, -25), (1, 40, 50, 50, 50), (2, 40, 0, 37.5, 75)]
    )


def test_split_adjustment_restates_prior_closes_and_ignores_mistyped_price(
    spark, tmp_path
):
    mistyped_bar = (99, "A", day(2), 500.0, 51.0, 49.0, 50.0, 1, NOON)
    append_parquet_file(
        tmp_path,
        "daily_prices",
        [
            *make_price_bars("A", {0: 102.0, 1: 50.0, 3: None, 4: 200.0, 5: 500.0}),
            mistyped_bar,
        ],
    )
    adjusted_df = queries.split_adjusted_history(
        spark, tmp_path, out_dir=tmp_path / "out"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            adjusted_df, "trade_date", "adjusted_close", "log_returns"
        )
    ] == approx_rows(
        [
            (204, None),
            (200, math.log(200 / 204)),
            (200, 0),
            (None, None),
            (200, None),
            (500, math.log(2.5)),
        ]
    )
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path / "out").table("splits").read()
    ) == [("A", day(1), 2), ("A", day(4), 0.25)]


def test_walk_forward_ranking_excludes_test_month(spark, tmp_path):
    # Day 41 is the last day of December. The faster a symbol rose until then, the more it loses in January.
    for growth_level, symbol in enumerate("ABCDE"):
        closes = {n: 2.0 ** ((growth_level - 2) * (n - 41)) for n in range(42)}
        append_parquet_file(
            tmp_path,
            "daily_prices",
            make_price_bars(
                symbol, closes | ({50: 2.0**-growth_level} if growth_level else {})
            ),
        )
    results_df = walk_forward_selection(spark, tmp_path)
    expected = [
        (
            date(2024, 1, 1),
            5 - growth_level,
            1,
            int(growth_level == 0),
            2.0 ** (19 * (growth_level - 2)),
            2.0**-growth_level,
            10_000 / 2**growth_level,
        )
        for growth_level in reversed(range(5))
    ]
    assert collect_sorted_rows(results_df) == approx_rows(expected)
