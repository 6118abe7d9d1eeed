"""Tests for the backtest jobs, using small datasets with hand-computed results."""

import random
from collections import defaultdict

import pytest

from driftline.operators import ledgers
from driftline.plans.backtests import queries
from driftline.plans.risk.queries import pooled_loss_attribution
from driftline.plans.streams.queries import stream_paper_trading
from tests.support import (
    append_parquet_file,
    make_price_bars,
    approx_rows,
    day,
    create_df,
    make_path_rows,
    collect_sorted_rows,
    simulate_reference_trades,
)


@pytest.fixture(scope="module")
def worked(spark, tmp_path_factory):
    """Write one portfolio of A and B with funds of 200, using the same prices for paths, sheets and daily closes.

    day   1        1        2        3         3        4        closing   closing
    order buy 10 A buy 3 B  buy 0 A  sell 10 A buy 1 B  buy 2 A  sell 2 A  sell 4 B
    price 10       30       20       8         40       12       12        40
    cash  100      10       10       90        50       26       50        210
    """
    data_dir = tmp_path_factory.mktemp("worked")
    prices_by_symbol = {
        "A": {1: 10.0, 2: 20.0, 3: 8.0, 4: 12.0},
        "B": {1: 30.0, 3: 40.0},
    }
    append_parquet_file(data_dir, "portfolios", [(1, "A,B", 200.0, None, None)])
    for sheet_id, (symbol, prices) in enumerate(prices_by_symbol.items()):
        append_parquet_file(data_dir, "scenario_paths", make_path_rows(symbol, prices))
        append_parquet_file(
            data_dir,
            "scenario_sheets",
            [(sheet_id, symbol, n, price, *[None] * 9) for n, price in prices.items()],
        )
        append_parquet_file(data_dir, "daily_prices", make_price_bars(symbol, prices))
    return str(data_dir)


WORKED_RESULTS = {
    "positions": [
        (1, 1, 1, "A", 10, 10, 100),
        (1, 2, 1, "B", 3, 3, 90),
        (1, 3, 2, "A", 0, 10, 200),
        (1, 4, 3, "A", -10, 0, 0),
        (1, 5, 3, "B", 1, 4, 160),
        (1, 6, 4, "A", 2, 2, 24),
        (1, 7, 4, "A", -2, 0, 0),
        (1, 8, 3, "B", -4, 0, 0),
    ],
    "order_totals": [
        (1, "A", 2, 12, 1, 124, 80, 24, -20),
        (1, "B", 2, 4, 0, 130, 0, 160, 30),
    ],
    "symbol_order_flow": [
        ("A", 1, 1, 1, 10, 0, 100, 0),
        ("A", 2, 1, 0, 0, 0, 0, 0),
        ("A", 3, 1, 1, 0, 10, 0, 80),
        ("A", 4, 1, 1, 2, 2, 24, 24),
        ("B", 1, 1, 1, 3, 0, 90, 0),
        ("B", 3, 1, 1, 1, 4, 40, 160),
    ],
    "equity_curve": [
        (1, 1, 10, 190, 200, 200, 0),
        (1, 2, 10, 290, 300, 300, 0),
        (1, 3, 50, 160, 210, 300, 0.3),
        (1, 4, 26, 184, 210, 300, 0.3),
    ],
    "round_trips": [
        (1, "A", 1, 1, 3, 1, 10, 100, 80, False),
        (1, "A", 2, 4, 4, 1, 2, 24, 24, True),
        (1, "B", 1, 1, 3, 2, 4, 130, 160, True),
    ],
    # The running mean stays above 0 on day 3, so nothing is sold early and no cash is freed for further purchases.
    "strategy_comparison": [
        (1, "buy_and_hold", 4, 250, 25),
        (1, "momentum", 7, 210, 5),
        (1, "running_mean", 4, 250, 25),
    ],
    # Traded independently: A buys 1000 at 10, sells at 8 and buys 666 at 12; B buys 333 at 30 and closes at 40.
    "every_path_backtest": [
        ("A", 1, 4, 8_000, 8_000, 8_000),
        ("B", 1, 2, 13_330, 13_330, 13_330),
    ],
    "sheet_backtest": [(1, 2, 7, 200, 210, 5)],
    "historical_backtest": [(1, day(1), day(4), 7, 200, 210, 5)],
    "period_valuation": [
        (1, "A", day(1), day(4), 10, 12, 10, 20),
        (1, "B", day(1), day(3), 30, 40, 3, 30),
    ],
}


@pytest.mark.parametrize("name", WORKED_RESULTS)
def test_query_matches_worked_example(spark, worked, name):
    assert collect_sorted_rows(getattr(queries, name)(spark, worked)) == approx_rows(
        WORKED_RESULTS[name]
    )


def test_funds_sweep_buys_fewer_whole_shares_with_lower_funds(spark, worked):
    # With funds of 50: buy 2 A at 10, leaving insufficient funds for B at 30; sell both at 8; buy 1 A at 12.
    sweep_df = queries.funds_sweep(spark, worked, amounts=[50, 200])
    assert collect_sorted_rows(sweep_df) == approx_rows(
        [(1, 50, 4, 1, 46, -8), (1, 200, 7, 1, 210, 5)]
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_reinvestment_with_single_symbol(spark, tmp_path):
    append_parquet_file(tmp_path, "portfolios", [(1, "A", 100.0, None, None)])
    append_parquet_file(
        tmp_path,
        "scenario_paths",
        make_path_rows("A", dict(enumerate([10.0, 9.0, 20.0, 10.0, 25.0, 30.0], 1))),
    )
    assert collect_sorted_rows(
        queries.random_reinvestment_backtest(spark, tmp_path)
    ) == [
        (1, 0, 1, "A", 1, 2, "stop_loss", 10, 90),
        (1, 0, 2, "A", 3, 4, "stop_loss", 4, 50),
        (1, 0, 3, "A", 5, 6, "horizon", 2, 60),
    ]


def test_loss_risk_and_top_portfolios_from_known_trials(spark):
    profits_by_portfolio = {
        1: [-30.0, -10.0, *[2.0] * 38],
        2: [5.0] * 40,
        3: [-1e-9, 0.0] * 20,
    }
    trials_df = create_df(
        spark,
        [(n, p) for n, profits in profits_by_portfolio.items() for p in profits],
        "portfolio_id bigint, profit_pct double",
    )
    risk_df = ledgers.compute_loss_risk(trials_df)
    assert collect_sorted_rows(
        risk_df,
        "portfolio_id",
        "mean_pct",
        "n_losses",
        "worst_pct",
        "p05_pct",
        "tail_pct",
    ) == approx_rows(
        [
            (1, 0.9, 2, -30, -10, -20),
            (2, 5, 0, 5, 5, 5),
            (3, -5e-10, 0, -1e-9, -1e-9, -1e-9),
        ]
    )
    assert collect_sorted_rows(
        ledgers.top_by_mean(risk_df, 2), "rank_no", "portfolio_id"
    ) == [(1, 2), (2, 1)]


def test_pooled_loss_attribution_reports_gains_as_negative_losses(spark, worked):
    append_parquet_file(worked, "companies", [(1, "A", "A Ltd", "Energy", None)])
    assert collect_sorted_rows(pooled_loss_attribution(spark, worked)) == approx_rows(
        [
            ("sector", "Energy", 100, *[-20] * 3),
            ("sector", "Unknown", 100, *[-100 / 3] * 3),
            ("symbol", "A", 100, *[-20] * 3),
            ("symbol", "B", 100, *[-100 / 3] * 3),
            ("total", "ALL", 200, *[-160 / 3] * 3),
        ]
    )


@pytest.fixture(scope="module")
def tiny_prices(spark, tmp_path_factory):
    """Write prices low enough to overflow 64-bit share counts.

    Funds of 10,000 buy 1e24 shares of DUST or 5e18 of GRIT. One GRIT order fits in 64 bits, but two summed overflow.
    """
    data_dir = tmp_path_factory.mktemp("tiny")
    append_parquet_file(
        data_dir,
        "portfolios",
        [
            (n, symbol, 1e4, None, None)
            for n, symbol in enumerate(["DUST", "GRIT", "GRIT"])
        ],
    )
    append_parquet_file(
        data_dir,
        "scenario_paths",
        make_path_rows("DUST", {1: 1e-20, 2: 2e-20})
        + make_path_rows("GRIT", {1: 2e-15}),
    )
    append_parquet_file(
        data_dir, "daily_prices", make_price_bars("DUST", {1: 1e-20, 2: 2e-20})
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        ("equity_curve", ["equity"], [(10_000,), (20_000,)]),
        ("round_trips", ["shares", "cost", "proceeds"], [(None, 10_000, 20_000)]),
        ("order_totals", ["shares_bought", "profit"], [(None, 10_000)]),
        ("exit_rule_backtest", ["shares", "profit"], [(None, 10_000)]),
        ("period_valuation", ["shares", "profit"], [(None, 10_000)]),
        ("strategy_comparison", ["final_cash"], [(20_000,)] * 3),
        (
            "positions",
            ["seq", "shares_held", "position_value"],
            [(1, None, 10_000), (2, None, 20_000), (3, 0, 0)],
        ),
    ],
)
def test_monetary_values_are_correct_when_share_count_overflows(
    spark, tiny_prices, name, columns, expected
):
    assert collect_sorted_rows(
        getattr(queries, name)(spark, tiny_prices).filter("portfolio_id = 0"), *columns
    ) == approx_rows(expected)


def test_order_flow_preserves_value_when_share_count_overflows(spark, tiny_prices):
    order_flow_df = queries.symbol_order_flow(spark, tiny_prices).filter(
        "symbol = 'GRIT'"
    )
    assert collect_sorted_rows(
        order_flow_df, "n_trading", "shares_bought", "buy_value"
    ) == approx_rows([(2, None, 20_000)])


def test_paper_trading_resumes_after_share_count_overflow(spark, tmp_path):
    append_parquet_file(tmp_path, "portfolios", [(1, "DUST", 1e4, None, None)])
    for closes in ({1: 2e-20}, {2: 1e-20}):
        append_parquet_file(tmp_path, "daily_prices", make_price_bars("DUST", closes))
        accounts_df = stream_paper_trading(spark, tmp_path, out_dir=tmp_path / "out")
    assert collect_sorted_rows(accounts_df, "shares_held", "cash") == approx_rows(
        [(0, 5_000)]
    )


def test_floating_point_rounding_of_contributions_determines_purchase(spark, tmp_path):
    append_parquet_file(tmp_path, "portfolios", [(1, "A", 50.1, None, None)])
    append_parquet_file(
        tmp_path,
        "scenario_paths",
        make_path_rows("A", {1: 60.0, 2: 70.39999999999999, 3: 140.79999999999998}),
    )
    append_parquet_file(tmp_path, "contributions", [(2, 1, 2, 10.1), (1, 1, 2, 10.2)])
    assert collect_sorted_rows(
        queries.contribution_backtest(spark, tmp_path), "final_cash"
    ) == [(50.1 + 10.2 + 10.1,)]


def test_contributions_match_reference_exactly_across_arrow_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(9)
    prices_by_symbol = {
        symbol: {n: rng.uniform(5, 9) for n in range(first_day, 12, 2)}
        for first_day, symbol in enumerate("AB", 2)
    }
    contributions = [
        (n, max(n % 40 - 20, 0), rng.randint(1, 12), rng.uniform(0.1, 3))
        for n in range(3_000)
    ]
    append_parquet_file(
        tmp_path, "portfolios", [(n, "A,B", 100.0 + n, None, None) for n in range(25)]
    )
    append_parquet_file(
        tmp_path,
        "scenario_paths",
        make_path_rows("A", prices_by_symbol["A"])
        + make_path_rows("B", prices_by_symbol["B"]),
    )
    append_parquet_file(
        tmp_path, "contributions", contributions[::-1] + contributions[:99]
    )

    contributions_by_portfolio = defaultdict(list)
    for _, portfolio_id, day_no, amount in sorted(
        contributions, key=lambda contribution: contribution[2]
    ):
        contributions_by_portfolio[portfolio_id].append((day_no, amount))
    paths = [
        (list(prices), list(prices.values())) for prices in prices_by_symbol.values()
    ]
    expected = [
        (
            n,
            list(
                simulate_reference_trades(
                    100.0 + n, paths, contributions_by_portfolio[n]
                )
            )[-1][3],
        )
        for n in range(25)
    ]
    assert (
        collect_sorted_rows(
            queries.contribution_backtest(spark, tmp_path), "portfolio_id", "final_cash"
        )
        == expected
    )
