"""Tests for trading signals, the momentum strategy and exit rules."""

import math
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from driftline.operators import books, exits, picks, portfolios, signals, trading
from driftline.operators.skew import get_parallelism
from driftline.plans import inputs
from driftline.plans.backtests.queries import backtest_ledger, pick_paths
from driftline.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    create_df,
    collect_sorted_rows,
    simulate_reference_trades,
)

TRACK_SCHEMA = "portfolio_id bigint, slot int, symbol string, funds double, days array<int>, prices array<double>"

PATHS = st.dictionaries(
    st.integers(-3, 12), st.just(10.0) | st.floats(5, 20), min_size=1, max_size=8
).map(lambda prices: (sorted(prices), [prices[day] for day in sorted(prices)]))

# Worked example with initial funds of 10,000. Each row holds one day's three prices, expected quantities and outlooks.
WORKED_EXAMPLE = [
    ((1745.530029296875, 263.19000244140625, 149.6199951171875), (1, 12, 22), "BBB"),
    ((1821.1505181370044, 245.86861972824198, 151.51272810879016), (0, -12, 10), "BSB"),
    ((1842.0135754749651, 236.26625334697493, 153.2640550593828), (0, 0, 7), "BSB"),
    ((1907.220146046128, 247.32655790614575, 147.66921778183877), (0, 2, -39), "BBS"),
    ((1972.7715829167523, 244.26782556068173, 147.26748850075634), (1, -2, 0), "BSS"),
    ((1994.071770222609, 253.2189474651591, 144.31455586087606), (0, 7, 0), "BBS"),
    ((1994.2138320221031, 237.6563380159748, 143.54340814327054), (0, -7, 0), "BSS"),
    ((2019.9112511464944, 237.96931824156454, 142.29968570007847), (0, 0, 0), "BSS"),
    ((1995.7709519117618, 244.51648211516803, 142.50286804611562), (-2, 13, 15), "SBB"),
    ((1980.7407165829306, 238.2054404982603, 145.24852981758028), (0, -13, 17), "SSB"),
    ((1770.6761004314574, 243.07697107036714, 143.5419340713539), (0, 7, -32), "SBS"),
    ((1834.739585534063, 241.70242201788227, 143.75985101142336), (1, -7, 18), "BSB"),
    ((1879.1428802094172, 258.35531059537425, 140.40340522632485), (0, 6, -18), "BBS"),
    ((1905.9185583861854, 263.62091737609353, 148.2504573042822), (1, 5, 6), "BBB"),
    ((1823.1254368937944, 279.93822874993515, 148.4925006079745), (-2, 6, 9), "SBB"),
    ((1771.3343008127158, 291.19639873865896, 142.51259154580487), (0, 3, -15), "SBS"),
    ((1720.7059778289665, 291.57635599582824, 142.95215598987642), (0, 4, 6), "SBB"),
    ((1775.108971138221, 315.07294959087864, 146.29724832856883), (0, 2, 3), "BBB"),
    ((1798.5537952264597, 345.16677271885436, 141.6084479027531), (0, 0, -9), "BBS"),
    ((1840.1019323865196, 332.8855455149993, 141.75591456319827), (0, -26, 0), "BSS"),
]


def create_tracks_df(spark, funds, *paths):
    rows = [
        (1, slot, f"S{slot}", funds, list(range(1, len(path) + 1)), list(path))
        for slot, path in enumerate(paths)
    ]
    return create_df(spark, rows, TRACK_SCHEMA)


def ledger(spark, funds, *paths):
    accounts_df = trading.open_accounts(
        create_tracks_df(spark, funds, *paths), ["portfolio_id"]
    )
    return (
        trading.with_share_counts(trading.ledger(accounts_df))
        .toArrow()
        .sort_by("seq")
        .to_pydict()
    )


def test_ledger_matches_worked_example(spark):
    prices, quantities, outlooks = zip(*WORKED_EXAMPLE)
    entries = ledger(spark, 10_000, *zip(*prices))
    assert entries["quantity"] == [
        quantity for day in quantities for quantity in day
    ] + [0, 0, 0]
    assert (
        "".join(outlook[0] for outlook in entries["outlook"])
        == "".join(outlooks) + "SSS"
    )
    assert entries["mean_pct_change"][6] == 0.011039052943434985
    assert entries["remaining_funds"][-1] == 10896.639901813844


def test_open_positions_are_liquidated_at_end(spark):
    entries = ledger(spark, 100, [30, 33, 36])
    assert entries["quantity"] == [3, 0, 0, -3]
    assert entries["insufficient_funds"] == [False, True, True, False]
    assert entries["is_liquidation"] == [False, False, False, True]
    assert entries["remaining_funds"][-1] == 118


def test_constant_prices_can_overdraw_account(spark):
    entries = ledger(spark, 100, [10, 10], [30, 30])
    assert entries["quantity"] == [5, 1, 5, 0, -10, -1]
    assert entries["remaining_funds"] == [50, 20, -30, -30, 70, 100]


def test_cash_equal_to_price_is_insufficient_funds(spark):
    entries = ledger(spark, 10, [10])
    assert (entries["insufficient_funds"], entries["remaining_funds"]) == (
        [True, False],
        [10, 10],
    )


def test_quantity_overflow_returns_null_and_preserves_cost(spark):
    entries = ledger(spark, 100, [1e-300], [10])
    assert (entries["quantity"], entries["market_cost"]) == (
        [None, 5, None, -5],
        pytest.approx([50] * 4),
    )


@pytest.mark.parametrize(
    ("rule", "outlook"), [("momentum", "SELL"), ("running_mean", "BUY")]
)
def test_momentum_and_running_mean_signals_differ(spark, rule, outlook):
    assert (
        signals.get_last_observations(
            create_tracks_df(spark, 1, [100, 110, 103.4]), rule
        )
        .first()
        .outlook
        == outlook
    )


def test_unknown_signal_rule_raises(spark):
    with pytest.raises(ValueError, match="rule must be"):
        signals.observations(create_tracks_df(spark, 1, [1]), "hunch")


def test_ragged_accounts_match_reference_exactly_across_passes(spark, monkeypatch):
    monkeypatch.setattr(books, "PRICES_PER_PASS", 500)
    rng = random.Random(5)

    def make_random_path():
        days = sorted(rng.sample(range(-5, 40), rng.randint(1, 25)))
        return days, [rng.choice([10.0, 10.0, 12.5, rng.uniform(1, 30)]) for _ in days]

    accounts = [
        (rng.choice([10.0, 100.0, 1e6]), [make_random_path() for _ in range(n % 6 + 1)])
        for n in range(120)
    ]
    # After one drop followed by constant prices, the signal decays until it underflows to 0 and buying resumes.
    accounts.append((1000.0, [(list(range(300)), [11.0] + [10.0] * 299)]))
    rows = [
        (n, slot, "S", funds, *path)
        for n, (funds, paths) in enumerate(accounts)
        for slot, path in enumerate(paths)
    ]

    ledger_df = trading.ledger(
        trading.open_accounts(
            create_df(spark, rows[::-1], TRACK_SCHEMA), ["portfolio_id"]
        )
    )
    columns = (
        "portfolio_id",
        "seq",
        "slot",
        "day_no",
        "quantity",
        "remaining_funds",
        "insufficient_funds",
    )
    assert collect_sorted_rows(ledger_df, *columns) == [
        (portfolio_id, seq, *entry)
        for portfolio_id, account in enumerate(accounts)
        for seq, entry in enumerate(simulate_reference_trades(*account), start=1)
    ]


@given(
    st.lists(
        st.tuples(st.floats(1, 1e6), st.lists(PATHS, min_size=1, max_size=4)),
        min_size=1,
        max_size=4,
    )
)
@settings(deadline=None, database=None)
def test_arbitrary_accounts_match_reference_and_close_all_positions(accounts):
    for copies in (1, 40):
        rows = [
            {
                "funds": funds,
                "members": [{"days": days, "prices": prices} for days, prices in paths],
            }
            for funds, paths in accounts * copies
        ]
        entries = books.Books(
            pa.RecordBatch.from_pylist(rows), signals.MOMENTUM
        ).entries()
        expected = [
            entry[2:4]
            for account in accounts
            for entry in simulate_reference_trades(*account)
        ] * copies
        assert list(zip(entries["quantity"], entries["remaining_funds"])) == expected
        assert sum(entries["quantity"]) == 0


def test_full_account_batch_has_bounded_peak_memory():
    path = (list(range(20)), [10.0 + day % 3 for day in range(20)])
    account = {"funds": 1000.0, "members": [{"days": path[0], "prices": path[1]}] * 5}
    batch = pa.RecordBatch.from_pylist([account] * 10_000)
    tracemalloc.start()
    try:
        cash_by_pass = [
            books.Books(chunk, signals.MOMENTUM).totals()["final_cash"]
            for chunk in books.in_passes(batch)
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 40e6
    assert [cash for chunk in cash_by_pass for cash in chunk] == [
        list(simulate_reference_trades(1000.0, [path] * 5))[-1][3]
    ] * 10_000


def test_trials_with_shared_paths_match_separate_accounts(
    spark, awkward_market, monkeypatch
):
    monkeypatch.setattr(books, "PRICES_PER_PASS", 1000)
    members_df = inputs.members(spark, awkward_market)
    paths_df = inputs.scenario_paths(spark, awkward_market)
    n_trials = picks.TRIALS_PER_BLOCK + 3
    block_results_df = trading.compute_trial_results(
        picks.build_trial_blocks(members_df, paths_df, n_trials)
    )
    accounts_df = trading.open_accounts(
        picks.sample_tracks(members_df, paths_df, n_trials), ["portfolio_id", "trial"]
    )
    assert_same_rows(
        block_results_df, trading.results(accounts_df).select(*block_results_df.columns)
    )


def test_partition_count_scales_with_trial_count(spark, monkeypatch):
    monkeypatch.setattr(picks, "PICKS_PER_TASK", 10)
    members_df = portfolios.members(
        create_df(
            spark,
            [(1, "A,B", 100.0)],
            "portfolio_id bigint, symbols string, funds double",
        )
    )
    rows = [("A", 1, [1], [5.0]), ("B", 2, [1], [7.0])]
    paths_df = create_df(
        spark,
        rows,
        "symbol string, path_id bigint, days array<int>, prices array<double>",
    )
    n_tasks = 3 * get_parallelism(spark)
    assert (
        picks.build_trial_blocks(
            members_df, paths_df, trials=5 * n_tasks
        ).rdd.getNumPartitions()
        == n_tasks
    )


@pytest.mark.parametrize("paths_per_batch", [1, 4, 25])
def test_trial_results_match_reference_with_small_arrow_batches(
    spark, configure, paths_per_batch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", paths_per_batch)
    rng = random.Random(7)

    def make_random_path():
        days = sorted(rng.sample(range(12), rng.randint(1, 8)))
        return days, [rng.uniform(5, 20) for _ in days]

    rows = [
        (
            portfolio_id,
            block,
            500.0,
            slot,
            "CBA"[slot],
            [block + offset for offset in offsets],
            *make_random_path(),
        )
        for portfolio_id in range(20)
        for block in (1, 4)
        for slot in range(portfolio_id % 3 + 1)
        for offsets in rng.choice([[[0, 1, 2]], [[1], [0, 2]], [[2], [0], [1]]])
    ]
    schema = "portfolio_id bigint, block int, funds double, slot int, symbol string, trials array<int>, "
    blocks_df = create_df(
        spark, rows[::-1], schema + "days array<int>, prices array<double>"
    )

    def compute_expected_cash(portfolio_id, trial):
        paths = [row[-2:] for row in rows if row[0] == portfolio_id and trial in row[5]]
        return list(simulate_reference_trades(500.0, paths))[-1][3]

    assert collect_sorted_rows(
        trading.compute_trial_results(blocks_df), "portfolio_id", "trial", "final_cash"
    ) == [
        (portfolio_id, trial, compute_expected_cash(portfolio_id, trial))
        for portfolio_id in range(20)
        for trial in range(1, 7)
    ]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (exits.ExitRule(), [("stop_loss", 3), ("plateau", 7), ("horizon", 7)]),
        (
            exits.ExitRule(stop_level=0.5, plateau_days=2),
            [("horizon", 4), ("plateau", 4), ("horizon", 7)],
        ),
    ],
)
def test_exit_rules(spark, rule, expected):
    paths = ([100, 96, 95, 200], [100, 110, 110, 105, 110, 101, 101, 300], [100] * 7)
    exits_df = exits.hold_until_exit(
        create_tracks_df(spark, 1000, *paths), col("funds"), rule
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(exits_df, "slot", "exit_reason", "exit_day")
    ] == expected


def test_portfolios_without_paths_are_excluded_and_reported(
    spark, awkward_market, tmp_path
):
    selected_ids = {
        row.portfolio_id
        for row in pick_paths(
            spark, awkward_market, trials=1, out_dir=tmp_path
        ).collect()
    }
    excluded_portfolios = dict(
        Warehouse(spark, tmp_path).table("left_out_portfolios").read().collect()
    )
    assert sorted(excluded_portfolios.values()) == [
        ["BLANK"],
        ["HOT\t"],
        ["NOPE"],
        ["SUNK", "ZERO", "HOLES"],
    ]
    assert selected_ids.isdisjoint(excluded_portfolios)


def test_ledger_csv_write_is_idempotent(spark, awkward_market, tmp_path):
    for _ in range(2):
        ledger_df = backtest_ledger(
            spark, awkward_market, out_dir=tmp_path, file_format="csv"
        )
    assert_same_rows(ledger_df, run_reference_sql(awkward_market, "backtest_ledger"))
    assert (
        Warehouse(spark, tmp_path).table("ledger", file_format="csv").read().count()
        == ledger_df.count()
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_random_candidates_are_uniform_distinct_and_deterministic(spark):
    symbols_df = spark.range(3000).selectExpr("format_string('S%04d', id) AS symbol")
    rows = collect_sorted_rows(portfolios.sample_candidates(symbols_df))
    assert [row[:2] for row in rows] == [
        (candidate_no, slot) for candidate_no in range(1, 3001) for slot in range(3)
    ]
    assert len({(candidate_no, symbol) for candidate_no, _, symbol in rows}) == len(
        rows
    )
    symbol_counts = Counter(symbol for _, _, symbol in rows)
    assert max(symbol_counts.values()) <= 15
    assert 1 - len(symbol_counts) / 3000 == pytest.approx(math.exp(-3), abs=0.015)
    assert (
        collect_sorted_rows(portfolios.sample_candidates(symbols_df.repartition(3)))
        == rows
    )


@pytest.mark.parametrize(("n_symbols", "n_rows"), [(0, 0), (2, 0), (3, 9)])
def test_random_candidates_require_enough_symbols(spark, n_symbols, n_rows):
    candidates_df = portfolios.sample_candidates(
        spark.range(n_symbols).selectExpr("string(id) AS symbol")
    )
    assert (
        len(set(collect_sorted_rows(candidates_df, "candidate_no", "symbol"))) == n_rows
    )
