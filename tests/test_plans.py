"""Test physical plans for large inputs and job behaviour on empty tables."""

import re

import pytest

from driftline.operators.skew import materialize_bucketed
from driftline.plans.directory import all_queries
from tests.support import TABLE_SCHEMAS, append_parquet_file

QUERIES = all_queries()


def get_physical_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def all_plans_of(spark, awkward_market, capsys, monkeypatch):
    """Return a function that runs a job and captures the physical plan of each write, then of the result."""

    def capture_plans(name):
        plans = []
        get_writer = type(spark.range(0)).write.fget
        write_spy = property(
            lambda df: plans.append(get_physical_plan(df, capsys)) or get_writer(df)
        )
        monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
        plans.append(get_physical_plan(QUERIES[name](spark, awkward_market), capsys))
        return plans

    return capture_plans


def test_calibration_deduplicates_before_shuffle_and_prunes_columns(
    spark, market, capsys
):
    plan = get_physical_plan(QUERIES["calibration"](spark, market), capsys)
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange") == 2
    assert "PushedFilters: [IsNotNull(trade_date)]" in plan
    assert not re.search("open_price|volume", plan)


@pytest.mark.parametrize(
    "name", ["volatility_stress", "bootstrap_paths", "paths_wide", "exit_rule_backtest"]
)
def test_path_generation_uses_no_python_udfs(spark, market, capsys, name):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(QUERIES[name](spark, market), capsys)
    )


@pytest.mark.parametrize(
    "name",
    [
        "portfolio_pnl",
        "terminal_risk",
        "random_portfolios",
        "period_valuation",
        "holding_correlations",
    ],
)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_input_plans_avoid_cross_joins_and_broadcast_only_top_hot_keys(
    spark, market, capsys, name
):
    plan = get_physical_plan(QUERIES[name](spark, market), capsys)
    assert not re.search("CartesianProduct|NestedLoop", plan)
    assert plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject(limit=")


@pytest.mark.parametrize(
    "name", ["portfolio_pnl", "strategy_loss_risk", "random_reinvestment_backtest"]
)
def test_backtest_scans_source_paths_once(
    spark, awkward_market, capsys, monkeypatch, name
):
    plans = []
    get_writer = type(spark.range(0)).write.fget
    write_spy = property(
        lambda df: plans.append(get_physical_plan(df, capsys)) or get_writer(df)
    )
    monkeypatch.setattr(type(spark.range(0)), "write", write_spy)
    plans.append(get_physical_plan(QUERIES[name](spark, awkward_market), capsys))
    assert (
        len(
            re.findall(
                r"FileScan parquet \[path_id#\d+L,symbol#\d+,day_no", "".join(plans)
            )
        )
        == 1
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_merge_avoids_redundant_shuffles(all_plans_of):
    initial_load_plan, parse_plan, _, upsert_plan, read_plan = all_plans_of(
        "merge_price_downloads"
    )
    assert "partial_max" in initial_load_plan.rpartition("Exchange")[2]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", parse_plan) == [
        "symbol",
        "location",
    ]
    assert re.findall(r"Exchange hashpartitioning\((\w+)", upsert_plan) == [
        "_part",
        "symbol",
    ]
    assert read_plan.count("Exchange") == 2


@pytest.mark.usefixtures("nothing_is_small")
def test_refresh_shuffles_and_sorts_merged_closes_once(all_plans_of):
    *_, recalibration_plan, _ = all_plans_of("refresh_calibration")
    # One exchange each for the closing prices, the changed symbols and the existing statistics.
    assert recalibration_plan.count("Exchange hashpartitioning(symbol") == 3
    assert recalibration_plan.count("Sort [") == 1
    assert not re.search("open_price|volume", recalibration_plan)


@pytest.mark.usefixtures("nothing_is_small")
def test_join_does_not_shuffle_bucketed_table(spark, capsys):
    bucketed = materialize_bucketed(
        spark.range(100).selectExpr("string(id % 7) AS symbol", "id AS n"),
        "symbol",
        "n",
    )
    orders = spark.range(5).selectExpr("string(id) AS symbol", "id AS n")
    joined = bucketed.join(orders.hint("shuffle_hash"), ["symbol", "n"])
    assert (get_physical_plan(joined, capsys).count("Exchange"), joined.count()) == (
        1,
        5,
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "name",
    [
        "correlation_groups",
        "job_batch",
        "pooled_loss_attribution",
        "random_reinvestment_backtest",
        "regime_switching_forecast",
        "return_factors",
        "risk_clusters",
        "similar_symbols",
        "simulate_until_converged",
        "walk_forward_selection",
    ],
)
def test_multi_pass_jobs_handle_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        append_parquet_file(tmp_path, table, [])
    assert QUERIES[name](spark, tmp_path).isEmpty()
