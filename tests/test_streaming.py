"""Test that streaming results match batch results regardless of arrival order or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from driftline.plans.streams import queries
from driftline.sources.catalog import read_table, stream_table
from driftline.sources.price_folders import RestoredArchive
from driftline.sources.warehouse import Table, Warehouse
from driftline.streaming.bars import start_weekly_bars_stream
from driftline.streaming.closes import CloseLog
from tests.awkward_market import build_price_csv, random_walk
from tests.support import (
    NOON,
    append_parquet_file,
    assert_same_rows,
    make_price_bars,
    run_reference_sql,
    day,
    collect_sorted_rows,
)

# Stream name -> (streaming source, static tables, last table written by each micro-batch).
STREAMS = {
    "stream_price_files": ("price_files", [], "prices"),
    "stream_daily_returns": ("daily_prices", [], "returns"),
    "stream_calibration": ("daily_prices", [], "calibration"),
    "stream_weekly_bars": ("daily_prices", [], "weekly_bars"),
    "stream_scenario_cases": ("scenario_paths", [], "cases"),
    "stream_paper_trading": ("daily_prices", ["portfolios"], "paper_accounts"),
    "stream_job_runs": ("sim_jobs", ["price_files"], "hourly_totals"),
}


def test_weekly_bars_stream_reads_only_affected_year_partition(
    spark, tmp_path, monkeypatch
):
    append_parquet_file(
        tmp_path, "daily_prices", make_price_bars("A", {-800: 1.0, -400: 2.0, 0: 3.0})
    )
    queries.stream_weekly_bars(spark, tmp_path, out_dir=tmp_path / "out")
    append_parquet_file(tmp_path, "daily_prices", make_price_bars("A", {1: 4.0}))
    original_load, loaded_paths = Table._load, []
    monkeypatch.setattr(
        Table,
        "_load",
        lambda table, paths: loaded_paths.extend(paths) or original_load(table, paths),
    )
    stream = start_weekly_bars_stream(
        stream_table(spark, tmp_path, "daily_prices"),
        Warehouse(spark, tmp_path / "out"),
    )
    stream.query.awaitTermination()
    assert {path.rpartition("_")[2] for path in loaded_paths} == {"2023"}
    assert collect_sorted_rows(stream.read(), "open_price", "close_price") == [
        (1, 1),
        (2, 2),
        (3, 4),
    ]


def test_restored_files_are_fetched_without_scanning_archive(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "price_files",
        [(f"x/daily_{symbol}.csv", NOON, build_price_csv([1.0])) for symbol in "AB"],
    )
    fetch = RestoredArchive(read_table(spark, tmp_path, "price_files")).fetch
    files = fetch(spark.sql("SELECT 'x/daily_A.csv' AS file_path"))
    assert (files.inputFiles(), collect_sorted_rows(files)) == (
        [],
        [("x/daily_A.csv", build_price_csv([1.0]))],
    )


def test_late_bar_upserts_two_returns_and_unchanged_or_stale_bars_upsert_none(
    spark, tmp_path
):
    append_parquet_file(
        tmp_path,
        "daily_prices",
        make_price_bars("A", {0: 10.0, 1: 11.0, 400: 13.0, 401: 14.0})
        + make_price_bars("B", {5: 1.0}),
    )
    queries.stream_daily_returns(spark, tmp_path, out_dir=tmp_path / "out")
    append_parquet_file(
        tmp_path,
        "daily_prices",
        make_price_bars("A", {0: 10.0, 2: 20.0}, hour=1)
        + make_price_bars("B", {5: 9.0}, hour=-1),
    )
    queries.stream_daily_returns(spark, tmp_path, out_dir=tmp_path / "out")

    upserted_returns = (
        Warehouse(spark, tmp_path / "out").table("returns").written_after(0)
    )
    assert collect_sorted_rows(upserted_returns, "symbol", "trade_date", "change") == [
        ("A", day(2), 9.0),
        ("A", day(400), -7.0),
    ]


def test_price_correction_can_close_paper_account(spark, tmp_path):
    append_parquet_file(
        tmp_path,
        "portfolios",
        [(1, "A,B", 100.0, None, None), (2, "A", 100.0, None, None)],
    )
    append_parquet_file(
        tmp_path,
        "daily_prices",
        make_price_bars("A", {0: 30.0}) + make_price_bars("B", {1: 20.0}),
    )
    accounts = queries.stream_paper_trading(spark, tmp_path, out_dir=tmp_path / "out")
    assert collect_sorted_rows(accounts, "portfolio_id", "shares_held", "cash") == [
        (1, 1, 30),
        (1, 2, 30),
        (2, 3, 10),
    ]

    append_parquet_file(
        tmp_path, "daily_prices", make_price_bars("B", {1: None}, hour=1)
    )
    accounts = queries.stream_paper_trading(spark, tmp_path, out_dir=tmp_path / "out")
    assert collect_sorted_rows(accounts, "portfolio_id", "shares_held", "cash") == [
        (2, 3, 10)
    ]
    updated_accounts = (
        Warehouse(spark, tmp_path / "out").table("paper_accounts").written_after(0)
    )
    assert collect_sorted_rows(updated_accounts, "portfolio_id") == [(1,)]


def test_paper_accounts_update_without_history_when_bars_arrive_in_order(
    spark, tmp_path, monkeypatch
):
    history = {symbol: dict(enumerate(random_walk(symbol, 30))) for symbol in "AB"}
    history["HALTED"] = {0: 5.0, 1: 6.0, 20: None}
    portfolios = [
        (1, "A,HALTED,B", 1e4, None, None),
        (2, "B", 500.0, day(3), day(15)),
        (3, "HALTED", 90.0, None, None),
    ]
    append_parquet_file(tmp_path, "portfolios", portfolios)
    read_history = CloseLog.histories
    monkeypatch.setattr(
        CloseLog, "histories", lambda log, df: read_history(log, df).limit(0)
    )

    for days in (range(10), range(10, 11), range(11, 30)):
        for symbol, closes in history.items():
            append_parquet_file(
                tmp_path,
                "daily_prices",
                make_price_bars(symbol, {n: closes[n] for n in days if n in closes}),
            )
        accounts = queries.stream_paper_trading(
            spark, tmp_path, out_dir=tmp_path / "out"
        )
    assert_same_rows(accounts, run_reference_sql(tmp_path, "stream_paper_trading"))
