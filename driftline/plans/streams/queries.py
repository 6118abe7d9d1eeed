"""Streaming jobs over a data folder.

Each job streams an input table until all available data is processed, then returns its output table.
Rerunning with the same `out_dir` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from driftline.plans import inputs
from driftline.sources.catalog import read_table, stream_table
from driftline.sources.price_folders import RestoredArchive
from driftline.sources.warehouse import Warehouse
from driftline.streaming.bars import (
    start_calibration_stream,
    start_returns_stream,
    start_weekly_bars_stream,
)
from driftline.streaming.downloads import start_price_files_stream
from driftline.streaming.jobs import start_jobs_stream
from driftline.streaming.paper_trading import start_accounts_stream
from driftline.streaming.scenarios import follow_cases


def stream_price_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream `price_files` and maintain the latest bar per symbol and date, along with its source file."""
    files = stream_table(spark, data_dir, "price_files")
    return (
        start_price_files_stream(files, Warehouse(spark, out_dir))
        .final()
        .drop("fetched_at")
    )


def stream_daily_returns(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream `daily_prices` into daily returns, recomputing them when a late or corrected bar arrives."""
    return start_returns_stream(
        stream_table(spark, data_dir, "daily_prices"), Warehouse(spark, out_dir)
    ).final()


def stream_calibration(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream `daily_prices` and maintain each symbol's drift, volatility and last close."""
    return start_calibration_stream(
        stream_table(spark, data_dir, "daily_prices"), Warehouse(spark, out_dir)
    ).final()


def stream_weekly_bars(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the `daily_prices` stream into weekly bars for longer-horizon forecasts."""
    return start_weekly_bars_stream(
        stream_table(spark, data_dir, "daily_prices"), Warehouse(spark, out_dir)
    ).final()


def stream_scenario_cases(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Stream `scenario_paths` and maintain each symbol's worst, average and best case."""
    return follow_cases(
        stream_table(spark, data_dir, "scenario_paths"), Warehouse(spark, out_dir)
    ).final()


def stream_paper_trading(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Paper-trade each portfolio on the `daily_prices` stream and return its open positions and cash."""
    bars = stream_table(spark, data_dir, "daily_prices")
    return start_accounts_stream(
        bars, inputs.members(spark, data_dir), Warehouse(spark, out_dir)
    ).final()


def stream_job_runs(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run incoming `sim_jobs` against the archived price files and aggregate their outcomes by hour.

    The archive is restored once, at stream startup. Each micro-batch reads only the files its jobs request.
    """
    fetch = RestoredArchive(read_table(spark, data_dir, "price_files")).fetch
    return start_jobs_stream(
        stream_table(spark, data_dir, "sim_jobs"), fetch, Warehouse(spark, out_dir)
    ).final()
