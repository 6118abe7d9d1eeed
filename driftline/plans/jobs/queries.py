"""Queries that run the jobs in `sim_jobs` against the download folders archived in `price_files`."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip

from driftline.operators import downloads, jobs, matrices, trading
from driftline.operators.previews import PREVIEW_ROWS, preview_runs
from driftline.plans.jobs import runner
from driftline.sources.catalog import read_table
from driftline.sources.price_folders import fetch_restored
from driftline.sources.warehouse import Warehouse
from driftline.sources.workspace import materialize


def job_validation(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate and parse raw job arguments into typed parameters. Writes `invalid_jobs` with their raw values."""
    submitted_jobs = read_table(spark, data_dir, "sim_jobs")
    validated_jobs = jobs.validate(submitted_jobs)
    invalid_jobs = validated_jobs.filter("status != 'valid'").select(
        *submitted_jobs.columns, "status"
    )
    Warehouse(spark, out_dir).publish("invalid_jobs", invalid_jobs)
    return validated_jobs.select("job_id", "status", *jobs.PARAMETERS)


def scan_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load typed bars from the price files requested by valid jobs; no other file is opened."""
    requested_files = (
        jobs.get_requested_files(_load_validated_jobs(spark, data_dir))
        .select("file_path")
        .distinct()
    )
    return downloads.get_valid_bars(
        downloads.parse_lines(_create_fetcher(spark, data_dir)(requested_files))
    )


def job_forecast_summaries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run each runnable job's forecast stage, returning each symbol's calibration and worst, average and best cases.

    Writes the simulated `paths` (packed in blocks of days), the `summaries`, and the `reports` as text.
    """
    return runner.write_forecasts(
        _build_run_plan(spark, data_dir), Warehouse(spark, out_dir)
    ).drop("n_paths", "n_days")


def job_path_matrices(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Return the growth factor and price for every path and day that each job simulates.

    Writes them as daily arrays in `matrices`, from which the result is read, and in wide format in `price_sheets`.
    """
    stored_matrices = runner.write_matrices(
        _build_run_plan(spark, data_dir), Warehouse(spark, out_dir)
    )
    daily_arrays = stored_matrices.select(
        *jobs.DAY_KEY, arrays_zip("factors", "prices").alias("cells")
    )
    value_exprs = ("cell.factors AS factor", "cell.prices AS price")
    return matrices.explode_to_cells(daily_arrays, "cells", "cell").selectExpr(
        *jobs.DAY_KEY, "path_no", "n_paths", *value_exprs
    )


def job_stage_previews(
    spark: SparkSession, data_dir: str, *, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Preview the first `rows` rows of the returns, growth factors and simulated prices for each job and symbol."""
    return preview_runs(
        _build_run_plan(spark, data_dir), _create_fetcher(spark, data_dir), rows
    ).values()


def forecast_and_backtest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Simulate paths from the price files, backtest them and return the trade ledger of each runnable job.

    Writes `picks`, `ledger` and `results`. `runner.run_once` does the same for a single run.
    """
    ledger = runner.write_trades(
        _build_run_plan(spark, data_dir), Warehouse(spark, out_dir)
    ).ledger
    return ledger.select(
        "job_id", "seq", "day_no", "symbol", "path_no", *trading.ENTRY_COLUMNS
    )


def job_batch(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Run all jobs and return each job's outcome. Rerun with the same `out_dir` to resume an interrupted batch."""
    job_list = read_table(spark, data_dir, "sim_jobs")
    return runner.run_batch(
        job_list, _create_fetcher(spark, data_dir), Warehouse(spark, out_dir)
    )


def _load_validated_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(jobs.validate(read_table(spark, data_dir, "sim_jobs")))


def _create_fetcher(spark: SparkSession, data_dir: str) -> jobs.FileFetcher:
    return partial(fetch_restored, read_table(spark, data_dir, "price_files"))


def _build_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        jobs.plan_runs(
            _load_validated_jobs(spark, data_dir), _create_fetcher(spark, data_dir)
        )
    )
