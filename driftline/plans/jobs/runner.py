"""Run single jobs or job batches against folders of price files and write their results."""

import math
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, pmod, struct, xxhash64

from driftline.functions.draws import DEFAULT_SEED
from driftline.operators import jobs, ledgers, matrices, scenarios, trading
from driftline.operators.previews import Previews, preview_runs
from driftline.sources.job_lists import JOB_SCHEMA
from driftline.sources.price_folders import fetch_files
from driftline.sources.warehouse import Table, Warehouse
from driftline.sources.workspace import (
    materialize,
    materialize_and_count,
    scratch_scope,
)

JOBS_PER_WAVE = 1_000_000
PATHS_PER_SHEET = 50


class RunFailed(ValueError):
    """Raised when a single run has invalid arguments or a symbol without a usable price file."""


@dataclass(frozen=True)
class Trades:
    """Backtest output tables: the selected paths (`picks`), the full `ledger` and per-job `results`."""

    picks: DataFrame
    ledger: DataFrame
    results: DataFrame


def run_once(
    spark: SparkSession,
    folder: str,
    symbols: str,
    days: int | str,
    iterations: int | str,
    funds: float | str,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> tuple[Previews, DataFrame, Trades]:
    """Forecast the comma-separated `symbols` from their files in `folder` and backtest one path per symbol.

    Returns the previews, forecast summaries and trades. Results match those of a batch job whose ID is `seed`.
    """
    amount = format(Decimal(str(funds)), "f") if isinstance(funds, float) else funds
    arguments = [str(value) for value in (folder, symbols, days, iterations, amount)]
    job = materialize(
        jobs.validate(
            spark.createDataFrame([(seed, jobs.SIMULATE, arguments)], JOB_SCHEMA)
        )
    )
    plan = materialize(jobs.plan_runs(job, fetch_files))
    if failure := jobs.get_failed_jobs(job, plan).first():
        raise RunFailed(
            f"{failure.status}: {failure.symbols_at_fault or dict(zip(jobs.ARGUMENTS, arguments))}"
        )
    warehouse = Warehouse(spark, out_dir)
    return (
        preview_runs(plan, fetch_files),
        write_forecasts(plan, warehouse),
        write_trades(plan, warehouse),
    )


def write_forecasts(plan: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Simulate the planned runs, write `paths`, `summaries` and text `reports`, and return the summaries."""
    paths = warehouse.publish("paths", jobs.simulate_runs(plan))
    summaries = warehouse.publish("summaries", jobs.summarize_runs(plan, paths))
    report_text = concat_ws("\n", format_string("Job %d", "job_id"), "lines").alias(
        "value"
    )
    warehouse.publish(
        "reports",
        scenarios.with_report(summaries).select(report_text),
        file_format="text",
    )
    return summaries


def write_matrices(
    plan: DataFrame, warehouse: Warehouse, paths_per_sheet: int = PATHS_PER_SHEET
) -> DataFrame:
    """Simulate the planned runs as daily `factors` and `prices` arrays, then write and return `matrices`.

    Also writes all path prices in wide format to `price_sheets`, with `paths_per_sheet` price columns per sheet.
    """
    cells = jobs.simulate_cells(plan, col("days")).withColumn(
        "cell", struct("factor", "price")
    )
    cells_by_day = matrices.collect_to_arrays(cells, "cell", "cells", jobs.DAY_KEY)
    arrays = cells_by_day.selectExpr(
        *jobs.DAY_KEY, "cells.factor AS factors", "cells.price AS prices"
    )
    published = warehouse.publish("matrices", arrays)
    warehouse.publish(
        "price_sheets",
        matrices.to_sheets(published.drop("factors"), "prices", paths_per_sheet),
    )
    return published


def write_trades(plan: DataFrame, warehouse: Warehouse) -> Trades:
    """Backtest the planned runs and write `picks`, `ledger` and `results`."""
    picks = warehouse.publish(
        "picks", jobs.with_picks(plan).select("job_id", "slot", "symbol", "path_no")
    )
    ledger = warehouse.publish("ledger", jobs.trade_runs(plan))
    totals = ledgers.compute_account_totals(ledger, "job_id").select(
        "job_id", "funds", "final_cash", "profit_pct"
    )
    entries = trading.with_share_counts(ledger).withColumn(
        "seq", col("seq").try_cast("int")
    )
    return Trades(picks, entries, warehouse.publish("results", totals))


def run_batch(
    job_list: DataFrame,
    fetch: jobs.FileFetcher,
    warehouse: Warehouse,
    jobs_per_wave: int = JOBS_PER_WAVE,
) -> DataFrame:
    """Run the jobs in `job_list` that have no outcome in the warehouse yet, and return all outcomes.

    Jobs run in sub-batches (waves) to limit the work lost to an interruption. Each wave appends to
    `failed_jobs`, `summaries`, `ledger` and finally `outcomes`. Each write is atomic and skips jobs already
    in the target table, so restarting from any point never creates duplicates.
    """
    outcomes = warehouse.table("outcomes")
    pending, n_pending = materialize_and_count(
        jobs.validate(_exclude_recorded_jobs(job_list, outcomes))
    )
    if n_pending or not outcomes.exists():
        for wave in _split_into_waves(pending, math.ceil(n_pending / jobs_per_wave)):
            with scratch_scope():
                _run_wave(wave, fetch, warehouse, outcomes)
    return outcomes.read()


def _split_into_waves(pending: DataFrame, n_waves: int) -> list[DataFrame]:
    """Split the jobs by `job_id` hash into `n_waves` disjoint waves of roughly equal size."""
    if n_waves <= 1:
        return [pending]
    return [
        pending.filter(pmod(xxhash64("job_id"), n_waves) == wave_index)
        for wave_index in range(n_waves)
    ]


def _run_wave(
    wave: DataFrame, fetch: jobs.FileFetcher, warehouse: Warehouse, outcomes: Table
) -> None:
    failed_jobs, summaries, ledger = map(
        warehouse.table, ("failed_jobs", "summaries", "ledger")
    )
    # Jobs marked as failed by an interrupted wave are not retried, even if their files have since arrived.
    runnable = _exclude_recorded_jobs(wave, failed_jobs)
    plan = materialize(jobs.plan_runs(runnable, fetch))
    failed_jobs.add(
        _exclude_recorded_jobs(jobs.get_failed_jobs(runnable, plan), ledger)
    )

    unsummarized = _exclude_recorded_jobs(plan, summaries)
    summaries.add(jobs.summarize_runs(unsummarized, jobs.simulate_runs(unsummarized)))
    ledger.add(jobs.trade_runs(_exclude_recorded_jobs(plan, ledger)))

    job_ids = wave.select("job_id")
    outcomes.add(
        jobs.outcomes(ledger.read(only=job_ids), failed_jobs.read(only=job_ids))
    )


def _exclude_recorded_jobs(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose `job_id` is not already in `table`."""
    return (
        df.join(table.read().select("job_id").distinct(), "job_id", "left_anti")
        if table.exists()
        else df
    )
