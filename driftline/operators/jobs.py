"""Validate and run simulation jobs, each specifying a price file folder, symbols, days, iterations and funds.

All jobs run in a single plan. Each job is seeded with its `job_id`, so its results are independent of other jobs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    lower,
    min_by,
    split,
    trim,
    when,
)

from driftline.functions.draws import sample_path_rank
from driftline.functions.numeric import is_positive_amount
from driftline.functions.symbols import parse_symbol_list
from driftline.operators import (
    downloads,
    ledgers,
    order_rows,
    scenarios,
    signals,
    simulation,
)
from driftline.operators.calibration import calibrate
from driftline.operators.history import with_returns
from driftline.operators.paths import pack_paths, unpack_paths
from driftline.operators.portfolios import explode_symbols
from driftline.operators.skew import salted_join, repartition_for_compute

SIMULATE = "--simulate"
ARGUMENTS = ("folder", "symbols", "days", "iterations", "funds")
PARAMETERS = ("folder", "symbols", "n_symbols", "days", "iterations", "funds")
RUN_KEY = ("job_id", "symbol")
PATH_KEY = (*RUN_KEY, "path_no")
DAY_KEY = (*RUN_KEY, "day_no")
STATISTICS = ("n_returns", "variance", "stddev", "mean", "drift")
ERROR_CODES = (
    "unsupported_scheme",
    "missing_file",
    "short_history",
)  # in priority order; a job reports the first match

FileFetcher = Callable[[DataFrame], DataFrame]
"""Takes distinct `file_path` rows and adds `file_text` for existing files; the text is null for unsupported schemes."""


def validate(jobs: DataFrame) -> DataFrame:
    """Add each job's `status` (`valid`, `bad_class` or `bad_args`) and, if it is valid, its typed parameters."""
    argument_exprs = [
        f"trim(get(args, {position})) AS {name}"
        for position, name in enumerate(ARGUMENTS)
    ]
    parsed_jobs = jobs.selectExpr("*", *argument_exprs).withColumns(
        {
            "folder": expr(
                "IF(endswith(folder, '/'), folder, nullif(folder, '') || '/')"
            ),
            "symbols": parse_symbol_list("symbols"),
            "days": _parse_number("days", r"[0-9]{1,9}", "int"),
            "iterations": _parse_number("iterations", r"[0-9]{1,9}", "int"),
            "funds": _parse_number("funds", r"[0-9]+(\.[0-9]+)?", "double"),
        }
    )
    has_valid_args = expr(
        "folder IS NOT NULL AND size(symbols) > 0 AND days >= 1 AND iterations >= 1"
    )
    status = (
        when(~lower(trim("job_class")).eqNullSafe(SIMULATE), "bad_class")
        .when(has_valid_args & is_positive_amount("funds"), "valid")
        .otherwise("bad_args")
    )
    parameters_expr = """IF(status = 'valid', struct(
        folder, array_join(symbols, ',') AS symbols, size(symbols) AS n_symbols, days, iterations, funds
    ), NULL) AS parameters"""
    validated_jobs = parsed_jobs.withColumn("status", status).selectExpr(
        *jobs.columns, "status", parameters_expr
    )
    return validated_jobs.select(*jobs.columns, "status", "parameters.*")


def get_requested_files(validated_jobs: DataFrame) -> DataFrame:
    """Explode the valid jobs from `validate` into one row per symbol, with job parameters and required `file_path`."""
    valid_jobs = validated_jobs.filter("status = 'valid'").select("job_id", *PARAMETERS)
    job_symbols = explode_symbols(
        valid_jobs.withColumn("symbols", split("symbols", ","))
    )
    return job_symbols.withColumn(
        "file_path", downloads.price_file_path("folder", "symbol")
    )


def plan_runs(validated_jobs: DataFrame, fetch_files: FileFetcher) -> DataFrame:
    """Join `get_requested_files` to each file's calibration, reading each file once across all jobs.

    `problem` is one of ERROR_CODES if a symbol can't be forecast. `runs` is true on all rows of a job with no errors.
    """
    requests = get_requested_files(validated_jobs)
    files = fetch_files(requests.select("file_path").distinct()).withColumn(
        "readable", isnotnull("file_text")
    )
    file_key = ["file_path", "readable"]
    closes = downloads.get_closes_per_file(
        downloads.parse_lines(files, keep_empty=True), file_key
    )
    calibrations = calibrate(with_returns(closes, file_key), file_key)
    error_code_expr = """CASE WHEN NOT readable THEN 'unsupported_scheme'
        WHEN readable IS NULL THEN 'missing_file' WHEN NOT forecastable THEN 'short_history' END"""
    return (
        salted_join(requests, calibrations, ["file_path"], "job_id", "left")
        .withColumn("problem", expr(error_code_expr))
        .withColumn("runs", count("problem").over(Window.partitionBy("job_id")) == 0)
    )


def get_failed_jobs(validated_jobs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the jobs that can't run, as submitted, with the failure reason in `status` and any `symbols_at_fault`."""
    job_errors = (
        plan.filter("problem IS NOT NULL")
        .groupBy("job_id")
        .agg(
            min_by(
                "problem", array_position(lit(list(ERROR_CODES)), col("problem"))
            ).alias("problem"),
            expr("sort_array(collect_list(symbol)) AS symbols_at_fault"),
        )
    )
    job_statuses = validated_jobs.join(job_errors, "job_id", "left").withColumn(
        "status", coalesce("problem", "status")
    )
    return job_statuses.filter("status != 'valid'").drop("problem", *PARAMETERS)


def simulate_runs(plan: DataFrame) -> DataFrame:
    """Simulate all paths for each runnable job and symbol, including the job's `last_day` column.

    The number of days is unbounded, so each path is packed into one row per `block_no` of DAYS_PER_BLOCK days.
    """
    block_no = expr(f"int((day_no - 1) div {simulation.DAYS_PER_BLOCK})")
    return pack_paths(
        _simulate_price_rows(_build_path_grid(plan)).withColumn("block_no", block_no),
        [*PATH_KEY, "last_day", "block_no"],
    )


def simulate_cells(plan: DataFrame, days: Column) -> DataFrame:
    """Return one row per `simulate_runs` path and day up to `days`, with `price` and the next day's growth `factor`."""
    factors = simulation.with_growth_factor(
        simulation.with_draws(_build_path_grid(plan), days, seed=col("job_id"))
    )
    return simulation.with_prices(factors, RUN_KEY).select(
        *PATH_KEY, "day_no", "factor", "price"
    )


def summarize_runs(plan: DataFrame, paths: DataFrame) -> DataFrame:
    """Return the parameters, statistics and scenario cases from `paths` for each runnable job and symbol."""
    is_single_block = col("last_day") <= simulation.DAYS_PER_BLOCK
    multi_block_percentiles = scenarios.compute_percentiles_from_rows(
        unpack_paths(paths.filter(~is_single_block), *PATH_KEY, "last_day"), PATH_KEY
    )
    percentiles = (
        scenarios.with_path_percentiles(paths.filter(is_single_block))
        .select(multi_block_percentiles.columns)
        .unionByName(multi_block_percentiles)
    )
    cases = scenarios.aggregate_cases(percentiles, RUN_KEY, "path_no")
    return (
        plan.filter("runs")
        .select(*RUN_KEY, "days", "iterations", *STATISTICS)
        .join(cases, list(RUN_KEY))
    )


def with_picks(plan: DataFrame) -> DataFrame:
    """Filter to runnable jobs and add the sampled `path_no` to trade each symbol on."""
    sampled_path_no = sample_path_rank(col("job_id"), "job_id", 1, col("iterations"))
    return plan.filter("runs").withColumn("path_no", sampled_path_no.cast("int"))


def trade_runs(plan: DataFrame) -> DataFrame:
    """Build the ledger for each runnable job. Only the sampled paths are simulated, regardless of `iterations`."""
    prices = _simulate_price_rows(
        repartition_for_compute(with_picks(plan), "job_id"),
        "slot",
        "n_symbols",
        "funds",
    )
    return order_rows.build_ledger_from_rows(
        signals.with_signals(prices, PATH_KEY), "job_id"
    )


def outcomes(ledger: DataFrame, failed_jobs: DataFrame) -> DataFrame:
    """Return one row per job, with either status `done` and its ledger totals, or its failure reason."""
    completed_jobs = ledgers.compute_account_totals(ledger, "job_id").selectExpr(
        "job_id", "'done' AS status", "funds", "ledger_rows", "final_cash", "profit_pct"
    )
    return completed_jobs.unionByName(
        failed_jobs.select("job_id", "status"), allowMissingColumns=True
    )


def _build_path_grid(plan: DataFrame) -> DataFrame:
    return simulation.build_path_grid(plan.filter("runs"), col("iterations"), RUN_KEY)


def _simulate_price_rows(grid: DataFrame, *passthrough_columns: str) -> DataFrame:
    shocks = simulation.with_shocks(grid, days=col("days"), seed=col("job_id"))
    # Include `last_day` in the key so that filters on it can be pushed down below the simulation.
    return simulation.compute_price_rows(
        shocks.withColumnRenamed("days", "last_day"),
        [*RUN_KEY, "last_day"],
        passthrough_columns,
    )


def _parse_number(column_name: str, pattern: str, data_type: str) -> Column:
    """Cast the column to `data_type` if its value fully matches `pattern`; otherwise return null."""
    return when(
        col(column_name).rlike(rf"^{pattern}\z"), col(column_name).try_cast(data_type)
    )
