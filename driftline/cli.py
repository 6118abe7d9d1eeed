"""The command line. Results go to tables in full; the console shows their first rows."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from driftline.functions.draws import DEFAULT_SEED
from driftline.operators import downloads, jobs, matrices, scenarios, trading
from driftline.plans.directory import all_queries
from driftline.plans.downloads.price_store import ingest
from driftline.plans.jobs.runner import RunFailed, run_batch, run_once
from driftline.session import create_session
from driftline.sources.job_lists import read_job_list
from driftline.sources.price_folders import (
    fetch_files,
    list_files,
    read_folders,
    stream_folders,
)
from driftline.sources.warehouse import Warehouse
from driftline.streaming.downloads import start_price_files_stream

_PATHS_PER_LINE = 10


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = create_session()
    warehouse = Warehouse(spark, options.out, options.tidy)
    try:
        options.action(spark, warehouse, options)
    except RunFailed as error:
        print(f"the run failed with {error}", file=sys.stderr)
        return 1
    print(f"Tables are in {warehouse.folder}")
    return 0


def _run_simulate(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    job_args = (
        options.folder,
        options.symbols,
        options.days,
        options.iterations,
        options.funds,
    )
    previews, summaries_df, trades = run_once(
        spark, *job_args, seed=options.seed, out_dir=warehouse.folder
    )
    prices_df = previews.arrays("price")
    wide_df = matrices.to_sheets(
        prices_df, "prices", min(int(options.iterations), _PATHS_PER_LINE)
    )
    _show(previews.returns.orderBy("symbol", "row_no").drop("job_id"), options)
    for daily_df in (previews.arrays("factor"), prices_df):
        _show(daily_df.orderBy("symbol", "day_no").drop("job_id"), options)
    _show(wide_df.orderBy("symbol", "first_path_no", "day_no").drop("job_id"), options)
    _show(summaries_df.orderBy("symbol").select("symbol", *jobs.STATISTICS), options)
    reports_df = scenarios.with_report(summaries_df).join(
        trades.picks, ["job_id", "symbol"]
    )
    for report in reports_df.orderBy("slot").take(options.show):
        print(*report.lines, f"Path traded: {report.path_no}", "", sep="\n")
    _show(
        trades.ledger.orderBy("seq").select("day_no", "symbol", *trading.ENTRY_COLUMNS),
        options,
    )
    _show(trades.results.drop("job_id"), options)


def _run_batch(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    outcomes_df = run_batch(
        read_job_list(spark, options.job_list), fetch_files, warehouse
    )
    _show(outcomes_df.groupBy("status").count().orderBy("status"), options)


def _run_ingest(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    _show(ingest(read_folders(spark, options.root), warehouse), options)


def _run_audit(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    audit_df = warehouse.publish(
        "file_audit", downloads.audit(fetch_files(list_files(spark, options.root)))
    )
    _show(
        audit_df.filter("status NOT IN ('ok', 'other_file')").orderBy("file_path"),
        options,
    )


def _run_watch(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    _show(
        start_price_files_stream(
            stream_folders(spark, options.root), warehouse, options.every
        ).final(),
        options,
    )


def _run_query(
    spark: SparkSession, warehouse: Warehouse, options: argparse.Namespace
) -> None:
    query = all_queries()[options.name]
    kwargs = dict(options.set)
    if "out_dir" in inspect.signature(query).parameters:
        kwargs["out_dir"] = warehouse.folder
    _show(
        warehouse.publish(
            "result", query(spark, options.data_dir, **kwargs), options.format
        ),
        options,
    )


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.show, truncate=False)


def _parse_keyword_arg(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="driftline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--out",
        help="folder for the tables; by default a new one under spark.checkpoint.dir",
    )
    common_parser.add_argument(
        "--tidy",
        action="store_true",
        help="remove this run's own writes once they are superseded",
    )
    common_parser.add_argument(
        "--show", type=int, default=100, help="how many rows to print"
    )

    simulate_parser = subparsers.add_parser(
        "simulate",
        parents=[common_parser],
        help="forecast and trade one list of symbols",
    )
    simulate_parser.add_argument(
        "folder", help="path or URI of the folder with the daily_SYMBOL.csv files"
    )
    simulate_parser.add_argument(
        "symbols", help="comma-separated symbols, in trading order"
    )
    simulate_parser.add_argument(
        "days", help="days to simulate, the last known close being the first"
    )
    simulate_parser.add_argument("iterations", help="paths per symbol")
    simulate_parser.add_argument("funds", help="starting cash")
    simulate_parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    simulate_parser.set_defaults(action=_run_simulate)

    batch_parser = subparsers.add_parser(
        "batch",
        parents=[common_parser],
        help="run a job list, or resume it with the same --out",
    )
    batch_parser.add_argument("job_list", help="a .json file or a Parquet table")
    batch_parser.set_defaults(action=_run_batch)

    ingest_parser = subparsers.add_parser(
        "ingest", parents=[common_parser], help="load all price files below a folder"
    )
    ingest_parser.add_argument("root")
    ingest_parser.set_defaults(action=_run_ingest)

    audit_parser = subparsers.add_parser(
        "audit", parents=[common_parser], help="show the price files to download again"
    )
    audit_parser.add_argument("root")
    audit_parser.set_defaults(action=_run_audit)

    watch_parser = subparsers.add_parser(
        "watch",
        parents=[common_parser],
        help="keep a price table current as files arrive",
    )
    watch_parser.add_argument("root")
    watch_parser.add_argument(
        "--every", help="such as '1 minute'; without it, stop after catching up"
    )
    watch_parser.set_defaults(action=_run_watch)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run a ready-made job on a data folder"
    )
    run_parser.add_argument("name", choices=sorted(all_queries()), metavar="name")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--set",
        type=_parse_keyword_arg,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="such as days=60",
    )
    run_parser.add_argument(
        "--format", choices=("parquet", "orc", "csv", "json"), default="parquet"
    )
    run_parser.set_defaults(action=_run_query)

    subparsers.add_parser("list", help="list the ready-made jobs")
    return parser
