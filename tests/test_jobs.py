"""Tests for single runs, job batches and the CLI, using real files on disk."""

import json

import pytest

from driftline.cli import main
from driftline.operators.matrices import unpivot_sheets
from driftline.operators.simulation import DAYS_PER_BLOCK
from driftline.plans.jobs.queries import job_batch, job_path_matrices
from driftline.plans.jobs.runner import RunFailed, run_batch, run_once
from driftline.sources.job_lists import JOB_SCHEMA, read_job_list
from driftline.sources.price_folders import fetch_files
from driftline.sources.warehouse import Warehouse
from tests.awkward_market import build_price_csv, random_walk
from tests.support import (
    NOON,
    SimulatedCrash,
    append_parquet_file,
    assert_same_rows,
    run_reference_sql,
    create_df,
    interrupted_at,
    collect_sorted_rows,
    simulate_reference_trades,
)


@pytest.fixture
def folder(tmp_path):
    prices_dir = tmp_path / "prices"
    prices_dir.mkdir()
    for symbol, num_days in {"AAA": 30, "BBB": 20, "NEW": 2}.items():
        (prices_dir / f"daily_{symbol}.csv").write_text(
            build_price_csv(random_walk(symbol, num_days))
        )
    return prices_dir


def test_run_once_matches_batch_job_with_same_seed(spark, folder, tmp_path):
    append_parquet_file(
        tmp_path,
        "price_files",
        [(f"x/{path.name}", NOON, path.read_text()) for path in folder.iterdir()],
    )
    append_parquet_file(
        tmp_path,
        "sim_jobs",
        [(7, "--simulate", ["x/", "BBB,AAA", "5", "3", "2500.5"], NOON)],
    )

    _, summaries_df, trades = run_once(
        spark, folder.as_uri(), " bbb, aaa", 5, 3, 2500.5, seed=7
    )
    for actual_df, query_name in (
        (summaries_df, "job_forecast_summaries"),
        (trades.ledger, "forecast_and_backtest"),
    ):
        expected = run_reference_sql(tmp_path, query_name)
        assert_same_rows(actual_df.select(*expected.column_names), expected)
    assert set(collect_sorted_rows(trades.picks, "symbol", "path_no")) == set(
        collect_sorted_rows(trades.ledger, "symbol", "path_no")
    )
    _, final_cash = collect_sorted_rows(trades.ledger, "seq", "remaining_funds")[-1]
    assert collect_sorted_rows(trades.results, "funds", "final_cash") == [
        (2500.5, final_cash)
    ]


@pytest.mark.parametrize(
    ("symbols", "days", "reason"),
    [("AAA", 0, "bad_args"), ("AAA,NEW", 5, r"short_history.*NEW")],
)
def test_run_once_reports_failure_reason(spark, folder, symbols, days, reason):
    with pytest.raises(RunFailed, match=reason):
        run_once(spark, str(folder), symbols, days, 3, 1000)


def test_unsupported_scheme_is_not_reported_as_missing_file(spark):
    with pytest.raises(RunFailed, match="unsupported_scheme"):
        run_once(spark, "nonsense://host/prices", "AAA", 5, 3, 1000)


def test_horizon_exceeding_block_and_arrow_batch_size_matches_reference(
    spark, folder, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 999)
    for symbol in "AB":
        (folder / f"daily_{symbol}.csv").write_text(build_price_csv([50.0, 50.1, 50.0]))
    days = DAYS_PER_BLOCK + 4
    _, summaries_df, trades = run_once(
        spark, str(folder), "A,B", days, 1, 1000, out_dir=tmp_path / "out"
    )

    blocks = collect_sorted_rows(
        Warehouse(spark, tmp_path / "out").table("paths").read(),
        "symbol",
        "days",
        "prices",
    )
    assert [len(block[1]) for block in blocks] == [DAYS_PER_BLOCK, 4] * 2
    price_paths = [
        (first[1] + second[1], first[2] + second[2])
        for first, second in (blocks[:2], blocks[2:])
    ]
    columns = (
        "seq",
        "slot",
        "day_no",
        "quantity",
        "remaining_funds",
        "insufficient_funds",
    )
    assert [row[1:] for row in collect_sorted_rows(trades.ledger, *columns)] == list(
        simulate_reference_trades(1000.0, price_paths)
    )
    medians = [
        (symbol, sorted(prices)[days // 2 - 1])
        for symbol, (_, prices) in zip("AB", price_paths)
    ]
    assert collect_sorted_rows(summaries_df, "symbol", "average_price") == medians


def test_path_matrices_have_one_row_per_day_and_one_element_per_path(spark, tmp_path):
    folder = "ж" * 300
    append_parquet_file(
        tmp_path,
        "price_files",
        [(f"{folder}/daily_A.csv", NOON, build_price_csv(random_walk("A", 9)))],
    )
    append_parquet_file(
        tmp_path,
        "sim_jobs",
        [(1, "--simulate", [folder, "A", "10", "100", "500"], NOON)],
    )
    assert collect_sorted_rows(job_batch(spark, tmp_path), "status") == [("done",)]

    cells_df = job_path_matrices(spark, tmp_path, out_dir=tmp_path / "out")
    warehouse = Warehouse(spark, tmp_path / "out")
    sizes_df = (
        warehouse.table("matrices")
        .read()
        .selectExpr("day_no", "size(factors)", "size(prices)")
    )
    assert collect_sorted_rows(sizes_df) == [
        (day_no, 100, 100) for day_no in range(1, 11)
    ]
    unpivoted_df = unpivot_sheets(warehouse.table("price_sheets").read()).selectExpr(
        "day_no", "first_path_no + path_no - 1", "price"
    )
    assert collect_sorted_rows(unpivoted_df) == collect_sorted_rows(
        cells_df, "day_no", "path_no", "price"
    )


def test_batch_resumes_after_crashes_without_duplicate_writes(spark, folder, tmp_path):
    symbol_lists = ["AAA,BBB", "AAA", "NOPE", "BBB,NEW", "", "BBB", "AAA,BBB"]
    jobs_df = create_df(
        spark,
        [
            (n, "--simulate", [str(folder), s, "4", "2", "900"])
            for n, s in enumerate(symbol_lists)
        ],
        JOB_SCHEMA,
    )
    baseline = Warehouse(spark, tmp_path / "steady")
    interrupted = Warehouse(spark, tmp_path / "stopped")
    run_batch(jobs_df, fetch_files, baseline)

    for table, version in (("ledger", 0), ("outcomes", 1)):
        with pytest.raises(SimulatedCrash), interrupted_at(table, version):
            run_batch(
                jobs_df.filter("job_id < 6"), fetch_files, interrupted, jobs_per_wave=3
            )
    assert 0 < interrupted.table("outcomes").read().count() < 6
    run_batch(jobs_df, fetch_files, interrupted)

    for name in ("outcomes", "ledger", "summaries", "failed_jobs"):
        assert collect_sorted_rows(
            interrupted.table(name).read()
        ) == collect_sorted_rows(baseline.table(name).read())
    assert collect_sorted_rows(
        interrupted.table("failed_jobs").read(), "job_id", "status", "symbols_at_fault"
    ) == [
        (2, "missing_file", ["NOPE"]),
        (3, "short_history", ["NEW"]),
        (4, "bad_args", None),
    ]


@pytest.mark.usefixtures("spark")
def test_simulate_command_prints_report_and_sets_exit_code(folder, capsys):
    assert main(["simulate", str(folder), "AAA,BBB", "5", "3", "1000"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("summary for BBB symbol.", "Path traded:", "SELL", "profit_pct")
    )
    assert all(
        f"|{column}" in stdout for column in ("log_returns", "factors", "prices", "c_3")
    )

    assert main(["simulate", str(folder), "AAA,NOPE", "5", "3", "1000"]) == 1
    assert "missing_file" in capsys.readouterr().err


def test_batch_command_reads_json_job_list_and_is_idempotent(spark, folder, tmp_path):
    job = {"class": "--simulate", "args": [str(folder), "AAA", 3, 2, 500]}
    (tmp_path / "jobs.json").write_text(
        json.dumps({"jobs": [job, job | {"id": 9, "class": "--other"}]}, indent=1)
    )
    for _ in range(2):
        assert (
            main(["batch", str(tmp_path / "jobs.json"), "--out", str(tmp_path / "out")])
            == 0
        )
    outcomes_df = Warehouse(spark, tmp_path / "out").table("outcomes").read()
    assert collect_sorted_rows(outcomes_df, "job_id", "status", "ledger_rows") == [
        (1, "done", 4),
        (9, "bad_class", None),
    ]


def test_read_job_list_rejects_duplicate_ids(spark, tmp_path):
    (tmp_path / "jobs.json").write_text(
        '{"jobs": [{"id": 2}, /* numbered by its position */ {}]}'
    )
    with pytest.raises(ValueError, match="2 jobs with the id 2"):
        read_job_list(spark, str(tmp_path / "jobs.json"))


@pytest.mark.parametrize(
    ("command", "table"), [("ingest", "folder_prices"), ("watch", "prices")]
)
def test_ingest_and_watch_commands_load_new_files(
    spark, folder, tmp_path, command, table
):
    argv = [command, str(folder), "--out", str(tmp_path / "out")]
    assert main(argv) == 0
    (folder / "later").mkdir()
    (folder / "later" / "daily_CCC.csv").write_text(build_price_csv([3.0]))
    assert main(argv) == 0
    assert (
        Warehouse(spark, tmp_path / "out").table(table).read().count()
        == 30 + 20 + 2 + 1
    )


def test_audit_command_finds_empty_files_recursively(spark, folder, tmp_path):
    (folder / "desk 2" / "late").mkdir(parents=True)
    (folder / "desk 2" / "late" / "daily_CUT.csv").touch()
    assert main(["audit", str(folder), "--out", str(tmp_path / "out")]) == 0
    report = collect_sorted_rows(
        Warehouse(spark, tmp_path / "out").table("file_audit").read(),
        "file_path",
        "status",
    )
    assert [
        (path.removeprefix(f"file:{folder}/"), status) for path, status in report
    ] == [
        ("daily_AAA.csv", "ok"),
        ("daily_BBB.csv", "ok"),
        ("daily_NEW.csv", "ok"),
        ("desk 2/late/daily_CUT.csv", "empty"),
    ]


def test_run_command_forwards_settings(spark, awkward_market, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "history_preview" in capsys.readouterr().out
    assert (
        main(
            [
                "run",
                "history_preview",
                awkward_market,
                "--set",
                "rows=1",
                "--out",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert set(
        collect_sorted_rows(Warehouse(spark, tmp_path).table("result").read(), "row_no")
    ) == {(1,)}
