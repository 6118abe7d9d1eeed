"""Tests for reading price files from folders and merging them into the stored tables."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from driftline.operators import downloads
from driftline.plans.downloads.price_store import PriceStore
from driftline.plans.downloads.queries import (
    ingest_price_files,
    merge_price_downloads,
    refresh_calibration,
)
from driftline.sources.catalog import SCHEMAS, read_table
from driftline.sources.price_folders import RestoredArchive, fetch_files, read_folders
from driftline.sources.warehouse import FOLD_EVERY, Warehouse
from tests.awkward_market import HEADER, build_price_csv, write_edge_case_market
from tests.support import (
    NOON,
    LARGE_TABLE_CONF,
    SimulatedCrash,
    append_parquet_file,
    assert_same_rows,
    make_price_bars,
    run_reference_sql,
    day,
    create_df,
    interrupted_at,
    collect_sorted_rows,
)

CONFS_BY_DATA_SIZE = {
    "small": {},
    "many bars": {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"},
    "many symbols": LARGE_TABLE_CONF,
}


@pytest.fixture(params=CONFS_BY_DATA_SIZE)
def odd_downloads(request, tmp_path, configure):
    """Create a data directory with null keys, duplicates and an empty file, once per data size configuration."""
    for setting in CONFS_BY_DATA_SIZE[request.param].items():
        configure(*setting)
    existing_bars = [
        *make_price_bars("A", {0: 1.0, 1: 2.0, 2: 3.0, 3: 4.0}),
        *make_price_bars("B", {0: 5.0}),
        *make_price_bars(None, {0: 6.0}),
    ]
    existing_bars += [
        (7, "A", None, *[7.0] * 4, 1, NOON),
        (8, "C", day(0), *[8.0] * 4, 1, None),
    ]
    # Synthetic malformed files.
    lines_by_file = {
        ("x/daily_A.csv", 1): [
            f"{day(2)},3,3,3,3,1",
            f"{day(3)},4,4,4,,1",
            f"{day(4)},1,1,1,1,1",
            "no date",
        ],
        ("y/daily_A.csv", 1): [f"{day(4)},9,9,9,9,1"],
        ("x/daily_B.csv", -1): [f"{day(0)},9,9,9,9,1"],
        ("x/daily_C.csv", -1): [f"{day(0)},9,9,9,9,1"],
        ("x/daily_D.csv", 1): [],
    }
    files = [
        (path, NOON + timedelta(days), "\n".join([HEADER, *lines]))
        for (path, days), lines in lines_by_file.items()
    ]
    append_parquet_file(tmp_path, "daily_prices", existing_bars * 2)
    append_parquet_file(tmp_path, "price_files", files * 2)
    return tmp_path


def test_invalid_field_becomes_null_but_invalid_date_rejects_line(spark):
    # Synthetic malformed lines.
    text = f"{HEADER}\n2024-01-03,1,2,0.5,n/a,3000000000\n2024-13-01,1,1,1,1,1\n2024-01-02,1.5"
    lines_df = downloads.parse_lines(
        create_df(
            spark, [("in/daily_BRK.B.csv", text)], "file_path string, file_text string"
        )
    )
    assert collect_sorted_rows(
        downloads.get_valid_bars(lines_df),
        "folder",
        "symbol",
        "open_price",
        "close_price",
        "volume",
    ) == [
        ("in/", "BRK.B", 1.0, None, 3_000_000_000),
        ("in/", "BRK.B", 1.5, None, None),
    ]
    assert collect_sorted_rows(downloads.rejected_lines(lines_df)) == [
        ("in/daily_BRK.B.csv", "2024-13-01,1,1,1,1,1")
    ]


def test_read_folders_returns_relative_path_and_utc_modification_time(spark, tmp_path):
    path = tmp_path / "desk 1" / "daily_A.csv"
    path.parent.mkdir()
    path.write_text(HEADER)
    os.utime(path, (0, 86_400.5))
    assert collect_sorted_rows(read_folders(spark, str(tmp_path))) == [
        ("desk 1/daily_A.csv", datetime(1970, 1, 2, microsecond=500_000), HEADER)
    ]


def test_fetch_distinguishes_empty_and_unreadable_files_from_missing_files(
    spark, tmp_path
):
    (tmp_path / "full").write_bytes(b"caf\xe9")
    (tmp_path / "empty").touch()
    paths = [
        f"file://{tmp_path}/full",
        f"{tmp_path}/empty",
        f"{tmp_path}/missing",
        str(tmp_path),
        f"{tmp_path}/full/x",
    ]
    paths += [f"{tmp_path}/{'x' * 300}", f"{tmp_path}/\0", "nonsense://host/file"]
    fetched_df = fetch_files(
        create_df(spark, [(path,) for path in paths], "file_path string")
    )
    assert dict(fetched_df.collect()) == {
        paths[0]: "caf\N{REPLACEMENT CHARACTER}",
        paths[1]: "",
        paths[-1]: None,
    }


def test_path_without_scheme_uses_default_filesystem_even_if_only_spark_supports_it(
    spark, tmp_path
):
    (tmp_path / "a [1]*.csv").write_text("text")
    (tmp_path / "empty").touch()
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.cluster.link./prices", tmp_path.as_uri())
    session.conf.set("fs.defaultFS", "viewfs://cluster")
    paths = [
        "/prices/a [1]*.csv",
        "/prices/empty",
        "/prices/missing",
        f"{tmp_path}/empty",
    ]
    fetched_df = fetch_files(
        create_df(session, [(path,) for path in paths], "file_path string")
    )
    assert dict(fetched_df.collect()) == {paths[0]: "text", paths[1]: ""}


def test_archived_price_files_are_restored_under_archive_root(spark, awkward_market):
    archive_df = read_table(spark, awkward_market, "price_files")
    restored = RestoredArchive(archive_df)
    price_files_df = archive_df.filter(downloads.is_price_file())
    files_on_disk = [
        path
        for path in Path(restored.root.removeprefix("file:")).rglob("*")
        if path.is_file()
    ]
    assert len(files_on_disk) == price_files_df.count() == archive_df.count() - 3
    assert collect_sorted_rows(
        restored.read(), *archive_df.columns
    ) == collect_sorted_rows(price_files_df)
    assert not any(
        restored.root.removeprefix("file:") in path
        for path in restored.read().inputFiles()
    )


@pytest.mark.parametrize("load", [ingest_price_files, merge_price_downloads])
def test_load_handles_long_and_conflicting_archive_paths(spark, tmp_path, load):
    paths = [
        f"f/{'ж' * 45}.txt",
        "f/old",
        "f/old/daily_A.csv",
        "f/daily_B.csv",
        "f/daily_B.csv/daily_C.csv",
    ]
    paths += [f"{'long' * 2_000}/daily_{'Ж' * 300}.csv"]
    append_parquet_file(
        tmp_path,
        "price_files",
        [(path, NOON, build_price_csv([1.0])) for path in paths],
    )
    append_parquet_file(tmp_path, "daily_prices", [])
    assert collect_sorted_rows(load(spark, tmp_path), "symbol") == [
        ("A",),
        ("B",),
        ("C",),
        ("Ж" * 300,),
    ]


def test_ingest_is_idempotent(spark, awkward_market, tmp_path):
    for _ in range(2):
        ingest_price_files(spark, awkward_market, out_dir=tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(
        warehouse.table("folder_prices").read(),
        run_reference_sql(awkward_market, "ingest_price_files"),
    )
    audit_rows = run_reference_sql(awkward_market, "price_file_audit").to_pylist()
    rejected_counts_df = (
        warehouse.table("rejected_lines").read().groupBy("file_path").count()
    )
    assert dict(rejected_counts_df.collect()) == {
        row["file_path"]: row["n_rejected"] for row in audit_rows if row["n_rejected"]
    }


def test_merge_is_idempotent(spark, awkward_market, tmp_path):
    first_df = merge_price_downloads(spark, awkward_market, out_dir=tmp_path)
    second_df = merge_price_downloads(spark, awkward_market, out_dir=tmp_path)
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert {row.outcome for row in second_df.collect()} == {
        "kept",
        "stale",
        "unchanged",
    }


def test_merge_handles_null_keys_duplicates_and_empty_files(spark, odd_downloads):
    assert collect_sorted_rows(
        merge_price_downloads(spark, odd_downloads),
        "symbol",
        "trade_date",
        "close_price",
        "outcome",
    ) == [
        (None, day(0), 6.0, "kept"),
        ("A", day(0), 1.0, "kept"),
        ("A", day(1), 2.0, "kept"),
        ("A", day(2), 3.0, "unchanged"),
        ("A", day(3), None, "updated"),
        ("A", day(4), 9.0, "inserted"),
        ("B", day(0), 5.0, "stale"),
        ("C", day(0), 9.0, "updated"),
    ]


def test_refresh_handles_null_keys_duplicates_and_empty_files(spark, odd_downloads):
    assert collect_sorted_rows(
        refresh_calibration(spark, odd_downloads),
        "symbol",
        "refreshed",
        "n_returns",
        "last_close",
    ) == [
        (None, False, 0, 6.0),
        ("A", True, 2, 9.0),
        ("B", False, 0, 5.0),
        ("C", True, 0, 9.0),
    ]


@pytest.mark.parametrize("job", [merge_price_downloads, refresh_calibration])
@pytest.mark.usefixtures("nothing_is_small")
def test_preserves_existing_rows_when_there_are_no_downloads(spark, tmp_path, job):
    append_parquet_file(tmp_path, "daily_prices", make_price_bars("A", {0: 1.0}))
    append_parquet_file(tmp_path, "price_files", [])
    assert collect_sorted_rows(job(spark, tmp_path), "symbol") == [("A",)]


@pytest.mark.parametrize("fold_every", [3, FOLD_EVERY])
def test_refresh_uses_latest_closes_from_all_merges_since_previous_refresh(
    spark, tmp_path, monkeypatch, fold_every
):
    def create_download_df(symbol, hour, close):
        file_row = (
            f"x/daily_{symbol}.csv",
            NOON + timedelta(hours=hour),
            build_price_csv([close]),
        )
        return create_df(spark, [file_row], SCHEMAS["price_files"])

    monkeypatch.setattr("driftline.sources.warehouse.FOLD_EVERY", fold_every)
    initial_bars_df = create_df(
        spark,
        [bar for symbol in "ABC" for bar in make_price_bars(symbol, {0: 9.0})],
        SCHEMAS["daily_prices"],
    )
    store = PriceStore(Warehouse(spark, tmp_path, tidy=True), initial_bars_df)
    store.refresh(create_download_df("A", 1, 8.0))
    store.merge(create_download_df("B", 2, 7.0))
    store.merge(create_download_df("C", 3, 6.0))
    models_df = store.refresh(create_download_df("C", 4, 5.0))
    assert collect_sorted_rows(models_df, "symbol", "refreshed", "last_close") == [
        ("A", False, 8),
        ("B", True, 7),
        ("C", True, 5),
    ]


def test_refresh_recovers_from_crash_then_updates_only_changed_symbols(spark, tmp_path):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_edge_case_market(data_dir)
    with pytest.raises(SimulatedCrash), interrupted_at("calibration", version=1):
        refresh_calibration(spark, data_dir, out_dir=out_dir)
    resumed_df = refresh_calibration(spark, data_dir, out_dir=out_dir)
    assert_same_rows(resumed_df, run_reference_sql(data_dir, "refresh_calibration"))

    append_parquet_file(
        data_dir,
        "price_files",
        [
            (
                "new/daily_ECHO.csv",
                NOON + timedelta(1),
                build_price_csv([40.0, 41.0], 10),
            )
        ],
    )
    updated_df = refresh_calibration(spark, data_dir, out_dir=out_dir)
    assert collect_sorted_rows(
        updated_df.filter("refreshed OR NOT stddev <=> old_stddev"), "symbol"
    ) == [("ECHO",)]
    stat_columns = ["symbol", "n_returns", "stddev", "drift", "last_close"]
    assert_same_rows(
        updated_df.select(*stat_columns),
        run_reference_sql(data_dir, "refresh_calibration").select(stat_columns),
    )
