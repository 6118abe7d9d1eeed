"""Tests for warehouse tables and scratch folders."""

import re
from pathlib import Path
from string import ascii_uppercase
from types import SimpleNamespace

import pytest

from driftline.sources import warehouse
from driftline.sources.warehouse import Table
from driftline.sources.workspace import (
    list_entry_names,
    exists,
    materialize_and_count,
    create_scratch_folder,
    scratch_scope,
    get_shared_root,
)
from tests.support import day, create_df, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "key int, age int, value string")


def test_replace_supersedes_rows_without_deleting_files(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("not the table's")
    Table(spark, str(tmp_path)).add(rows((1, 0, "a")))
    paths_before = set(tmp_path.rglob("*"))
    Table(spark, str(tmp_path)).replace(rows((2, 0, "b")))
    assert collect_sorted_rows(Table(spark, str(tmp_path)).read()) == [(2, 0, "b")]
    assert paths_before < set(tmp_path.rglob("*"))


def test_read_ignores_uncommitted_writes(spark, rows, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows((1, 0, "a")))
    table.replace(rows((2, 0, "b")))
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(table.read()) == [(1, 0, "a")]
    table.add(rows((3, 0, "c")))
    assert collect_sorted_rows(table.read(), "key") == [(1,), (3,)]


def test_versioned_write_is_idempotent_and_rejects_stale_versions(
    spark, rows, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.add(rows((1, 0, "a")), version=4)
    assert (
        collect_sorted_rows(table.add(rows((1, 0, "replayed")), version=4))
        == collect_sorted_rows(table.read())
        == [(1, 0, "a")]
    )
    with pytest.raises(ValueError, match="another run"):
        table.add(rows((1, 0, "from a stream that lost its progress")), version=0)


@pytest.mark.parametrize(
    ("precedence", "first"), [((), (1, 3, "late")), (("age",), (1, 9, "newest"))]
)
def test_upserts_before_and_after_compaction(
    spark, rows, tmp_path, monkeypatch, precedence, first
):
    monkeypatch.setattr(warehouse, "FOLD_EVERY", 3)
    table = Table(spark, str(tmp_path), ["key"], precedence)
    table.add(rows((1, 5, "old"), (2, 5, "old"), (3, 5, "old")))
    table.add(rows((1, 9, "newest"), (2, 5, None)))
    table.add(rows((1, 3, "late")))
    assert collect_sorted_rows(table.read()) == [first, (2, 5, None), (3, 5, "old")]
    assert collect_sorted_rows(
        Table(spark, str(tmp_path)).read()
    ) == collect_sorted_rows(table.read())
    assert collect_sorted_rows(table.read(only=rows((2, 0, "")).select("key"))) == [
        (2, 5, None)
    ]

    table.add(rows((4, 0, "new")))
    assert collect_sorted_rows(table.read()) == [
        first,
        (2, 5, None),
        (3, 5, "old"),
        (4, 0, "new"),
    ]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) < 3


def test_small_batch_reads_and_compacts_only_affected_partition(spark, tmp_path):
    def create_prices_df(*rows):
        return create_df(spark, rows, "symbol string, trade_date date, batch int")

    def get_input_dirs(df):
        return {Path(path).parent for path in df.inputFiles()}

    table = Table(spark, str(tmp_path), ["symbol", "trade_date"], buckets=4)
    initial_dirs = get_input_dirs(
        table.add(
            create_prices_df(
                *(
                    (symbol, day(400 * n), 0)
                    for symbol in ascii_uppercase
                    for n in range(2)
                )
            )
        )
    )
    last_batch = warehouse.FOLD_EVERY + 1
    for batch in range(1, last_batch + 1):
        table.add(create_prices_df(("A", day(0), batch)))

    reopened = Table(spark, str(tmp_path))
    matched_df = reopened.read(only=create_prices_df(("A", day(0), 0)).drop("batch"))
    assert collect_sorted_rows(matched_df) == [("A", day(0), last_batch)]
    assert (
        len(get_input_dirs(matched_df)),
        len({folder.name for folder in get_input_dirs(matched_df)}),
    ) == (2, 1)
    assert (len(initial_dirs), len(initial_dirs & get_input_dirs(reopened.read()))) == (
        8,
        7,
    )
    assert collect_sorted_rows(
        reopened.read(only=matched_df.select("symbol")), "batch"
    ) == [(0,), (last_batch,)]
    assert collect_sorted_rows(reopened.read().groupBy("batch").count()) == [
        (0, 2 * len(ascii_uppercase) - 1),
        (last_batch, 1),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_read_joins_only_upserted_partitions_and_preserves_null_keys(
    spark, tmp_path, capsys
):
    def create_prices_df(*rows):
        return create_df(spark, rows, "symbol string, trade_date date, batch int")

    unchanged_rows = [
        (None, day(0), 0),
        ("A", None, 0),
        ("A", day(-800), 0),
        ("A", day(-400), 0),
    ]
    table = Table(spark, str(tmp_path), ["symbol", "trade_date"], buckets=1)
    table.add(create_prices_df(*unchanged_rows, ("A", day(0), 0)))
    table.add(create_prices_df(("A", day(0), 1), ("B", day(0), 1)))
    assert collect_sorted_rows(table.read()) == [
        *unchanged_rows,
        ("A", day(0), 1),
        ("B", day(0), 1),
    ]

    table.read().explain()
    plan = capsys.readouterr().out
    assert re.findall(r"InMemoryFileIndex\((\d+) paths", plan) == ["1", "1", "1", "3"]
    assert "Aggregate" not in plan


def test_cleanup_removes_only_superseded_writes_from_same_instance(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(warehouse, "FOLD_EVERY", 3)
    Table(spark, str(tmp_path), ["key"]).add(rows((1, 0, "from an earlier run")))
    table = Table(spark, str(tmp_path), tidy=True)
    for age in range(1, 4):
        added_df = table.add(rows((2, age, "new")))
    assert sorted(int(path.name.partition("-")[0]) for path in tmp_path.iterdir()) == [
        0,
        3,
        3,
    ]
    assert collect_sorted_rows(table.read()) == [
        (1, 0, "from an earlier run"),
        *collect_sorted_rows(added_df),
    ]


def test_keyed_table_accepts_empty_initial_write(spark, rows, tmp_path):
    assert Table(spark, str(tmp_path), ["key"]).add(rows()).isEmpty()
    assert Table(spark, str(tmp_path)).read().columns == ["key", "age", "value"]


@pytest.mark.parametrize("n_rows", [0, 10])
def test_intermediate_results_are_materialized_in_checkpoint_dir(spark, n_rows):
    materialized_df, n_even = materialize_and_count(
        spark.range(n_rows).join(spark.range(20), "id"), "id % 2 = 0"
    )
    assert (materialized_df.count(), n_even) == (n_rows, n_rows // 2)
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_list_entry_names_preserves_special_characters(spark, tmp_path):
    folder = tmp_path / "a, {b}"
    assert (
        list_entry_names(spark, str(folder))
        == list_entry_names(spark, str(tmp_path))
        == []
    )
    for name in ("x,y", "z}"):
        (folder / name).mkdir(parents=True)
    assert sorted(list_entry_names(spark, f"file://{folder}/")) == ["x,y", "z}"]


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    existing_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark)
        assert exists(spark, scoped_folder)
    assert [
        exists(spark, folder)
        for folder in (existing_folder, scoped_folder, create_scratch_folder(spark))
    ] == [True, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=spark_context))
