"""Result tables that support safe reruns, restarts and upserts.

Each commit is a regular Spark write to a new, versioned subfolder of the table. It becomes visible once its
`_SUCCESS` marker exists, so readers never see partial writes and no files are overwritten.
Concurrent writers are not supported.

Keyed tables are stored as Parquet, partitioned by a hash bucket of the key and by period. Key lookups read
only the matching partitions, and periodic compaction rewrites only the frequently updated partitions.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr
from pyspark.sql.types import StructType

from driftline.operators.skew import get_parallelism
from driftline.operators.versions import latest_per_key
from driftline.sources.workspace import (
    ManagedFolder,
    list_entry_names,
    exists,
    generate_unique_path,
    read_text,
    write_text,
)

FOLD_EVERY = 32  # Commits between compactions
COMPACTION_THRESHOLD = (
    4  # Minimum number of data folders for a partition to be compacted
)
TASKS_PER_BUCKET = 64

# Time-based key columns, mapped to the SQL expression that extracts their year.
PERIOD_EXPRS = {
    "trade_date": "year(trade_date)",
    "week_start": "year(week_start)",
    "quarter": "quarter div 4",
}

_COMMIT_NAME_PATTERN = re.compile(r"(?P<version>[0-9]+)-(?P<kind>full|added)-[0-9a-f]+")
_FILE_VERSION_EXPR = (
    r"bigint(regexp_extract(_metadata.file_path, '/([0-9]+)-[^/]+/[^/]+/[^/]+$'))"
)

_Pieces = dict[str, list[str]]
"""Table-relative data folders by partition, oldest first. An unkeyed table has a single, unnamed partition."""


class _Commit(NamedTuple):
    version: int
    is_full: bool
    name: str


@dataclass
class Table:
    """A versioned result table.

    If `key` is set, added rows are upserted. The row with the highest `precedence` values is retained,
    so late-arriving stale data cannot overwrite newer data. Ties are resolved by the latest commit.
    The first key column is hashed into `buckets`, sized by default from the creating session's parallelism.
    All three settings are stored in the table metadata, so readers don't need to specify them.
    Each file is sorted by `order_by`, which enables data skipping for filters on those columns.
    If `tidy` is set, commits written by this instance are deleted once they are fully superseded.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    precedence: Sequence[str] = ()
    order_by: Sequence[str] = ()
    file_format: str = "parquet"
    buckets: int | None = None
    tidy: bool = False
    _schema: StructType | None = field(default=None, init=False, repr=False)
    _listed: dict[str, _Pieces] = field(default_factory=dict, init=False, repr=False)
    _own: dict[_Commit, ManagedFolder] = field(
        default_factory=dict, init=False, repr=False
    )

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return self.version() >= 0

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return next((commit.version for commit in self._newest_first()), -1)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and read back the written rows."""
        return self._write(df, self.version() + 1, is_full=True)

    def add(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df`, or upsert it if the table has a key, and read back the written rows.

        Only the rows in `df` are written, and their keys must be unique. The write is skipped if `version`
        is already the latest version, which makes micro-batch replays idempotent.
        """
        commits = self._open()
        latest_version = commits[-1].version if commits else -1
        if version == latest_version:
            return self.written_after(latest_version - 1)
        if version is not None and version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so version {version} belongs to another run"
            )
        added_df = self._write(
            df, latest_version + 1 if version is None else version, is_full=False
        )
        if self.key and len(commits) >= FOLD_EVERY:
            self.fold()
        return added_df

    def read(
        self, only: DataFrame | None = None, keep_replaced: bool = False
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered by a semi join on the key columns in `only`.

        If `keep_replaced` is set, include rows superseded since their partition was last compacted. This avoids
        a shuffle on the full key for callers that resolve versions themselves or tolerate duplicates.
        """
        partition_folders = self._pieces()
        if only is not None and len(partition_folders) > 1:
            partition_folders = self._holding(partition_folders, only)
        return self._current(partition_folders, only, keep_replaced)

    def written_after(self, version: int) -> DataFrame:
        """Return all rows from incremental commits after `version`. Keys are not deduplicated."""
        self._open()
        later_commits = takewhile(
            lambda commit: commit.version > version, self._newest_first()
        )
        listings = (
            self._list(commit) for commit in later_commits if not commit.is_full
        )
        return self._load(
            [folder for listing in listings for (folder,) in listing.values()]
        )

    def fold(self) -> None:
        """Compact each partition with at least `COMPACTION_THRESHOLD` folders into one. Leave the rest in place."""
        partition_folders = self._pieces()
        retained = {
            partition: folders
            for partition, folders in partition_folders.items()
            if len(folders) < COMPACTION_THRESHOLD
        }
        compacted_df = self._current(
            {
                partition: folders
                for partition, folders in partition_folders.items()
                if partition not in retained
            }
        )
        self._write(compacted_df, self.version(), is_full=True, kept=retained)

    def _current(
        self,
        partition_folders: _Pieces,
        only: DataFrame | None = None,
        keep_replaced: bool = False,
    ) -> DataFrame:
        def load_filtered(folders: list[str], *extra_exprs: str) -> DataFrame:
            df = self._load(folders).selectExpr("*", *extra_exprs)
            return (
                df
                if only is None
                else df.join(only, only.columns, "left_semi").select(df.columns)
            )

        base_folders = [paths[0] for paths in partition_folders.values()]
        delta_folders = [
            path for paths in partition_folders.values() for path in paths[1:]
        ]
        if keep_replaced or not self.key or not delta_folders:
            return load_filtered(base_folders + delta_folders)
        unchanged_bases = [
            paths[0] for paths in partition_folders.values() if len(paths) == 1
        ]
        upserted_bases = [
            paths[0] for paths in partition_folders.values() if len(paths) > 1
        ]
        # The base folders hold most of the data and need no shuffle as long as the deltas are small.
        base_df = load_filtered(upserted_bases)
        candidates_df = load_filtered(
            delta_folders, f"{_FILE_VERSION_EXPR} AS _version"
        )
        changed_keys_df = candidates_df.select(*self.key)
        if self.precedence:
            candidates_df = candidates_df.unionByName(
                base_df.join(changed_keys_df, list(self.key), "left_semi"),
                allowMissingColumns=True,
            )
        # Keys are unique within a commit, so a partition's only delta needs no deduplication on its own.
        if self.precedence or len(delta_folders) > len(upserted_bases):
            candidates_df = latest_per_key(
                candidates_df, self.key, [*self.precedence, "_version"]
            )
        merged_df = base_df.join(
            changed_keys_df, list(self.key), "left_anti"
        ).unionByName(candidates_df.drop("_version"))
        return (
            merged_df.unionByName(load_filtered(unchanged_bases))
            if unchanged_bases
            else merged_df
        )

    def _bucket_and_period(self, columns: Sequence[str]) -> tuple[Column, Column]:
        """Return the bucket and period expressions. Each is null if it cannot be derived from `columns`."""
        bucket = (
            f"pmod(xxhash64(string({self.key[0]})), {self.buckets})"
            if self.key[0] in columns
            else "NULL"
        )
        period = next(
            (
                PERIOD_EXPRS[name]
                for name in self.key
                if name in PERIOD_EXPRS and name in columns
            ),
            "NULL",
        )
        return expr(f"string({bucket})"), expr(f"string({period})")

    def _holding(self, partition_folders: _Pieces, only: DataFrame) -> _Pieces:
        target_partitions = set(
            only.select(*self._bucket_and_period(only.columns)).distinct().collect()
        )  # At most buckets * years rows

        def matches_filter(partition: str) -> bool:
            bucket, _, period = partition.removeprefix("_part=").partition("_")
            return not target_partitions.isdisjoint(
                {(bucket, period), (bucket, None), (None, period), (None, None)}
            )

        return {
            partition: folders
            for partition, folders in partition_folders.items()
            if matches_filter(partition)
        }

    def _write(
        self, df: DataFrame, version: int, is_full: bool, kept: _Pieces | None = None
    ) -> DataFrame:
        commit = _Commit(
            version,
            is_full,
            f"{version:010d}-{'full' if is_full else 'added'}-{uuid.uuid4().hex}",
        )
        self._schema, self.buckets = (
            df.schema,
            self.buckets or get_parallelism(self.spark) // TASKS_PER_BUCKET + 1,
        )
        folder = ManagedFolder(self.spark, f"{self.path}/{commit.name}")
        layout = {
            "key": list(self.key),
            "precedence": list(self.precedence),
            "buckets": self.buckets,
        }
        layout |= {"schema": df.schema.jsonValue(), "kept": kept or {}}
        write_text(self.spark, f"{folder.path}/_layout.json", json.dumps(layout))

        partition_columns = ["_part"] if self.key else []
        if self.key:
            df = df.withColumn(
                "_part", concat_ws("_", *self._bucket_and_period(self.key))
            )
            df = df.hint("rebalance", "_part")
        sorted_df = (
            df.sortWithinPartitions(*partition_columns, *self.order_by)
            if self.order_by
            else df
        )
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.save(
            folder.path,
            self.file_format,
            "append",
            partition_columns or None,
            header=True,
        )

        if self.tidy:
            self._own[commit] = folder
        if is_full:
            self._listed.clear()
            self._remove_superseded(before=version)
        return self._load(
            [
                folders[-1]
                for folders in self._list(commit).values()
                if folders[-1].startswith(commit.name)
            ]
        )

    def _remove_superseded(self, before: int) -> None:
        if older_commits := [commit for commit in self._own if commit.version < before]:
            referenced_names = {
                folder.partition("/")[0]
                for folders in self._pieces().values()
                for folder in folders
            }
            for commit in older_commits:
                if commit.name not in referenced_names:
                    self._own.pop(commit).remove()

    def _load(self, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.load(
            paths, self.file_format, self._schema, header=True, recursiveFileLookup=True
        )

    def _pieces(self) -> _Pieces:
        if not (commits := self._open()):
            raise FileNotFoundError(f"no finished write in {self.path}")
        partition_folders: _Pieces = {}
        for commit in commits:
            for partition, folders in self._list(commit).items():
                partition_folders.setdefault(partition, []).extend(folders)
        return partition_folders

    def _list(self, commit: _Commit) -> _Pieces:
        """List the folders a commit retained or added. Completed commits are immutable, so listings are cached."""
        if not self.key:
            return {"": [commit.name]}
        if commit.name not in self._listed:
            partition_folders = self._layout(commit)["kept"] if commit.is_full else {}
            for name in list_entry_names(self.spark, f"{self.path}/{commit.name}"):
                if name.startswith("_part="):
                    partition_folders.setdefault(name, []).append(
                        f"{commit.name}/{name}"
                    )
            self._listed[commit.name] = partition_folders
        return self._listed[commit.name]

    def _layout(self, commit: _Commit) -> dict:
        return json.loads(
            read_text(self.spark, f"{self.path}/{commit.name}/_layout.json")
        )

    def _open(self) -> list[_Commit]:
        """Load the stored layout and return the latest full commit and all later commits, oldest first."""
        commits = []
        for commit in self._newest_first():
            commits.append(commit)
            if commit.is_full:
                break
        if commits and self._schema is None:
            layout = self._layout(commits[0])
            self.key, self.precedence, self.buckets = (
                layout["key"],
                layout["precedence"],
                layout["buckets"],
            )
            self._schema = StructType.fromJson(layout["schema"])
        return commits[::-1]

    def _newest_first(self) -> Iterator[_Commit]:
        """Iterate over completed commits, newest first, checking `_SUCCESS` markers lazily."""
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch, list_entry_names(self.spark, self.path)
            ),
        )
        attempts = sorted(
            _Commit(int(match["version"]), match["kind"] == "full", match[0])
            for match in matches
        )
        return (
            commit
            for commit in reversed(attempts)
            if exists(self.spark, f"{self.path}/{commit.name}/_SUCCESS")
        )


class Warehouse:
    """The root folder for a job's result tables. Defaults to a unique path under the shared root."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, tidy: bool = False
    ) -> None:
        self.spark, self._tidy = spark, tidy
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else generate_unique_path(spark, "results")
        )

    def table(
        self, name: str, key: Sequence[str] = (), **options: Sequence[str] | str | int
    ) -> Table:
        """Return a handle to the named table, which may not exist yet. `options` are passed to `Table`."""
        return Table(
            self.spark, f"{self.folder}/{name}", key, tidy=self._tidy, **options
        )

    def new_path(self, name: str) -> str:
        """Return a unique path under `name` for non-table output. The paths sort by timestamp."""
        return (
            f"{self.folder}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        )

    def publish(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the named table's contents with `df` and read back the written rows."""
        return self.table(name, file_format=file_format).replace(df)
