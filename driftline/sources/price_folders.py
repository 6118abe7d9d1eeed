"""Readers for folders of downloaded price files.

Each reader returns one row per file, with the columns of the `price_files` archive table: `file_path`,
`file_text` and, when available, `fetched_at`. `driftline.operators.downloads` parses these rows.
"""

import errno
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    left,
    length,
    lit,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from driftline.operators.downloads import is_price_file
from driftline.operators.skew import repartition_for_compute
from driftline.sources.catalog import MAX_FILE_AGE
from driftline.sources.workspace import (
    arrow_file_system,
    is_file,
    is_scheme_supported,
    materialize,
    materialize_and_count,
    qualify_path,
    create_scratch_folder,
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_DECODE_CONTENT_EXPR = "make_valid_utf8(string(content))"
_SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(?=/)"
_URI_PATTERN = re.compile(rf"({_SCHEME_PATTERN}(?://[^/]*)?)(.*)", re.DOTALL)
_FILES_PER_BATCH = 128
_PATHS_PER_SCAN = 10_000


def read_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read every non-empty file under `root`, with its relative path and UTC modification time."""
    files = spark.read.option("recursiveFileLookup", True).load(
        root, "binaryFile", _BINARY_FILE_SCHEMA
    )
    return _to_download_rows(files, root)


def stream_folders(
    spark: SparkSession, root: str, files_per_batch: int = 100_000
) -> DataFrame:
    """Streaming version of `read_folders`. Each path is read only once, so a new download needs a new folder."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=MAX_FILE_AGE,
    )
    return _to_download_rows(reader.load(root, "binaryFile", _BINARY_FILE_SCHEMA), root)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the full `file_path` of every file under `root`, including empty files, which Spark's file sources skip."""

    def expand_paths(paths: DataFrame, recursive: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            storage = _Storage()
            for batch in batches:
                for location in batch["file_path"].to_pylist():
                    yield pa.record_batch(
                        [storage.entries(location, recursive)], batch.schema
                    )

        return repartition_for_compute(paths, "file_path").mapInArrow(
            list_entries, "file_path string"
        )

    root_df = spark.range(1).select(lit(qualify_path(spark, root)).alias("file_path"))
    return expand_paths(expand_paths(root_df, recursive=False), recursive=True)


def fetch_files(requests: DataFrame) -> DataFrame:
    """Read only the files in `requests.file_path`. Missing files produce no row.

    Paths may be on different file systems; those without a scheme resolve against Spark's default file system.
    Avoids directory listing and distinguishes empty files from missing ones. Executors read with PyArrow, falling
    back to Spark if PyArrow lacks scheme support or credentials. `file_text` is null if neither supports the scheme.
    """
    spark = requests.sparkSession
    root, working_dir = (
        qualify_path(spark, folder).rstrip("/") for folder in ("/", ".")
    )
    path = col("file_path")
    prefix = (
        when(path.rlike(_SCHEME_PATTERN), "")
        .when(path.startswith("/"), root)
        .otherwise(f"{working_dir}/")
    )
    read_results = _read_on_executors(
        requests.select(path, concat(prefix, path).alias("location"))
    )
    read_results, n_unreachable = materialize_and_count(read_results, "NOT reached")

    files = _decode_found_files(read_results)
    if n_unreachable:
        unreachable = (
            read_results.filter("NOT reached")
            .select("file_path", "location")
            .toLocalIterator()
        )
        while chunk := list(islice(unreachable, _PATHS_PER_SCAN)):
            files = files.unionByName(materialize(_read_through_spark(spark, chunk)))
    return files


class RestoredArchive:
    """Price files from a `price_files` archive table, restored to a scratch folder on shared storage.

    Folder paths and potentially unsafe file names are replaced with hashes, so that no archived path
    can exceed length limits, collide with another or escape the root.
    """

    def __init__(self, archive: DataFrame) -> None:
        self._files = archive.filter(is_price_file())
        self.root = qualify_path(
            archive.sparkSession, create_scratch_folder(archive.sparkSession)
        )
        self._files.select(self._location(), "file_text").mapInArrow(
            _write_files, "location string"
        ).count()

    def read(self) -> DataFrame:
        """Read all restored files with their original paths and download times."""
        return self.fetch(self._files.select("file_path", "fetched_at"))

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Like `fetch_files`, but look up files by their original paths in the archive."""
        read_results = _read_on_executors(requests.select("*", self._location()))
        # Raise on read failures so that Spark retries the task instead of treating the file as missing.
        content = expr(
            "IF(reached, content, raise_error('could not read ' || location))"
        )
        return _decode_found_files(read_results.withColumn("content", content))

    def _location(self) -> Column:
        name = substring_index("file_path", "/", -1)
        folder = left("file_path", length("file_path") - length(name))
        safe_name = when(name.rlike(r"^daily_[A-Z0-9.-]{1,64}\.csv\z"), name).otherwise(
            sha2(name, 256)
        )
        return concat_ws("/", lit(self.root), sha2(folder, 256), safe_name).alias(
            "location"
        )


def fetch_restored(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Restore only the requested files from the archive and read them back."""
    return RestoredArchive(archive.join(requests, "file_path", "left_semi")).fetch(
        requests
    )


def _read_on_executors(requests: DataFrame) -> DataFrame:
    """Read each `location`, adding `content` (null if unavailable) and `reached` (file system was accessible)."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage = _Storage()
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                contents, reached = zip(
                    *map(storage.read, chunk["location"].to_pylist())
                )
                yield chunk.append_column(
                    "content", pa.array(contents, pa.binary())
                ).append_column("reached", reached)

    schema = StructType(
        [*requests.schema, *StructType.fromDDL("content binary, reached boolean")]
    )
    return repartition_for_compute(requests, "location").mapInArrow(
        read_batches, schema
    )


def _decode_found_files(read_results: DataFrame) -> DataFrame:
    files = read_results.filter("content IS NOT NULL").withColumn(
        "file_text", expr(_DECODE_CONTENT_EXPR)
    )
    return files.drop("location", "content", "reached")


def _read_through_spark(
    spark: SparkSession, requests: Sequence[tuple[str, str]]
) -> DataFrame:
    """Read up to `_PATHS_PER_SCAN` (path, location) pairs with Spark, returning `file_path` and `file_text`."""
    rows = []
    for file_path, location in requests:
        if not is_scheme_supported(spark, location):
            rows.append((file_path, None))
        elif is_file(spark, location):
            rows.append((file_path, qualify_path(spark, location)))
    escaped_paths = [
        re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)
        for path in {path for _, path in rows if path}
    ]
    contents = spark.read.load(escaped_paths, "binaryFile", _BINARY_FILE_SCHEMA)
    files = spark.createDataFrame(rows, "file_path string, path string").join(
        contents, "path", "left"
    )
    # Spark's readers skip empty files, so default their text to an empty string.
    return files.selectExpr(
        "file_path",
        f"IF(path IS NULL, NULL, coalesce({_DECODE_CONTENT_EXPR}, '')) AS file_text",
    )


def _to_download_rows(files: DataFrame, root: str) -> DataFrame:
    prefix = qualify_path(files.sparkSession, root).rstrip("/") + "/"
    return files.selectExpr(
        f"substring(path, {len(prefix) + 1}) AS file_path",
        "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01') AS fetched_at",
        f"{_DECODE_CONTENT_EXPR} AS file_text",
    )


def _write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    storage = _Storage()
    for batch in batches:
        for location, text in zip(batch["location"], batch["file_text"]):
            storage.write(location.as_py(), text.as_buffer())
        yield batch.select(["location"])


class _Storage:
    """Whole-file I/O within a Spark task, with one cached connection per file system."""

    def __init__(self) -> None:
        self._connections: dict[str, tuple[fs.FileSystem, str] | None] = {}

    def read(self, location: str) -> tuple[bytes | None, bool]:
        """Return the file's content (or None) and whether PyArrow could read it or confirm that it is missing."""
        try:
            file_system, path = self._locate(location)
            if not file_system.get_file_info(path).is_file:
                return None, True
            with file_system.open_input_file(path) as file:
                return file.read(), True
        except pa.ArrowInvalid:
            return (
                None,
                True,
            )  # Treat an invalid path as missing, so one job's typo doesn't fail the others.
        except OSError as error:
            return None, error.errno == errno.ENAMETOOLONG

    def entries(self, location: str, recursive: bool) -> list[str]:
        """List a folder's direct children, or all files under it if `recursive`. For a file, return its own path."""
        file_system, path = self._locate(location)
        if file_system.get_file_info(path).is_file:
            return [location]
        entries = file_system.get_file_info(fs.FileSelector(path, recursive=recursive))
        return [
            location + entry.path.removeprefix(path)
            for entry in entries
            if entry.is_file or not recursive
        ]

    def write(self, location: str, content: pa.Buffer) -> None:
        """Write to a hidden temporary file and then rename it, so that a retried task never leaves partial output."""
        file_system, path = self._locate(location)
        folder = posixpath.dirname(path)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            file.write(content)
        file_system.move(temp_path, path)

    def _locate(self, location: str) -> tuple[fs.FileSystem, str]:
        root_uri, path = _URI_PATTERN.fullmatch(location).groups()
        if root_uri not in self._connections:
            self._connections[root_uri] = None
            with suppress(pa.ArrowException, OSError, ValueError, ImportError):
                self._connections[root_uri] = arrow_file_system(f"{root_uri}/")
        if self._connections[root_uri] is None:
            raise OSError(f"PyArrow can't connect to {root_uri}")
        file_system, base_path = self._connections[root_uri]
        return file_system, base_path.rstrip("/") + path
