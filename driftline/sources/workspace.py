"""Scratch folders and file system helpers for storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="driftline-"))
    return sc.getCheckpointDir()


def generate_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/driftline/{prefix}-{uuid.uuid4().hex}"


class ManagedFolder:
    """A new folder, created on initialization. These are the only paths this library ever deletes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._resolved = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._resolved):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._resolved)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._resolved, True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._file_system.deleteOnExit(self._resolved)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared root that is deleted when its scope or the application exits."""
    folder = ManagedFolder(spark, generate_unique_path(spark, "scratch"))
    if (scope := _scope.get()) is None:
        folder.remove_on_exit()
    else:
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in this context on exit, so they don't accumulate in long-running jobs."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and read it back, so it is computed only once.

    This truncates the lineage, tolerates executor loss and gives the optimizer accurate size statistics.
    """
    spark = df.sparkSession
    folder = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `df` and count the rows matching `condition` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(expr(condition)).alias("n"))
    )
    return materialized_df, observation.get["n"]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists. Supports any file system configured for Spark."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def is_scheme_supported(spark: SparkSession, location: str) -> bool:
    """Return whether Spark has a file system configured for the location's URI scheme."""
    try:
        _resolve_hadoop_path(spark, location)
    except Py4JJavaError as error:
        if not re.search(
            "UnsupportedFileSystem|ClassNotFound", error.java_exception.toString()
        ):
            raise
        return False
    return True


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in `folder`, or an empty list if it doesn't exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    # Fetch all paths from the JVM as a single `{a,b}` string to avoid one Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return f",{joined_paths[1:-1]}".split(
        f",{file_system.makeQualified(path).toString()}/"
    )[1:]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location (scheme and absolute path), matching how Spark reports file names."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def arrow_file_system(location: str) -> tuple[FileSystem, str]:
    """Resolve a `qualify_path` result to a PyArrow file system and path for tasks. Raises on unsupported schemes."""
    scheme, authority, path = re.fullmatch(
        r"([^:/]+):(//[^/]*)?(.*)", location, re.DOTALL
    ).groups("")
    if scheme == "file":
        return LocalFileSystem(), path
    # Hadoop has several S3 schemes and doesn't percent-encode paths, so normalize both.
    return FileSystem.from_uri(
        f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{authority}{quote(path)}"
    )


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
