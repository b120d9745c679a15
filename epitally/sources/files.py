"""File and directory utilities for any Spark-supported file system. No rows are processed here."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from epitally.session import session_defaults, session_settings

Result = TypeVar("Result")

_PARALLEL_REQUESTS = 8


class FileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        jvm = spark.sparkContext._jvm
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._spark = spark
        self._path = jvm.org.apache.hadoop.fs.Path
        self._gzip_stream = jvm.java.util.zip.GZIPInputStream
        self._text_reader = jvm.java.io.InputStreamReader
        self._line_reader = jvm.java.io.BufferedReader
        self._fs = self._path(root).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def children(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(statuses[i].getPath().getName() for i in range(len(statuses)))

    def data_files(self, *paths: str) -> list[str]:
        """List all non-hidden files at or under ``paths`` using Spark's parallel listing."""
        if not paths:
            return []
        with batched_listing(self._spark):
            files = self._spark.read.load(
                list(paths), "binaryFile", recursiveFileLookup=True
            )
        return sorted(unquote(uri) for uri in files.inputFiles())

    def modified_at(self, path: str) -> datetime:
        """Return a file's modification time in UTC."""
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def size(self, path: str) -> int:
        """Return a file's size in bytes."""
        return self._fs.getFileStatus(self._path(path)).getLen()

    def first_line(self, path: str) -> str | None:
        """Read only the first line of a plain or gzipped text file; return None if it is empty."""
        hadoop_path = self._path(path)
        if self._fs.getFileStatus(hadoop_path).getLen() == 0:
            return None
        stream = self._fs.open(hadoop_path)
        try:
            if path.endswith(".gz"):
                stream = self._gzip_stream(stream)
            return self._line_reader(self._text_reader(stream, "UTF-8")).readLine()
        finally:
            stream.close()

    def write_marker(self, path: str, line: str = "") -> None:
        """Atomically create a single-line marker file."""
        temp_path = f"{path}.unfinished"
        stream = self._fs.create(self._path(temp_path), True)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to a new path."""
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def remove_staging(self, staging_dir: str) -> None:
        """Recursively delete a uniquely named staging directory that the caller just created."""
        self._fs.delete(self._path(staging_dir), True)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve a path to the fully qualified URI that a Spark reader or writer would use."""
    return FileSystem(spark, path).absolute(path)


def parallel_map(
    func: Callable[..., Result], *iterables: Iterable[object]
) -> list[Result]:
    """Map a file operation over many files in a thread pool, since the calls are I/O-bound."""
    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(func, *iterables))


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core instead of Spark's default of one per directory."""
    num_tasks = max(spark.sparkContext.defaultParallelism, _PARALLEL_REQUESTS)
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_defaults(spark, {setting: str(num_tasks)})


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard, which compresses better than Spark's default."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def gathered_by(rows: DataFrame, column: str) -> Iterator[DataFrame]:
    """Yield ``rows`` rebalanced on ``column`` for a partitioned write inside this context.

    A small partition goes to one task and so produces one file. Adaptive query execution is enabled
    to split large ones. The minimum coalesced partition size is lowered to keep all cores busy,
    since per-file overhead outweighs data volume here.
    """
    spark = rows.sparkSession
    with (
        session_settings(spark, {"spark.sql.adaptive.enabled": "true"}),
        session_defaults(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b"}
        ),
    ):
        yield rows.hint("rebalance", column)
