"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark resolves it."""
    return _resolve(spark, path)[1].toString()


def resolve_mount_target(spark: SparkSession, path: str) -> str:
    """Qualify a path like `qualify_path`, resolving an existing path within a single ``viewfs:`` mount to its target."""
    fs, hadoop_path = _resolve(spark, path)
    is_mounted = hadoop_path.toUri().getScheme() == "viewfs" and fs.exists(hadoop_path)
    return (fs.resolvePath(hadoop_path) if is_mounted else hadoop_path).toString()


def get_hadoop_setting(spark: SparkSession, name: str) -> str | None:
    """Return a setting from Hadoop's credential providers, falling back to the Hadoop configuration."""
    value = spark._jsparkSession.sessionState().newHadoopConf().getPassword(name)
    return None if value is None else "".join(value)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_child_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List names like `list_child_names`, filtering by a glob pattern in the JVM before they reach Python."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        status.getPath().getName()
        for status in fs.listStatus(
            hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
        )
    ]


def walk(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield the relative path, size and modification time in microseconds of every file under ``folder``, including hidden files."""
    fs, root = _resolve(spark, folder)
    pending_folders = [("", root)]
    while pending_folders:
        prefix, hadoop_path = pending_folders.pop()
        for status in fs.listStatus(hadoop_path):
            path = prefix + status.getPath().getName()
            if status.isFile():
                yield path, status.getLen(), status.getModificationTime() * 1000
            else:
                pending_folders.append((f"{path}/", status.getPath()))


def read_head_and_tail(
    spark: SparkSession, path: str, count: int
) -> tuple[bytes, bytes]:
    """Return the first and last ``count`` bytes of a file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        head = bytes(stream.readNBytes(count))
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - count, 0))
        return head, bytes(stream.readNBytes(count))
    finally:
        stream.close()


@contextmanager
def limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless its parallelism is already configured.

    By default Spark launches one task per folder, and the overhead far exceeds the time to list a small folder.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_KEY)


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve(spark, path)
    fs.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Use only on folders that the caller created."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.delete(hadoop_path, True)
