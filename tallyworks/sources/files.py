"""Small-file I/O through the Hadoop FileSystem API, to support any URI that Spark can read."""

import threading
import uuid

from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS, but overwrites it on the local file system.
_RENAME_LOCK = threading.Lock()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a fully qualified URI that resolves the same way on every machine."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    file_system, glob = _get_filesystem_and_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or []
    ]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path that `glob_paths` would list, if any, without fetching the others from the JVM."""
    file_system, glob = _get_filesystem_and_path(spark, pattern)
    statuses = file_system.globStatus(glob)
    return statuses[-1].getPath().toString() if statuses else None


def fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint a file or directory by path, size and modification time, to detect rewrites and appends."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    modification_time = file_system.getFileStatus(hadoop_path).getModificationTime()
    return f"{path}:{file_system.getContentSummary(hadoop_path).getLength()}:{modification_time}"


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 2**31 - 1) -> bytes:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(max_bytes))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raises `FileExistsError` if it already exists."""
    file_system, target_path = _get_filesystem_and_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _RENAME_LOCK:
        if file_system.exists(target_path) or not file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was created by another writer")
