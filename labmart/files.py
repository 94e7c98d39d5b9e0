"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import math
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_SIZE = 2**63 - 1

# A rename can overwrite its target on a local file system, so serialize renames within a process.
_RENAME_LOCK = threading.Lock()


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or directory in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame, unknown: float = math.inf) -> float:
    """Estimate a DataFrame's input size in bytes from Spark's cached file listings.

    A source without size statistics, such as a database, counts as ``unknown`` bytes.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    leaf_sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(
        num_bytes if num_bytes < _UNKNOWN_SIZE else unknown for num_bytes in leaf_sizes
    )


def list_subdirectories(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's immediate subdirectories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    subdirs = (status for status in fs.listStatus(hadoop_path) if status.isDirectory())
    return sorted(subdir.getPath().getName() for subdir in subdirs)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last ``glob_paths`` match, if any, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def make_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        move(spark, temp_path, path)
    except FileExistsError:
        remove(spark, temp_path)
        raise


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    fs, target_path = _get_fs_and_path(spark, target)
    with _RENAME_LOCK:
        if not fs.exists(target_path) and fs.rename(
            _to_hadoop_path(spark, source), target_path
        ):
            return
    if fs.exists(target_path):
        raise FileExistsError(target)
    raise OSError(f"Could not move {source} to {target}.")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Callers must only pass paths they created in the same run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
