"""Small file-system queries through Hadoop's FileSystem API.

Used for existence checks, listings, markers and moves, so the same code works
on local disks, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def is_committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to ``path`` has completed (``_SUCCESS`` exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``, in order."""
    fs, hpath = _fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(hpath) or [])


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` unless there is one."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        fs.create(hpath, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file to ``target``, unless an earlier attempt has moved it."""
    fs, from_path = _fs_and_path(spark, source)
    _, to_path = _fs_and_path(spark, target)
    if not fs.exists(from_path):
        return
    fs.mkdirs(to_path.getParent())
    if fs.exists(to_path) or not fs.rename(from_path, to_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has just made for itself."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
