"""File-system helpers on Hadoop's FileSystem API, so they work on any store
the cluster can reach (local, HDFS, object stores)."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """The path with scheme, host and absolute folder, spelled one way."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one Parquet part file."""
    if not path_exists(spark, path):
        return False
    fs, p = _fs_and_path(spark, path)
    files = fs.listFiles(p, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if name.endswith(".parquet"):
            return True
    return False


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same run (staging)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def staging_path(path: str) -> str:
    """A sibling folder for staging a rewrite of ``path``."""
    return f"{path.rstrip('/')}.__staging-{uuid.uuid4().hex[:12]}"


def last_number(spark: SparkSession, folder: str) -> int:
    """The greatest number drawn with ``next_number`` from ``folder`` (0: none yet)."""
    fs, p = _fs_and_path(spark, folder)
    return max((int(f.getPath().getName()) for f in fs.listStatus(p)), default=0) if fs.exists(p) else 0


def next_number(spark: SparkSession, folder: str) -> int:
    """Draw the next number of a sequence that is kept as empty folders, one per number."""
    number = last_number(spark, folder) + 1
    fs, p = _fs_and_path(spark, f"{folder}/{number:012d}")
    fs.mkdirs(p)
    return number


def newest_finished(spark: SparkSession, folder: str) -> int | None:
    """The greatest number that names a completely written table in ``folder``, or None."""
    fs, p = _fs_and_path(spark, folder)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    return next((int(n) for n in sorted(names, reverse=True) if path_exists(spark, f"{folder}/{n}/_SUCCESS")), None)
