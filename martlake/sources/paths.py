"""Path checks that work on any file system Spark can read (local, HDFS, S3, ...).

Python's ``os.path`` only sees the local disk, so existence and folder checks
go through Hadoop's ``FileSystem`` of the running session instead.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def join(base: str, *parts: str) -> str:
    """``base/part/...`` for local paths and URIs alike."""
    return "/".join([base.rstrip("/"), *[part.strip("/") for part in parts]])


def newest_number(spark: SparkSession, folder: str, prefix: str) -> int | None:
    """The greatest number ``n`` of the entries ``<prefix><n>`` in ``folder``; None without any."""
    if not exists(spark, folder):
        return None
    fs, p = _fs_path(spark, folder)
    names = [str(entry.getPath().getName()) for entry in fs.listStatus(p)]
    return max((int(n[len(prefix) :]) for n in names if n.startswith(prefix)), default=None)
