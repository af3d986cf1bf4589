"""Versioned Parquet tables with atomic replacement.

A table at ``root`` is a series of folders ``root/v=<n>``. A write goes to
the next version's folder, and a version becomes visible only once Spark's
job commit has written its ``_SUCCESS`` marker, so readers always see one
complete version: the newest committed one. Replacing a table is therefore
atomic, and a failed write leaves the previous version in place. Old
versions are kept; removing them is left to the table's retention policy.
With a Delta Lake connector on the classpath, ``fmt='delta'`` uses Delta's
own atomic overwrite instead.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v=(\d+)$")
SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return jvm, path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def versions(spark: SparkSession, root: str) -> list[int]:
    """Committed versions of the table, oldest first."""
    jvm, path, fs = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _VERSION.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS)):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version}"


def current_path(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return version_path(root, found[-1]) if found else None


def read_current(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest committed version of the table, or None for a new table."""
    if fmt == "delta":
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return None
        return spark.read.format("delta").load(root)
    path = current_path(spark, root)
    return spark.read.parquet(path) if path else None


def replace(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Write ``df`` as the table's next version and return its path."""
    spark = df.sparkSession
    if fmt == "delta":
        writer = df.write.format("delta").mode("overwrite").option("overwriteSchema", "true")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(root)
        return root
    jvm, path, fs = _fs(spark, root)
    taken = []
    if fs.exists(path):
        taken = [int(m.group(1)) for s in fs.listStatus(path) if (m := _VERSION.match(s.getPath().getName()))]
    target = version_path(root, max(taken, default=0) + 1)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target
