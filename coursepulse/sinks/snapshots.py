"""Snapshot tables: replace a Parquet table in one step without deleting anything.

A snapshot table is a folder holding one sub-folder per version,
``snapshot=<13-digit millis>-<8 hex>``.  A writer writes a complete new version
and the job commit marks it with ``_SUCCESS``; readers take the newest marked
version.  Replacement is therefore atomic for readers, an empty batch gives an
empty current version, and a job never overwrites a path it is reading.  Old
versions stay for time travel until an operator's retention removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def snapshots(spark: SparkSession, root: str) -> list[str]:
    """Committed versions below ``root``, oldest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    names = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                names.append(name)
    return [f"{root.rstrip('/')}/{n}" for n in sorted(names)]


def latest_snapshot(spark: SparkSession, root: str) -> str | None:
    found = snapshots(spark, root)
    return found[-1] if found else None


def new_snapshot_path(root: str) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as the new current version of the table at ``root``."""
    path = new_snapshot_path(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """The current version with the columns and types of ``like`` (empty if none)."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
