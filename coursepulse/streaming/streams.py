"""Stream sources and settings shared by the streaming jobs.

Landed tables are Parquet files that grow by new files; each job reads them
with ``readStream`` and a fixed schema (streams cannot infer one), and runs
with a checkpoint folder that records offsets and state, so a stopped job
resumes where it stopped.  State lives in RocksDB so large keyed state spills
to local disk instead of executor heap, and is snapshotted to the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep keyed state in RocksDB unless the session chose a provider already."""
    if not spark.conf.get(STATE_PROVIDER_KEY, None) or \
            spark.conf.get(STATE_PROVIDER_KEY).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_stream(spark: SparkSession, path: str, like: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the rows of the Parquet files at ``path``.

    ``path`` is a folder that receives new files, or one file; a file is
    streamed as its folder restricted to that file name, since a stream needs
    a folder to watch.  The schema is taken from ``like`` (a Parquet path of
    the same table) or from ``path`` itself; file footers are read, not data.
    """
    schema = spark.read.parquet(like or path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` and surface their errors."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
