"""A keyed change log: the sink of streaming aggregations in update mode.

A streaming aggregation in update mode emits, per micro-batch, the new value
of every key that changed.  :func:`change_log_writer` appends those rows with
their ``batch_id`` to a Parquet table partitioned by batch; :func:`read_latest`
returns, per key, the row of the largest batch.

Exactly-once without deleting anything: a micro-batch that is replayed after
a failure recomputes the same rows from the same offsets and state version, so
its second copy is identical to the first and the reader keeps one of them.
Files of a failed write attempt are never committed by Spark's file commit
protocol, so readers never see a partial batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.session import path_exists

BATCH_COLUMN = "batch_id"


def change_log_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends each batch's changed keys to ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("append").partitionBy(BATCH_COLUMN).parquet(path))

    return write


def read_latest(spark: SparkSession, path: str, key: Sequence[str], schema: str) -> DataFrame:
    """Per key, the row written by the newest batch (one row per key).

    ``schema`` is the DDL of the logged columns without ``batch_id``, so an
    empty log (no batch changed anything yet) reads as an empty table.
    """
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], full).drop(BATCH_COLUMN)
    log = spark.read.schema(full).parquet(path)
    values = [c for c in log.columns if c not in key and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return (log.groupBy(*key).agg(latest.alias("v"))
            .select(*key, *[F.col(f"v.{c}").alias(c) for c in values]))
