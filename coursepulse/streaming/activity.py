"""Running activity counts per extraction run and user.

Submissions, forum posts and quiz attempts arrive as three streams.  Each
stream first drops exact copies of rows (long post texts take part through a
digest, as in batch), so a row that is staged twice, or re-read after a
restart, counts once.  The three de-duplicated streams are tagged and unioned
into one streaming aggregation per ``(run_id, course_id, user_id)``; update
mode emits only the changed users of each micro-batch into a change log.

De-duplication keeps every distinct row key in state, because a copy may land
at any time; RocksDB keeps that state on local disk and snapshots it to the
checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.current import WIDE_TEXT_COLUMNS
from coursepulse.streaming.changelog import change_log_writer, read_latest

#: Counted streams and the count column each feeds.
COUNTED = {"submissions": "submissions", "forum_posts": "posts", "quiz_attempts": "attempts"}

KEY = ["run_id", "course_id", "user_id"]

RUN_ACTIVITY_SCHEMA = ("run_id bigint, course_id bigint, user_id bigint, submissions bigint, "
                       "posts bigint, attempts bigint")


def distinct_stream(rows: DataFrame, table: str) -> DataFrame:
    """``(run_id, course_id, user_id, kind)`` once per distinct row of ``table``."""
    keyed = rows
    for name in WIDE_TEXT_COLUMNS.get(table, ()):
        keyed = keyed.withColumn(name, F.md5(F.col(name).cast("binary")))
    return keyed.dropDuplicates().select(*KEY, F.lit(COUNTED[table]).alias("kind"))


def run_activity_counts(streams: dict[str, DataFrame]) -> DataFrame:
    """Streaming counts of distinct rows per run and user, from the three streams."""
    tagged = None
    for table in COUNTED:
        part = distinct_stream(streams[table], table)
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = [F.count_if(F.col("kind") == F.lit(col)).cast("bigint").alias(col)
              for col in COUNTED.values()]
    return tagged.groupBy(*KEY).agg(*counts)


@dataclass
class RunActivity:
    """Folders of one running-count pipeline."""

    counts: str
    checkpoint: str

    def start(self, streams: dict[str, DataFrame],
              trigger: dict | None = None) -> StreamingQuery:
        return (run_activity_counts(streams).writeStream.outputMode("update")
                .option("checkpointLocation", self.checkpoint)
                .foreachBatch(change_log_writer(self.counts))
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self, spark: SparkSession) -> DataFrame:
        return read_latest(spark, self.counts, KEY, RUN_ACTIVITY_SCHEMA)
