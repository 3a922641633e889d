"""Streaming ingestion of landed web-service replies.

Two queries share one source of landed replies:

* failed replies (see :func:`coursepulse.sources.api.good_reply`) go to a
  quarantine table through Spark's file sink, whose metadata log makes the
  append exactly-once across restarts;
* good replies are reduced per request ``(run_id, function, params)`` by a
  streaming aggregation keeping the maximum of ``(fetched_at, call_id)``.
  The maximum does not depend on arrival order, so replies may land out of
  time order; only changed requests leave each micro-batch (update mode) and
  go to a change log (:mod:`coursepulse.streaming.changelog`).

State holds one small row per request (its key and the winning
``fetched_at, call_id, course_id``), never reply bodies; a body is read back
from the landed table by ``call_id`` when it is parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.sources.api import good_reply, request_key
from coursepulse.streaming.changelog import change_log_writer, read_latest

#: Columns of the latest good reply per request.
LATEST_REPLY_SCHEMA = ("run_id bigint, function string, "
                       "_params array<struct<key:string,value:string>>, "
                       "call_id bigint, course_id bigint, fetched_at timestamp")


@dataclass
class ReplyIngestion:
    """Folders of one reply-ingestion pipeline (all below a shared folder)."""

    latest: str
    quarantine: str
    checkpoint: str

    def start(self, replies: DataFrame, trigger: dict | None = None) -> list[StreamingQuery]:
        """Start the quarantine and latest-reply queries on a stream of replies."""
        trigger = trigger or {"availableNow": True}
        classified = replies.withColumn("_ok", good_reply())
        quarantine = (classified.where(~F.col("_ok")).drop("_ok")
                      .writeStream.format("parquet")
                      .option("checkpointLocation", f"{self.checkpoint}/quarantine")
                      .trigger(**trigger).start(self.quarantine))
        best = F.max(F.struct("fetched_at", "call_id", "course_id")).alias("best")
        latest = (classified.where("_ok").groupBy(*request_key()).agg(best)
                  .select("run_id", "function", "_params", "best.call_id", "best.course_id",
                          "best.fetched_at")
                  .writeStream.outputMode("update")
                  .option("checkpointLocation", f"{self.checkpoint}/latest")
                  .foreachBatch(change_log_writer(self.latest))
                  .trigger(**trigger).start())
        return [quarantine, latest]

    def read_latest(self, spark: SparkSession) -> DataFrame:
        """One row per request: its latest good reply."""
        return read_latest(spark, self.latest, ["run_id", "function", "_params"],
                           LATEST_REPLY_SCHEMA)

    def read_quarantine(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """Every failed reply seen so far, exactly once each."""
        return spark.read.schema(like.schema).parquet(self.quarantine)
