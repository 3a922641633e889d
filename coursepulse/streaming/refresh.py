"""Incremental refresh of the published feature table as extraction runs land.

The stream is the extraction-run table.  A run is recorded as ``complete``
only after all of its rows were staged, so the run record is the trigger and
the staged rows of exactly the triggering runs are read in batch, with the
``(course_id, run_id)`` filter applied by a broadcast semi join right after
the scan.

For each micro-batch:

1. the newest complete run per course in the batch is compared with the run
   each course is published at (latest ``finished_at``, ties to the larger
   ``run_id``, as for current runs); only strictly newer runs go on, so
   failed or running runs, runs delivered twice, and old runs that arrive late
   change nothing;
2. the feature rows of those courses only are built and appended under a new
   ``version`` folder of the published rows;
3. one row per refreshed course ``(course_id, run_id, finished_at, version)``
   is appended to the publication log, which acts as the commit: readers
   take, per course, the version of its newest logged run.

Nothing is overwritten or deleted.  A batch that fails after step 2 leaves an
unlogged version that no reader sees; its replay writes a new version.  A
batch that fails after step 3 is replayed as a no-op, because its runs are
then published.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.operators.current import current_runs
from coursepulse.operators.features import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA
from coursepulse.plans.context import CourseData
from coursepulse.session import path_exists

LOG_SCHEMA = "course_id bigint, run_id bigint, finished_at timestamp, version string"


@dataclass
class FeatureRefresh:
    """A published feature table kept current by a stream of extraction runs.

    ``tables_root`` holds the staged tables; ``published`` the table's folder
    (``rows/`` and ``log/`` below it); ``checkpoint`` the stream's progress.
    """

    tables_root: str
    published: str
    checkpoint: str
    secret: str = DEFAULT_SECRET

    @property
    def rows_path(self) -> str:
        return f"{self.published.rstrip('/')}/rows"

    @property
    def log_path(self) -> str:
        return f"{self.published.rstrip('/')}/log"

    def published_runs(self, spark: SparkSession) -> DataFrame:
        """Per course, the run and version it is published at."""
        if not path_exists(spark, self.log_path):
            return spark.createDataFrame([], LOG_SCHEMA)
        log = spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        newest = F.max(F.struct("finished_at", "run_id", "version"))
        return (log.groupBy("course_id").agg(newest.alias("p"))
                .select("course_id", "p.run_id", "p.finished_at", "p.version"))

    def newer_runs(self, spark: SparkSession, runs: DataFrame) -> DataFrame:
        """Complete runs of ``runs`` newer than what their course is published at."""
        candidates = current_runs(runs)
        published = self.published_runs(spark).select(
            "course_id", F.struct("finished_at", "run_id").alias("published"))
        return (candidates.join(published, "course_id", "left")
                .where(F.col("published").isNull()
                       | (F.struct("finished_at", "run_id") > F.col("published")))
                .select("course_id", "run_id", "finished_at"))

    def refresh(self, runs: DataFrame, batch_id: int) -> None:
        """Apply one batch of extraction-run records (a ``foreachBatch`` function)."""
        spark = runs.sparkSession
        newer = self.newer_runs(spark, runs).cache()
        if newer.isEmpty():
            newer.unpersist()
            return
        version = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        features = CourseData(spark, self.tables_root, self.secret, runs=newer).features()
        (features.withColumn("version", F.lit(version))
         .write.mode("append").partitionBy("version").parquet(self.rows_path))
        (newer.withColumn("version", F.lit(version)).coalesce(1)
         .write.mode("append").parquet(self.log_path))
        newer.unpersist()

    def start(self, runs: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        return (runs.writeStream.option("checkpointLocation", self.checkpoint)
                .foreachBatch(self.refresh)
                .trigger(**(trigger or {"availableNow": True})).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """The published feature rows: each course at its newest refreshed run."""
        if not path_exists(spark, self.rows_path):
            return spark.createDataFrame([], FEATURE_TABLE_SCHEMA)
        rows = spark.read.schema(f"{FEATURE_TABLE_SCHEMA}, version string").parquet(
            self.rows_path)
        current = self.published_runs(spark).select("course_id", "version")
        return (rows.join(current, ["course_id", "version"], "left_semi")
                .select(*FEATURE_TABLE_COLUMNS))
