"""Named streaming jobs over the landed tables.

Each job starts its stream(s) on the landed Parquet files with a fresh
checkpoint below the shared folder, runs with the ``availableNow`` trigger
until every file present at start is processed, and returns the table its
sink holds.  Run again with the same folders (the ``*_folders`` arguments),
a job resumes from its checkpoint and processes only files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.operators.features import BUILD_STUDENT_FEATURES_SQL
from coursepulse.plans.ingest import LATEST_API_RESPONSES_SQL
from coursepulse.session import scratch_path
from coursepulse.sources.tables import table_path
from coursepulse.streaming.activity import COUNTED, RunActivity
from coursepulse.streaming.refresh import FeatureRefresh
from coursepulse.streaming.replies import ReplyIngestion
from coursepulse.streaming.streams import read_stream, run_until_caught_up, use_rocksdb_state


def reply_ingestion(spark: SparkSession, base: str | None = None) -> ReplyIngestion:
    base = base or scratch_path(spark, "reply_ingestion")
    return ReplyIngestion(f"{base}/latest", f"{base}/quarantine", f"{base}/checkpoint")


def stream_ingest_responses(spark: SparkSession, root: str,
                            pipeline: ReplyIngestion | None = None,
                            source: str | None = None) -> DataFrame:
    """Stream the landed replies into the latest good reply per request.

    ``source`` is a folder or file of landed replies (default: the
    ``api_responses`` table below ``root``).
    """
    use_rocksdb_state(spark)
    pipeline = pipeline or reply_ingestion(spark)
    like = table_path(root, "api_responses")
    run_until_caught_up(*pipeline.start(read_stream(spark, source or like, like)))
    return pipeline.read_latest(spark).select("call_id", "run_id", "function", "fetched_at")


def run_activity(spark: SparkSession, base: str | None = None) -> RunActivity:
    base = base or scratch_path(spark, "run_activity")
    return RunActivity(f"{base}/counts", f"{base}/checkpoint")


def stream_run_activity(spark: SparkSession, root: str, pipeline: RunActivity | None = None,
                        sources: dict[str, str] | None = None) -> DataFrame:
    """Stream submissions, posts and quiz attempts into counts per run and user.

    ``sources`` maps each counted table to a folder or file (default: the
    tables below ``root``).
    """
    use_rocksdb_state(spark)
    pipeline = pipeline or run_activity(spark)
    sources = sources or {}
    streams = {t: read_stream(spark, sources.get(t, table_path(root, t)), table_path(root, t))
               for t in COUNTED}
    run_until_caught_up(pipeline.start(streams))
    return pipeline.read(spark)


def feature_refresh(spark: SparkSession, root: str, base: str | None = None,
                    secret: str = DEFAULT_SECRET) -> FeatureRefresh:
    base = base or scratch_path(spark, "feature_refresh")
    return FeatureRefresh(root, f"{base}/published", f"{base}/checkpoint", secret)


def incremental_feature_refresh(spark: SparkSession, root: str,
                                pipeline: FeatureRefresh | None = None,
                                runs_source: str | None = None) -> DataFrame:
    """Keep a published feature table current from a stream of extraction runs.

    ``runs_source`` is a folder or file of extraction-run records (default:
    the ``extraction_runs`` table below ``root``).
    """
    pipeline = pipeline or feature_refresh(spark, root)
    like = table_path(root, "extraction_runs")
    run_until_caught_up(pipeline.start(read_stream(spark, runs_source or like, like)))
    return pipeline.read(spark)


#: Latest good reply per request, as DuckDB SQL over all landed replies.
STREAM_INGEST_RESPONSES_SQL = LATEST_API_RESPONSES_SQL

#: Distinct rows per run and user of the three counted tables, as DuckDB SQL.
STREAM_RUN_ACTIVITY_SQL = """
WITH tagged AS (
  SELECT run_id, course_id, user_id, 'submissions' AS kind FROM (SELECT DISTINCT * FROM submissions) s
  UNION ALL
  SELECT run_id, course_id, user_id, 'posts' FROM (SELECT DISTINCT * FROM forum_posts) p
  UNION ALL
  SELECT run_id, course_id, user_id, 'attempts' FROM (SELECT DISTINCT * FROM quiz_attempts) q)
SELECT run_id, course_id, user_id,
       CAST(count(*) FILTER (WHERE kind = 'submissions') AS BIGINT) AS submissions,
       CAST(count(*) FILTER (WHERE kind = 'posts') AS BIGINT) AS posts,
       CAST(count(*) FILTER (WHERE kind = 'attempts') AS BIGINT) AS attempts
FROM tagged GROUP BY run_id, course_id, user_id
"""

#: After every run has streamed in, the published table is the feature table.
INCREMENTAL_FEATURE_REFRESH_SQL = BUILD_STUDENT_FEATURES_SQL
