"""Current rows: the activity of each course's latest complete extraction.

Every extraction run of a course restages its whole activity, failed runs stop
part way and open runs never finish.  Analyses therefore read only the rows of
the course's *current* run: its complete run with the latest ``finished_at``.
Staged tables also hold exact copies of rows; each distinct row counts once.

The current-run table has one row per course, so it is broadcast (behind a row
count check) and the fact tables are filtered by a map-side semi join: no fact
row is shuffled to find its run.  Copies are removed by a distributed distinct
whose partial aggregation collapses repeated rows before the shuffle, so a
group of millions of copies never reaches one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.joins import broadcast_if_bounded

#: Text columns that are replaced by a 128-bit digest while copies are removed,
#: so long messages are not shuffled.
WIDE_TEXT_COLUMNS = {"forum_posts": ("subject", "message")}

#: SQL (DuckDB and Spark) for the current run of each course, shared by the
#: reference queries of the activity operators.
CURRENT_RUNS_SQL = """
cur AS (
  SELECT course_id, run_id, finished_at FROM (
    SELECT course_id, run_id, finished_at,
           row_number() OVER (PARTITION BY course_id
                              ORDER BY finished_at DESC NULLS LAST, run_id DESC) AS rn
    FROM extraction_runs WHERE status = 'complete') ranked
  WHERE rn = 1)"""

#: Current, distinct rows of every staged table, as SQL views over ``cur``.
CURRENT_TABLES_SQL = "WITH" + CURRENT_RUNS_SQL + """,
enr AS (SELECT DISTINCT t.* FROM enrolments t JOIN cur USING (course_id, run_id)),
sub AS (SELECT DISTINCT t.* FROM submissions t JOIN cur USING (course_id, run_id)),
pst AS (SELECT DISTINCT t.* FROM forum_posts t JOIN cur USING (course_id, run_id)),
qza AS (SELECT DISTINCT t.* FROM quiz_attempts t JOIN cur USING (course_id, run_id)),
grd AS (SELECT DISTINCT t.* FROM grade_items t JOIN cur USING (course_id, run_id)),
stu AS (SELECT DISTINCT course_id, user_id FROM enr WHERE role = 'student')
"""


def current_runs(extraction_runs: DataFrame) -> DataFrame:
    """One row per course with a complete run: ``course_id, run_id, finished_at``.

    Failed and running extractions never count; ties on ``finished_at`` go to
    the larger ``run_id``.
    """
    complete = extraction_runs.where(F.col("status") == F.lit("complete"))
    latest = F.max(F.struct("finished_at", "run_id"))
    return (complete.groupBy("course_id").agg(latest.alias("latest"))
            .select("course_id", "latest.run_id", "latest.finished_at"))


def distinct_rows(df: DataFrame, digest_columns: Iterable[str] = ()) -> DataFrame:
    """Remove exact copies; wide text columns take part only through a digest.

    The digest columns are dropped from the result, so callers that need the
    text itself pass no digest columns.
    """
    digest_columns = [c for c in digest_columns if c in df.columns]
    if not digest_columns:
        return df.distinct()
    keyed = df
    for name in digest_columns:
        keyed = keyed.withColumn(name, F.md5(F.col(name).cast("binary")))
    return keyed.distinct().drop(*digest_columns)


def restrict_to_runs(table: DataFrame, runs: DataFrame, checked: bool = False) -> DataFrame:
    """Keep the rows whose ``(course_id, run_id)`` is one of ``runs``.

    ``checked`` says the caller already bounded (and marked) the runs table.
    """
    keys = runs.select("course_id", "run_id")
    if not checked:
        keys = broadcast_if_bounded(keys)
    return table.join(keys, ["course_id", "run_id"], "left_semi").select(*table.columns)


def current_rows(table: DataFrame, runs: DataFrame, digest_columns: Iterable[str] = ()) -> DataFrame:
    """Distinct rows of ``table`` that belong to the courses' current runs."""
    return distinct_rows(restrict_to_runs(table, runs), digest_columns)


def interrupted_runs(extraction_runs: DataFrame) -> DataFrame:
    """Courses whose newest extraction (latest start, ties to the larger id) did not complete.

    Returns ``course_id, open_run_id, open_status, last_complete_run_id,
    last_complete_finished_at``; the last two are NULL without a complete run.
    """
    newest = (extraction_runs.groupBy("course_id")
              .agg(F.max(F.struct("started_at", "run_id", "status")).alias("n"))
              .where(F.col("n.status") != F.lit("complete"))
              .select("course_id", F.col("n.run_id").alias("open_run_id"),
                      F.col("n.status").alias("open_status")))
    done = current_runs(extraction_runs).select(
        "course_id", F.col("run_id").alias("last_complete_run_id"),
        F.col("finished_at").alias("last_complete_finished_at"))
    return newest.join(done, "course_id", "left")


RESUME_INTERRUPTED_RUNS_SQL = "WITH" + CURRENT_RUNS_SQL + """,
newest AS (
  SELECT course_id, run_id, status FROM (
    SELECT course_id, run_id, status,
           row_number() OVER (PARTITION BY course_id ORDER BY started_at DESC, run_id DESC) AS rn
    FROM extraction_runs) t WHERE rn = 1)
SELECT n.course_id, n.run_id AS open_run_id, n.status AS open_status,
       c.run_id AS last_complete_run_id, c.finished_at AS last_complete_finished_at
FROM newest n LEFT JOIN cur c USING (course_id)
WHERE n.status IS DISTINCT FROM 'complete'
"""
