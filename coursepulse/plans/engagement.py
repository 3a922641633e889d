"""Named jobs on how students take part, change and are likely to end up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.operators import engagement as ops
from coursepulse.operators.current import CURRENT_TABLES_SQL
from coursepulse.operators.features import BUILD_STUDENT_FEATURES_SQL, ANALYSED_FEATURES
from coursepulse.operators.grades import predict_final_grades
from coursepulse.operators.roster import course_roster
from coursepulse.plans.analysis import course_features
from coursepulse.plans.context import CourseData


def weekly_activity(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Each student's active course weeks and the idle ones between them, to spot dropouts."""
    data = CourseData(spark, root, secret)
    students = course_roster(data.tables.courses, data.current("enrolments"), secret).select(
        "course_id", "user_id", "student_id")
    return ops.weekly_activity(students, data.tables.courses, data.current("submissions"),
                               data.current("forum_posts"), data.current("quiz_attempts"))


def student_progress(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """How each student's features moved between a course's two latest complete extractions."""
    data = CourseData(spark, root, secret)
    latest = Window.partitionBy("course_id").orderBy(F.desc("finished_at"), F.desc("run_id"))
    runs = (data.tables.extraction_runs.where("status = 'complete'")
            .join(data.tables.courses, "course_id", "left_semi")
            .select("course_id", "run_id", F.row_number().over(latest).alias("age")).where("age <= 2"))
    current, previous = (CourseData(spark, root, secret, runs.where(F.col("age") == age).drop("age"))
                         for age in (1, 2))
    return ops.student_progress(previous.features(), current.features())


def forum_reply_network(spark: SparkSession, root: str) -> DataFrame:
    """Forum members ranked by how much others answer them, to find who carries the discussion."""
    return ops.reply_network(CourseData(spark, root).current("forum_posts"))


def predict_final_grade(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Final grades predicted from activity by models of other courses, to show who is at risk."""
    return predict_final_grades(course_features(spark, root, secret))


WEEKLY_ACTIVITY_SQL = CURRENT_TABLES_SQL + """,
events AS (
  SELECT course_id, user_id, time_created AS t, 's' AS kind FROM sub
  UNION ALL SELECT course_id, user_id, created, 'p' FROM pst
  UNION ALL SELECT course_id, user_id, time_start, 'a' FROM qza),
weeks AS (
  SELECT e.course_id, e.user_id, CAST(floor((e.t - c.start_date) / 604800.0) AS BIGINT) AS week,
         count(*) FILTER (WHERE kind = 's') AS submissions, count(*) FILTER (WHERE kind = 'p') AS posts,
         count(*) FILTER (WHERE kind = 'a') AS attempts
  FROM events e JOIN courses c USING (course_id) JOIN stu USING (course_id, user_id)
  GROUP BY ALL)
SELECT course_id,
       sha256('demo-secret:' || CAST(course_id AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)) AS student_id,
       week, submissions, posts, attempts,
       week - lag(week) OVER (PARTITION BY course_id, user_id ORDER BY week) - 1 AS idle_weeks
FROM weeks
"""

def _long_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT course_id, student_id, '{name}' AS feature, CAST({name} AS DOUBLE) AS value FROM {table}"
        for name in ANALYSED_FEATURES)


STUDENT_PROGRESS_SQL = f"""WITH
current_features AS ({BUILD_STUDENT_FEATURES_SQL}),
previous_features AS ({BUILD_STUDENT_FEATURES_SQL.replace("rn = 1", "rn = 2")}),
a AS ({_long_sql("current_features")}),
b AS ({_long_sql("previous_features")})
SELECT course_id, student_id, feature,
       CASE WHEN b.feature IS NULL THEN 'joined' WHEN a.feature IS NULL THEN 'left' ELSE 'both' END AS presence,
       b.value AS before, a.value AS after
FROM b FULL JOIN a USING (course_id, student_id, feature)
WHERE course_id IN (SELECT course_id FROM courses)
"""
