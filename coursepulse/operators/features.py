"""The student feature table: one row per course and student.

The plan aggregates each activity table per ``(course_id, user_id)`` *before*
joining, so fact tables never multiply each other.  The four summaries come out
of their final aggregation hash-partitioned on ``(course_id, user_id)``, which
is also the roster's join key, so the joins add no exchange of the summaries.
Course totals have one row per course and are joined last; AQE broadcasts
them once it has measured their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.operators.activity import (assignments_submitted, forum_activity, grade_summary,
                                            quiz_summary, submission_timeliness)
from coursepulse.operators.current import CURRENT_TABLES_SQL
from coursepulse.operators.roster import course_roster

#: Column order of the feature table.
FEATURE_TABLE_COLUMNS = [
    "course_id", "course_name", "student_id", "course_assignments", "assignments_submitted",
    "submissions_on_time", "submissions_late", "assignment_grade_avg", "course_posts",
    "posts_created", "posts_replied", "course_quizzes", "quiz_attempts_finished",
    "quiz_attempts_overdue", "quiz_attempts_abandoned", "quiz_duration_avg", "quiz_grade_avg",
    "final_grade",
]

#: Context columns: keys and course totals, not analysed.
CONTEXT_COLUMNS = ["course_id", "course_name", "student_id", "course_assignments",
                   "course_posts", "course_quizzes"]

#: The twelve analysed features, in column order.
ANALYSED_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in CONTEXT_COLUMNS]

FEATURE_TABLE_SCHEMA = (
    "course_id bigint, course_name string, student_id string, course_assignments bigint, "
    "assignments_submitted bigint, submissions_on_time bigint, submissions_late bigint, "
    "assignment_grade_avg double, course_posts bigint, posts_created bigint, "
    "posts_replied bigint, course_quizzes bigint, quiz_attempts_finished bigint, "
    "quiz_attempts_overdue bigint, quiz_attempts_abandoned bigint, quiz_duration_avg double, "
    "quiz_grade_avg double, final_grade double")


def student_features(courses: DataFrame, enrolments: DataFrame, submissions: DataFrame,
                     posts: DataFrame, attempts: DataFrame, grades: DataFrame,
                     secret: str = DEFAULT_SECRET) -> DataFrame:
    """Build the feature table from current, distinct activity rows.

    Students without activity keep their row: counts are 0, the two grades -1
    and the two quiz means NULL.
    """
    keys = ["course_id", "user_id"]
    roster = course_roster(courses, enrolments, secret)
    timeliness = submission_timeliness(submissions)
    submitted = assignments_submitted(submissions).withColumnRenamed("assignments", "submitted")
    forum = forum_activity(posts)
    quiz = quiz_summary(attempts)
    grade = grade_summary(grades)
    course_assignments = submissions.groupBy("course_id").agg(
        F.count_distinct("assignment_id").alias("course_assignments"))
    course_posts = posts.groupBy("course_id").agg(F.count_distinct("post_id").alias("course_posts"))
    course_quizzes = attempts.groupBy("course_id").agg(
        F.count_distinct("quiz_id").alias("course_quizzes"))

    joined = (roster.join(submitted, keys, "left").join(timeliness, keys, "left")
              .join(forum, keys, "left").join(quiz, keys, "left").join(grade, keys, "left")
              .join(course_assignments, "course_id", "left")
              .join(course_posts, "course_id", "left")
              .join(course_quizzes, "course_id", "left"))

    def zero(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    def missing_grade(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(-1.0)).cast("double")

    return joined.select(
        "course_id", "course_name", "student_id",
        zero("course_assignments").alias("course_assignments"),
        zero("submitted").alias("assignments_submitted"),
        zero("on_time").alias("submissions_on_time"),
        zero("late").alias("submissions_late"),
        missing_grade("assignment_grade_avg").alias("assignment_grade_avg"),
        zero("course_posts").alias("course_posts"),
        zero("created").alias("posts_created"),
        zero("replied").alias("posts_replied"),
        zero("course_quizzes").alias("course_quizzes"),
        zero("quiz_attempts_finished").alias("quiz_attempts_finished"),
        zero("quiz_attempts_overdue").alias("quiz_attempts_overdue"),
        zero("quiz_attempts_abandoned").alias("quiz_attempts_abandoned"),
        F.col("quiz_duration_avg").cast("double").alias("quiz_duration_avg"),
        F.col("quiz_grade_avg").cast("double").alias("quiz_grade_avg"),
        missing_grade("final_grade").alias("final_grade"),
    )


BUILD_STUDENT_FEATURES_SQL = CURRENT_TABLES_SQL + """,
tot AS (
  SELECT c.course_id,
         coalesce(a.n, 0) AS course_assignments, coalesce(p.n, 0) AS course_posts,
         coalesce(q.n, 0) AS course_quizzes
  FROM (SELECT course_id FROM courses UNION SELECT course_id FROM stu) c
  LEFT JOIN (SELECT course_id, count(DISTINCT assignment_id) n FROM sub GROUP BY course_id) a USING (course_id)
  LEFT JOIN (SELECT course_id, count(DISTINCT post_id) n FROM pst GROUP BY course_id) p USING (course_id)
  LEFT JOIN (SELECT course_id, count(DISTINCT quiz_id) n FROM qza GROUP BY course_id) q USING (course_id)),
s AS (
  SELECT course_id, user_id, count(DISTINCT assignment_id) AS submitted,
         count(*) FILTER (WHERE due_date - time_modified >= 0) AS on_time,
         count(*) FILTER (WHERE due_date - time_modified < 0) AS late
  FROM sub GROUP BY course_id, user_id),
p AS (
  SELECT course_id, user_id,
         count(*) FILTER (WHERE post_kind = 'creation') AS created,
         count(*) FILTER (WHERE post_kind = 'response') AS replied
  FROM pst GROUP BY course_id, user_id),
q AS (
  SELECT course_id, user_id,
         count(*) FILTER (WHERE status = 'finished') AS fin,
         count(*) FILTER (WHERE status = 'overdue') AS ovd,
         count(*) FILTER (WHERE status = 'abandoned') AS abd,
         CAST(sum(time_finish - time_start) AS DOUBLE) / count(*) AS dur,
         CAST(round(CAST(CAST(sum(CASE WHEN attempt_number <= 1 THEN best_grade ELSE 0 END) AS DOUBLE)
                         / count(DISTINCT quiz_id) AS DECIMAL(20,9)), 2) AS DOUBLE) AS qgrade
  FROM qza GROUP BY course_id, user_id),
g AS (
  SELECT course_id, user_id,
         CAST(max(grade) FILTER (WHERE item_type = 'course' AND grade IS NOT NULL AND grade <> -1)
              AS DOUBLE) AS fgrade,
         CAST(round(CAST(avg(grade) FILTER (WHERE item_module = 'assign' AND grade IS NOT NULL
                                            AND grade <> -1) AS DECIMAL(20,9)), 2) AS DOUBLE) AS agrade
  FROM grd GROUP BY course_id, user_id)
SELECT st.course_id, c.full_name AS course_name,
       sha256('demo-secret:' || CAST(st.course_id AS VARCHAR) || ':' || CAST(st.user_id AS VARCHAR))
         AS student_id,
       CAST(tot.course_assignments AS BIGINT) AS course_assignments,
       CAST(coalesce(s.submitted, 0) AS BIGINT) AS assignments_submitted,
       CAST(coalesce(s.on_time, 0) AS BIGINT) AS submissions_on_time,
       CAST(coalesce(s.late, 0) AS BIGINT) AS submissions_late,
       coalesce(g.agrade, -1.0) AS assignment_grade_avg,
       CAST(tot.course_posts AS BIGINT) AS course_posts,
       CAST(coalesce(p.created, 0) AS BIGINT) AS posts_created,
       CAST(coalesce(p.replied, 0) AS BIGINT) AS posts_replied,
       CAST(tot.course_quizzes AS BIGINT) AS course_quizzes,
       CAST(coalesce(q.fin, 0) AS BIGINT) AS quiz_attempts_finished,
       CAST(coalesce(q.ovd, 0) AS BIGINT) AS quiz_attempts_overdue,
       CAST(coalesce(q.abd, 0) AS BIGINT) AS quiz_attempts_abandoned,
       q.dur AS quiz_duration_avg,
       q.qgrade AS quiz_grade_avg,
       coalesce(g.fgrade, -1.0) AS final_grade
FROM stu st
LEFT JOIN courses c USING (course_id)
LEFT JOIN tot USING (course_id)
LEFT JOIN s USING (course_id, user_id)
LEFT JOIN p USING (course_id, user_id)
LEFT JOIN q USING (course_id, user_id)
LEFT JOIN g USING (course_id, user_id)
"""
