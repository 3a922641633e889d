"""Per-course, per-user activity summaries of the current rows.

Each function takes current, distinct rows (see ``operators.current``) and
returns one row per ``(course_id, user_id)`` with activity, whatever the user's
role.  They are plain ``groupBy`` aggregates: Spark computes partial aggregates
before the shuffle, so a very active user or a huge course only sends one
partial row per task across the network.

The ``*_SQL`` constants state the same results in SQL over the landed tables;
tests compare the operators with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.columns import has_real_grade, round_half_up
from coursepulse.operators.current import CURRENT_TABLES_SQL

KEYS = ["course_id", "user_id"]


def submission_slack_column() -> F.Column:
    """Seconds from last modification to due date; negative means late.

    A due date of 0 (no deadline) gives a negative slack, so it counts as late.
    """
    return F.col("due_date") - F.col("time_modified")


def submission_timeliness(submissions: DataFrame) -> DataFrame:
    """Rows made on time (slack >= 0) and late (slack < 0); NULL slack is neither."""
    slack = submission_slack_column()
    return submissions.groupBy(*KEYS).agg(
        F.count_if(slack >= 0).alias("on_time"),
        F.count_if(slack < 0).alias("late"))


def assignments_submitted(submissions: DataFrame) -> DataFrame:
    """Distinct assignments with any submission row, drafts included."""
    return submissions.groupBy(*KEYS).agg(F.count_distinct("assignment_id").alias("assignments"))


def forum_activity(posts: DataFrame) -> DataFrame:
    """Opening posts and responses per post author."""
    kind = F.col("post_kind")
    return posts.groupBy(*KEYS).agg(
        F.count_if(kind == "creation").alias("created"),
        F.count_if(kind == "response").alias("replied"))


def quiz_status_counts(attempts: DataFrame) -> DataFrame:
    """All attempts, and those finished, overdue and abandoned."""
    status = F.col("status")
    return attempts.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(status == "finished").alias("finished"),
        F.count_if(status == "overdue").alias("overdue"),
        F.count_if(status == "abandoned").alias("abandoned"))


def max_quiz_attempt(attempts: DataFrame) -> DataFrame:
    """Highest attempt number over all of the user's quizzes in the course."""
    return attempts.groupBy(*KEYS).agg(F.max("attempt_number").alias("max_attempt"))


def quiz_duration_expr() -> F.Column:
    """Mean attempt duration: unfinished attempts (finish 0) count, hugely negative."""
    return F.sum(F.col("time_finish") - F.col("time_start")) / F.count(F.lit(1))


def quiz_grade_expr() -> F.Column:
    """Best grades of first attempts summed, over distinct quizzes attempted.

    Later attempts add 0, so a quiz without a first attempt adds 0 to the sum
    and 1 to the divisor; -1 (no best grade) adds -1.  Rounded half up.
    """
    first = F.when(F.col("attempt_number") <= 1, F.col("best_grade")).otherwise(F.lit(0))
    mean = F.try_divide(F.sum(first).cast("decimal(38,10)"),
                        F.count_distinct("quiz_id").cast("decimal(20,0)"))
    return round_half_up(mean, 2)


def mean_quiz_duration(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*KEYS).agg(quiz_duration_expr().alias("duration_avg"))


def mean_quiz_grade(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*KEYS).agg(quiz_grade_expr().alias("grade_avg"))


def quiz_summary(attempts: DataFrame) -> DataFrame:
    """All per-user quiz features in one aggregation pass."""
    status = F.col("status")
    return attempts.groupBy(*KEYS).agg(
        F.count_if(status == "finished").alias("quiz_attempts_finished"),
        F.count_if(status == "overdue").alias("quiz_attempts_overdue"),
        F.count_if(status == "abandoned").alias("quiz_attempts_abandoned"),
        quiz_duration_expr().alias("quiz_duration_avg"),
        quiz_grade_expr().alias("quiz_grade_avg"))


def final_grade_expr() -> F.Column:
    """Largest course-total grade, ignoring -1 and NULL."""
    course_item = (F.col("item_type") == "course") & has_real_grade("grade")
    return F.max(F.when(course_item, F.col("grade"))).cast("double")


def assignment_grade_expr() -> F.Column:
    """Mean raw grade of assignment items, ignoring -1 and NULL, rounded half up."""
    assign_item = (F.col("item_module") == "assign") & has_real_grade("grade")
    return round_half_up(F.avg(F.when(assign_item, F.col("grade"))), 2)


def final_grade(grades: DataFrame) -> DataFrame:
    """Users with a real course-total grade and the largest such grade."""
    course_item = (F.col("item_type") == "course") & has_real_grade("grade")
    return (grades.where(course_item).groupBy(*KEYS)
            .agg(F.max("grade").cast("double").alias("final_grade")))


def mean_assignment_grade(grades: DataFrame) -> DataFrame:
    """Users with a real assignment grade and the mean of those grades."""
    assign_item = (F.col("item_module") == "assign") & has_real_grade("grade")
    return (grades.where(assign_item).groupBy(*KEYS)
            .agg(round_half_up(F.avg("grade"), 2).alias("grade_avg")))


def grade_summary(grades: DataFrame) -> DataFrame:
    """Final and mean assignment grade in one pass over the grade rows."""
    relevant = (F.col("item_type") == "course") | (F.col("item_module") == "assign")
    return grades.where(relevant).groupBy(*KEYS).agg(
        final_grade_expr().alias("final_grade"),
        assignment_grade_expr().alias("assignment_grade_avg"))


def course_totals(courses: DataFrame, submissions: DataFrame, posts: DataFrame,
                  attempts: DataFrame) -> DataFrame:
    """Per course, distinct assignments, posts and quizzes seen in current activity.

    Every course of ``courses`` gets a row; absent activity counts 0.  The three
    summaries have one row per course, so their joins are small.
    """
    subs = submissions.groupBy("course_id").agg(F.count_distinct("assignment_id").alias("assignments"))
    psts = posts.groupBy("course_id").agg(F.count_distinct("post_id").alias("posts"))
    quiz = attempts.groupBy("course_id").agg(F.count_distinct("quiz_id").alias("quizzes"))
    out = courses.select("course_id").distinct()
    for part in (subs, psts, quiz):
        out = out.join(part, "course_id", "left")
    return out.select("course_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("assignments", "posts", "quizzes")])


def late_submission_report(submissions: DataFrame) -> DataFrame:
    """Per assignment: dated rows, rows after the due date and the largest delay."""
    dated = submissions.where((F.col("due_date") > 0) & F.col("time_modified").isNotNull())
    delay = F.col("time_modified") - F.col("due_date")
    return dated.groupBy("course_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay > 0).alias("late"),
        F.max(F.when(delay > 0, delay)).alias("max_delay"))


def submission_slack(submissions: DataFrame) -> DataFrame:
    """One row per submission attempt: slack and lateness of its latest version.

    A key with several rows keeps the row with the largest ``time_modified``
    (NULL smallest; remaining ties to the larger due date).
    """
    keys = ["course_id", "assignment_id", "user_id", "attempt_number"]
    latest = F.max(F.struct(F.col("time_modified"), F.col("due_date")))
    chosen = submissions.groupBy(*keys).agg(latest.alias("v"))
    slack = F.col("v.due_date") - F.col("v.time_modified")
    return chosen.select(*keys, slack.alias("slack"), (slack < 0).alias("late"))


def attach_due_dates(submissions: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each distinct submission attempt with its assignment's due date (NULL if none).

    Assignments are made unique by id first; the first match wins.
    """
    keys = ["course_id", "assignment_id", "user_id", "attempt_number"]
    due = (assignments.groupBy("assignment_id")
           .agg(F.min("due_date").alias("assignment_due_date")))
    return submissions.select(*keys).distinct().join(due, "assignment_id", "left").select(
        *keys, "assignment_due_date")


SUBMISSION_TIMELINESS_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id,
       CAST(count(*) FILTER (WHERE due_date - time_modified >= 0) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE due_date - time_modified < 0) AS BIGINT) AS late
FROM sub GROUP BY course_id, user_id
"""

ASSIGNMENTS_SUBMITTED_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id, CAST(count(DISTINCT assignment_id) AS BIGINT) AS assignments
FROM sub GROUP BY course_id, user_id
"""

FORUM_ACTIVITY_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id,
       CAST(count(*) FILTER (WHERE post_kind = 'creation') AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE post_kind = 'response') AS BIGINT) AS replied
FROM pst GROUP BY course_id, user_id
"""

QUIZ_STATUS_COUNTS_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE status = 'finished') AS BIGINT) AS finished,
       CAST(count(*) FILTER (WHERE status = 'overdue') AS BIGINT) AS overdue,
       CAST(count(*) FILTER (WHERE status = 'abandoned') AS BIGINT) AS abandoned
FROM qza GROUP BY course_id, user_id
"""

MAX_QUIZ_ATTEMPT_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id, CAST(max(attempt_number) AS INTEGER) AS max_attempt
FROM qza GROUP BY course_id, user_id
"""

MEAN_QUIZ_DURATION_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id,
       CAST(sum(time_finish - time_start) AS DOUBLE) / count(*) AS duration_avg
FROM qza GROUP BY course_id, user_id
"""

MEAN_QUIZ_GRADE_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id,
       CAST(round(CAST(CAST(sum(CASE WHEN attempt_number <= 1 THEN best_grade ELSE 0 END) AS DOUBLE)
                       / count(DISTINCT quiz_id) AS DECIMAL(20,9)), 2) AS DOUBLE) AS grade_avg
FROM qza GROUP BY course_id, user_id
"""

FINAL_GRADE_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id, CAST(max(grade) AS DOUBLE) AS final_grade
FROM grd WHERE item_type = 'course' AND grade IS NOT NULL AND grade <> -1
GROUP BY course_id, user_id
"""

MEAN_ASSIGNMENT_GRADE_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id,
       CAST(round(CAST(avg(grade) AS DECIMAL(20,9)), 2) AS DOUBLE) AS grade_avg
FROM grd WHERE item_module = 'assign' AND grade IS NOT NULL AND grade <> -1
GROUP BY course_id, user_id
"""

COURSE_TOTALS_SQL = CURRENT_TABLES_SQL + """
SELECT c.course_id,
       CAST(coalesce(a.n, 0) AS BIGINT) AS assignments,
       CAST(coalesce(p.n, 0) AS BIGINT) AS posts,
       CAST(coalesce(q.n, 0) AS BIGINT) AS quizzes
FROM (SELECT DISTINCT course_id FROM courses) c
LEFT JOIN (SELECT course_id, count(DISTINCT assignment_id) n FROM sub GROUP BY course_id) a USING (course_id)
LEFT JOIN (SELECT course_id, count(DISTINCT post_id) n FROM pst GROUP BY course_id) p USING (course_id)
LEFT JOIN (SELECT course_id, count(DISTINCT quiz_id) n FROM qza GROUP BY course_id) q USING (course_id)
"""

LATE_SUBMISSION_REPORT_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, assignment_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE time_modified > due_date) AS BIGINT) AS late,
       max(CASE WHEN time_modified > due_date THEN time_modified - due_date END) AS max_delay
FROM sub WHERE due_date > 0 AND time_modified IS NOT NULL
GROUP BY course_id, assignment_id
"""

SUBMISSION_SLACK_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, assignment_id, user_id, attempt_number, slack, slack < 0 AS late FROM (
  SELECT course_id, assignment_id, user_id, attempt_number, due_date - time_modified AS slack,
         row_number() OVER (PARTITION BY course_id, assignment_id, user_id, attempt_number
                            ORDER BY time_modified DESC NULLS LAST, due_date DESC) AS rn
  FROM sub) t WHERE rn = 1
"""

ATTACH_DUE_DATES_SQL = CURRENT_TABLES_SQL + """
SELECT s.course_id, s.assignment_id, s.user_id, s.attempt_number, a.due AS assignment_due_date
FROM (SELECT DISTINCT course_id, assignment_id, user_id, attempt_number FROM sub) s
LEFT JOIN (SELECT assignment_id, min(due_date) AS due FROM assignments GROUP BY assignment_id) a
  USING (assignment_id)
"""
