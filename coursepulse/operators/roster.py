"""Rosters, pseudonyms and presence flags.

Only the exact role ``student`` is analysed.  Students get a keyed SHA-256
pseudonym: stable across runs for the same secret, and free of collisions in
practice.  Other roles keep their plain id, which is public staff information.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from coursepulse.functions.columns import DEFAULT_SECRET, is_student, pseudonym
from coursepulse.operators.current import CURRENT_TABLES_SQL


def students_only(enrolments: DataFrame) -> DataFrame:
    """Distinct ``(course_id, user_id)`` whose role is exactly ``student``."""
    return enrolments.where(is_student("role")).select("course_id", "user_id").distinct()


def pseudonymize(enrolments: DataFrame, secret: str = DEFAULT_SECRET) -> DataFrame:
    """One row per course and user: ``course_id, pseudonym, role``; no ``user_id``.

    A user has one role per run, so the first role seen is the role.
    """
    one = (enrolments.groupBy("course_id", "user_id")
           .agg(F.min_by("role", F.isnull("role")).alias("role")))
    token = F.when(is_student("role"), pseudonym("course_id", "user_id", secret)).otherwise(
        F.col("user_id").cast("string"))
    return one.select("course_id", token.alias("pseudonym"), "role")


def course_roster(courses: DataFrame, enrolments: DataFrame,
                  secret: str = DEFAULT_SECRET) -> DataFrame:
    """Students of each course with course name and pseudonym, plus ``user_id``.

    ``user_id`` is kept for joining activity; callers drop it before publishing.
    The course table has one row per course and is joined by the planner
    (broadcast when small after AQE measured it).
    """
    names = courses.select("course_id", F.col("full_name").alias("course_name"))
    return (students_only(enrolments).join(names, "course_id", "left")
            .select("course_id", "user_id", "course_name",
                    pseudonym("course_id", "user_id", secret).alias("student_id")))


def activity_presence(students: DataFrame, submissions: DataFrame, posts: DataFrame,
                      attempts: DataFrame) -> DataFrame:
    """Every student with flags for having submissions, posts and quiz attempts."""
    out = students.select("course_id", "user_id")
    for name, table in (("has_submission", submissions), ("has_post", posts),
                        ("has_attempt", attempts)):
        seen = table.select("course_id", "user_id").distinct().withColumn(name, F.lit(True))
        out = out.join(seen, ["course_id", "user_id"], "left")
    return out.select("course_id", "user_id", *[F.coalesce(F.col(c), F.lit(False)).alias(c)
                                                for c in ("has_submission", "has_post", "has_attempt")])


def student_quiz_pairs(students: DataFrame, attempts: DataFrame) -> DataFrame:
    """Each student with each quiz seen in the course: the attempt requests to make.

    This is an equi-join on ``course_id``; the quiz side has one row per quiz,
    and a course with very many students is split by AQE's skew-join handling.
    """
    quizzes = attempts.select("course_id", "quiz_id").distinct()
    return students.select("course_id", "user_id").join(quizzes, "course_id").select(
        "course_id", "user_id", "quiz_id")


STUDENTS_ONLY_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, user_id FROM stu
"""

PSEUDONYMIZE_ENROLMENTS_SQL = CURRENT_TABLES_SQL + """
SELECT course_id,
       CASE WHEN role = 'student'
            THEN sha256('demo-secret:' || CAST(course_id AS VARCHAR) || ':' || CAST(user_id AS VARCHAR))
            ELSE CAST(user_id AS VARCHAR) END AS pseudonym,
       role
FROM (SELECT DISTINCT course_id, user_id, role FROM enr) e
"""

COURSE_ROSTER_SQL = CURRENT_TABLES_SQL + """
SELECT s.course_id, c.full_name AS course_name,
       sha256('demo-secret:' || CAST(s.course_id AS VARCHAR) || ':' || CAST(s.user_id AS VARCHAR))
         AS student_id
FROM stu s LEFT JOIN courses c USING (course_id)
"""

STUDENT_ACTIVITY_PRESENCE_SQL = CURRENT_TABLES_SQL + """
SELECT s.course_id, s.user_id,
       EXISTS (SELECT 1 FROM sub x WHERE x.course_id = s.course_id AND x.user_id = s.user_id) AS has_submission,
       EXISTS (SELECT 1 FROM pst x WHERE x.course_id = s.course_id AND x.user_id = s.user_id) AS has_post,
       EXISTS (SELECT 1 FROM qza x WHERE x.course_id = s.course_id AND x.user_id = s.user_id) AS has_attempt
FROM stu s
"""

STUDENT_QUIZ_PAIRS_SQL = CURRENT_TABLES_SQL + """
SELECT s.course_id, s.user_id, q.quiz_id
FROM stu s JOIN (SELECT DISTINCT course_id, quiz_id FROM qza) q USING (course_id)
"""
