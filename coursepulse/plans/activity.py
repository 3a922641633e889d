"""Named jobs over current activity: one function per report, ``(spark, root)``.

``root`` is the folder holding the landed tables (``<root>/<table>.parquet``).
Each job returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.functions.columns import DEFAULT_SECRET, minus_one_grade
from coursepulse.operators import activity as act
from coursepulse.operators import roster as rst
from coursepulse.operators.current import CURRENT_TABLES_SQL
from coursepulse.plans.context import CourseData


def submission_timeliness(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: current submission rows on time and late."""
    return act.submission_timeliness(CourseData(spark, root).current("submissions"))


def assignments_submitted(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: distinct assignments with any current submission."""
    return act.assignments_submitted(CourseData(spark, root).current("submissions"))


def course_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per course: distinct assignments, posts and quizzes seen in current activity."""
    data = CourseData(spark, root)
    return act.course_totals(data.tables.courses, data.current("submissions"),
                             data.current("forum_posts"), data.current("quiz_attempts"))


def forum_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per course and post author: opening posts and responses."""
    return act.forum_activity(CourseData(spark, root).current("forum_posts"))


def quiz_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: quiz attempts by final state."""
    return act.quiz_status_counts(CourseData(spark, root).current("quiz_attempts"))


def max_quiz_attempt(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: highest quiz attempt number."""
    return act.max_quiz_attempt(CourseData(spark, root).current("quiz_attempts"))


def mean_quiz_duration(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: mean quiz attempt duration, unfinished attempts included."""
    return act.mean_quiz_duration(CourseData(spark, root).current("quiz_attempts"))


def mean_quiz_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: best grades of first attempts over distinct quizzes."""
    return act.mean_quiz_grade(CourseData(spark, root).current("quiz_attempts"))


def final_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: the final course grade."""
    return act.final_grade(CourseData(spark, root).current("grade_items"))


def mean_assignment_grade(spark: SparkSession, root: str) -> DataFrame:
    """Per course and user: mean raw assignment grade."""
    return act.mean_assignment_grade(CourseData(spark, root).current("grade_items"))


def late_submission_report(spark: SparkSession, root: str) -> DataFrame:
    """Per course and assignment: rows after the due date and the largest delay."""
    return act.late_submission_report(CourseData(spark, root).current("submissions"))


def submission_slack(spark: SparkSession, root: str) -> DataFrame:
    """Per submission attempt: seconds between due date and last modification."""
    return act.submission_slack(CourseData(spark, root).current("submissions"))


def attach_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each current submission attempt with its assignment's due date."""
    data = CourseData(spark, root)
    return act.attach_due_dates(data.current("submissions"), data.tables.assignments)


def students_only(spark: SparkSession, root: str) -> DataFrame:
    """Current student enrolments of each course."""
    return rst.students_only(CourseData(spark, root).current("enrolments"))


def pseudonymize_enrolments(spark: SparkSession, root: str,
                            secret: str = DEFAULT_SECRET) -> DataFrame:
    """Every current enrolment with its stable pseudonym and role."""
    return rst.pseudonymize(CourseData(spark, root).current("enrolments"), secret)


def course_roster(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """Current students with course name and pseudonym."""
    data = CourseData(spark, root, secret)
    return rst.course_roster(data.tables.courses, data.current("enrolments"), secret).drop(
        "user_id")


def student_activity_presence(spark: SparkSession, root: str) -> DataFrame:
    """Every current student with flags for submissions, posts and quiz attempts."""
    data = CourseData(spark, root)
    return rst.activity_presence(rst.students_only(data.current("enrolments")),
                                 data.current("submissions"), data.current("forum_posts"),
                                 data.current("quiz_attempts"))


def student_quiz_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every current student with every quiz of the course."""
    data = CourseData(spark, root)
    return rst.student_quiz_pairs(rst.students_only(data.current("enrolments")),
                                  data.current("quiz_attempts"))


def drop_category_items(spark: SparkSession, root: str) -> DataFrame:
    """Current grade rows without category items; a missing type is kept."""
    grades = CourseData(spark, root).current_full("grade_items")
    return grades.where(~F.col("item_type").eqNullSafe("category"))


def encode_missing_grades(spark: SparkSession, root: str) -> DataFrame:
    """Current grades per course, item and user, with -1 for an absent grade."""
    grades = CourseData(spark, root).current("grade_items")
    return grades.groupBy("course_id", "item_id", "user_id").agg(
        F.max(F.coalesce(F.col("grade"), minus_one_grade())).alias("grade"))


def build_student_features(spark: SparkSession, root: str,
                           secret: str = DEFAULT_SECRET) -> DataFrame:
    """The per-course, per-student feature table (lazy, not written)."""
    return CourseData(spark, root, secret).features()


DROP_CATEGORY_ITEMS_SQL = CURRENT_TABLES_SQL + """
SELECT * FROM grd WHERE item_type IS DISTINCT FROM 'category'
"""

ENCODE_MISSING_GRADES_SQL = CURRENT_TABLES_SQL + """
SELECT course_id, item_id, user_id, max(coalesce(grade, CAST(-1 AS DECIMAL(10,5)))) AS grade
FROM grd GROUP BY course_id, item_id, user_id
"""
