"""Named jobs over the account directory, the upload file and the course table.

A username or a list of course ids can be given.  Without one, jobs take it from the
landed data: the username looked up by the extraction's user lookup call, and
the course ids that the extraction runs and landed replies request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.functions.joins import broadcast_if_bounded
from coursepulse.operators import directory as ops
from coursepulse.operators.current import CURRENT_TABLES_SQL, current_runs
from coursepulse.plans.analysis import FEATURES_CTE
from coursepulse.plans.context import CourseData
from coursepulse.session import scratch_path
from coursepulse.sinks.staging import publish, read_course_features
from coursepulse.sources import api
from coursepulse.sources.tables import Tables


def looked_up_usernames(tables: Tables) -> DataFrame:
    """Usernames requested by the landed username lookup calls."""
    calls = tables.api_responses.where(F.col("function") == api.FUNCTION_USER_LOOKUP)
    return calls.select(api.param("values[0]", None).alias("username")).where(
        F.col("username").isNotNull()).distinct()


def requested_course_ids(tables: Tables) -> DataFrame:
    """Course ids requested by the extraction runs and the landed calls (repeats kept)."""
    runs = tables.extraction_runs.select("course_id")
    calls = tables.api_responses.select(F.coalesce(api.param("courseid"),
                                                   api.param("courseids[0]")).alias("course_id"))
    return runs.unionByName(calls).where(F.col("course_id").isNotNull())


def courses_of_user(spark: SparkSession, root: str, username: str | None = None) -> DataFrame:
    """Courses in which the account has a current enrolment, any role; each course once."""
    data = CourseData(spark, root)
    wanted = (looked_up_usernames(data.tables) if username is None
              else spark.createDataFrame([(username,)], "username string"))
    return ops.courses_of_user(wanted, data.tables.site_users, data.current("enrolments"),
                               data.tables.courses).drop("username").distinct()


def wanted_courses(tables: Tables, course_ids: list[int] | None) -> DataFrame:
    """The given course ids, or those that the landed data request."""
    if course_ids is None:
        return requested_course_ids(tables)
    return tables.spark.createDataFrame([(i,) for i in course_ids], "course_id long")


def select_courses(spark: SparkSession, root: str,
                   course_ids: list[int] | None = None) -> DataFrame:
    """Requested course ids checked against the course table."""
    tables = Tables(spark, root)
    return ops.select_courses(wanted_courses(tables, course_ids), tables.courses)


def course_features_lookup(spark: SparkSession, root: str, course_ids: list[int] | None = None,
                           published: str | None = None) -> DataFrame:
    """Feature rows of the requested courses from the published table; unknown ids give nothing.

    Without a published table the requested courses are built and published first.
    """
    tables = Tables(spark, root)
    wanted = wanted_courses(tables, course_ids).distinct()
    if published is None:
        runs = current_runs(tables.extraction_runs).join(wanted, "course_id", "left_semi")
        published = scratch_path(spark, "published-features")
        publish(spark, CourseData(spark, root, runs=runs).features(), published)
    return read_course_features(spark, published).join(
        broadcast_if_bounded(wanted), "course_id", "left_semi")


def lookup_courses(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return ops.lookup_courses(tables.user_uploads, tables.courses)


def match_users(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return ops.match_users(tables.user_uploads, tables.site_users)


def users_to_create(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return ops.users_to_create(tables.user_uploads, tables.site_users)


def plan_enrolments(spark: SparkSession, root: str) -> DataFrame:
    tables = Tables(spark, root)
    return ops.plan_enrolments(tables.user_uploads, tables.site_users, tables.courses)


def change_records(spark: SparkSession, root: str) -> DataFrame:
    """Create and update records for accounts and courses."""
    tables = Tables(spark, root)
    site = api.latest_good_replies(
        tables.api_responses.where(F.col("function") == api.FUNCTION_COURSES)).select(
        F.explode(F.from_json("body", "array<struct<id:bigint,idnumber:string>>")).alias("c")
    ).select(F.col("c.id").alias("course_id"), F.col("c.idnumber").alias("id_number")).distinct()
    return ops.change_records(tables.user_uploads, tables.site_users, site, tables.courses)


COURSES_OF_USER_SQL = CURRENT_TABLES_SQL + """,
who AS (SELECT DISTINCT params['values[0]'] AS username FROM api_responses
        WHERE function = 'core_user_get_users_by_field' AND params['values[0]'] IS NOT NULL),
acct AS (SELECT min(u.user_id) AS user_id FROM site_users u JOIN who USING (username) GROUP BY u.username)
SELECT DISTINCT e.course_id, c.short_name, c.full_name
FROM enr e JOIN acct USING (user_id) LEFT JOIN courses c USING (course_id)
"""

REQUESTED_SQL = """
req AS (SELECT course_id FROM extraction_runs
        UNION ALL
        SELECT coalesce(TRY_CAST(params['courseid'] AS BIGINT), TRY_CAST(params['courseids[0]'] AS BIGINT))
        FROM api_responses)"""

SELECT_COURSES_SQL = "WITH" + REQUESTED_SQL + """
SELECT DISTINCT r.course_id, r.course_id IN (SELECT course_id FROM courses) AS accepted
FROM req r WHERE r.course_id IS NOT NULL
"""

INDEX_SQL = """
idx AS (SELECT id_number AS course_number, max(course_id) AS course_id FROM courses
        WHERE id_number IS NOT NULL AND regexp_matches(id_number, '\\S') GROUP BY id_number)"""

LOOKUP_COURSES_SQL = "WITH" + INDEX_SQL + """
SELECT n.course_number, idx.course_id
FROM (SELECT DISTINCT unnest(course_numbers) AS course_number FROM user_uploads) n
LEFT JOIN idx USING (course_number)
"""

MATCH_SQL = """
acct AS (SELECT a.user_id, a.username, a.first_name, a.last_name, a.email FROM site_users a
         JOIN (SELECT username, min(user_id) AS user_id FROM site_users GROUP BY username) f
         USING (user_id))"""

MATCH_USERS_SQL = "WITH" + MATCH_SQL + """
SELECT u.upload_id, a.user_id,
       CASE WHEN a.user_id IS NOT NULL THEN a.first_name ELSE u.first_name END AS first_name,
       CASE WHEN a.user_id IS NOT NULL THEN a.last_name ELSE u.last_name END AS last_name,
       CASE WHEN a.user_id IS NOT NULL THEN a.email ELSE u.email END AS email
FROM user_uploads u LEFT JOIN acct a ON a.username = u.username
"""

USERS_TO_CREATE_SQL = """
SELECT upload_id, username FROM user_uploads u
WHERE username IS NOT NULL AND NOT EXISTS (SELECT 1 FROM site_users s WHERE s.username = u.username)
"""

PLAN_ENROLMENTS_SQL = "WITH" + MATCH_SQL + "," + INDEX_SQL + """
SELECT p.upload_id, CAST(p.position AS INTEGER) AS position, CAST(5 AS INTEGER) AS role_id,
       a.user_id, idx.course_id
FROM (SELECT upload_id, username, unnest(course_numbers) AS course_number,
             unnest(range(len(course_numbers))) AS position FROM user_uploads) p
JOIN acct a ON a.username = p.username
JOIN idx ON idx.course_number = p.course_number
"""

COURSE_FEATURES_LOOKUP_SQL = "WITH " + FEATURES_CTE + "," + REQUESTED_SQL + """
SELECT * FROM feat WHERE course_id IN (SELECT course_id FROM req)
"""
