"""Landed web-service replies: classification, de-duplication and typed parsing.

A landed reply is one row per call: ``call_id, run_id, course_id, function,
params map<string,string>, body, error, fetched_at``.  A reply is *good* when
the transport reported no error, the body is JSON, and a top-level
``exception`` field is absent, null, false or empty.  Failed calls are retried
and good calls may be fetched twice, so each request ``(run_id, function,
params)`` keeps only its latest good reply (ties to the larger ``call_id``).

Bodies are decoded on the JVM with ``from_json`` and explicit schemas; nested
lists become rows with ``explode``.  Request parameters are read with
``try_element_at`` and ``try_cast``, so a missing or malformed parameter gives
NULL rather than failing the job.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coursepulse.functions.columns import GRADE_TYPE

FUNCTION_ROSTER = "core_enrol_get_enrolled_users"
FUNCTION_USER_COURSES = "core_enrol_get_users_courses"
FUNCTION_USER_LOOKUP = "core_user_get_users_by_field"
FUNCTION_COURSES = "core_course_get_courses"
FUNCTION_ASSIGNMENTS = "mod_assign_get_assignments"
FUNCTION_SUBMISSIONS = "mod_assign_get_submissions"
FUNCTION_FORUMS = "mod_forum_get_forums_by_courses"
FUNCTION_DISCUSSIONS = "mod_forum_get_forum_discussions"
FUNCTION_POSTS = "mod_forum_get_discussion_posts"
FUNCTION_QUIZZES = "mod_quiz_get_quizzes_by_courses"
FUNCTION_ATTEMPTS = "mod_quiz_get_user_attempts"
FUNCTION_BEST_GRADE = "mod_quiz_get_user_best_grade"
FUNCTION_GRADES = "gradereport_user_get_grade_items"

#: ``from_json`` schemas of the reply fields that are read.
USER_COURSES_SCHEMA = "array<struct<id:bigint,shortname:string,fullname:string>>"
ROSTER_SCHEMA = "array<struct<id:bigint,roles:array<struct<shortname:string>>>>"
ASSIGNMENTS_SCHEMA = "struct<courses:array<struct<assignments:array<struct<id:bigint,duedate:bigint>>>>>"
SUBMISSIONS_SCHEMA = (
    "struct<assignments:array<struct<assignmentid:bigint,submissions:array<struct<"
    "userid:bigint,attemptnumber:int,status:string,timecreated:bigint,timemodified:bigint,"
    "gradingstatus:string>>>>>")
DISCUSSIONS_SCHEMA = "struct<discussions:array<struct<discussion:bigint,userid:bigint>>>"
POSTS_SCHEMA = "struct<posts:array<struct<id:bigint,author:struct<id:bigint>,hasparent:boolean>>>"
ATTEMPTS_SCHEMA = (
    "struct<attempts:array<struct<id:bigint,userid:bigint,attempt:int,state:string,"
    f"timestart:bigint,timefinish:bigint,sumgrades:{GRADE_TYPE}>>>")
BEST_GRADE_SCHEMA = f"struct<hasgrade:boolean,grade:{GRADE_TYPE}>"
GRADES_SCHEMA = (
    "struct<usergrades:array<struct<gradeitems:array<struct<id:bigint,itemname:string,"
    "itemtype:string,itemmodule:string,iteminstance:bigint,graderaw:" + GRADE_TYPE + ","
    "gradedatesubmitted:bigint,grademax:" + GRADE_TYPE + ">>>>>")


def param(name: str, cast: str | None = "bigint") -> Column:
    """A request parameter, optionally cast (NULL when absent or malformed)."""
    value = F.try_element_at(F.col("params"), F.lit(name))
    return value.try_cast(cast) if cast else value


#: Bodies from this size on may be too large for the JSON parser.
LARGE_BODY = 16 << 20


def parsed_body() -> Column:
    """The body as a variant; NULL when it is not one whole JSON value.

    The parser stops after a first value, so the body must also parse as an element of
    a list and as a field, which text behind it would spoil.  A large body that begins and
    ends like JSON but does not parse raises an error, since its size may be the reason.
    """
    parsed = F.try_parse_json("body")
    whole = (parsed.isNotNull() & F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull())
    return F.when(whole, parsed).when(
        (F.octet_length("body") >= LARGE_BODY)
        & F.btrim("body", F.lit(" \t\r\n")).substr(1, 1).isin("{", "[")
        & F.substring(F.btrim("body", F.lit(" \t\r\n")), -1, 1).isin("}", "]"),
        F.raise_error(F.concat(F.lit("too large to parse: body of call "), "call_id"))
        .cast("string").try_cast("variant"))


def good_reply() -> Column:
    """True for a transport success whose body is JSON without a raised exception."""
    parsed = parsed_body()
    exc = F.try_variant_get(parsed, "$.exception", "variant")
    kind = F.schema_of_variant(exc)
    quiet = (exc.isNull() | F.is_variant_null(exc)
             | ((kind == "BOOLEAN") & (F.try_variant_get(exc, "$", "boolean") == F.lit(False)))
             | ((kind == "STRING") & (F.try_variant_get(exc, "$", "string") == F.lit(""))))
    return (F.col("error").isNull() & F.col("body").isNotNull() & parsed.isNotNull()
            & F.coalesce(quiet, F.lit(False)))


def classify_replies(responses: DataFrame) -> DataFrame:
    """Every landed reply with ``ok`` (good or failed).

    Objects may repeat a key, as JSON allows; the session's variant parser is set to that.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return responses.withColumn("ok", good_reply())


def split_api_errors(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, failed)`` replies; failed ones go to quarantine."""
    classified = classify_replies(responses)
    return (classified.where("ok").drop("ok"), classified.where(~F.col("ok")).drop("ok"))


def request_key() -> list[Column]:
    """The identity of a request: run, function and its parameters in key order."""
    return [F.col("run_id"), F.col("function"),
            F.array_sort(F.map_entries(F.col("params"))).alias("_params")]


def latest_good_replies(responses: DataFrame) -> DataFrame:
    """One reply per request: the good reply with the latest ``fetched_at``.

    The choice is an aggregate over the request key, pre-aggregated in every
    task, so repeated fetches of one request collapse before the shuffle.
    """
    return latest_replies(split_api_errors(responses)[0])


def latest_replies(good: DataFrame) -> DataFrame:
    """The reply with the latest ``fetched_at`` per request, of replies known to be good."""
    columns = good.columns
    latest = F.max_by(F.struct(*columns), F.struct("fetched_at", "call_id"))
    return (good.groupBy(*request_key()).agg(latest.alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in columns]))


def unanswered_requests(responses: DataFrame) -> DataFrame:
    """Requests without any good reply (the run must not be staged)."""
    classified = classify_replies(responses)
    return (classified.groupBy(*request_key()).agg(F.bool_or("ok").alias("answered"))
            .where(~F.col("answered")).drop("answered"))


def _replies(latest: DataFrame, function: str) -> DataFrame:
    return latest.where(F.col("function") == F.lit(function))


def parse_courses(latest: DataFrame) -> DataFrame:
    """Distinct courses listed in the user's course-list replies."""
    items = _replies(latest, FUNCTION_USER_COURSES).select(
        F.explode(F.from_json("body", USER_COURSES_SCHEMA)).alias("c"))
    return items.select(F.col("c.id").alias("course_id"), F.col("c.shortname").alias("short_name"),
                        F.col("c.fullname").alias("full_name")).distinct()


def parse_enrolments(latest: DataFrame) -> DataFrame:
    """One row per run, course and roster entry, with the first role only."""
    items = _replies(latest, FUNCTION_ROSTER).select(
        "run_id", param("courseid").alias("course_id"),
        F.explode(F.from_json("body", ROSTER_SCHEMA)).alias("u"))
    return items.select("run_id", "course_id", F.col("u.id").alias("user_id"),
                        F.get(F.col("u.roles"), 0)["shortname"].alias("role"))


def parse_assignments(latest: DataFrame) -> DataFrame:
    """Assignment ids and due dates of the first course of each assignment reply."""
    items = _replies(latest, FUNCTION_ASSIGNMENTS).select(
        "run_id", param("courseids[0]").alias("course_id"),
        F.explode(F.get(F.from_json("body", ASSIGNMENTS_SCHEMA)["courses"], 0)["assignments"])
        .alias("a"))
    return items.select("run_id", "course_id", F.col("a.id").alias("assignment_id"),
                        F.col("a.duedate").alias("due_date"))


def parse_submissions(latest: DataFrame) -> DataFrame:
    """One row per submission attempt, with the run's due date of its assignment."""
    per_assignment = _replies(latest, FUNCTION_SUBMISSIONS).select(
        "run_id", "course_id",
        F.explode(F.from_json("body", SUBMISSIONS_SCHEMA)["assignments"]).alias("a"))
    items = per_assignment.select("run_id", "course_id",
                                  F.col("a.assignmentid").alias("assignment_id"),
                                  F.explode("a.submissions").alias("s"))
    due = (parse_assignments(latest).groupBy("run_id", "assignment_id")
           .agg(F.min("due_date").alias("due_date")))
    return (items.join(due, ["run_id", "assignment_id"], "left")
            .select("run_id", "course_id", "assignment_id",
                    F.col("s.userid").alias("user_id"),
                    F.col("s.attemptnumber").alias("attempt_number"),
                    F.col("s.status").alias("status"),
                    F.col("s.timecreated").alias("time_created"),
                    F.col("s.timemodified").alias("time_modified"),
                    F.col("s.gradingstatus").alias("grading_status"), "due_date"))


def _post_elements(latest: DataFrame) -> DataFrame:
    return _replies(latest, FUNCTION_POSTS).select(
        "run_id", "course_id", param("discussionid").alias("discussion_id"),
        F.explode(F.from_json("body", POSTS_SCHEMA)["posts"]).alias("p"))


def post_kind(hasparent: Column) -> Column:
    """``response`` for a post with a parent, else ``creation``."""
    return F.when(hasparent, F.lit("response")).otherwise(F.lit("creation"))


def classify_posts(latest: DataFrame) -> DataFrame:
    """Each post of the latest replies labelled as opening post or response."""
    return _post_elements(latest).select("run_id", F.col("p.id").alias("post_id"),
                                         post_kind(F.col("p.hasparent")).alias("post_kind"))


def parse_forum_posts(latest: DataFrame) -> DataFrame:
    """One row per post with its forum, discussion author, post author and kind."""
    listing = _replies(latest, FUNCTION_DISCUSSIONS).select(
        "run_id", param("forumid").alias("forum_id"),
        F.explode(F.from_json("body", DISCUSSIONS_SCHEMA)["discussions"]).alias("d"))
    listed = (listing.select("run_id", "forum_id", F.col("d.discussion").alias("discussion_id"),
                             F.col("d.userid").alias("discussion_author_id"))
              .groupBy("run_id", "discussion_id")
              .agg(F.min_by(F.struct("forum_id", "discussion_author_id"), "forum_id").alias("l")))
    return (_post_elements(latest).join(listed, ["run_id", "discussion_id"], "left")
            .select("run_id", "course_id", F.col("l.forum_id").alias("forum_id"), "discussion_id",
                    F.col("l.discussion_author_id").alias("discussion_author_id"),
                    F.col("p.id").alias("post_id"), F.col("p.author.id").alias("user_id"),
                    post_kind(F.col("p.hasparent")).alias("post_kind")))


def parse_quiz_attempts(latest: DataFrame) -> DataFrame:
    """One row per attempt with the student's best grade on the quiz (-1 if none)."""
    attempts = _replies(latest, FUNCTION_ATTEMPTS).select(
        "run_id", "course_id", param("quizid").alias("quiz_id"), param("userid").alias("user_id"),
        F.explode(F.from_json("body", ATTEMPTS_SCHEMA)["attempts"]).alias("a"))
    best = (_replies(latest, FUNCTION_BEST_GRADE)
            .select("run_id", param("quizid").alias("quiz_id"), param("userid").alias("user_id"),
                    F.from_json("body", BEST_GRADE_SCHEMA).alias("b"))
            .select("run_id", "quiz_id", "user_id",
                    F.when(F.col("b.hasgrade"), F.col("b.grade")).alias("grade"))
            .groupBy("run_id", "quiz_id", "user_id").agg(F.max("grade").alias("grade")))
    return (attempts.join(best, ["run_id", "quiz_id", "user_id"], "left")
            .select("run_id", "course_id", "quiz_id", F.col("a.id").alias("attempt_id"), "user_id",
                    F.col("a.attempt").alias("attempt_number"), F.col("a.state").alias("status"),
                    F.col("a.timestart").alias("time_start"),
                    F.col("a.timefinish").alias("time_finish"),
                    F.col("a.sumgrades").alias("sum_grades"),
                    F.coalesce(F.col("grade"), F.lit(-1).cast(GRADE_TYPE)).alias("best_grade")))


def parse_grade_items(latest: DataFrame) -> DataFrame:
    """Grade items of the first user-grade entry, without category items."""
    items = _replies(latest, FUNCTION_GRADES).select(
        "run_id", param("courseid").alias("course_id"), param("userid").alias("user_id"),
        F.explode(F.get(F.from_json("body", GRADES_SCHEMA)["usergrades"], 0)["gradeitems"])
        .alias("g"))
    return (items.where(~F.col("g.itemtype").eqNullSafe("category"))
            .select("run_id", "course_id", F.col("g.id").alias("item_id"), "user_id",
                    F.col("g.itemname").alias("item_name"), F.col("g.itemtype").alias("item_type"),
                    F.col("g.itemmodule").alias("item_module"),
                    F.col("g.iteminstance").alias("item_instance"),
                    F.coalesce(F.col("g.graderaw"), F.lit(-1).cast(GRADE_TYPE)).alias("grade"),
                    F.col("g.gradedatesubmitted").alias("grade_date"),
                    F.col("g.grademax").alias("max_grade")))


class _Number(str):
    """A number as the body writes it."""


def leaves(body: str) -> Iterator[tuple[str, str | None]]:
    """Path and text of each leaf of a JSON text, in order."""
    waiting = [("", json.loads(body, parse_int=_Number, parse_float=_Number))]
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, dict):
            waiting += [(f"{path}[{key}]" if path else key, inner)
                        for key, inner in reversed(value.items())]
        elif isinstance(value, list):
            waiting += [(f"{path}[{i}]", inner) for i, inner in reversed([*enumerate(value)])]
        else:
            yield path, value if value is None or isinstance(value, str) else str(value).lower()


def flatten_bodies(good: DataFrame) -> DataFrame:
    """``(call_id, path, value)`` per JSON leaf of each body.

    Paths follow the request-parameter encoding: a top-level key bare, nested
    keys and list positions in brackets (``a[0][id]``; a top-level list starts
    ``[0]``); a body that is one value has an empty path.  Strings lose their quotes, other
    leaves keep their JSON text and JSON null gives NULL; empty lists and objects give no row.
    Of a key that an object repeats the last value counts.
    """
    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for call, body in zip(batch["call_id"], batch["body"]):
                found = list(leaves(body.as_py()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([call.as_py()] * len(found), pa.int64()),
                     pa.array([path for path, _ in found], pa.string()),
                     pa.array([value for _, value in found], pa.string())], ["call_id", "path", "value"])

    return good.select("call_id", "body").mapInArrow(flatten, "call_id long, path string, value string")
