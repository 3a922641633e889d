"""Account and course directory operators: lookups, matching and change tables.

These turn a bulk account-request file into the records that site
administration would send: which lines match existing accounts, which accounts
to create, which enrolments to make and which fields change.  Every lookup is a
join against a directory table reduced to one row per key first (smallest id,
or largest course for a repeated course number), so repeated keys never fan
out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: Role id of a student enrolment.
STUDENT_ROLE_ID = 5


def courses_of_user(usernames: DataFrame, users: DataFrame, enrolments: DataFrame,
                    courses: DataFrame) -> DataFrame:
    """Courses in which the account of each username has a current enrolment.

    Usernames match exactly; several accounts with one name resolve to the
    smallest id.  Returns ``(username, course_id, short_name, full_name)``.
    """
    account = (usernames.select("username").distinct()
               .join(users.groupBy("username").agg(F.min("user_id").alias("user_id")), "username"))
    enrolled = enrolments.select("course_id", "user_id").distinct()
    names = courses.select("course_id", "short_name", "full_name")
    return (account.join(enrolled, "user_id").select("username", "course_id").distinct()
            .join(names, "course_id", "left")
            .select("username", "course_id", "short_name", "full_name"))


def select_courses(requested: DataFrame, courses: DataFrame) -> DataFrame:
    """Each distinct requested course id and whether the course table knows it."""
    known = courses.select("course_id").distinct().withColumn("_known", F.lit(True))
    return (requested.select("course_id").distinct().join(known, "course_id", "left")
            .select("course_id", F.coalesce(F.col("_known"), F.lit(False)).alias("accepted")))


def course_number_index(courses: DataFrame) -> DataFrame:
    """External course number to course id; blank numbers are not indexed and a
    number held by several courses maps to the largest id."""
    numbered = courses.where(F.col("id_number").isNotNull() & F.col("id_number").rlike(r"\S"))
    return numbered.groupBy(F.col("id_number").alias("course_number")).agg(
        F.max("course_id").alias("course_id"))


def lookup_courses(uploads: DataFrame, courses: DataFrame) -> DataFrame:
    """Each distinct requested course number with its course id (NULL when unknown)."""
    numbers = uploads.select(F.explode("course_numbers").alias("course_number")).distinct()
    return numbers.join(course_number_index(courses), "course_number", "left")


def match_users(uploads: DataFrame, users: DataFrame) -> DataFrame:
    """Each upload line with the matched account id and the account's attributes.

    Unmatched lines (or NULL usernames) keep their own names and email.
    """
    first = users.groupBy("username").agg(F.min("user_id").alias("user_id"))
    account = first.join(users.select("user_id", F.col("first_name").alias("_fn"),
                                      F.col("last_name").alias("_ln"), F.col("email").alias("_em")),
                         "user_id")
    joined = uploads.join(account, "username", "left")
    matched = F.col("user_id").isNotNull()
    return joined.select(
        "upload_id", "user_id",
        F.when(matched, F.col("_fn")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(matched, F.col("_ln")).otherwise(F.col("last_name")).alias("last_name"),
        F.when(matched, F.col("_em")).otherwise(F.col("email")).alias("email"))


def users_to_create(uploads: DataFrame, users: DataFrame) -> DataFrame:
    """Upload lines whose (non-NULL) username matches no account exactly."""
    return (uploads.where(F.col("username").isNotNull())
            .join(users.select("username"), "username", "left_anti")
            .select("upload_id", "username"))


def plan_enrolments(uploads: DataFrame, users: DataFrame, courses: DataFrame,
                    role_id: int = STUDENT_ROLE_ID) -> DataFrame:
    """Student enrolments for matched lines: one row per resolvable course number.

    Unknown numbers are skipped; repeated numbers give repeated plans, told
    apart by their position in the line.
    """
    matched = match_users(uploads, users).where(F.col("user_id").isNotNull()).select(
        "upload_id", "user_id")
    positions = uploads.select("upload_id", F.posexplode("course_numbers").alias(
        "position", "course_number"))
    return (positions.join(matched, "upload_id")
            .join(course_number_index(courses), "course_number")
            .select("upload_id", F.col("position").cast("int").alias("position"),
                    F.lit(role_id).cast("int").alias("role_id"), "user_id", "course_id"))


def change_records(uploads: DataFrame, users: DataFrame,
                   site_courses: DataFrame | None = None, courses: DataFrame | None = None) -> DataFrame:
    """The create and update records that site administration calls would send.

    ``(record_kind, function, key, payload)``: new accounts get a create record
    with the account fields (no password is ever stored); matched accounts get
    an update record with ``id`` and every field whose uploaded value differs;
    courses whose external number on the site differs from the course table get
    a course update record.
    """
    create = (users_to_create(uploads, users).join(uploads, ["upload_id", "username"])
              .select(F.lit("create_user").alias("record_kind"),
                      F.lit("core_user_create_users").alias("function"),
                      F.col("upload_id").cast("string").alias("key"),
                      F.to_json(F.struct(F.trim("username").alias("username"),
                                         F.col("first_name").alias("firstname"),
                                         F.col("last_name").alias("lastname"),
                                         F.col("email").alias("email"),
                                         F.lit("manual").alias("auth"))).alias("payload")))
    first = users.groupBy("username").agg(F.min("user_id").alias("user_id"))
    account = first.join(users.drop("username"), "user_id")
    matched = uploads.alias("u").join(account.alias("a"), "username")
    changes = F.map_filter(
        F.create_map(F.lit("firstname"), F.when(~F.col("u.first_name").eqNullSafe(
            F.col("a.first_name")), F.col("u.first_name")),
            F.lit("lastname"), F.when(~F.col("u.last_name").eqNullSafe(F.col("a.last_name")),
                                      F.col("u.last_name")),
            F.lit("email"), F.when(~F.col("u.email").eqNullSafe(F.col("a.email")),
                                   F.col("u.email"))),
        lambda k, v: v.isNotNull())
    update = (matched.select("user_id", F.col("u.upload_id").alias("upload_id"),
                             changes.alias("changes"))
              .where(F.size("changes") > 0)
              .select(F.lit("update_user").alias("record_kind"),
                      F.lit("core_user_update_users").alias("function"),
                      F.col("upload_id").cast("string").alias("key"),
                      F.to_json(F.map_concat(F.create_map(F.lit("id"),
                                                          F.col("user_id").cast("string")),
                                             F.col("changes"))).alias("payload")))
    out = create.unionByName(update)
    if site_courses is not None and courses is not None:
        differs = (site_courses.alias("s").join(courses.alias("c"), "course_id")
                   .where(~F.col("s.id_number").eqNullSafe(F.col("c.id_number"))))
        out = out.unionByName(differs.select(
            F.lit("update_course").alias("record_kind"),
            F.lit("core_course_update_courses").alias("function"),
            F.col("course_id").cast("string").alias("key"),
            F.to_json(F.struct(F.col("course_id").alias("id"),
                               F.col("c.id_number").alias("idnumber"))).alias("payload")))
    return out
