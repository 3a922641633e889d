"""How students and forum members take part in a course over time and with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from coursepulse.operators.features import ANALYSED_FEATURES
from coursepulse.session import cut_lineage

WEEK_SECONDS = 7 * 24 * 3600

#: Share of a member's rank that comes from the answers of others.
DAMPING = 0.85
#: Steps of the ranking in one job, and the part of a rank that the last step may still add.
STEPS, SMALLEST_STEP = 8, 1e-5


def weekly_activity(students: DataFrame, courses: DataFrame, submissions: DataFrame,
                    posts: DataFrame, attempts: DataFrame) -> DataFrame:
    """One row per student and course week with events, counted by kind.

    Week 0 starts with the course; events before it have negative weeks.  ``idle_weeks`` are the
    weeks without any event since the student's last active one, NULL in the first.
    ``students`` have ``course_id``, ``user_id`` and ``student_id``.
    """
    kinds = {"submissions": (submissions, "time_created"), "posts": (posts, "created"),
             "attempts": (attempts, "time_start")}
    events = reduce(DataFrame.unionAll, [
        table.select("course_id", "user_id", F.col(time).alias("time"), F.lit(kind).alias("kind"))
        for kind, (table, time) in kinds.items()])
    week = F.floor((F.col("time") - F.col("start_date")) / WEEK_SECONDS).cast("long")
    weeks = (events.join(courses.select("course_id", "start_date"), "course_id")
             .groupBy("course_id", "user_id", week.alias("week"))
             .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds]))
    before = F.lag("week").over(Window.partitionBy("course_id", "student_id").orderBy("week"))
    return weeks.where("week is not null").join(students, ["course_id", "user_id"]).select(
        "course_id", "student_id", "week", *kinds, (F.col("week") - before - 1).alias("idle_weeks"))


def student_progress(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each feature of each student in two versions of the feature table, side by side.

    ``presence`` tells students of both versions from those who joined or left in between.
    """
    def version(features: DataFrame, name: str) -> DataFrame:
        return features.select("course_id", "student_id", F.struct(*ANALYSED_FEATURES).alias(name))

    both = version(before, "old").join(version(after, "new"), ["course_id", "student_id"], "full")
    presence = (F.when(F.col("old").isNull(), "joined").when(F.col("new").isNull(), "left")
                .otherwise("both"))
    changes = F.array(*[F.struct(F.lit(name).alias("feature"),
                                 F.col(f"old.{name}").cast("double").alias("before"),
                                 F.col(f"new.{name}").cast("double").alias("after"))
                        for name in ANALYSED_FEATURES])
    return both.select("course_id", "student_id", presence.alias("presence"), F.inline(changes)).select(
        "course_id", "student_id", "feature", "presence", "before", "after")


def reply_network(posts: DataFrame) -> DataFrame:
    """Members of each course's forums, ranked by the answers that they get.

    An answer is a response to a discussion that someone else opened.  A member passes most of
    their rank on to those whom they answer, in proportion to the answers; members who answer
    nobody pass theirs on to everyone.  Ranks add up to 1 per course.

    Without the last rule a rank is a constant start plus what comes in, and the rule only scales
    all ranks of a course alike.  So what comes in is added up step by step and scaled at the end.
    """
    member = ["course_id", "user_id"]
    answers = posts.where((F.col("post_kind") == "response")
                          & (F.col("user_id") != F.col("discussion_author_id"))).select(
        "course_id", "post_id", "user_id", F.col("discussion_author_id").alias("author")).distinct()
    links = answers.groupBy("course_id", "user_id", "author").agg(F.count("*").alias("n"))
    given = links.groupBy(*member).agg(F.sum("n").alias("given"))
    received = links.groupBy("course_id", F.col("author").alias("user_id")).agg(
        F.sum("n").alias("received"))
    members = cut_lineage(given.join(received, member, "full").select(
        *member, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("given", "received")]), "forum-members")
    shares = cut_lineage(links.join(given, member).select(
        *member, "author", (DAMPING * F.col("n") / F.col("given")).alias("share")), "answer-shares")

    ranks = members.select(*member, F.lit(1.0).alias("rank"), F.lit(1.0).alias("step"))
    while True:
        for _ in range(STEPS):
            passed = (shares.join(ranks, member).groupBy("course_id", F.col("author").alias("user_id"))
                      .agg(F.sum(F.col("share") * F.col("step")).alias("passed")))
            ranks = ranks.join(passed, member, "left").select(
                *member, (F.col("rank") + F.coalesce("passed", F.lit(0.0))).alias("rank"),
                F.coalesce("passed", F.lit(0.0)).alias("step"))
        ranks = cut_lineage(ranks, "forum-ranks")
        if ranks.where(F.col("step") > SMALLEST_STEP * F.col("rank")).isEmpty():
            break
    totals = ranks.groupBy("course_id").agg(F.sum("rank").alias("total"))
    return members.join(ranks, member).join(totals, "course_id").select(
        *member, "given", "received", (F.col("rank") / F.col("total")).alias("rank"))
