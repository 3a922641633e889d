"""Weekly activity, progress, forum ranks and grade predictions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.operators.engagement import reply_network
from coursepulse.operators.grades import predict_final_grades
from coursepulse.plans import engagement as jobs
from oracle import assert_same_rows, data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.weekly_activity, jobs.WEEKLY_ACTIVITY_SQL),
                                     (jobs.student_progress, jobs.STUDENT_PROGRESS_SQL)])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert assert_same_rows(job(spark, root), root, sql) > 0


def dense_ranks(answers):
    """Ranks by solving the whole system; ``answers`` are (from, to) pairs."""
    members = sorted({m for pair in answers for m in pair})
    counts = np.zeros((len(members), len(members)))
    for a, b in answers:
        counts[members.index(b), members.index(a)] += 1
    given = counts.sum(axis=0)
    moves = np.where(given > 0, counts / np.maximum(given, 1), 1 / len(members))
    ranks = np.linalg.solve(np.eye(len(members)) - 0.85 * moves, np.full(len(members), 0.15 / len(members)))
    return dict(zip(members, ranks))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forum_ranks_solve_the_whole_system(spark, scale):
    posts = jobs.CourseData(spark, data_root(scale)).current("forum_posts")
    answers = {}
    for r in posts.where("post_kind = 'response' and user_id <> discussion_author_id").select(
            "course_id", "post_id", "user_id", "discussion_author_id").distinct().collect():
        answers.setdefault(r.course_id, []).append((r.user_id, r.discussion_author_id))
    found = jobs.forum_reply_network(spark, data_root(scale)).collect()
    ranks = {course: dense_ranks(pairs) for course, pairs in answers.items()}
    assert len(found) == sum(map(len, ranks.values()))
    for r in found:
        assert r.rank == pytest.approx(ranks[r.course_id][r.user_id], rel=1e-3)
        assert r.given == sum(a == r.user_id for a, _ in answers[r.course_id])
        assert r.received == sum(b == r.user_id for _, b in answers[r.course_id])


def test_two_members_who_only_answer_each_other(spark):
    rows = [(1, 1, 10, 20, "response"), (1, 2, 20, 10, "response"), (1, 3, 10, 10, "response")]
    posts = spark.createDataFrame(rows, "course_id long, post_id long, user_id long,"
                                        " discussion_author_id long, post_kind string")
    assert [(r.given, r.received, round(r.rank, 3)) for r in reply_network(posts).collect()] == [
        (1, 1, 0.5)] * 2


def test_predictions_beat_the_mean_and_ignore_the_own_course(spark):
    features = jobs.course_features(spark, data_root("sf0.01"))
    found = predict_final_grades(features).toPandas()
    graded = found.dropna(subset="final_grade")
    error = np.sqrt(((graded.predicted - graded.final_grade) ** 2).mean())
    assert len(found) == features.count() and found.predicted.notna().all()
    assert error < 0.95 * graded.final_grade.std(ddof=0)

    course = int(graded.course_id.iloc[0])
    other = features.withColumn("final_grade", F.when(F.col("course_id") == course, 100.0 - F.col(
        "final_grade")).otherwise(F.col("final_grade")))
    changed = predict_final_grades(other).where(F.col("course_id") == course).toPandas()
    both = found.merge(changed, on=["course_id", "student_id"])
    assert len(both) and np.allclose(both.predicted_x, both.predicted_y, rtol=1e-6)


def test_no_prediction_without_another_graded_course(spark):
    features = jobs.course_features(spark, data_root("sf0.001"))
    course = features.where("final_grade <> -1").first().course_id
    alone = features.where(F.col("course_id") == course)
    assert predict_final_grades(alone).where("predicted is not null").count() == 0
