"""Directory jobs compared with SQL statements of the same result."""

import pytest

from coursepulse.plans import directory as jobs
from oracle import assert_same_rows, data_root

CASES = [
    (jobs.courses_of_user, jobs.COURSES_OF_USER_SQL),
    (jobs.select_courses, jobs.SELECT_COURSES_SQL),
    (jobs.lookup_courses, jobs.LOOKUP_COURSES_SQL),
    (jobs.match_users, jobs.MATCH_USERS_SQL),
    (jobs.users_to_create, jobs.USERS_TO_CREATE_SQL),
    (jobs.plan_enrolments, jobs.PLAN_ENROLMENTS_SQL),
    (jobs.course_features_lookup, jobs.COURSE_FEATURES_LOOKUP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)


def test_given_courses_replace_the_requested_ones(spark):
    root = data_root("sf0.001")
    features = jobs.course_features_lookup(spark, root).toPandas()
    course = int(features["course_id"].min())
    one = jobs.course_features_lookup(spark, root, course_ids=[course, -1]).toPandas()
    assert set(one["student_id"]) == set(features.loc[features.course_id == course, "student_id"])
    assert set(one["course_id"]) == {course}
    chosen = jobs.select_courses(spark, root, course_ids=[course, -1, course]).collect()
    assert sorted(map(tuple, chosen)) == [(-1, False), (course, True)]


def test_courses_of_a_given_username(spark):
    root = data_root("sf0.001")
    known = jobs.looked_up_usernames(jobs.Tables(spark, root)).first().username
    assert (sorted(jobs.courses_of_user(spark, root, username=known).collect())
            == sorted(jobs.courses_of_user(spark, root).collect()))
    assert jobs.courses_of_user(spark, root, username=known + " unknown").isEmpty()


def test_change_records_cover_new_and_changed_accounts(spark):
    root = data_root("odd")
    records = jobs.change_records(spark, root).toPandas()
    created = set(jobs.users_to_create(spark, root).toPandas()["upload_id"].astype(str))
    assert created == set(records.loc[records.record_kind == "create_user", "key"])
    assert (records.record_kind.isin(["create_user", "update_user", "update_course"])).all()
