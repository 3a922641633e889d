"""Activity summaries compared with their SQL statement of the same result."""

import pytest

from coursepulse.operators import activity, features, roster
from coursepulse.plans import activity as jobs
from oracle import assert_same_rows, data_root

CASES = [
    (jobs.submission_timeliness, activity.SUBMISSION_TIMELINESS_SQL),
    (jobs.assignments_submitted, activity.ASSIGNMENTS_SUBMITTED_SQL),
    (jobs.course_totals, activity.COURSE_TOTALS_SQL),
    (jobs.forum_activity, activity.FORUM_ACTIVITY_SQL),
    (jobs.quiz_status_counts, activity.QUIZ_STATUS_COUNTS_SQL),
    (jobs.max_quiz_attempt, activity.MAX_QUIZ_ATTEMPT_SQL),
    (jobs.mean_quiz_duration, activity.MEAN_QUIZ_DURATION_SQL),
    (jobs.mean_quiz_grade, activity.MEAN_QUIZ_GRADE_SQL),
    (jobs.final_grade, activity.FINAL_GRADE_SQL),
    (jobs.mean_assignment_grade, activity.MEAN_ASSIGNMENT_GRADE_SQL),
    (jobs.late_submission_report, activity.LATE_SUBMISSION_REPORT_SQL),
    (jobs.submission_slack, activity.SUBMISSION_SLACK_SQL),
    (jobs.attach_due_dates, activity.ATTACH_DUE_DATES_SQL),
    (jobs.students_only, roster.STUDENTS_ONLY_SQL),
    (jobs.pseudonymize_enrolments, roster.PSEUDONYMIZE_ENROLMENTS_SQL),
    (jobs.course_roster, roster.COURSE_ROSTER_SQL),
    (jobs.student_activity_presence, roster.STUDENT_ACTIVITY_PRESENCE_SQL),
    (jobs.student_quiz_pairs, roster.STUDENT_QUIZ_PAIRS_SQL),
    (jobs.drop_category_items, jobs.DROP_CATEGORY_ITEMS_SQL),
    (jobs.encode_missing_grades, jobs.ENCODE_MISSING_GRADES_SQL),
    (jobs.build_student_features, features.BUILD_STUDENT_FEATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)
