"""Preparation and correlation jobs compared with SQL statements of the same result."""

import pytest

from coursepulse.plans import analysis as jobs
from oracle import assert_same_rows, data_root

CASES = [
    (jobs.feature_long_form, jobs.FEATURE_LONG_FORM_SQL),
    (jobs.drop_constant_features, jobs.DROP_CONSTANT_FEATURES_SQL),
    (jobs.impute_quiz_features, jobs.IMPUTE_QUIZ_FEATURES_SQL),
    (jobs.average_ranks, jobs.AVERAGE_RANKS_SQL),
    (jobs.tree_labels, jobs.TREE_LABELS_SQL),
    (jobs.tree_predictors, jobs.TREE_PREDICTORS_SQL),
    (jobs.standardize_features, jobs.STANDARDIZE_FEATURES_SQL),
    (jobs.correlation_analysis, jobs.CORRELATION_ANALYSIS_SQL),
    (jobs.spearman_pooled, jobs.SPEARMAN_POOLED_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same_rows(job(spark, root), root, sql)
