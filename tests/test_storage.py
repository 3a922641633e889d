"""Writers read back exactly what they were given; reports match SQL."""

import pytest
from coursepulse.operators.features import BUILD_STUDENT_FEATURES_SQL, FEATURE_TABLE_SCHEMA
from coursepulse.session import scratch_path
from coursepulse.sinks.csv import read_features_csv, write_features_csv
from coursepulse.sources.tables import Tables


def _same_multiset(a, b):
    assert a.schema == b.schema
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_keeps_awkward_text(spark):
    # Made-up course names with separators, quotes, blanks and non-Latin script.
    names = ['a;"b"', "  padded  ", "", None, "学习 第5期", 'line\nbreak', "x" * 5000]
    rows = [(i, n, f"s{i}", 1, 0, 0, 0, -1.0, 0, 0, 0, 0, 0, 0, 0, None, 7.505, 85.0)
            for i, n in enumerate(names)]
    features = spark.createDataFrame(rows, FEATURE_TABLE_SCHEMA)
    path = scratch_path(spark, "csv_test")
    write_features_csv(features, path)
    _same_multiset(read_features_csv(spark, path), features)
