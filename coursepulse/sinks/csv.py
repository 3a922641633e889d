"""Semicolon-separated feature files, one per course.

Files have a header and no index column; fields are quoted when needed and a
quote inside a field is doubled.  Leading and trailing blanks are kept (Spark's
CSV writer trims them unless told not to).  The course id is copied into a
partition column so each course folder holds one file with all 18 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.operators.features import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA

PARTITION = "course"
OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"',
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "nullValue": "", "multiLine": "true", "encoding": "UTF-8"}


def write_features_csv(features: DataFrame, path: str) -> None:
    """One ``;``-separated file with header per course below ``path``."""
    (features.select(*FEATURE_TABLE_COLUMNS, F.col("course_id").alias(PARTITION))
     .repartition(PARTITION).write.mode("errorifexists").options(**OPTIONS)
     .partitionBy(PARTITION).csv(path))


def read_features_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the feature files back with the feature table's schema and column order."""
    # An unquoted empty field is NULL and a quoted one the empty string; a
    # never-occurring null marker keeps Spark from reading both as NULL.
    return (spark.read.options(**{**OPTIONS, "nullValue": "\u0001"}).schema(FEATURE_TABLE_SCHEMA + f", {PARTITION} bigint")
            .csv(path).select(*FEATURE_TABLE_COLUMNS))
