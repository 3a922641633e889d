"""Reading the landed course-activity tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``.  Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Landed tables of one institution, as the extraction job writes them.
ACTIVITY_TABLES = (
    "courses", "extraction_runs", "site_users", "user_uploads", "enrolments", "assignments",
    "submissions", "forum_posts", "quiz_attempts", "grade_items", "api_responses",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazily read one landed table."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessor for the landed tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in ACTIVITY_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
