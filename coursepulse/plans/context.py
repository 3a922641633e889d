"""Shared inputs of the named jobs: current activity and the feature table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.functions.joins import broadcast_if_bounded
from coursepulse.operators.current import (WIDE_TEXT_COLUMNS, current_runs, distinct_rows,
                                           restrict_to_runs)
from coursepulse.operators.features import student_features
from coursepulse.sources.tables import Tables


class CourseData:
    """Lazily built current activity of every course below one tables root."""

    def __init__(self, spark: SparkSession, root: str, secret: str = DEFAULT_SECRET,
                 runs: DataFrame | None = None):
        """``runs`` (``course_id, run_id``) overrides the current runs, e.g. to
        rebuild only the courses that received a new complete run."""
        self.spark = spark
        self.root = root
        self.secret = secret
        self.tables = Tables(spark, root)
        self._given_runs = runs

    @cached_property
    def runs(self) -> DataFrame:
        """Current run of each course (one row per course), size-checked once.

        The table is cached because every staged table is filtered by it; it
        holds one short row per course.
        """
        runs = (self._given_runs if self._given_runs is not None
                else current_runs(self.tables.extraction_runs)).cache()
        return broadcast_if_bounded(runs)

    def current_with_copies(self, name: str) -> DataFrame:
        """Rows of a staged table that belong to the current runs, repeated ones included."""
        return restrict_to_runs(self.tables.read(name), self.runs, checked=True)

    def current(self, name: str) -> DataFrame:
        """Distinct rows of a staged table that belong to the current runs.

        Long texts of forum posts take part in the copy check only through a
        digest and are not returned.
        """
        return distinct_rows(self.current_with_copies(name),
                             WIDE_TEXT_COLUMNS.get(name, ()))

    def current_full(self, name: str) -> DataFrame:
        """Like :meth:`current`, keeping every column."""
        return distinct_rows(self.current_with_copies(name))

    def features(self) -> DataFrame:
        """The feature table over current activity."""
        return student_features(
            self.tables.courses, self.current("enrolments"), self.current("submissions"),
            self.current("forum_posts"), self.current("quiz_attempts"),
            self.current("grade_items"), self.secret)
