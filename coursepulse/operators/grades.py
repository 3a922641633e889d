"""Predicting final grades from activity, for each course from all other courses.

A linear model needs only sums over its students: products of the inputs with each other and
with the grades.  They are added up once per course.  The sums without a course are the total
minus its own, so every course gets a model of its own that has never seen its grades.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

#: Weight that pulls the coefficients to zero, as a share of each input's own sum of squares.
RIDGE = 1e-4

COUNTS = ["assignments_submitted", "submissions_on_time", "submissions_late", "posts_created",
          "posts_replied", "quiz_attempts_finished", "quiz_attempts_overdue", "quiz_attempts_abandoned"]


def inputs() -> list[Column]:
    """Numbers of similar size, none of them NULL: a constant, counts on a log scale and as shares
    of the course's tasks, means with a flag where they are missing."""
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    tasks, quiz = F.col("assignment_grade_avg"), F.col("quiz_grade_avg")
    return [
        F.lit(1.0), *[F.log1p(F.col(c).cast("double")) for c in COUNTS],
        share("assignments_submitted", "course_assignments"),
        share("submissions_on_time", "course_assignments"),
        F.when(tasks == -1, 0.0).otherwise(tasks / 10), (tasks == -1).cast("double"),
        F.coalesce(quiz / 10, F.lit(0.0)), quiz.isNull().cast("double"),
        (F.coalesce("quiz_duration_avg", F.lit(0.0)) < 0).cast("double"),
        F.log1p(F.greatest(F.coalesce("quiz_duration_avg", F.lit(0.0)), F.lit(0.0))) / 10,
    ]


def predict_final_grades(features: DataFrame) -> DataFrame:
    """Each row's final grade (NULL if not graded) and the one predicted from other courses.

    The prediction is NULL where no other course has a graded student.
    """
    size = len(inputs())
    rows = features.select("course_id", "student_id", F.array(*inputs()).alias("x"),
                           F.when(F.col("final_grade") != -1, F.col("final_grade")).alias("final_grade"))
    x = [F.col("x")[i] for i in range(size)]
    products = [a * b for i, a in enumerate(x) for b in [*x[i:], F.col("final_grade")]]
    sums = (rows.where("final_grade is not null").groupBy("course_id")
            .agg(*[F.sum(p).alias(f"s{i}") for i, p in enumerate(products)])
            .select("course_id", F.array(*[f"s{i}" for i in range(len(products))]).alias("sums"))).cache()
    # One number per product, whatever the number of courses.
    total = np.array(sums.agg(*[F.sum(F.col("sums")[i]) for i in range(len(products))]).first(), float)
    total = np.nan_to_num(total)

    @F.arrow_udf("array<double>")
    def fit(own: pa.Array) -> pa.Array:
        models = []
        for values in own.to_pylist():
            rest = total - (np.array(values) if values else 0)
            table = np.zeros((size, size + 1))
            table[np.triu_indices(size, 0, size + 1)] = rest
            squares = table[:, :size] + np.triu(table[:, :size], 1).T
            if squares[0, 0] < 0.5:  # the constant's sum of squares counts the students
                models.append(None)
                continue
            squares += np.diag(RIDGE * squares.diagonal() + 1e-9)
            models.append(np.linalg.solve(squares, table[:, size]).tolist())
        return pa.array(models, pa.list_(pa.float64()))

    models = features.select("course_id").distinct().join(sums, "course_id", "left").select(
        "course_id", fit("sums").alias("model"))
    weighted = F.aggregate(F.zip_with("x", "model", lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)
    return rows.join(models, "course_id").select(
        "course_id", "student_id", "final_grade", F.when(F.col("model").isNotNull(), weighted)
        .alias("predicted"))
