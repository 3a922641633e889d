"""Preparing the feature table for analysis.

The analyses see the twelve activity features in long form,
``(group..., student_id, feature, value)``, so a course with any number of
students is spread over many tasks and no course or feature list is looped on
the driver.  ``by`` names the grouping columns: ``["course_id"]`` analyses each
course alone, ``["_pool"]`` (see :func:`pooled`) treats all students as one
cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from coursepulse.operators.features import ANALYSED_FEATURES
from coursepulse.operators.running import running_totals

#: Features whose missing values are imputed before modelling.
QUIZ_DURATION = "quiz_duration_avg"
QUIZ_GRADE = "quiz_grade_avg"

#: The tree explains this count; its values become class labels.
TREE_TARGET = "submissions_on_time"
TREE_SHADOW = "assignments_submitted"

POOL = "_pool"


def pooled(features: DataFrame) -> DataFrame:
    """Add a constant grouping column so that all rows form one cohort."""
    return features.withColumn(POOL, F.lit(0))


def feature_position(feature: Column | str = "feature") -> Column:
    """1-based position of a feature in the feature table's column order."""
    col = F.col(feature) if isinstance(feature, str) else feature
    return F.array_position(F.array(*[F.lit(f) for f in ANALYSED_FEATURES]), col).cast("int")


def long_form(features: DataFrame, by: list[str], key: str = "student_id",
              columns: list[str] | None = None) -> DataFrame:
    """Unpivot the analysed features to ``(by..., key, feature, value double)``.

    NULL values are kept as NULL rows.
    """
    columns = columns or ANALYSED_FEATURES
    wide = features.select(*by, key, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot([*by, key], columns, "feature", "value")


def _varies(value: str) -> Column:
    """Whether a group has two different values in a column, NULL being a value.

    The ends tell it, so no value is shuffled to be counted.
    """
    return (F.coalesce(F.min(value) != F.max(value), F.lit(False))
            | ((F.count(value) > 0) & (F.count(value) < F.count(F.lit(1)))))


def varying_features(long: DataFrame, by: list[str]) -> DataFrame:
    """Features with at least two distinct values per group, NULL being a value.

    ``[3, 3]`` and ``[NULL, NULL]`` are constant; ``[3, NULL]`` varies.
    """
    return (long.groupBy(*by, "feature").agg(_varies("value").alias("varies"))
            .where("varies").select(*by, "feature"))


def impute_quiz_features(features: DataFrame, by: list[str]) -> DataFrame:
    """Fill the quiz means for modelling.

    A missing duration becomes twice the group's largest duration (NULL when
    the group has none); a missing quiz grade becomes 0.  Other columns pass
    through.
    """
    largest = features.groupBy(*by).agg(F.max(QUIZ_DURATION).alias("_largest"))
    return (features.join(largest, by, "left")
            .withColumn(QUIZ_DURATION, F.coalesce(F.col(QUIZ_DURATION), 2 * F.col("_largest")))
            .withColumn(QUIZ_GRADE, F.coalesce(F.col(QUIZ_GRADE), F.lit(0.0)))
            .drop("_largest"))


def model_inputs(features: DataFrame, by: list[str]) -> DataFrame:
    """Long form of the kept features with imputed quiz values.

    Constant features are judged on the raw values, before imputation.
    """
    kept = varying_features(long_form(features, by), by)
    imputed = long_form(impute_quiz_features(features, by), by)
    return imputed.join(kept, [*by, "feature"], "left_semi")


def standardize(long: DataFrame, by: list[str]) -> DataFrame:
    """Z-scores with the population deviation; a zero deviation divides by 1.

    Returns ``(by..., student_id, feature, z, mean, stddev)``.
    """
    stats = long.groupBy(*by, "feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("stddev"))
    scale = F.when(F.col("stddev") == 0, F.lit(1.0)).otherwise(F.col("stddev"))
    return (long.join(stats, [*by, "feature"])
            .select(*by, "student_id", "feature", ((F.col("value") - F.col("mean")) / scale)
                    .alias("z"), "mean", "stddev"))


def standard_vectors(features: DataFrame, by: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The z-scores of :func:`standardize` as one array ``x`` per row, in column order.

    Returns ``(by..., student_id, keep..., x)``; groups without varying features are
    left out.  Each group's statistics are one row, so the long form is not needed.
    """
    varies = features.groupBy(*by).agg(*[_varies(c).alias(f"_varies_{c}") for c in ANALYSED_FEATURES])
    values = impute_quiz_features(features, by).select(
        *by, "student_id", *keep, *[F.col(c).cast("double").alias(c) for c in ANALYSED_FEATURES])
    stats = values.groupBy(*by).agg(
        *[F.avg(c).alias(f"_mean_{c}") for c in ANALYSED_FEATURES],
        *[F.stddev_pop(c).alias(f"_stddev_{c}") for c in ANALYSED_FEATURES])

    def score(c: str) -> Column:
        scale = F.when(F.col(f"_stddev_{c}") == 0, F.lit(1.0)).otherwise(F.col(f"_stddev_{c}"))
        return (F.col(c) - F.col(f"_mean_{c}")) / scale

    scores = F.array(*[F.struct(F.col(f"_varies_{c}").alias("kept"), score(c).alias("z"))
                       for c in ANALYSED_FEATURES])
    x = F.transform(F.filter(scores, lambda s: s["kept"]), lambda s: s["z"])
    return (values.join(varies.join(stats, by), by).select(*by, "student_id", *keep, x.alias("x"))
            .where(F.size("x") > 0))


def ranks_of_values(rows: DataFrame, group: list[str], value: str, rank: str) -> DataFrame:
    """Average rank of each distinct ``value`` per group: ``(group..., value, rank)``.

    Equal values are counted before the shuffle, and the counts are summed over value
    ranges, so a group with most of all rows is spread over many tasks.
    """
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    return running_totals(counts, group, [value], {"_below": F.col("_n")}).select(
        *group, value, (F.col("_below") + (F.col("_n") + 1) / 2.0).alias(rank))


def average_ranks(long: DataFrame, by: list[str], value: str = "value",
                  rank: str = "rank") -> DataFrame:
    """Ascending ranks of non-NULL values per group and feature; ties share the mean."""
    present = long.where(F.col(value).isNotNull())
    return present.join(ranks_of_values(present, [*by, "feature"], value, rank),
                        [*by, "feature", value])


def labelled(features: DataFrame, by: list[str]) -> DataFrame:
    """Class label of each student: the on-time count as text."""
    return features.select(*by, "student_id", F.col(TREE_TARGET).cast("string").alias("label"))


def tree_labels(features: DataFrame, by: list[str]) -> DataFrame:
    """Class label and its index among sorted labels."""
    students = labelled(features, by)
    labels = students.select(*by, "label").distinct()
    order = Window.partitionBy(*by).orderBy("label")
    indexed = labels.select(*by, "label", (F.row_number().over(order) - 1).cast("int")
                            .alias("label_index"))
    return students.join(indexed, [*by, "label"]).select(*by, "student_id", "label",
                                                         "label_index")


def tree_predictors(features: DataFrame, by: list[str]) -> DataFrame:
    """Features the timeliness tree may split on, per group.

    The kept features minus the target, and minus the submitted-assignments
    count when it equals the target for every student of the group.
    """
    kept = varying_features(long_form(features, by), by)
    shadow = features.groupBy(*by).agg(
        F.bool_and(F.col(TREE_SHADOW) == F.col(TREE_TARGET)).alias("_same"))
    return (kept.join(shadow, by, "left")
            .where(F.col("feature") != TREE_TARGET)
            .where(~((F.col("feature") == TREE_SHADOW) & F.coalesce(F.col("_same"), F.lit(False))))
            .select(*by, "feature"))
