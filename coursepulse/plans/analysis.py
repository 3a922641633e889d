"""Named jobs over the feature table: preparation, ranks and rank correlation.

The feature table is built once per job and checkpointed to the shared folder
(``spark.checkpoint.dir``), because each analysis reads it several times (long
form, constant-feature check, imputation).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from coursepulse.functions.columns import DEFAULT_SECRET
from coursepulse.operators import prepare
from coursepulse.operators.correlation import correlations_by, pair_correlations
from coursepulse.operators.features import ANALYSED_FEATURES, BUILD_STUDENT_FEATURES_SQL
from coursepulse.plans.context import CourseData
from coursepulse.session import cut_lineage, scratch_path
from coursepulse.sinks.results import read_by_course, write_by_course

BY_COURSE = ["course_id"]


def course_features(spark: SparkSession, root: str, secret: str = DEFAULT_SECRET) -> DataFrame:
    """The feature table, materialised once in the checkpoint folder."""
    return cut_lineage(CourseData(spark, root, secret).features())


def feature_long_form(spark: SparkSession, root: str) -> DataFrame:
    """One row per student and analysed feature, NULL values kept."""
    return prepare.long_form(course_features(spark, root), BY_COURSE)


def drop_constant_features(spark: SparkSession, root: str) -> DataFrame:
    """Per course, the analysed features that vary (NULL counting as a value)."""
    features = course_features(spark, root)
    return prepare.varying_features(prepare.long_form(features, BY_COURSE), BY_COURSE)


def impute_quiz_features(spark: SparkSession, root: str) -> DataFrame:
    """Per student, quiz duration and grade means filled for modelling."""
    filled = prepare.impute_quiz_features(course_features(spark, root), BY_COURSE)
    return filled.select("course_id", "student_id",
                         F.col(prepare.QUIZ_DURATION).alias("quiz_duration_filled"),
                         F.col(prepare.QUIZ_GRADE).alias("quiz_grade_filled"))


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Per course, z-scores of the imputed, varying features."""
    inputs = prepare.model_inputs(course_features(spark, root), BY_COURSE)
    return prepare.standardize(inputs, BY_COURSE)


def average_ranks(spark: SparkSession, root: str) -> DataFrame:
    """Per course and feature, average ranks of the non-NULL values."""
    long = prepare.long_form(course_features(spark, root), BY_COURSE)
    return prepare.average_ranks(long, BY_COURSE).select("course_id", "student_id", "feature",
                                                         "rank")


def tree_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per student, the on-time count as class label and its per-course index."""
    return prepare.tree_labels(course_features(spark, root), BY_COURSE)


def tree_predictors(spark: SparkSession, root: str) -> DataFrame:
    """Per course, the features the timeliness tree may split on."""
    return prepare.tree_predictors(course_features(spark, root), BY_COURSE)


def spearman_by(features: DataFrame, by: list[str]) -> DataFrame:
    kept = cut_lineage(prepare.varying_features(prepare.long_form(features, by), by), "kept")
    return cut_lineage(correlations_by(features, kept, by, {
        "spearman": lambda long, kept: pair_correlations(long, kept, by, "spearman")}).drop("method"),
        "correlations")


def correlation_analysis(spark: SparkSession, root: str,
                         target: str | None = None) -> DataFrame:
    """Per course, Spearman correlation of every pair of varying features.

    Each course's matrix is written below ``target`` (a new folder in the shared
    checkpoint folder by default) and read back.
    """
    matrix = spearman_by(course_features(spark, root), BY_COURSE).withColumnRenamed("value", "rho")
    path = target or scratch_path(spark, "correlation_analysis")
    write_by_course(matrix, path)
    return read_by_course(spark, path, matrix)


def spearman_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Spearman correlation of every pair of varying features over all students."""
    features = prepare.pooled(course_features(spark, root))
    return (spearman_by(features, [prepare.POOL]).drop(prepare.POOL)
            .withColumnRenamed("value", "rho"))


#: The feature table as a CTE named ``feat``.
FEATURES_CTE = "feat AS (" + BUILD_STUDENT_FEATURES_SQL + ")"

#: Long form of the analysed features as a CTE named ``lng``.
LONG_FORM_CTE = "lng AS (" + "\n  UNION ALL ".join(
    f"SELECT course_id, student_id, '{name}' AS feature, CAST({name} AS DOUBLE) AS value FROM feat"
    for name in ANALYSED_FEATURES) + ")"

#: Position of each analysed feature in column order, as a CTE named ``pos``.
POSITION_CTE = "pos AS (SELECT * FROM (VALUES " + ", ".join(
    f"('{name}', {i + 1})" for i, name in enumerate(ANALYSED_FEATURES)) + ") t(feature, idx))"

#: Varying features per course as a CTE named ``kept``.
KEPT_CTE = """kept AS (
  SELECT course_id, feature FROM lng GROUP BY course_id, feature
  HAVING count(DISTINCT value) >= 2 OR (count(value) > 0 AND count(value) < count(*)))"""

ANALYSIS_PREFIX = "WITH " + ",\n".join([FEATURES_CTE, LONG_FORM_CTE, POSITION_CTE, KEPT_CTE])

FEATURE_LONG_FORM_SQL = ANALYSIS_PREFIX + """
SELECT course_id, student_id, feature, value FROM lng
"""

DROP_CONSTANT_FEATURES_SQL = ANALYSIS_PREFIX + """
SELECT course_id, feature FROM kept
"""

IMPUTE_QUIZ_FEATURES_SQL = ANALYSIS_PREFIX + """
SELECT course_id, student_id,
       coalesce(quiz_duration_avg, 2 * max(quiz_duration_avg) OVER (PARTITION BY course_id))
         AS quiz_duration_filled,
       coalesce(quiz_grade_avg, 0.0) AS quiz_grade_filled
FROM feat
"""

AVERAGE_RANKS_SQL = ANALYSIS_PREFIX + """
SELECT course_id, student_id, feature,
       CAST(rank() OVER (PARTITION BY course_id, feature ORDER BY value) AS DOUBLE)
       + (count(*) OVER (PARTITION BY course_id, feature, value) - 1) / 2.0 AS rank
FROM lng WHERE value IS NOT NULL
"""

TREE_LABELS_SQL = ANALYSIS_PREFIX + """
SELECT course_id, student_id, label,
       CAST(dense_rank() OVER (PARTITION BY course_id ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT course_id, student_id, CAST(submissions_on_time AS VARCHAR) AS label FROM feat) t
"""

TREE_PREDICTORS_SQL = ANALYSIS_PREFIX + """
SELECT k.course_id, k.feature FROM kept k
JOIN (SELECT course_id, bool_and(assignments_submitted = submissions_on_time) AS same
      FROM feat GROUP BY course_id) s USING (course_id)
WHERE k.feature <> 'submissions_on_time'
  AND NOT (k.feature = 'assignments_submitted' AND s.same)
"""

STANDARDIZE_FEATURES_SQL = ANALYSIS_PREFIX + """,
imp AS (
  SELECT course_id, student_id, feature,
         CASE WHEN feature = 'quiz_duration_avg'
                THEN coalesce(value, 2 * max(value) OVER (PARTITION BY course_id, feature))
              WHEN feature = 'quiz_grade_avg' THEN coalesce(value, 0.0)
              ELSE value END AS value
  FROM lng WHERE (course_id, feature) IN (SELECT course_id, feature FROM kept)),
st AS (
  SELECT course_id, feature, avg(value) AS mean, stddev_pop(value) AS sd
  FROM imp GROUP BY course_id, feature)
SELECT i.course_id, i.student_id, i.feature,
       (i.value - st.mean) / CASE WHEN st.sd = 0 THEN 1.0 ELSE st.sd END AS z,
       st.mean AS mean, st.sd AS stddev
FROM imp i JOIN st USING (course_id, feature)
"""


def _spearman_sql(group: str, grouped_lng: str, grouped_kept: str, out_group: str) -> str:
    """Spearman over complete pairs, for a grouping column ``group``."""
    return f""",
glng AS ({grouped_lng}),
gkept AS ({grouped_kept}),
pairs AS (
  SELECT a.{group} AS g, a.feature AS feature_a, b.feature AS feature_b
  FROM gkept a JOIN gkept b ON a.{group} = b.{group}
  JOIN pos pa ON pa.feature = a.feature JOIN pos pb ON pb.feature = b.feature
  WHERE pa.idx < pb.idx),
cells AS (
  SELECT p.g, p.feature_a, p.feature_b, x.value AS a, y.value AS b
  FROM pairs p
  JOIN glng x ON x.{group} = p.g AND x.feature = p.feature_a
  JOIN glng y ON y.{group} = p.g AND y.feature = p.feature_b AND y.student_key = x.student_key
  WHERE x.value IS NOT NULL AND y.value IS NOT NULL),
ranked AS (
  SELECT g, feature_a, feature_b,
         rank() OVER (PARTITION BY g, feature_a, feature_b ORDER BY a)
           + (count(*) OVER (PARTITION BY g, feature_a, feature_b, a) - 1) / 2.0 AS ra,
         rank() OVER (PARTITION BY g, feature_a, feature_b ORDER BY b)
           + (count(*) OVER (PARTITION BY g, feature_a, feature_b, b) - 1) / 2.0 AS rb
  FROM cells),
stats AS (
  SELECT g, feature_a, feature_b, count(*) AS n,
         CASE WHEN stddev_pop(ra) = 0 OR stddev_pop(rb) = 0 THEN NULL
              ELSE covar_pop(ra, rb) / (stddev_pop(ra) * stddev_pop(rb)) END AS rho
  FROM ranked GROUP BY g, feature_a, feature_b)
SELECT {out_group}p.feature_a, p.feature_b, s.rho AS rho, CAST(coalesce(s.n, 0) AS BIGINT) AS n
FROM pairs p LEFT JOIN stats s USING (g, feature_a, feature_b)
"""


CORRELATION_ANALYSIS_SQL = ANALYSIS_PREFIX + _spearman_sql(
    "course_id",
    "SELECT course_id, course_id::VARCHAR || ':' || student_id AS student_key, feature, value FROM lng",
    "SELECT course_id, feature FROM kept", "p.g AS course_id, ")

SPEARMAN_POOLED_SQL = ANALYSIS_PREFIX + _spearman_sql(
    "pool",
    "SELECT 0 AS pool, course_id::VARCHAR || ':' || student_id AS student_key, feature, value FROM lng",
    """SELECT 0 AS pool, feature FROM lng GROUP BY feature
       HAVING count(DISTINCT value) >= 2 OR (count(value) > 0 AND count(value) < count(*))""",
    "")
