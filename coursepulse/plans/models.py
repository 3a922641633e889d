"""Named jobs for the models: k-means clusters, timeliness trees and their summaries.

Per-course models are fitted together (see ``operators.clustering``); the pooled
variants treat every student of the institution as one cohort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.functions.joins import broadcast_if_bounded
from coursepulse.operators import prepare
from coursepulse.operators.clustering import centroids, cluster_table, within_cluster_cost
from coursepulse.operators.tree import grow_trees
from coursepulse.plans.analysis import BY_COURSE, course_features
from coursepulse.session import cut_lineage, scratch_path
from coursepulse.sinks.results import read_by_course, write_by_course


def clusters_of(features: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clustered feature rows, model inputs and z-scores for the groups ``by``."""
    inputs = prepare.model_inputs(features, by)
    return cut_lineage(cluster_table(features, by)), inputs, prepare.standardize(inputs, by)


def clustering_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per course, two k-means clusters attached to the unimputed feature rows.

    The clustered rows are written partitioned by course and read back.
    """
    clustered, _, _ = clusters_of(course_features(spark, root), BY_COURSE)
    path = scratch_path(spark, "clustering_analysis")
    write_by_course(clustered, path)
    return read_by_course(spark, path, clustered)


def kmeans_cost(spark: SparkSession, root: str) -> DataFrame:
    """Per course, within-cluster sum of squares of the chosen split."""
    clustered, _, _ = clusters_of(course_features(spark, root), BY_COURSE)
    return within_cluster_cost(clustered, BY_COURSE)


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Per course and cluster, centres in original units after imputation."""
    clustered, _, _ = clusters_of(course_features(spark, root), BY_COURSE)
    return centroids(clustered, BY_COURSE)


def cluster_students_pooled(spark: SparkSession, root: str) -> DataFrame:
    """Two k-means clusters over all students of all courses pooled."""
    features = prepare.pooled(course_features(spark, root))
    clustered, _, _ = clusters_of(features, [prepare.POOL])
    return clustered.select("course_id", "student_id", "cluster")


def tree_inputs(features: DataFrame, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """Labels and imputed predictor values of the timeliness tree for groups ``by``."""
    labels = prepare.labelled(features, by)
    predictors = broadcast_if_bounded(cut_lineage(prepare.tree_predictors(features, by), "predictors"))
    values = (prepare.long_form(prepare.impute_quiz_features(features, by), by)
              .join(predictors, [*by, "feature"], "left_semi"))
    return labels, values


def course_trees(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    features = course_features(spark, root)
    labels, values = tree_inputs(features, BY_COURSE)
    return grow_trees(labels, values, BY_COURSE)


def decision_tree_analysis(spark: SparkSession, root: str) -> DataFrame:
    """Per course, the nodes of the entropy tree explaining on-time submissions.

    The node table is written partitioned by course and read back.
    """
    nodes, _ = course_trees(spark, root)
    path = scratch_path(spark, "decision_tree_analysis")
    write_by_course(nodes, path)
    return read_by_course(spark, path, nodes)


def tree_leaf_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Per student, the leaf of the course tree that holds them and its prediction."""
    nodes, leaves = course_trees(spark, root)
    return (leaves.join(nodes.select("course_id", "node_id", "prediction"),
                        ["course_id", "node_id"])
            .select("course_id", "student_id", "node_id", "prediction"))


def fit_timeliness_tree_pooled(spark: SparkSession, root: str) -> DataFrame:
    """One entropy tree of on-time submissions over all students pooled."""
    features = prepare.pooled(course_features(spark, root))
    labels, values = tree_inputs(features, [prepare.POOL])
    nodes, _ = grow_trees(labels, values, [prepare.POOL])
    return nodes.drop(prepare.POOL)
