"""Grouped k-means with k = 2: one model per course (or one for a pooled cohort).

A group of at most ``SMALL_GROUP_POINTS`` points is clustered by one task
(:func:`cluster_group`), so thousands of small courses take one shuffle.  Larger groups
are clustered together by the same rules, one Lloyd (1982) round per Spark job:

* points are ``(group..., student_id, x array<double>)`` in standardised units;
* each start of each group has a centre row ``(group..., start, c0, c1)``; the
  centre table has a few rows per group and is broadcast behind a size check
  made once, since every round keeps the same rows;
* assignment uses JVM higher-order functions (no Python), and new centres are
  per-coordinate averages, which Spark pre-aggregates in every task before the
  shuffle, so a course with millions of students costs a few partial rows;
* the centre table is checkpointed to the shared folder each round, so the
  lineage stays short and a lost executor only repeats one round.

Starts are seeded and deterministic: the first centre is the point with the
smallest seeded hash, the second is drawn with probability proportional to the
squared distance from the first (k-means++, via an exponential race on seeded
hashes).  Each group keeps its cheapest start.  Cluster 0 is the cluster whose
mean is lexicographically smaller.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from coursepulse.operators.features import ANALYSED_FEATURES
from coursepulse.operators.prepare import (impute_quiz_features, long_form, standard_vectors,
                                           varying_features)
from coursepulse.session import cut_lineage

#: Starts per group.
DEFAULT_STARTS = 4

#: The most points of a group that one task clusters; they take about 50 MB.
SMALL_GROUP_POINTS = 100_000

#: Largest centre table that is broadcast.  A centre row holds two 12-number
#: arrays and its keys (about 250 bytes), so the bound keeps it near 50 MB.
CENTRE_BROADCAST_ROWS = 200_000


def squared_distance(x: Column, c: Column) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    return F.aggregate(F.zip_with(x, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, v: acc + v)


def _uniform(seed: int, *cols: Column) -> Column:
    """A seeded pseudo-random number in (0, 1) from a row's identity."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.pmod(h, F.lit(2 ** 52)).cast("double") + 0.5) / float(2 ** 52)


def _side(centres: DataFrame, rows: int) -> DataFrame:
    """The centre table of ``rows`` rows, to be broadcast if it is small enough."""
    return F.broadcast(centres) if rows <= CENTRE_BROADCAST_ROWS else centres


def initial_centres(points: DataFrame, by: list[str], starts: int, seed: int) -> DataFrame:
    """k-means++ starting centres ``(by..., start, c0, c1)``; c1 NULL if one distinct point."""
    multi = points.withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(starts - 1))))
    first = cut_lineage(
        multi.withColumn("_u", _uniform(seed, F.col("student_id"), F.col("start")))
        .groupBy(*by, "start").agg(F.min_by("x", "_u").alias("c0")), "centres")
    with_first = points.join(_side(first, first.count()), by)
    d2 = squared_distance(F.col("x"), F.col("c0"))
    race = -F.log(_uniform(seed + 1, F.col("student_id"), F.col("start"))) / d2
    second = (with_first.where(d2 > 0).withColumn("_race", race)
              .groupBy(*by, "start").agg(F.min_by("x", "_race").alias("c1")))
    return first.join(second, [*by, "start"], "left")


def _assign(points: DataFrame, centres: DataFrame, by: list[str]) -> DataFrame:
    """Each point with its nearer centre of each start (ties to cluster 0)."""
    d0 = squared_distance(F.col("x"), F.col("c0"))
    d1 = squared_distance(F.col("x"), F.col("c1"))
    joined = points.join(centres, by)
    return joined.select(*by, "start", "student_id", "x",
                         F.when(F.col("c1").isNotNull() & (d1 < d0), 1).otherwise(0)
                         .alias("cluster"),
                         F.when(F.col("c1").isNotNull() & (d1 < d0), d1).otherwise(d0)
                         .alias("d2"))


def _centres_from(assigned: DataFrame, by: list[str], dims: int) -> DataFrame:
    """Means of the assigned points per start and cluster, back as ``c0, c1`` arrays, and
    ``members``, a checksum of who is in which cluster."""
    means = assigned.groupBy(*by, "start", "cluster").agg(
        F.bit_xor(F.xxhash64("student_id", "cluster")).alias("_members"),
        *[F.avg(F.get(F.col("x"), i)).alias(f"_m{i}") for i in range(dims)])
    vec = F.filter(F.array(*[F.col(f"_m{i}") for i in range(dims)]), lambda v: v.isNotNull())
    means = means.select(*by, "start", "cluster", "_members", vec.alias("c"))
    return (means.groupBy(*by, "start").agg(
        F.bit_xor("_members").alias("members"),
        F.max(F.when(F.col("cluster") == 0, F.col("c"))).alias("c0"),
        F.max(F.when(F.col("cluster") == 1, F.col("c"))).alias("c1")))


def cluster_group(x: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The cluster of each point of one group, from the cheapest start.

    ``first`` and ``second`` have a random number per point and start, which choose the
    two centres that the start begins with.
    """
    def squares(centre: np.ndarray) -> np.ndarray:
        return ((x - centre) ** 2).sum(axis=1)

    cheapest, chosen = np.inf, np.zeros(len(x), bool)
    for u, v in zip(first.T, second.T):
        centres = [x[u.argmin()], None]
        apart = squares(centres[0])
        other = np.flatnonzero(apart > 0)
        if not len(other):
            break
        centres[1] = x[other[(-np.log(v[other]) / apart[other]).argmin()]]
        members = None
        while True:
            d0, d1 = squares(centres[0]), squares(centres[1])
            nearer = d1 < d0
            if members is not None and (nearer == members).all():
                break
            members = nearer
            centres = [x[of].mean(axis=0) if of.any() else centre
                       for of, centre in zip((~members, members), centres)]
        cost = np.minimum(d0, d1).sum()
        if cost < cheapest:
            cheapest, chosen = cost, members
    if chosen.any() and not chosen.all() and (
            x[chosen].mean(axis=0).tolist() < x[~chosen].mean(axis=0).tolist()):
        chosen = ~chosen
    return chosen.astype(np.int32)


def _cluster_small_groups(points: DataFrame, by: list[str], starts: int, seed: int) -> DataFrame:
    """``(by..., student_id, cluster)``, each group clustered by one task."""
    def cluster(group: pa.Table) -> pa.Table:
        x, first, second = (group[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
                            .reshape(len(group), -1) for name in ("x", "first", "second"))
        return group.select([*by, "student_id"]).append_column(
            "cluster", pa.array(cluster_group(x, first, second)))

    def drawn(at: int) -> Column:
        return F.array(*[_uniform(at, F.col("student_id"), F.lit(start)) for start in range(starts)])

    out = points.select(*by, "student_id").withColumn("cluster", F.lit(0)).schema
    return points.select(*by, "student_id", "x", drawn(seed).alias("first"), drawn(seed + 1).alias(
        "second")).groupBy(*by).applyInArrow(cluster, out)


def kmeans2(points: DataFrame, by: list[str], starts: int = DEFAULT_STARTS, seed: int = 7,
            small_group_points: int = SMALL_GROUP_POINTS) -> DataFrame:
    """Cluster each group's points into two; returns ``(by..., student_id, cluster)``.

    Groups with fewer than two distinct points get cluster 0 for all rows.
    """
    points = cut_lineage(points, "points")
    # There are few large groups, so their table is small.
    large = cut_lineage(points.groupBy(*by).count().where(F.col("count") > small_group_points)
                        .drop("count"), "large-groups")
    small = _cluster_small_groups(points.join(F.broadcast(large), by, "left_anti"), by, starts, seed)
    if large.isEmpty():
        return small
    return small.unionByName(_cluster_large_groups(
        points.join(F.broadcast(large), by, "left_semi"), by, starts, seed))


def _cluster_large_groups(points: DataFrame, by: list[str], starts: int, seed: int) -> DataFrame:
    """``(by..., student_id, cluster)``, in rounds over all groups.

    A start takes part in the rounds until none of its students changes cluster.
    """
    dims = 12
    keys = [*by, "start"]
    # With a group's points side by side, few tasks have partial means of it.
    points = cut_lineage(points.repartitionByRange(*by, "student_id"), "points")
    centres = cut_lineage(initial_centres(points, by, starts, seed), "centres").withColumn(
        "members", F.lit(None).cast("bigint"))
    every = moving = centres.count()
    settled = [centres.limit(0)]
    while moving:
        moved = _centres_from(_assign(points, _side(centres.drop("members"), moving), by), by, dims)
        # A start whose second centre is NULL has one distinct point and stays.
        updated = cut_lineage(
            centres.alias("o").join(moved.alias("n"), keys, "left")
            .select(*keys,
                    F.coalesce(F.col("n.c0"), F.col("o.c0")).alias("c0"),
                    F.when(F.col("o.c1").isNotNull(), F.coalesce(F.col("n.c1"), F.col("o.c1")))
                    .alias("c1"),
                    F.col("n.members").alias("members"),
                    (~F.col("n.members").eqNullSafe(F.col("o.members"))).alias("_moved")), "centres")
        centres, before = updated.where("_moved").drop("_moved"), moving
        moving = centres.count()
        if moving < before:
            settled.append(updated.where("not _moved").drop("_moved"))
    centres = cut_lineage(reduce(DataFrame.unionByName, settled).drop("members"), "centres")
    cost = _assign(points, _side(centres, every), by).groupBy(*keys).agg(F.sum("d2").alias("_cost"))
    best = cost.groupBy(*by).agg(F.min_by("start", F.struct("_cost", "start")).alias("start"))
    cheapest = cut_lineage(centres.join(best, keys, "left_semi"), "centres")
    chosen = _assign(points, _side(cheapest, every // starts), by)
    means = _centres_from(chosen, by, dims)
    swap = means.select(*keys, (F.col("c1").isNotNull() & (F.col("c1") < F.col("c0")))
                        .alias("_swap"))
    return (chosen.join(swap, keys)
            .select(*by, "student_id",
                    F.when(F.col("_swap"), 1 - F.col("cluster")).otherwise(F.col("cluster"))
                    .cast("int").alias("cluster")))


def cluster_table(features: DataFrame, by: list[str],
                  starts: int = DEFAULT_STARTS, seed: int = 7) -> DataFrame:
    """Every feature row with its cluster; groups without two distinct points get 0."""
    labels = kmeans2(standard_vectors(features, by), by, starts, seed)
    return (features.join(labels, [*by, "student_id"], "left")
            .withColumn("cluster", F.coalesce(F.col("cluster"), F.lit(0)).cast("int")))


def within_cluster_cost(clustered: DataFrame, by: list[str]) -> DataFrame:
    """Per group: sum of squared z-distances to the cluster means, and non-empty clusters."""
    z = standard_vectors(clustered, by, keep=("cluster",)).select(
        *by, "cluster", F.posexplode("x").alias("_pos", "z"))
    spread = z.groupBy(*by, "cluster", "_pos").agg((F.var_pop("z") * F.count("z")).alias("_squares"))
    cost = spread.groupBy(*by).agg(F.sum("_squares").alias("cost"))
    clusters = clustered.groupBy(*by).agg(F.count_distinct("cluster").cast("int").alias("clusters"))
    return (clusters.join(cost, by, "left")
            .select(*by, F.coalesce(F.col("cost"), F.lit(0.0)).alias("cost"), "clusters"))


def centroids(clustered: DataFrame, by: list[str]) -> DataFrame:
    """Per group, cluster and kept feature: mean imputed value and cluster size."""
    means = impute_quiz_features(clustered, by).groupBy(*by, "cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.avg(F.col(c).cast("double")).alias(c) for c in ANALYSED_FEATURES])
    kept = varying_features(long_form(clustered, by), by)
    return (means.unpivot([*by, "cluster", "size"], ANALYSED_FEATURES, "feature", "centroid")
            .join(kept, [*by, "feature"], "left_semi")
            .select(*by, "cluster", "feature", "centroid", "size"))
