"""Grouped trees and k-means against brute-force versions on small made-up rows."""

import math
import random
from collections import Counter

import pytest

from coursepulse.operators.features import ANALYSED_FEATURES

FEATURES = ["assignments_submitted", "submissions_late", "posts_created"]


def _entropy(labels):
    n = len(labels)
    return -sum(c / n * math.log2(c / n) for c in Counter(labels).values())


def _brute_tree(rows, node=0, depth=0, out=None):
    """Exhaustive entropy tree: every feature, every midpoint, rules of the operator."""
    out = {} if out is None else out
    labels = [r["label"] for r in rows]
    counts = Counter(labels)
    best = None
    if len(counts) > 1:
        base = _entropy(labels)
        for pos, f in enumerate(FEATURES):
            values = sorted({r[f] for r in rows})
            for lo, hi in zip(values, values[1:]):
                t = (lo + hi) / 2
                left = [r["label"] for r in rows if r[f] <= t]
                right = [r["label"] for r in rows if r[f] > t]
                gain = base - (len(left) * _entropy(left) + len(right) * _entropy(right)) / len(rows)
                key = (gain, -pos, -t)
                if gain > 1e-12 and (best is None or gain > best[0][0] + 1e-12
                                     or (abs(gain - best[0][0]) <= 1e-12 and key[1:] > best[0][1:])):
                    best = (key, f, t)
    prediction = min(counts, key=lambda k: (-counts[k], k))
    out[node] = (depth, best[1] if best else None, best[2] if best else None, len(rows),
                 dict(counts), prediction, _entropy(labels))
    if best:
        _, f, t = best
        _brute_tree([r for r in rows if r[f] <= t], 2 * node + 1, depth + 1, out)
        _brute_tree([r for r in rows if r[f] > t], 2 * node + 2, depth + 1, out)
    return out


def _check_kmeans_laws(clustered, z):
    """k-means fixed point, better than one cluster, cluster 0 has the smaller mean."""
    points = z.pivot_table(index=["course_id", "student_id"], columns="feature", values="z")
    labels = clustered.set_index(["course_id", "student_id"])["cluster"]
    for course, x in points.groupby(level=0):
        x = x.dropna(axis=1, how="all")
        cl = labels.loc[x.index]
        if x.drop_duplicates().shape[0] < 2:
            assert (cl == 0).all()
            continue
        assert set(cl) == {0, 1}, course
        m0, m1 = x[cl == 0].mean(), x[cl == 1].mean()
        d0 = ((x - m0) ** 2).sum(axis=1)
        d1 = ((x - m1) ** 2).sum(axis=1)
        own = d0.where(cl == 0, d1)
        other = d1.where(cl == 0, d0)
        assert (own <= other + 1e-9).all(), course
        one = ((x - x.mean()) ** 2).to_numpy().sum()
        assert own.sum() < one - 1e-12, course
        diff = (m0 - m1)[(m0 - m1).abs() > 1e-12]
        first = [c for c in ANALYSED_FEATURES if c in diff.index]
        assert not first or diff[first[0]] < 0, course


def test_course_clusters_obey_kmeans_laws(spark):
    from coursepulse.plans.analysis import BY_COURSE, course_features
    from coursepulse.plans.models import clusters_of
    from oracle import data_root
    for scale in ("odd", "sf0.001"):
        features = course_features(spark, data_root(scale))
        clustered, _, z = clusters_of(features, BY_COURSE)
        feature_cols = [c for c in features.columns]
        assert clustered.select(*feature_cols).exceptAll(features).count() == 0
        assert features.exceptAll(clustered.select(*feature_cols)).count() == 0
        _check_kmeans_laws(clustered.select("course_id", "student_id", "cluster").toPandas(),
                           z.select("course_id", "student_id", "feature", "z").toPandas())


def test_small_groups_are_clustered_like_large_ones(spark):
    from coursepulse.operators.clustering import kmeans2
    rng = random.Random(5)
    rows = [(g, f"s{i}", [rng.gauss(3.0 * (i % 2), 1.0), rng.gauss(0.0, 1.0)] if g else [1.0, 2.0])
            for g in range(4) for i in range(10 + 20 * g)]
    points = spark.createDataFrame(rows, "course_id bigint, student_id string, x array<double>")
    one, mixed = ({(r.course_id, r.student_id): r.cluster for r in
                   kmeans2(points, ["course_id"], small_group_points=n).collect()} for n in (100, 30))
    assert one == mixed and len(one) == len(rows)
    assert {g: {c for (of, _), c in one.items() if of == g} for g in range(4)} == {
        0: {0}, 1: {0, 1}, 2: {0, 1}, 3: {0, 1}}


def test_cluster_cost_and_vectors_match_the_long_z_scores(spark):
    from coursepulse.operators import clustering, prepare
    rng = random.Random(3)
    rows = [(i % 3, f"s{i}", i % 2, *[None if f == prepare.QUIZ_DURATION and i % 5 == 0
                                      else float(rng.randint(0, 9)) if i % 3 else 1.0
                                      for f in ANALYSED_FEATURES]) for i in range(60)]
    features = spark.createDataFrame(rows, "course_id bigint, student_id string, cluster int, "
                                     + ", ".join(f"{f} double" for f in ANALYSED_FEATURES))
    by = ["course_id"]
    z = prepare.standardize(prepare.model_inputs(features, by), by).toPandas()
    wide = z.pivot(index=by + ["student_id"], columns="feature", values="z")
    vectors = {(r.course_id, r.student_id): r.x for r in prepare.standard_vectors(features, by).collect()}
    assert set(vectors) == set(wide.index)
    for key, row in wide.iterrows():
        want = [row[f] for f in ANALYSED_FEATURES if f in row and not math.isnan(row[f])]
        assert len(want) == len(vectors[key])
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(want, vectors[key])), key
    cluster = {r[1]: r[2] for r in rows}
    groups = z.groupby(["course_id", z.student_id.map(cluster), "feature"]).z
    want = ((z.z - groups.transform("mean")) ** 2).groupby(z.course_id).sum()
    got = {r.course_id: r.cost for r in clustering.within_cluster_cost(features, by).collect()}
    assert set(got) == {0, 1, 2}
    assert all(math.isclose(got[c], want.get(c, 0.0), abs_tol=1e-9) for c in got)
