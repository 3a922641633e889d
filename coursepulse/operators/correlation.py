"""Pairwise correlation of features over complete pairs.

For each pair of features, only rows where both are present take part, and
ranks (for Spearman) are computed over exactly those rows.  A student's values are
gathered before the shuffle and paired after it, so a student contributes at most
66 pair rows and no key is hot.  Ranks then come from counts of distinct values per
group and pair.

Pearson is ``covar_pop / (stddev_pop * stddev_pop)`` with ``try_divide``: a
constant side (zero deviation) or fewer than two rows give NULL instead of an
error.

Most courses are small.  A group of at most ``SMALL_GROUP_STUDENTS`` students is therefore
correlated by one task (:func:`correlate_group`), which gets each student as one row.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from coursepulse.operators.features import ANALYSED_FEATURES
from coursepulse.operators.prepare import feature_position, long_form, ranks_of_values
from coursepulse.session import cut_lineage

#: The most students of a group that one task correlates; its time grows with their square.
SMALL_GROUP_STUDENTS = 5_000

#: Comparisons of two students held at once; their sums stay exact in single precision.
COMPARISONS = 2 ** 20


def feature_pairs(kept: DataFrame, by: list[str]) -> DataFrame:
    """Unordered pairs of kept features per group, ``feature_a`` first in column order."""
    a = kept.select(*by, F.col("feature").alias("feature_a"))
    b = kept.select(*by, F.col("feature").alias("feature_b"))
    return (a.join(b, by).where(feature_position("feature_a") < feature_position("feature_b")))


def complete_pairs(long: DataFrame, kept: DataFrame, by: list[str],
                   key: str = "student_id") -> DataFrame:
    """Rows ``(by..., key, feature_a, feature_b, a, b)`` where both values are present."""
    present = (long.where(F.col("value").isNotNull() & F.col(key).isNotNull())
               .join(kept, [*by, "feature"], "left_semi"))
    cells = present.groupBy(*by, key).agg(F.collect_list(F.struct(
        feature_position("feature").alias("at"), "feature", "value")).alias("_cells"))
    pairs = F.transform("_cells", lambda a: F.transform(
        F.filter("_cells", lambda b: a["at"] < b["at"]),
        lambda b: F.struct(a["feature"].alias("feature_a"), b["feature"].alias("feature_b"),
                           a["value"].alias("a"), b["value"].alias("b"))))
    return cells.select(*by, key, F.inline(F.flatten(pairs)))


def _ranked(pairs: DataFrame, by: list[str]) -> DataFrame:
    """Average ranks ``r_a`` and ``r_b`` within each group and pair, joined back."""
    group = [*by, "feature_a", "feature_b"]
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("value")) for s in "ab"]))
    ranks = cut_lineage(ranks_of_values(pairs.select(*group, sides), [*group, "side"], "value", "rank"),
                        "ranks")
    for side in "ab":
        own = ranks.where(F.col("side") == side).select(
            *group, F.col("value").alias(side), F.col("rank").alias(f"r_{side}"))
        pairs = pairs.join(own, [*group, side])
    return pairs


def pearson(x: str, y: str) -> F.Column:
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pair_correlations(long: DataFrame, kept: DataFrame, by: list[str],
                      method: str = "spearman", key: str = "student_id") -> DataFrame:
    """One row per group and kept pair: ``(by..., feature_a, feature_b, value, n)``.

    ``method`` is ``pearson`` (values) or ``spearman`` (average ranks).  Pairs
    without complete rows get ``n = 0`` and a NULL value.
    """
    pairs = complete_pairs(long, kept, by, key)
    if method == "spearman":
        pairs = _ranked(pairs, by)
        x, y = "r_a", "r_b"
    elif method == "pearson":
        x, y = "a", "b"
    else:
        raise ValueError(f"unknown method {method!r}")
    group = [*by, "feature_a", "feature_b"]
    stats = pairs.groupBy(*group).agg(pearson(x, y).alias("value"),
                                      F.count(F.lit(1)).alias("n"))
    return (feature_pairs(kept, by).join(stats, group, "left")
            .select(*group, "value", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def correlate_group(x: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Complete rows and correlations of all pairs of columns; NaN is a missing value.

    Every student is compared with every other one.  The signs of a column's differences,
    summed over the rows where the other column is present, give its ranks there, and the
    products of two columns' signs give Kendall's tau-b.
    """
    present = ~np.isnan(x)
    p = present.astype(np.float32)
    students, columns = x.shape
    ranks = np.zeros((columns, students, columns))
    untied, balance = np.zeros((columns, columns)), np.zeros((columns, columns))
    step = max(1, COMPARISONS // max(1, students))
    for at in range(0, students, step):
        some = slice(at, at + step)
        one, other = x.T[:, some, None], x.T[:, None, :]
        signs = (one > other).astype(np.float32) - (one < other)
        ranks[:, some] = signs @ p / 2
        untied += ((np.abs(signs) @ p) * p[some]).sum(axis=1, dtype=float)
        flat = signs.reshape(columns, -1)
        balance += flat @ flat.T
    n = p.T.astype(float) @ p

    def correlated(apart: np.ndarray) -> np.ndarray:
        """Of deviations ``[a, student, b]``: those of column a over the complete rows of a and b."""
        squares = (apart ** 2).sum(axis=1)
        return np.einsum("aib,bia->ab", apart, apart) / np.sqrt(squares) / np.sqrt(squares.T)

    with np.errstate(divide="ignore", invalid="ignore"):
        filled = np.where(present, x, 0.0)
        apart = np.where(present.T[:, :, None] & present, filled.T[:, :, None] - (
            filled.T @ p / n)[:, None, :], 0.0)
        found = {"pearson": correlated(apart), "spearman": correlated(ranks * p),
                 "kendall": balance / np.sqrt(untied * untied.T)}
    varies = (untied > 0) & (untied.T > 0)
    return n, {method: np.where(varies, value, np.nan) for method, value in found.items()}


def _correlate_small_groups(features: DataFrame, kept: DataFrame, by: list[str],
                            methods: list[str]) -> DataFrame:
    """``(by..., method, feature_a, feature_b, value, n)``, each group correlated by one task."""
    def correlate(group: pa.Table) -> pa.Table:
        at = np.sort(group["kept"][0].values.to_numpy()) - 1
        x = group["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(group), -1)
        n, found = correlate_group(x[:, at])
        a, b = np.triu_indices(len(at), 1)
        names = np.array(ANALYSED_FEATURES, dtype=object)[at]
        each = len(methods)
        out = group.select(by).take(pa.array(np.zeros(each * len(a), np.int64)))
        for name, values in {
                "method": pa.array(np.repeat(np.array(methods, dtype=object), len(a)), pa.string()),
                "feature_a": pa.array(np.tile(names[a], each), pa.string()),
                "feature_b": pa.array(np.tile(names[b], each), pa.string()),
                "value": pa.array(np.concatenate([found[m][a, b] for m in methods]), from_pandas=True),
                "n": pa.array(np.tile(n[a, b].astype(np.int64), each))}.items():
            out = out.append_column(name, values)
        return out

    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in features.select(*by).schema)
    x = F.array(*[F.col(c).cast("double") for c in ANALYSED_FEATURES])
    sets = kept.groupBy(*by).agg(F.collect_set(feature_position("feature")).alias("kept"))
    return (features.select(*by, x.alias("x")).join(sets, by).groupBy(*by).applyInArrow(
        correlate, f"{keys}, method string, feature_a string, feature_b string, value double, n bigint"))


def correlations_by(features: DataFrame, kept: DataFrame, by: list[str],
                    methods: dict[str, Callable[[DataFrame, DataFrame], DataFrame]],
                    small_group_students: int = SMALL_GROUP_STUDENTS) -> DataFrame:
    """``(by..., method, feature_a, feature_b, value, n)`` of every pair of kept features.

    ``features`` has one row per student.  ``methods`` says for each method how large groups
    are correlated, from their long form and kept features.
    """
    features = features.where("student_id is not null")
    # There are few large groups, so their table is small.
    large = cut_lineage(features.groupBy(*by).count().where(F.col("count") > small_group_students)
                        .drop("count"), "large-groups")
    small = _correlate_small_groups(features.join(F.broadcast(large), by, "left_anti"), kept, by,
                                    list(methods))
    if large.isEmpty():
        return small
    long = cut_lineage(long_form(features.join(F.broadcast(large), by, "left_semi"), by), "large-groups")
    kept = kept.join(F.broadcast(large), by, "left_semi")
    return reduce(DataFrame.unionByName, [
        correlate(long, kept).withColumn("method", F.lit(method)) for method, correlate in methods.items()],
        small)
