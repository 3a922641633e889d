"""Running totals whose groups may be of any size.

A window over a whole group sorts that group in one task.  Here the rows are cut
into ranges of (group, order) first, each range is summed on its own, and the
totals of the earlier ranges of the group are added.  A group with a third of all
rows is then spread over about a third of the tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import cut_lineage

_RANGE = "__range"


def running_totals(df: DataFrame, keys: list[str], order: list[str],
                   totals: dict[str, Column]) -> DataFrame:
    """Add, per name in ``totals``, the sum of its column over the group's earlier rows.

    ``order`` must tell the rows of a group apart as far as they may not be
    exchanged; rows equal in all of it land in one range.  Null keys form a group
    of their own.  The first row of a group gets 0.  ``df`` is read twice (once to
    find the ranges), so pass a table or a cheap plan of narrow rows.
    """
    inputs = {f"__in_{name}": column for name, column in totals.items()}
    ranged = cut_lineage(
        df.withColumns(inputs).repartitionByRange(*keys, *order)
        .withColumn(_RANGE, F.spark_partition_id()), "ranges")

    group = [F.col(k) for k in keys]
    earlier = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(
        Window.unboundedPreceding, -1)
    per_range = ranged.groupBy(*group, _RANGE).agg(
        *[F.sum(c).alias(c) for c in inputs])
    offsets = per_range.select(
        *[F.col(k).alias(f"__of_{k}") for k in keys], F.col(_RANGE).alias("__of_range"),
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"__before{c}") for c in inputs])

    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"__of_{k}")) for k in keys],
                  F.col(_RANGE) == F.col("__of_range"))
    inside = Window.partitionBy(*group, _RANGE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return ranged.join(offsets, same).select(
        *df.columns,
        *[(F.coalesce(F.sum(f"__in_{name}").over(inside), F.lit(0))
           + F.col(f"__before__in_{name}")).alias(name) for name in totals])
