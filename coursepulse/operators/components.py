"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import cut_lineage


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``root``, the smallest node that its links reach, for every linked node.

    In each round a node takes the smallest root among its neighbours and then the root
    of that root, so long chains shorten fast.  The rounds end when no root changes.
    """
    edges = cut_lineage(
        links.select(F.col(left).alias("node"), F.col(right).alias("other"))
        .unionAll(links.select(F.col(right), F.col(left))).distinct(), "component-edges")
    roots = cut_lineage(edges.groupBy("node").agg(F.min("other").alias("near")).select(
        "node", F.least("node", "near").alias("root")), "component-roots")
    while True:
        near = (edges.join(roots.withColumnsRenamed({"node": "other", "root": "near"}), "other")
                .groupBy("node").agg(F.min("near").alias("near")))
        hooked = roots.join(near, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jumped = cut_lineage(
            hooked.join(roots.select(F.col("node").alias("root"), F.col("root").alias("next")), "root")
            .select("node", "old", F.least("root", "next").alias("root")), "component-roots")
        roots = jumped.select("node", "root")
        if jumped.where("old <> root").isEmpty():
            return roots
