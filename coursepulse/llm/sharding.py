"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points on a ring of hash values.  A key goes to the first
point clockwise of its own hash; if that point's shard is full, it goes on
clockwise to the next shard with room.  With no headroom the shards' row counts
differ by one at most; with headroom fewer keys leave their home shard.

Keys between two neighbouring points meet the same shards in the same order, so
the placement needs only the number of keys of each arc.  Those few counts are
settled on the driver; the rows then look up their shard by their rank in the arc.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.running import running_totals
from coursepulse.session import cut_lineage

SHARDS = 8
#: Points of each shard on the ring.
VIRTUAL_NODES = 128


def ring_points(shards: int, virtual_nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all virtual nodes in ring order, and the shard of each."""
    points = sorted(
        (int.from_bytes(hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest(),
                        "big", signed=True), shard)
        for shard in range(shards) for node in range(virtual_nodes))
    return (np.array([p for p, _ in points], np.int64), np.array([s for _, s in points]))


def place_arcs(arc_rows: np.ndarray, owners: np.ndarray,
               capacity: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Fill the shards from the arcs' row counts.

    Each round sends what is left of an arc to the next shard clockwise that has
    room.  A shard asked for more than it can hold takes arcs in ring order and is
    then full, so there are at most as many rounds as shards.  Returns pieces (arc,
    first rank, end rank, shard, slot of the first rank).
    """
    room, used = list(capacity), [0] * len(capacity)
    placed = np.zeros(len(arc_rows), np.int64)
    pieces = []
    while (placed < arc_rows).any():
        target, n = np.empty(len(owners), np.int64), len(owners)
        nearest = next(int(owners[i % n]) for i in range(n) if room[owners[i % n]])
        for arc in range(n - 1, -1, -1):
            if room[owners[arc]]:
                nearest = int(owners[arc])
            target[arc] = nearest
        for arc in np.flatnonzero(placed < arc_rows):
            shard = int(target[arc])
            take = min(int(arc_rows[arc] - placed[arc]), room[shard])
            if take:
                pieces.append((int(arc), int(placed[arc]), int(placed[arc]) + take, shard,
                               used[shard]))
                placed[arc] += take
                room[shard] -= take
                used[shard] += take
    return pieces


def assign_shards(df: DataFrame, key: str, shards: int = SHARDS,
                  virtual_nodes: int = VIRTUAL_NODES, headroom: float = 0.0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    ``headroom`` is the share by which a shard may exceed the mean row count.
    Pass narrow rows: they are written once and sorted.  Equal and null keys share
    a home on the ring and spill over like any others when it is full.  An empty
    table gives an empty result.  Columns named ``shard`` or ``slot`` are replaced.
    """
    spark: SparkSession = df.sparkSession
    positions, owners = ring_points(shards, virtual_nodes)

    @F.pandas_udf("int")
    def arc_of(hashes: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, hashes.to_numpy()) % len(positions))

    kept = [c for c in df.columns if c not in ("shard", "slot")]
    rows = cut_lineage(
        df.select(*kept).withColumn("__hash", F.xxhash64(F.col(key)))
        .withColumn("__arc", arc_of("__hash"))
        .withColumn("__row", F.monotonically_increasing_id()), "ring-keys")

    arc_rows = np.zeros(len(positions), np.int64)
    for row in rows.groupBy("__arc").count().collect():  # one row per virtual node at most
        arc_rows[row["__arc"]] = row["count"]
    total = int(arc_rows.sum())
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    if headroom:
        capacity = [math.ceil(total / shards * (1 + headroom))] * shards
    pieces = spark.createDataFrame(
        place_arcs(arc_rows, owners, capacity),
        "__in_arc int, __first long, __end long, shard int, __slot long")

    ranked = running_totals(rows, ["__arc"], ["__hash", "__row"], {"__rank": F.lit(1)})
    return ranked.join(
        F.broadcast(pieces),
        (F.col("__arc") == F.col("__in_arc")) & (F.col("__rank") >= F.col("__first"))
        & (F.col("__rank") < F.col("__end"))
    ).select(*kept, "shard", (F.col("__slot") + F.col("__rank") - F.col("__first")).alias("slot"))


def shard_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Spread all documents over the shards so that row counts differ by one at most."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(documents, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
