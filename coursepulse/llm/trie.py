"""Prefix tree of conversations, to see which beginnings could share one cached computation.

Equal conversations are collapsed first, each different sequence of turns being one row with
its number of conversations and a digest of their ids.  Sequences that are proper prefixes of
others are dropped by an anti-join to tell the leaves.  Then the weights of all sequences are
added up for each of their prefixes, which are the tree's nodes.

A prefix is named by 128 bits: the turns' hashes, each mixed with its position, joined by
exclusive or.  Texts are hashed where they are read and never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.session import cut_lineage

#: Name of a prefix.
NODE = ["depth", "a", "b"]


def prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's prefix, with the prefix before it, its own bytes and those of all before it."""
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    mixed = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.xxhash64(F.lit(seed), *said).alias(c) for seed, c in enumerate("ab")],
        F.octet_length(said[1]).cast("long").alias("bytes")
    ).withColumn("depth", F.row_number().over(order)).select(
        "conv_id", "turn", "a", "b", "depth", "bytes",
        *[F.xxhash64("depth", c).alias(f"own_{c}") for c in "ab"])
    return mixed.select(
        "conv_id", "depth", "bytes", (F.sum("bytes").over(so_far) - F.col("bytes")).alias("before"),
        "own_a", "own_b", *[F.bit_xor(f"own_{c}").over(so_far).alias(f"to_{c}") for c in "ab"]
    ).select("conv_id", "depth", "bytes", "before", F.col("to_a").alias("a"), F.col("to_b").alias("b"),
             *[F.col(f"to_{c}").bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c in "ab"])


def id_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: SHA-256 of its ids in ascending order, joined by commas.

    Ids are joined to pieces in all tasks, so the one that hashes a node reads few rows.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch[c].to_numpy() for c in NODE])
            first = np.flatnonzero(np.append(True, (np.diff(keys) != 0).any(axis=0)))
            ids = batch["conv_id"].to_pylist()
            texts = [",".join(map(str, ids[i:j])) for i, j in zip(first, [*first[1:], len(ids)])]
            some = batch.take(pa.array(first))
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts)],
                                             [*some.schema.names, "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for row in zip(*[batch[c].to_pylist() for c in [*NODE, "ids"]]):
                if row[:-1] == node:
                    hashed.update(b"," + row[-1].encode())
                    continue
                if node:
                    done.append((*node, hashed.hexdigest()))
                node, hashed = row[:-1], hashlib.sha256(row[-1].encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, hashed.hexdigest())])

    key = "depth int, a long, b long"
    joined = ends.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(
        *NODE, "conv_id").mapInArrow(pieces, f"{key}, conv_id long, ids string")
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInArrow(
        digest, f"{key}, ends_sha256 string")


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                      [*NODE, "ends_sha256"])


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of the conversations, from the empty one on.

    ``turns`` have ``conv_id`` (long), ``turn``, ``role`` and ``text``; a null role or text is
    empty.  Turns follow each other by ``turn``, nulls first; those of one number in an order
    that depends on their content only, and repeated rows are turns of their own.  Rows without
    ``conv_id`` belong to no conversation.  ``conversations`` may list ids that have no turns.
    Other columns are ignored; without any conversation the result is empty.

    A conversation is a member of each node that it starts with.  Columns: ``conv_id`` (the
    smallest member), ``depth`` (turns), ``parent_conv_id``, ``n_convs`` (members),
    ``n_children``, ``n_leaves`` (nodes without children below it, or itself), ``saved_bytes``
    (text that all nodes from it down would spare if computed once) and ``ends_sha256`` (see
    :func:`id_digests`) of the members that end there.
    """
    steps = cut_lineage(prefixes(turns), "conversation-prefixes")
    last = steps.groupBy("conv_id").agg(F.max(F.struct(
        "depth", "a", "b", (F.col("before") + F.col("bytes")).alias("total"))).alias("end"))
    if conversations is not None:
        last = conversations.where("conv_id is not null").select("conv_id").distinct().join(
            last, "conv_id", "left")
    ends = cut_lineage(last.select("conv_id", *[
        F.coalesce(f"end.{c}", F.lit(0)).alias(c) for c in [*NODE, "total"]]), "conversation-ends")

    sequences = cut_lineage(ends.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.max("total").alias("total")),
        "sequences")
    about = sequences.select("conv_id", "n", "total", F.col("depth").alias("length"))
    start = [F.lit(0).alias(c) for c in ("depth", "bytes", "before", "a", "b", "parent_a", "parent_b")]
    paths = cut_lineage(steps.join(about, "conv_id").unionByName(
        about.select("*", *start)), "sequence-prefixes")

    leaves = sequences.join(paths.where("depth < length"), NODE, "left_anti").select(
        "conv_id", F.lit(1).alias("leaf"))
    # Each node counts once for the sequence with its smallest member.  Those nodes are the last
    # ones of that sequence, so their bytes tell how many of them lie below any other node.
    counted = paths.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.max("bytes").alias("bytes")
                                       ).groupBy("conv_id").agg(F.sum("bytes").alias("counted"))
    below = F.col("total") - F.col("before")
    nodes = cut_lineage(
        paths.join(leaves, "conv_id", "left").join(counted, "conv_id", "left")
        .groupBy(*NODE, "parent_a", "parent_b").agg(
            F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"),
            F.count("leaf").alias("n_leaves"),
            F.sum(F.col("n") * below - F.least(below, F.coalesce("counted", F.lit(0))))
            .alias("saved_bytes")), "nodes")

    up = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*up).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"),
                           F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "parent_a", "parent_b"], "left")
            .join(children, NODE, "left").join(id_digests(ends), NODE, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256")))
