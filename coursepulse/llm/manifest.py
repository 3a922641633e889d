"""Merkle manifest of a document table: one hash for all rows, and short proofs for each.

Every group of documents, such as a language, has a binary hash tree over its rows; the
trees' roots are the leaves of one more tree, whose root stands for the whole table.

The trees are stored in the van Emde Boas layout.  A tree is cut at half its height into a
top and many equal bottom subtrees, each of which is cut again, and so on.  Subtrees of up
to ``BLOCK_HEIGHT`` levels are rows of the stored tables, so tasks build and read them
alone.  Inside them the same cuts give each node's address, so the hashes that a proof
needs lie close together whatever the size of a cache line or page.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructType

from coursepulse.functions.joins import broadcast_if_bounded
from coursepulse.operators.running import running_totals
from coursepulse.session import cut_lineage

#: Levels above the leaves in the largest subtree that is one row.
BLOCK_HEIGHT = 10
#: Bytes of a stored hash.
HASH_BYTES = 32


def leaf_of(columns: list[str | Column]) -> Column:
    """Lower-case hex SHA-256 of a row.

    Each value counts as its length in UTF-8 bytes, a colon and its text, a null as a hyphen,
    so different rows never have the same text.
    """
    parts = []
    for column in columns:
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value),
                                F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@lru_cache(maxsize=None)
def addresses(height: int) -> list[np.ndarray]:
    """Van Emde Boas addresses of a full binary tree's nodes, level by level from the root."""
    if height == 0:
        return [np.zeros(1, np.int64)]
    top = (height - 1) // 2
    upper, lower = addresses(top), addresses(height - top - 1)
    first = (2 << top) - 1 + np.arange(2 << top) * ((1 << height - top) - 1)
    return upper + [(first[:, None] + level).ravel() for level in lower]


def block_heights(height: int) -> list[int]:
    """Heights of the subtrees from the leaves up, after cutting at half height again and again."""
    if height <= BLOCK_HEIGHT:
        return [height]
    return block_heights(height - height // 2) + block_heights(height // 2)


def _parent(run: list[bytes]) -> bytes:
    return hashlib.sha256("".join(h.hex() for h in run).encode()).digest()


def build_block(leaves: list[bytes], height: int) -> bytes:
    """All hashes of a subtree at their addresses; places without a node are zero."""
    places = addresses(height)
    out = np.zeros((2 << height) - 1, f"V{HASH_BYTES}")
    level = leaves
    for depth in range(height, -1, -1):
        out[places[depth][:len(level)]] = np.frombuffer(b"".join(level), f"V{HASH_BYTES}")
        level = [_parent(level[i:i + 2]) for i in range(0, len(level), 2)]
    return out.tobytes()


def siblings(nodes: bytes, height: int, leaves: int) -> pa.Array:
    """For each leaf of a stored subtree the hashes ``before`` and ``after`` it, level by level.

    Either is empty where the run has no such node.
    """
    digits, places = nodes.hex(), addresses(height)
    size = 2 * HASH_BYTES
    texts = pa.array([digits[i:i + size] for i in range(0, len(digits), size)] + [""], pa.string())
    none = len(texts) - 1
    before, after = np.full((2, leaves, height), none)
    width = leaves
    for step in range(height):
        node = np.arange(leaves) >> step
        level, right = places[height - step], node % 2 == 1
        before[right, step] = level[node[right] - 1]
        paired = ~right & (node + 1 < width)
        after[paired, step] = level[node[paired] + 1]
        width = -(-width // 2)
    steps = pa.StructArray.from_arrays([texts.take(pa.array(side.ravel())) for side in (before, after)],
                                       ["before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.arange(leaves + 1) * height, pa.int32()), steps)


@F.arrow_udf(BinaryType())
def _subtree(leaves: pa.Array, height: pa.Array) -> pa.Array:
    return pa.array([build_block(of, h) for of, h in zip(leaves.to_pylist(), height.to_pylist())],
                    pa.binary())


def write_trees(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Write a tree for each value of ``tree`` (null is one); return ``tree`` and ``root``.

    ``leaves`` have ``tree``, ``hash`` (hex digits), ``row``, a struct that is stored with the
    leaf, and the columns of ``order``, in which the leaves ascend.  Below ``path`` there is a
    table for each cut, from the leaves up.
    """
    spark = leaves.sparkSession
    placed = cut_lineage(running_totals(leaves, ["tree"], order, {"place": F.lit(1)}).select(
        "tree", "place", F.unhex("hash").alias("hash"), "row"), "manifest-leaves")
    sizes = cut_lineage(placed.groupBy("tree").agg(F.count("*").alias("size")), "tree-sizes")
    highest = ((sizes.agg(F.max("size")).first()[0] or 1) - 1).bit_length()
    cuts = [block_heights(h) for h in range(highest + 1)]
    height = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    heights = F.get(F.array(*[F.array(*map(F.lit, c)) for c in cuts]), height)
    of = broadcast_if_bounded(sizes.select(F.col("tree").alias("of"), heights.alias("heights")))
    level = placed.join(of, F.col("tree").eqNullSafe(F.col("of")))

    for cut in range(max(map(len, cuts))):
        blocks = (level.withColumn("height", F.get("heights", F.lit(cut)))
                  .groupBy("tree", F.expr("shiftright(place, height)").alias("block"), "height",
                           "heights")
                  .agg(F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("leaves")))
        blocks.select("tree", "block", "height", "heights", F.size("leaves").alias("n"),
                      F.col("leaves.row").alias("rows"),
                      _subtree("leaves.hash", "height").alias("nodes")
                      ).write.parquet(f"{path}/cut={cut}")
        # The root of a subtree has the first address.
        level = spark.read.parquet(f"{path}/cut={cut}").where(F.size("heights") > cut + 1).select(
            "tree", F.col("block").alias("place"), F.substring("nodes", 1, HASH_BYTES).alias("hash"),
            F.lit(None).cast(leaves.schema["row"].dataType).alias("row"), "heights")
    return spark.read.parquet(path).where(F.col("cut") == F.size("heights") - 1).select(
        "tree", F.lower(F.hex(F.substring("nodes", 1, HASH_BYTES))).alias("root"))


PATH = ArrayType(StructType().add("before", "string").add("after", "string"))


def read_paths(spark: SparkSession, path: str, above: DataFrame) -> DataFrame:
    """``row``, ``path`` and ``above`` of all leaves of the trees below ``path``.

    The path holds what lies beside the leaf on each level up to its tree's root.  ``above`` is
    a struct for each ``tree`` of the frame of that name.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["rows"].dataType.elementType
    schema = (StructType([stored.schema["tree"]]).add("place", "long").add("row", kind)
              .add("path", PATH).add("upper", PATH).add("above", above.schema["above"].dataType))

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                height, n = batch["height"][i].as_py(), batch["n"][i].as_py()
                first = batch["block"][i].as_py() << height
                one = pa.array(np.full(n, i))
                yield pa.RecordBatch.from_arrays(
                    [batch["tree"].take(one), pa.array(np.arange(first, first + n)),
                     batch["rows"][i].values, siblings(batch["nodes"][i].as_py(), height, n),
                     batch["upper"].take(one), batch["above"].take(one)], schema.names)

    higher = None
    for cut in range(stored.agg(F.max("cut")).first()[0] or 0, -1, -1):
        blocks = stored.where(F.col("cut") == cut)
        tops = blocks.where(F.size("heights") == cut + 1).join(
            above.withColumnRenamed("tree", "of"), F.col("tree").eqNullSafe(F.col("of"))
        ).drop("of").withColumn("upper", F.array().cast(PATH))
        if higher is not None:
            tops = tops.unionByName(blocks.join(
                higher.select(F.col("tree").alias("of"), F.col("place").alias("at"),
                              F.col("path").alias("upper"), "above"),
                F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))
            ).drop("of", "at"))
        higher = tops.select("tree", "block", "height", "n", "rows", "nodes", "upper", "above"
                             ).mapInArrow(spread, schema).withColumn("path", F.concat("path", "upper"))
    return higher.select("row", "path", "above")


def write_manifest(rows: DataFrame, path: str, group: str = "lang", order: str = "doc_id",
                   leaf: str = "leaf") -> None:
    """Write the hash trees of a table below ``path``.

    ``rows`` have the hash of each row as ``leaf``.  Every value of ``group``, null included, has
    a tree in which the rows ascend by ``order``, nulls first, then by hash, so rows with one key
    have places of their own.  The groups' roots are ordered the same way.  All columns are
    stored with the leaves, so pass few and short ones.  An empty table has no root.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("order"),
                         F.col(leaf).alias("hash"), F.struct("*").alias("row"))
    roots = write_trees(leaves, ["order", "hash"], f"{path}/groups")
    write_trees(roots.select(F.lit(0).alias("tree"), F.col("tree").alias("group"),
                             F.col("root").alias("hash"),
                             F.struct(F.col("tree").alias("group"), "root").alias("row")),
                ["group"], f"{path}/top").write.parquet(f"{path}/root")


def read_proofs(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a manifest with ``subroot`` (their group's root), ``root`` (of the table) and
    ``proof``, the hashes beside the row's own way to that root, from the leaf up."""
    top = read_paths(spark, f"{path}/top", spark.read.parquet(f"{path}/root").select(
        "tree", F.struct("root").alias("above")))
    groups = top.select(F.col("row.group").alias("tree"), F.struct(
        F.col("row.root").alias("subroot"), "above.root", "path").alias("above"))
    return read_paths(spark, f"{path}/groups", groups).select(
        "row.*", "above.subroot", "above.root", F.concat("path", "above.path").alias("proof"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a row's hash leads to, hashed with what lies beside it on each level."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof in order."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda s: F.concat(s["before"], s["after"]))), 256)
