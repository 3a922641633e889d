"""Exact join of all documents whose word shingles have a Jaccard similarity of 0.8 or more.

The Jaccard distance is a metric, so pivots can divide the documents into regions that
are joined on their own.  Almost all pairs of documents have distance 1, also to any
document chosen as a pivot, which would leave one region with everything.  The first
pivots are therefore the shingles themselves, each taken as a set of one:

1. A document lies in the regions of its rarest shingles.  Two documents within the
   distance share one of their first 20 % in any common order of the shingles, so a
   document is copied into that many regions, which is its boundary window.  The place of
   the first common shingle also bounds the size of the other document.
2. Every region picks a document as pivot, the one that shares most with others, and all
   members are measured against it.  Sizes and parity sketches bound a distance from
   below by the triangle inequality and rule out nearly all far pairs; the rest is
   counted exactly on whole sets.
3. Members that are linked already, directly or through others, need no comparison.
   A region with several groups left is joined again, now with every member outside its
   largest group as a pivot, after which no pair is left to compare.

Documents with equal sets are one node, so copies are never compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, LongType, StructType

from coursepulse.llm.words import mix, text_slices, windows, word_hashes
from coursepulse.operators.components import connected_components
from coursepulse.session import cut_lineage, scratch_path, temporary_tables

#: Words of a shingle, and the least similarity in percent.
WIDTH, PERCENT = 5, 80
#: Rows of a region above which they are passed on before the region ends.
LARGE_REGION = 100_000
#: Members of a region that one row compares with another, on average.
BLOCK = 64
#: Counters for shingle frequencies, and how many frequent ones are told to all tasks.
#: They set the order of the shingles only: any order gives the same links.
COUNTERS, FREQUENT = 1 << 22, 500_000
#: Bits of the filter that spares most sets of unneeded documents the shuffle.
FILTER_BITS = 1 << 25


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's different shingles as ascending hashes; a shorter text is one shingle."""
    hashes, words = word_hashes(texts)
    found, first = windows(hashes, words, WIDTH)
    for i in range(len(texts)):
        n = int(words[i + 1] - words[i])
        if 0 < n < WIDTH:
            yield windows(hashes[words[i]:words[i + 1]], np.array([0, n]), n)[0]
            continue
        own = np.sort(found[first[i]:first[i + 1]])
        yield own[np.diff(own, prepend=own[:1] ^ np.uint64(1)) != 0]


def node_of(shingles: np.ndarray) -> int:
    """A 64-bit name of a set."""
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big",
                          signed=True)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Whether the number of shingles is odd, for each remainder of their hashes.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    bits = 1 << max(6, int(len(shingles) - 1).bit_length())
    places = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


def sketch_difference(left: bytes, right: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the shorter one's size."""
    sketches = []
    for sketch in (left, right):
        value, size = int.from_bytes(sketch, "little"), len(sketch) * 8
        while size > 8 * min(len(left), len(right)):
            size //= 2
            value = (value >> size) ^ (value & ((1 << size) - 1))
        sketches.append(value)
    return (sketches[0] ^ sketches[1]).bit_count()


def may_differ(total: int) -> int:
    """Shingles in which two linked sets of ``total`` elements together may differ.

    With i common and d different ones, i / (i + d) >= s and total = 2i + d.
    """
    return total * (100 - PERCENT) // (100 + PERCENT)


def is_linked(left: np.ndarray, right: np.ndarray) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= PERCENT * (len(left) + len(right) - common)


def frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Counter numbers of frequent shingles in ascending order, and their counts.

    Each task counts all its shingles and reports the counters that stand out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in text_slices(batch, "text"):
                sets = list(shingle_sets(part["text"]))
                if sets:
                    total += np.bincount(_counter(np.concatenate(sets)), minlength=COUNTERS)
        usual = total.mean()
        high = np.flatnonzero(total > usual + 4 * np.sqrt(usual) + 2)
        yield pa.RecordBatch.from_arrays([pa.array(high), pa.array(total[high])], ["counter", "n"])

    rows = (texts.mapInArrow(count, "counter long, n long").groupBy("counter")
            .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "counter").limit(FREQUENT).toPandas()
            .sort_values("counter"))
    return rows["counter"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def boundary_window(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The rarest shingles, of which two linked sets have one in common."""
    size = len(shingles) - -(-PERCENT * len(shingles) // 100) + 1
    counters, counts = frequent
    if not len(counters):
        return shingles[:size]
    own = _counter(shingles)
    at = np.minimum(np.searchsorted(counters, own), len(counters) - 1)
    often = np.where(counters[at] == own, counts[at], 0)
    return shingles[np.lexsort((shingles, often))[:size]]


def describe_sets(rows: DataFrame) -> DataFrame:
    """``row`` and ``key`` as they are, and for ``text`` the number of shingles ``n``, the set's
    ``node``, and, once per node and task, its ``sketch`` and ``regions``.  An empty set has no
    node."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent_shingles(rows.select("text")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, seen = shared.value, set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                out = []
                for shingles in shingle_sets(part["text"]):
                    node = node_of(shingles) if len(shingles) else None
                    if node is None or node in seen:
                        out.append((len(shingles), node, None, None))
                        continue
                    seen.add(node)
                    out.append((len(shingles), node, parity_sketch(shingles),
                                boundary_window(shingles, frequent).view(np.int64)))
                n, nodes, sketches, regions = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [part["row"], part["key"], pa.array(n, pa.int64()), pa.array(nodes, pa.int64()),
                     pa.array(sketches, pa.binary()), pa.array(regions, pa.list_(pa.int64()))],
                    ["row", "key", "n", "node", "sketch", "regions"])

    schema = (StructType([rows.schema["row"], rows.schema["key"]]).add("n", LongType())
              .add("node", LongType()).add("sketch", BinaryType())
              .add("regions", ArrayType(LongType())))
    return rows.mapInArrow(describe, schema)


def sets_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``shingles`` (hashes as bytes) of the given nodes, from the texts."""
    bit = F.pmod("node", F.lit(FILTER_BITS)) + 1
    wanted = np.zeros(FILTER_BITS, bool)
    for row in nodes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect():
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        wanted[(row.bucket - 1) * len(bits):row.bucket * len(bits)] = bits
    shared = texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed, seen = np.unpackbits(shared.value), set()
        for batch in batches:
            for part in text_slices(batch, "text"):
                names, sets = [], []
                for shingles in shingle_sets(part["text"]):
                    node = node_of(shingles) if len(shingles) else None
                    if node is not None and needed[node % FILTER_BITS] and node not in seen:
                        seen.add(node)
                        names.append(node)
                        sets.append(shingles.tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(sets, pa.binary())], ["node", "shingles"])

    return (texts.mapInArrow(find, "node long, shingles binary")
            .join(nodes, "node", "left_semi").dropDuplicates(["node"]))


@F.arrow_udf(BooleanType())
def _near_sketches(left: pa.Array, right: pa.Array, total: pa.Array) -> pa.Array:
    return pa.array([sketch_difference(a, b) <= may_differ(n) for a, b, n in zip(
        left.to_pylist(), right.to_pylist(), total.to_pylist())], pa.bool_())


@F.arrow_udf(BooleanType())
def _near_sets(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array([is_linked(np.frombuffer(a.as_buffer(), np.uint64),
                               np.frombuffer(b.as_buffer(), np.uint64))
                     for a, b in zip(left, right)], pa.bool_())


def _both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Put a column of each of the pair's nodes beside it, as ``column_a`` and ``column_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side),
                                        F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def linked_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the pairs (``a``, ``b``) that are near enough, counted on whole sets."""
    if pairs.isEmpty():
        return pairs
    needed = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
    sets = cut_lineage(sets_of(needed, texts), "shingle-sets")
    return cut_lineage(_both(pairs, sets, "shingles").where(
        _near_sets("shingles_a", "shingles_b")).select("a", "b"), "links")


def shared_regions(entries: DataFrame) -> DataFrame:
    """The entries (``region``, ``node``, ``n``, ``most``) that may have a near one in their region.

    ``most`` is the largest set that an entry can be near to if no earlier shingle is common.
    Most shingles are in one set only; they are dropped where the regions are gathered.  Two
    that have a region to themselves become one row, with the second in ``other`` and the
    sizes added up in ``n``.  Other regions are named by their members, so that all shingles of
    a passage that the same documents share make one region.
    """
    names = ["region", "node", "n", "most"]

    def rows(columns: list[np.ndarray], other: np.ndarray | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*map(pa.array, columns), pa.nulls(len(columns[0]), pa.int64()) if other is None
             else pa.array(other)], [*names, "other"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, large, last = [np.zeros(0, np.int64)] * 4, None, None
        for batch in batches:
            held = [np.concatenate(c) for c in zip(held, (batch[name].to_numpy() for name in names))]
            new = np.append(True, (np.diff(held[0]) != 0) | (np.diff(held[1]) != 0))
            new[0] = (held[0][0], held[1][0]) != last  # tasks may repeat a node
            held = [c[new] for c in held]
            if not len(held[0]):
                continue
            cut = int(np.searchsorted(held[0], held[0][-1]))
            if held[0][0] == large or cut == 0 and len(held[0]) > LARGE_REGION:
                # The region does not end here, so all of it is passed on.
                large = held[0][0]
                end = int(np.searchsorted(held[0], large, "right"))
                last = (held[0][end - 1], held[1][end - 1])
                yield rows([c[:end] for c in held])
                held, cut = [c[end:] for c in held], max(0, cut - end)
            if cut:
                yield from settle([c[:cut] for c in held])
                held = [c[cut:] for c in held]
        if len(held[0]):
            if held[0][0] == large:
                end = int(np.searchsorted(held[0], large, "right"))
                yield rows([c[:end] for c in held])
                held = [c[end:] for c in held]
            yield from settle(held)

    def settle(whole: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Whole regions, each in ascending order of size."""
        region, node, n, most = whole
        first = np.flatnonzero(np.append(True, np.diff(region) != 0)) if len(region) else region
        size = np.diff(first, append=len(region))
        a = first[size == 2]
        a = a[(n[a] <= most[a + 1]) & (n[a + 1] <= most[a])]
        yield rows([region[a], node[a], n[a] + n[a + 1], most[a]], node[a + 1])
        several = np.repeat(size > 2, size)
        if several.any():
            least = np.repeat(n[first], size)
            least[first[size > 2]] = n[first[size > 2] + 1]
            largest = np.repeat(np.maximum.reduceat(most, first), size)
            region, *kept = (c[several & (least <= most) & (n <= largest)] for c in whole)
            if len(region):
                first = np.flatnonzero(np.append(True, np.diff(region) != 0))
                name = np.bitwise_xor.reduceat(mix(kept[0].view(np.uint64)), first).view(np.int64)
                yield rows([np.repeat(name, np.diff(first, append=len(region))), *kept])

    return entries.select(*names).repartition("region").sortWithinPartitions(
        "region", "n", "node").mapInArrow(gather, "region long, node long, n long, most long, other long")


def _may_be_first(n: Column, most: Column, other_n: Column, other_most: Column) -> Column:
    """Whether two near sets can have the region's shingle as their first common one."""
    return (n <= other_most) & (other_n <= most)


def pairs_with_pivots(members: DataFrame) -> DataFrame:
    """Each region's members beside its pivot, the one that shares most with others."""
    pivots = members.groupBy("region").agg(
        F.max(F.struct("shared", "n", "node", "most")).alias("pivot"))
    pivot, n = F.col("pivot.node"), F.col("pivot.n")
    return members.join(pivots, "region").where(
        (F.col("node") != pivot)
        & _may_be_first(F.col("n"), F.col("most"), n, F.col("pivot.most"))).select(
        F.least("node", pivot).alias("a"), F.greatest("node", pivot).alias("b"),
        (F.col("n") + n).alias("total"))


def pairs_between_groups(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Near pairs, by size and sketch, of members of one region that have different roots.

    One of the two is outside the region's largest group.  Those outsiders are packed
    into blocks, and every member is compared with whole blocks.
    """
    groups = members.groupBy("region", "root").agg(F.count("*").alias("size"))
    regions = groups.groupBy("region").agg(
        F.max(F.struct("size", "root"))["root"].alias("main"), F.sum("size").alias("members"),
        F.max("size").alias("largest")).where("members > largest")
    rest = cut_lineage(members.join(regions, "region").join(nodes, "node").select(
        "region", "node", "n", "most", "root", "sketch", (F.col("root") != F.col("main")).alias("outside"),
        F.ceil((F.col("members") - F.col("largest")) / BLOCK).alias("blocks")), "open-regions")
    blocks = (rest.where("outside")
              .groupBy("region", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"))
              .agg(F.collect_list(F.struct("node", "n", "most", "root", "sketch")).alias("others")))
    near = _near_others("node", "n", "most", "root", "sketch", "others")
    return rest.join(blocks, "region").select("node", F.explode(near).alias("other")).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


@F.arrow_udf(ArrayType(LongType()))
def _near_others(node: pa.Array, n: pa.Array, most: pa.Array, root: pa.Array, sketch: pa.Array,
                 others: pa.Array) -> pa.Array:
    rows = np.repeat(np.arange(len(node)), pc.list_value_length(others).to_numpy())
    each = others.flatten()
    sizes, other_sizes = n.to_numpy()[rows], each.field("n").to_numpy()
    allowed = (sizes + other_sizes) * (100 - PERCENT) // (100 + PERCENT)
    maybe = np.flatnonzero((root.to_numpy()[rows] != each.field("root").to_numpy())
                           & (sizes <= each.field("most").to_numpy())
                           & (other_sizes <= most.to_numpy()[rows]))
    own, theirs = _heads(sketch), _heads(each.field("sketch"))
    differ = np.bitwise_count(own[rows[maybe]] ^ theirs[maybe])
    maybe = maybe[differ <= allowed[maybe]]
    picked = pa.array(maybe)
    near = [sketch_difference(a, b) <= most for a, b, most in zip(
        sketch.take(pa.array(rows[maybe])).to_pylist(),
        each.field("sketch").take(picked).to_pylist(), allowed[maybe].tolist())]
    maybe = maybe[np.array(near, bool)]
    counts = np.bincount(rows[maybe], minlength=len(node))
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()),
        each.field("node").take(pa.array(maybe)))


def _heads(sketches: pa.Array) -> np.ndarray:
    """The sketches folded to 64 bits, which rule out most pairs of short texts at once."""
    data = sketches.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    if not len(data):
        return np.zeros(0, np.uint64)
    words = np.frombuffer(data.buffers()[2], np.uint64, (offsets[-1] - offsets[0]) // 8, offsets[0])
    return np.bitwise_xor.reduceat(words, (offsets[:-1] - offsets[0]) // 8)


def link_nodes(described: DataFrame, texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node that has links."""
    entries = described.where("regions is not null").select(
        "node", "n", F.posexplode("regions").alias("place", "region")).withColumn(
        "most", F.floor((F.col("n") - F.col("place")) * (100 + PERCENT) / PERCENT) - F.col("n"))
    found = cut_lineage(shared_regions(entries), "regions")
    couples = found.where("other is not null").select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"),
        F.col("n").alias("total"))
    members = cut_lineage(found.where("other is null").groupBy("region", "node").agg(
        F.max("n").alias("n"), F.max("most").alias("most")), "members")
    nodes = cut_lineage(described.where("regions is not null").select("node", "sketch")
                        .dropDuplicates(["node"]), "nodes")
    shared = members.groupBy("node").agg((F.count("*") / F.max("n")).alias("shared"))
    members = members.join(shared, "node")

    near = cut_lineage(_both(pairs_with_pivots(members).unionAll(couples).distinct(), nodes, "sketch")
                       .where(_near_sketches("sketch_a", "sketch_b", "total")).select("a", "b"),
                       "near-pivots")
    links = linked_pairs(near, texts)
    roots = connected_components(links)
    left = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    more = linked_pairs(cut_lineage(pairs_between_groups(left, nodes), "near-groups"), texts)
    return roots if more.isEmpty() else connected_components(links.unionAll(more))


def find_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                row: Column | None = None) -> DataFrame:
    """``row``, the key, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that links reach, itself included; null keys
    count only where there is no other.  A text that is null or has no words is linked
    with nothing.  Rows with one key are documents of their own.  ``row`` tells the input
    rows apart; without an expression for it they are numbered.  Other columns are ignored.

    The texts are read several times, so pass a table or a cheap plan.  Rows are named in
    one of these passes only, since Spark may split and number them differently each time.
    """
    number = F.monotonically_increasing_id() if row is None else row
    rows = documents.select(number.alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    described = cut_lineage(describe_sets(rows), "shingle-nodes")
    roots = link_nodes(described, rows.select("text"))
    named = cut_lineage(
        described.select("row", "key", F.col("n").alias("n_shingles"), "node")
        .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")), "rooted")
    smallest = named.where("root is not null").groupBy("root").agg(
        F.min("key").alias("component_id"), F.min(_first("key", "row")).alias("keeper"))
    return named.join(smallest, "root", "left").select(
        "row", F.col("key").alias(key), "n_shingles",
        F.when(F.col("root").isNull(), F.col("key")).otherwise(F.col("component_id"))
        .alias("component_id"),
        F.coalesce(F.col("keeper.row") == F.col("row"), F.lit(True)).alias("stays"))


def _first(key: str, row: str) -> Column:
    """Orders rows by key, nulls last, then by number."""
    return F.struct(F.col(key).isNull().alias("none"), F.col(key).alias("key"), F.col(row).alias("row"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id",
                            text: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest key, with its columns as they
    are.  ``documents`` must be read from files: a row's place in its file names it in every
    pass, however Spark splits the files."""
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "near-duplicates")
    place = F.struct("_metadata.file_path", "_metadata.row_index")
    with temporary_tables(spark):
        find_groups(documents, key, text, place).where(~F.col("stays")).select(
            F.col("row").alias("__row")).write.parquet(path)
    return documents.withColumn("__row", place).join(spark.read.parquet(path), "__row", "left_anti"
                                                    ).drop("__row")


def group_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The group of near duplicates of every document."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet")
    return find_groups(documents).select("doc_id", "n_shingles", "component_id")
