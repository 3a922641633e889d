"""Near duplicates by 64-bit SimHash fingerprints that differ in few bits.

Comparing all fingerprints with each other is out of reach, so they meet in the middle.
Every fingerprint has a ball: its variants with up to half the radius of bits flipped.
Two fingerprints within the radius have a variant in common, and two that have one are
within the radius, so all owners of a variant are linked to the smallest one instead of
to each other.

A ball has 2,081 variants.  Only their leading bits are shuffled: a fingerprint goes once
to each of the few different beginnings of its variants, with the number of bits that may
still be flipped behind it, and the task that gets a beginning completes the variants.
There are more leading bits the more fingerprints there are, so the groups stay small.  A
group that is large all the same, as many near copies of one text make it, is dealt out
again by longer beginnings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from coursepulse.operators.components import connected_components
from coursepulse.session import cut_lineage

#: Words of a shingle, the seed of its hash, and the bits in which linked fingerprints
#: differ at most.  The radius must be even.
WIDTH, SEED, RADIUS = 4, 42, 4
#: Fingerprints that a beginning should get on average.
GROUP_ROWS = 2048
#: Variants completed at once, and the bits by which larger groups are divided.
VARIANTS, MORE_BITS = 1 << 22, 8
#: Bytes of a text that are split into words at once.
PIECE_BYTES = 1 << 20

_BLANK = re.compile(rb"[ \t-\r]")


def shingle_hashes(text: bytes) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``WIDTH`` lower-case words joined by spaces, in pieces.

    A text of fewer words is one run; one without words has none.
    """
    at, words, short = 0, [], True
    while at < len(text):
        blank = _BLANK.search(text, at + PIECE_BYTES)
        end = blank.start() if blank else len(text)
        words = words[-(WIDTH - 1):] + text[at:end].lower().split()
        if len(words) >= WIDTH or (short and words and end == len(text)):
            short = False
            ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
            starts = np.concatenate([[0], ends[:-1] + 1])
            n = max(1, len(words) - WIDTH + 1)
            joined = b" ".join(words)
            runs = [joined[a:b] for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
            yield np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(SEED)), np.uint64, n)
        at = end


def simhash(text: str | None) -> int:
    """The bits that are set in over half of the text's shingle hashes; 0 without words."""
    ones, n = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes((text or "").encode("utf-8", "surrogatepass")):
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        n += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


@F.arrow_udf(LongType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([simhash(t.as_py()) for t in texts], np.uint64).view(np.int64))


def fingerprint_of(text: Column) -> Column:
    """The SimHash of a text column as a long; a null text counts as empty."""
    return _fingerprint(text)


@lru_cache(maxsize=None)
def flips(bits: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All masks of up to ``radius`` of the lowest ``bits`` bits, and their number of ones."""
    masks = [sum(1 << b for b in some) for n in range(radius + 1)
             for some in combinations(range(bits), n)]
    masks = np.array(masks, np.uint64)
    return masks, np.bitwise_count(masks).astype(np.int8)


def leading_bits(fingerprints: int) -> int:
    """So many that a beginning of this length gets ``GROUP_ROWS`` fingerprints or fewer,
    if they are spread evenly."""
    bits = 1
    while bits < 64 and fingerprints * len(flips(bits, RADIUS // 2)[0]) > GROUP_ROWS << bits:
        bits += 1
    return bits


def _begin(starts: np.ndarray, values: np.ndarray, left: np.ndarray, known: int,
           bits: int) -> list[np.ndarray]:
    """Beginnings of ``bits`` bits of the variants that have ``known`` bits already.

    Returns the row that each comes from, the beginnings and the flips left behind them.
    """
    more = np.uint64(bits - known)
    own = (values >> np.uint64(64 - bits)) & ((np.uint64(1) << more) - np.uint64(1)
                                              if bits - known < 64 else ~np.uint64(0))
    base = (starts << more if known else np.uint64(0)) | own
    out = []
    for radius in range(RADIUS // 2 + 1):
        masks, ones = flips(bits - known, radius)
        rows = np.flatnonzero(left == radius)
        out.append((np.repeat(rows, len(masks)), (base[rows, None] ^ masks).ravel(),
                    np.tile(radius - ones, len(rows)).astype(np.int8)))
    return [np.concatenate(each) for each in zip(*out)]


def _links(starts: np.ndarray, values: np.ndarray, left: np.ndarray,
           known: int) -> tuple[np.ndarray, np.ndarray]:
    """Complete the variants; each owner of a shared one beside the variant's smallest owner."""
    rows, variants, _ = _begin(starts, values, left, known, 64)
    order = np.argsort(variants)
    variants = variants[order]
    same = variants[1:] == variants[:-1]
    shared = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
    if not len(shared):
        return values[:0], values[:0]
    owners, variants = values[rows[order[shared]]], variants[shared]
    first = np.flatnonzero(np.insert(variants[1:] != variants[:-1], 0, True))
    smallest = np.repeat(np.minimum.reduceat(owners, first), np.diff(first, append=len(owners)))
    real = (owners != smallest) & (np.bitwise_count(owners ^ smallest) <= RADIUS)
    pairs = np.unique(np.stack([owners[real], smallest[real]]), axis=1)
    return pairs[0], pairs[1]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _rows(values: np.ndarray, other: np.ndarray | None = None, start: np.ndarray | None = None,
          left: np.ndarray | None = None) -> pa.RecordBatch:
    none = pa.nulls(len(values), pa.int64())
    return pa.RecordBatch.from_arrays(
        [_signed(values), none if other is None else _signed(other),
         none if start is None else _signed(start),
         pa.nulls(len(values), pa.int8()) if left is None else pa.array(left)],
        ["fingerprint", "other", "start", "left"])


_SCHEMA = "fingerprint long, other long, start long, left byte"


def _meet(groups: DataFrame, known: int) -> DataFrame:
    """Links inside each group of one ``start``, and the large groups under longer starts."""
    longer = min(64, known + MORE_BITS)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(flips(64 - known, r)[0]) for r in range(RADIUS // 2 + 1)])
        held, divided = None, None
        for batch in batches:
            new = [batch[c].to_numpy() for c in ("start", "fingerprint", "left")]
            new = [new[0].view(np.uint64), new[1].view(np.uint64), new[2]]
            held = new if held is None else [np.concatenate(both) for both in zip(held, new)]
            while held is not None and len(held[0]):
                if held[0][0] == divided:
                    cut = int(np.searchsorted(held[0], divided, "right"))
                elif sizes[held[2]].sum() < VARIANTS:
                    break
                else:
                    cut = int(np.searchsorted(held[0], held[0][-1]))  # the last group may go on
                    if cut == 0:
                        divided = held[0][0]
                        continue
                some, held = [c[:cut] for c in held], [c[cut:] for c in held]
                if some[0][0] == divided:
                    rows, starts, left = _begin(*some, known, longer)
                    yield _rows(some[1][rows], start=starts, left=left)
                else:
                    yield _rows(*_links(*some, known))
        if held is not None and len(held[0]):
            yield _rows(*_links(*held, known))

    return groups.repartition("start").sortWithinPartitions("start").select(
        "start", "fingerprint", "left").mapInArrow(meet, _SCHEMA)


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links between the different values of the long column ``fingerprint``.

    Returns ``fingerprint`` and ``other``.  Two of them are linked, directly or through others,
    if a chain of pairs within ``RADIUS`` bits joins them.
    """
    known = leading_bits(fingerprints.count())

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            rows, starts, left = _begin(np.zeros_like(values), values,
                                        np.full(len(values), RADIUS // 2, np.int8), 0, known)
            yield _rows(values[rows], start=starts, left=left)

    groups = fingerprints.select("fingerprint").mapInArrow(begin, _SCHEMA)
    links = None
    while True:
        met = cut_lineage(_meet(groups, known), "simhash-links")
        found = met.where("other is not null").select("fingerprint", "other")
        links = found if links is None else links.unionAll(found)
        groups = met.where("start is not null")
        if groups.isEmpty():
            return _fewer(links)
        known = min(64, known + MORE_BITS)


def _fewer(links: DataFrame) -> DataFrame:
    """Links that join the same fingerprints.

    In a dense group each fingerprint has links to many small ones.  It keeps the one to the
    smallest, and the others are linked to that one, which leaves few different links.
    """
    smallest = F.min("other").over(Window.partitionBy("fingerprint"))
    stars = cut_lineage(links.select("fingerprint", "other", smallest.alias("first")), "simhash-stars")
    return stars.select("fingerprint", F.col("first").alias("other")).unionAll(
        stars.where("other <> first").select("other", "first")).distinct()


def find_similar(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest key that links reach, itself included; null keys count
    only where there is no other.  Texts that are null, empty or blank have fingerprint 0
    and are linked like any other.  Rows with one key are documents of their own.  Other
    columns are ignored; an empty table gives an empty result.
    """
    named = cut_lineage(documents.select(F.col(key).alias("key"), fingerprint_of(F.col(text))
                                         .alias("fingerprint")), "simhash")
    different = cut_lineage(named.groupBy("fingerprint").agg(F.min("key").alias("key")),
                            "fingerprints")
    roots = connected_components(near_fingerprints(different), "fingerprint", "other")
    rooted = different.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
                            ).withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("key").alias("component_id"))
    groups = cut_lineage(rooted.join(smallest, "root").select("fingerprint", "component_id"),
                         "simhash-groups")
    return named.join(groups, "fingerprint").select(
        F.col("key").alias(key), "fingerprint", "component_id")


def group_similar_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """The fingerprint (as hex digits) and the group of near duplicates of every document."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet")
    return find_similar(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")
