"""Finding benchmark items in documents by greedy string tiling.

A seed is a run of ``MIN_WORDS`` words that a document and an item share.  Where an item's
shared seeds could cover enough of it, the two are tiled: running Karp-Rabin hashes find
the longest match, which is marked, then the longest of what is left without marked
words, and so on.  So every word counts once, and an item whose parts lie in another
order is still covered.  An item has leaked into a document when the tiles cover a large
share of its words.

Case does not matter.  The benchmark is sent to all tasks in blocks of bounded size, so
each block takes one pass over the documents and nothing is shuffled.  Tiling needs memory
for the words of both texts, not for their pairs of equal words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.words import RollingHash, text_slices, windows, word_hashes

#: Words of the shortest tile.  An item of fewer words must occur as a whole.
MIN_WORDS = 5
#: Share of an item's words that tiles must cover.
COVERAGE = 0.8
#: Words of the benchmark in one pass over the documents (24 bytes each in every task).
BLOCK_WORDS = 2_000_000

Tile = tuple[int, int, int]


@dataclass(frozen=True)
class Seeds:
    """The different runs of equal width in each benchmark item, ordered by hash."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    counts: np.ndarray

    def items_in(self, hashes: np.ndarray, least_words: np.ndarray) -> np.ndarray:
        """Items of which the given runs, all different, could cover ``least_words`` each."""
        low = np.searchsorted(self.hashes, hashes)
        n = np.searchsorted(self.hashes, hashes, "right") - low
        seed = np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)
        items, of = np.unique(self.items[seed], return_inverse=True)
        reach = np.bincount(of, self.counts[seed], len(items)) * self.width
        return items[reach >= least_words[items]]


@dataclass(frozen=True)
class Benchmark:
    """A block of items: their ids, lengths in words, words and seeds."""

    ids: list
    lengths: np.ndarray
    words: np.ndarray
    offsets: np.ndarray
    seeds: list[Seeds]


def index_items(ids: list, texts: list[str | None]) -> Benchmark:
    """Index the items' seeds.  Items without words match nothing."""
    words, offsets = word_hashes(pc.utf8_lower(pa.array(texts, pa.string())))
    lengths = np.diff(offsets)
    seeds = []
    for width in range(1, MIN_WORDS + 1):
        wanted = lengths == width if width < MIN_WORDS else lengths >= width
        if wanted.any():
            found, first = windows(words, offsets, width)
            item = np.repeat(np.arange(len(ids), dtype=np.int32), np.diff(first))
            found, item = found[wanted[item]], item[wanted[item]]
            order = np.lexsort((item, found))
            found, item = found[order], item[order]
            new = np.flatnonzero(np.r_[True, (np.diff(item) != 0) | (found[1:] != found[:-1])])
            counts = np.diff(np.r_[new, len(item)]).astype(np.int32)
            seeds.append(Seeds(width, found[new], item[new], counts))
    return Benchmark(ids, lengths, words, offsets, seeds)


def free_words(free: np.ndarray) -> np.ndarray:
    """How many words in a row are free from each place on."""
    places = np.arange(len(free))
    ends = np.minimum.accumulate(np.where(free, len(free), places)[::-1])[::-1]
    return ends - places


def greedy_tiles(text: np.ndarray, item: np.ndarray, width: int,
                 free: np.ndarray | None = None) -> list[Tile]:
    """Tiles (start in the text, start in the item, words) of at least ``width`` words, the
    longest first and of equal ones the first in the text, then in the item.

    Both are rows of word hashes.  Only words of the text that are ``free`` take part.
    """
    sides = (RollingHash(text), RollingHash(item))
    open_words = (np.ones(len(text), bool) if free is None else free.copy(),
                  np.ones(len(item), bool))
    tiles: list[Tile] = []

    def shared(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where free runs of this length start that both have, and their hashes."""
        starts, places = (np.flatnonzero(left >= length) for left in rows)
        in_text, in_item = sides[0].of(starts, length), sides[1].of(places, length)
        both, back = np.isin(in_text, in_item), np.isin(in_item, in_text)
        return starts[both], in_text[both], places[back], in_item[back]

    longest = min(len(text), len(item))
    while longest >= width:
        rows = tuple(free_words(side) for side in open_words)
        low, high = width - 1, min(longest, *(int(left.max()) for left in rows))
        while low < high:  # a shared run holds shared runs of every smaller length
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(shared(middle)[0]) else (low, middle - 1)
        if low < width:
            break
        starts, in_text, places, in_item = shared(low)
        mark_matches(starts.tolist(), in_text.tolist(), places.tolist(), in_item.tolist(),
                     low, open_words, tiles)
        longest = low - 1
    return tiles


def mark_matches(starts: list[int], in_text: list[int], places: list[int], in_item: list[int],
                 length: int, open_words: tuple[np.ndarray, np.ndarray],
                 tiles: list[Tile]) -> None:
    """Tile all matches of one length that do not overlap, and close their words.

    All runs were free before and all tiles are equally long, so a run is still free if its
    two ends are.
    """
    text_open, item_open = open_words
    waiting = defaultdict(list)
    for place, value in zip(reversed(places), reversed(in_item)):
        waiting[value].append(place)
    taken = 0
    for start, value in zip(starts, in_text):
        if start < taken:
            continue
        left = waiting[value]
        while left and not (item_open[left[-1]] and item_open[left[-1] + length - 1]):
            left.pop()
        if left:
            place = left.pop()
            tiles.append((start, place, length))
            taken = start + length
            text_open[start:taken] = False
            item_open[place:place + length] = False


def find_items(texts: pa.Array, benchmark: Benchmark,
               coverage: float) -> list[tuple[int, int, list[Tile]]]:
    """(text, item, tiles) wherever the tiles cover at least ``coverage`` of the item."""
    words, offsets = word_hashes(pc.utf8_lower(texts))
    wanted = coverage * benchmark.lengths - 1e-9
    out = []
    for seeds in benchmark.seeds:
        found, first = windows(words, offsets, seeds.width)
        near = np.minimum(np.searchsorted(seeds.hashes, found), len(seeds.hashes) - 1)
        hits = np.flatnonzero(seeds.hashes[near] == found)
        cuts = np.searchsorted(hits, first)
        for text in np.flatnonzero(np.diff(cuts)).tolist():
            hit = hits[cuts[text]:cuts[text + 1]]
            for item in seeds.items_in(np.unique(found[hit]), wanted).tolist():
                own = benchmark.words[benchmark.offsets[item]:benchmark.offsets[item + 1]]
                runs, _ = windows(own, np.array([0, len(own)]), seeds.width)
                starts = hit[np.isin(found[hit], runs)] - first[text]
                # Only words in shared seeds can match; the word after each row of them parts it.
                inside = np.unique(starts[:, None] + np.arange(seeds.width))
                kept = np.union1d(inside, inside + 1)
                kept = kept[kept < offsets[text + 1] - offsets[text]]
                tiles = [(int(kept[start]), place, n) for start, place, n in greedy_tiles(
                    words[offsets[text] + kept], own, seeds.width, np.isin(kept, inside))]
                if sum(n for *_, n in tiles) >= wanted[item]:
                    out.append((text, item, tiles))
    return out


def benchmark_blocks(benchmark: DataFrame, item: str = "item_id",
                     text: str = "text") -> Iterator[Benchmark]:
    """The benchmark in indexed blocks of about ``BLOCK_WORDS`` words each."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).alias("item"), F.col(text).alias("text")
                                ).toLocalIterator():
        ids.append(row["item"])
        texts.append(row["text"])
        size += len((row["text"] or "").split())
        if size >= BLOCK_WORDS:
            yield index_items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield index_items(ids, texts)


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
               text: str = "text", item: str = "item_id",
               coverage: float = COVERAGE) -> DataFrame:
    """One row per document and item that leaked into it.

    Columns: the document's key, the item's id, ``words`` (of the item), ``covered``
    (how many of them the tiles cover) and ``tiles``.  Null and empty texts have no
    leaks; repeated rows are documents and items of their own; other columns are
    ignored.  Without documents or items the result is empty.
    """
    named = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    types = [named.schema["key"].dataType.simpleString(),
             benchmark.schema[item].dataType.simpleString()]
    schema = (f"key {types[0]}, item {types[1]}, words long, covered long,"
              " tiles array<struct<start:long,place:long,words:long>>")

    def leaks(block: Benchmark) -> DataFrame:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = shared.value
            ids = pa.array(index.ids)
            for batch in batches:
                for part in text_slices(batch, "text"):
                    found = find_items(part["text"], index, coverage)
                    items = pa.array([i for _, i, _ in found], pa.int64())
                    yield pa.RecordBatch.from_arrays([
                        part["key"].take(pa.array([t for t, _, _ in found], pa.int64())),
                        ids.take(items), pa.array(index.lengths).take(items),
                        pa.array([sum(t[2] for t in tiles) for *_, tiles in found], pa.int64()),
                        pa.array([[dict(zip(("start", "place", "words"), t)) for t in tiles]
                                  for *_, tiles in found],
                                 pa.list_(pa.struct([(n, pa.int64()) for n in
                                                     ("start", "place", "words")])))],
                        ["key", "item", "words", "covered", "tiles"])

        return named.mapInArrow(search, schema)

    parts = [leaks(block) for block in benchmark_blocks(benchmark, item, text)]
    found = (reduce(DataFrame.unionAll, parts) if parts
             else documents.sparkSession.createDataFrame([], schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def without_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text",
                  coverage: float = COVERAGE, least_words: int = 1) -> DataFrame:
    """The documents into which no item leaked, with their columns as they are.

    Items of fewer than ``least_words`` words, which may occur by chance, drop no document.
    """
    def clean(block: Benchmark) -> Callable:
        shared = documents.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf("boolean")
        def is_clean(texts: pa.Array) -> pa.Array:
            out = np.ones(len(texts), bool)
            first = 0
            for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                found = find_items(part["text"], shared.value, coverage)
                out[[first + t for t, item, _ in found
                     if shared.value.lengths[item] >= least_words]] = False
                first += part.num_rows
            return pa.array(out)

        return is_clean

    for block in benchmark_blocks(benchmark):
        documents = documents.where(clean(block)(F.col(text)))
    return documents


def leaked_benchmark_items(spark: SparkSession, tables_root: str) -> DataFrame:
    """All documents that hold a benchmark item, with the share of its words they hold."""
    documents, benchmark = (spark.read.parquet(f"{tables_root}/{name}.parquet")
                            for name in ("documents", "benchmark"))
    return find_leaks(documents, benchmark).select(
        "doc_id", "item_id", "words", "covered",
        (F.col("covered") / F.col("words")).alias("coverage"), "tiles")
