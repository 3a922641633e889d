"""Token ids of a corpus in Huffman-coded files.

The code is canonical and its words have a bounded length, so the code lengths, made
from the ids' counts over the whole corpus, are all that a reader needs.  Documents
follow each other in order of their key.  The files hold blocks that can be decoded
alone: each has its first document, the number of ids of each document, the coded
bits, and the bit offset of every ``CHECKPOINT``-th id, from which a table of all
``MAX_BITS`` bit patterns decodes all stretches at once.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coursepulse.functions.joins import broadcast_if_bounded
from coursepulse.llm.words import SLICE_BYTES, distinct_words, remembered, text_slices
from coursepulse.operators.running import running_totals
from coursepulse.session import cut_lineage, scratch_path, temporary_tables

#: Tokenizer file below the tokenizer folder, and the id that ends every document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: Longest code word.  2**MAX_BITS must not be less than the number of different ids.
MAX_BITS = 20
#: Ids between two checkpoints, and about as many ids as a block holds.
CHECKPOINT, BLOCK_IDS = 256, 1 << 18
#: Words whose ids each Python worker remembers, in about 250 bytes each.
MEMORY_WORDS = 1_500_000
#: Bytes of text encoded at once for each remembered word, up to the usual slice.
WORD_BYTES = 5

#: Letters that stay letters, one for one, in the tokenizer's lower case and normal form.
_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_LETTERS = re.compile(f"{_LETTER}+")

#: A word that ends in ASCII punctuation without apostrophes, right after such a letter.
_PUNCTUATED = rf"(?s)^(?P<core>.*{_LETTER})(?P<rest>[!-&(-/:-@\[-`{{-~]+)$"


class WordEncoder:
    """The tokenizer's ids of words between blanks, each encoded once.

    Blanks always part tokens, so a text's ids are those of its words in a row.  The
    same holds between a letter and ASCII punctuation at a word's end, apostrophes
    aside, which leaves fewer different words.  A word that holds a special token's name
    is encoded as a whole, since the tokenizer finds the name first.
    """

    def __init__(self, path: str, memory_words: int):
        self.memory_words = memory_words
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(names.values()) + 1, bool)
        self.ends_word[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.rows: dict[str, int] = {"": 0}
        self.sizes, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the words in a row, and their number per word."""
        split = pc.extract_regex(words, _PUNCTUATED)
        core = pc.coalesce(pc.struct_field(split, "core"), words)
        rest = pc.fill_null(pc.struct_field(split, "rest"), "")
        for name in self.special:
            whole = pc.match_substring(words, name)
            core = pc.if_else(whole, words, core)
            rest = pc.if_else(whole, pa.scalar("", rest.type), rest)
        parts = pa.concat_arrays([core, rest]).dictionary_encode()
        names = parts.dictionary.to_pylist()
        if len(self.rows) > self.memory_words:
            self._forget()
        plain, other = [], []
        known = list(map(self.rows.get, names))
        for name, row in zip(names, known):
            if row is None:
                (plain if _LETTERS.fullmatch(name) else other).append(name)
        self.rows.update(zip(plain + other, range(len(self.rows), len(self.rows) + len(names))))
        sizes, ids = [self.sizes], [self.ids]
        for first in range(0, len(plain), 1000):
            # A word of letters is one run of pieces, so the ends of words part a long text.
            text = " ".join(plain[first:first + 1000])
            ids.append(np.array(self.tokenizer.encode(text, add_special_tokens=False).ids,
                                np.uint32))
            ends = np.flatnonzero(self.ends_word[ids[-1]])
            sizes.append(np.diff(ends, prepend=-1))
        for first in range(0, len(other), 1000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                other[first:first + 1000], add_special_tokens=False)]
            sizes.append(np.array([len(i) for i in found], np.int64))
            ids.append(np.array([i for of in found for i in of], np.uint32))
        self.sizes, self.ids = np.concatenate(sizes), np.concatenate(ids)

        row = np.array([self.rows[name] if row is None else row
                        for name, row in zip(names, known)], np.int64)[parts.indices.to_numpy()]
        row = row.reshape(2, -1).T.ravel()
        lengths = self.sizes[row]
        return (gather(self.ids, (np.cumsum(self.sizes) - self.sizes)[row], lengths),
                lengths.reshape(-1, 2).sum(axis=1))


def word_encoder(path: str, memory_words: int = MEMORY_WORDS) -> WordEncoder:
    """The encoder at ``path``, with the words that this Python worker has met."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    return remembered(("word encoder", path, memory_words), lambda: WordEncoder(path, memory_words))


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs ``values[start:start + length]`` in a row."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


def text_ids(encoder: WordEncoder, texts: pa.Array,
             end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids of the texts, each text's followed by ``end_id``, and their number per text."""
    words, codes, offsets = distinct_words(texts)
    flat, sizes = encoder.encode(words)
    flat, sizes = np.append(flat, np.uint32(end_id)), np.append(sizes, 1)
    with_ends = np.insert(codes, offsets[1:], len(words)).astype(np.int64)
    per_word = sizes[with_ends]
    starts = np.cumsum(sizes) - sizes
    before = np.concatenate([[0], np.cumsum(per_word)])
    return (gather(flat, starts[with_ends], per_word),
            np.diff(before[offsets + np.arange(len(offsets))]))


def code_lengths(counts: dict[int, int], max_bits: int = MAX_BITS) -> dict[int, int]:
    """Lengths of an optimal prefix code for the ids, none above ``max_bits``.

    Counts are halved until the plain Huffman code is short enough; ties go by id.
    """
    if len(counts) < 2:
        return dict.fromkeys(counts, 1)
    if len(counts) > 1 << max_bits:
        raise ValueError(f"{len(counts)} ids do not fit into codes of {max_bits} bits")
    weights = dict(counts)
    while True:
        heap = [(n, i, i) for i, n in weights.items()]
        heapq.heapify(heap)
        parents: dict[int, int] = {}
        node = max(weights) + 1
        while len(heap) > 1:
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            parents[left] = parents[right] = node
            heapq.heappush(heap, (a + b, node, node))
            node += 1
        depth = {node - 1: 0}
        for inner in range(node - 2, max(weights), -1):
            depth[inner] = depth[parents[inner]] + 1
        lengths = {i: depth[parents[i]] + 1 for i in weights}
        if max(lengths.values()) <= max_bits:
            return lengths
        weights = {i: (n + 1) // 2 for i, n in weights.items()}


class Codebook:
    """The canonical code of given lengths: shorter codes first, equal ones by id."""

    def __init__(self, lengths: dict[int, int]):
        order = sorted(lengths, key=lambda i: (lengths[i], i))
        self.ids = np.array(order, np.uint32)
        self.sizes = np.array([lengths[i] for i in order], np.int64)
        self.max_bits = int(self.sizes.max(initial=1))
        room = 1 << (self.max_bits - self.sizes)
        firsts = np.cumsum(room) - room  # the code words, filled up to max_bits
        self.words = (firsts >> (self.max_bits - self.sizes)).astype(np.uint64)
        self.rank = np.zeros(int(self.ids.max(initial=0)) + 1, np.int64)
        self.rank[self.ids] = np.arange(len(order))
        self.table = np.zeros(1 << self.max_bits, np.int64)
        self.table[:int(room.sum())] = np.repeat(np.arange(len(order)), room)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The ids' bits, filled up to 32-bit words, and the checkpoints' bit offsets."""
        rank = self.rank[ids]
        sizes = self.sizes[rank]
        ends = np.cumsum(sizes)
        starts = ends - sizes
        total = int(ends[-1]) if len(ends) else 0
        # A code word touches two 32-bit words at most; bits never overlap, so sums join them.
        cell = starts >> 5
        shifted = self.words[rank] << (64 - sizes - (starts & 31)).astype(np.uint64)
        out = np.zeros((total >> 5) + 2, np.uint64)
        if len(ids):
            first = np.flatnonzero(np.diff(cell, prepend=-1))
            joined = np.add.reduceat(shifted, first)
            out[cell[first]] += joined >> np.uint64(32)
            out[cell[first] + 1] += joined & np.uint64(0xFFFFFFFF)
        return out.astype(">u4").tobytes(), starts[::CHECKPOINT]

    def decode(self, bits: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The first ``n`` ids, one id of every stretch between checkpoints at a time."""
        cells = np.concatenate([np.frombuffer(bits, ">u4").astype(np.uint64), [np.uint64(0)]])
        at = checkpoints.astype(np.int64)
        out = np.zeros((CHECKPOINT, len(at)), np.uint32)
        for step in range(CHECKPOINT if len(at) else 0):
            cell = np.minimum(at >> 5, len(cells) - 2)
            window = (cells[cell] << np.uint64(32)) | cells[cell + 1]
            pattern = (window >> (64 - self.max_bits - (at & 31)).astype(np.uint64)) & np.uint64(
                (1 << self.max_bits) - 1)
            rank = self.table[pattern.astype(np.int64)]
            out[step] = self.ids[rank]
            at = at + self.sizes[rank]
        return out.T.reshape(-1)[:n]


def binary_runs(ids: np.ndarray, sizes: np.ndarray, width: int = 4) -> pa.Array:
    """One binary value per run of ids, little-endian, ``width`` bytes each."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64) * width
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(sizes),
        [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype(f"<u{width}"))]).cast(pa.binary())


def stored_ids(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of all documents of a batch in a row, in the width that they are stored in."""
    if not batch.num_rows:
        return np.zeros(0, np.uint32)
    data = batch["ids"].cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    first, end = int(offsets[0]), int(offsets[-1])
    n = pc.sum(batch["n_tokens"]).as_py()
    return np.frombuffer(data.buffers()[2], f"<u{(end - first) // n}", n, first)


def encode_documents(documents: DataFrame, tokenizer: str, end_id: int = END_ID,
                     memory_words: int = MEMORY_WORDS) -> DataFrame:
    """``key`` and ``text`` to ``key``, ``n_tokens`` and ``ids``.

    The ids are little-endian, in 16 bits each if the whole vocabulary fits, else in 32.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, memory_words)
        width = 2 if max(len(encoder.ends_word) - 1, end_id) < 1 << 16 else 4
        for batch in batches:
            for part in text_slices(batch, "text", min(SLICE_BYTES, memory_words * WORD_BYTES)):
                ids, sizes = text_ids(encoder, part["text"], end_id)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.array(sizes), binary_runs(ids, sizes, width)],
                    ["key", "n_tokens", "ids"])

    kind = documents.schema["key"].dataType.simpleString()
    return documents.select("key", "text").mapInArrow(
        encode, f"key {kind}, n_tokens long, ids binary")


def count_ids(encoded: DataFrame) -> dict[int, int]:
    """How often each id occurs; as many numbers as the vocabulary has ids at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(stored_ids(batch), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = encoded.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(
        F.sum("n").alias("n")).collect()
    return {r["id"]: r["n"] for r in rows}


def write_token_files(documents: DataFrame, path: str, tokenizer: str, key: str = "doc_id",
                      text: str = "text", end_id: int = END_ID,
                      memory_words: int = MEMORY_WORDS) -> None:
    """Write the ids of all texts below ``path``: ``codebook`` and ``blocks``.

    With fewer ``memory_words`` each Python worker needs less memory and more time.

    Documents lie in ascending order of ``key``, nulls first; rows with one key are
    documents of their own in an order that reruns keep.  A null text is empty and has
    the end id only.  Other columns are ignored.  An empty table has no blocks.
    """
    with temporary_tables(documents.sparkSession):
        _write_token_files(documents.select(F.col(key).alias("key"), F.col(text).alias("text")), path,
                           tokenizer, end_id, memory_words)


def _write_token_files(named: DataFrame, path: str, tokenizer: str, end_id: int,
                       memory_words: int) -> None:
    spark = named.sparkSession
    encoded = cut_lineage(encode_documents(named, tokenizer, end_id, memory_words), "token-ids")
    lengths = code_lengths(count_ids(encoded))
    spark.createDataFrame(sorted(lengths.items()), "id long, bits int").write.parquet(
        f"{path}/codebook")

    shared = spark.sparkContext.broadcast(lengths)  # at most one entry per id of the vocabulary
    kind = encoded.schema["key"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(shared.value)
        number = TaskContext.get().partitionId() << 33  # partitions ascend with the key
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_IDS)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(sizes)]):
                some = batch.slice(first, end - first)
                ids = stored_ids(some)
                bits, checkpoints = book.encode(ids)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.array([len(ids)]),
                     pa.array([some["key"].to_pylist()], pa.list_(some["key"].type)),
                     pa.array([some["n_tokens"].to_pylist()], pa.list_(pa.int64())),
                     pa.array([checkpoints.tolist()], pa.list_(pa.int64())),
                     pa.array([bits], pa.binary())],
                    ["block", "n_ids", "keys", "sizes", "checkpoints", "bits"])
                number += 1

    encoded.repartitionByRange("key").sortWithinPartitions("key", "ids").mapInArrow(
        pack, f"block long, n_ids long, keys array<{kind}>, sizes array<long>,"
              " checkpoints array<long>, bits binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files below ``path``: per document its ``key``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids`` (little-endian, 32 bits each)."""
    lengths = {r["id"]: r.bits for r in spark.read.parquet(f"{path}/codebook").collect()}
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    starts = running_totals(blocks.select("block", "n_ids"), [], ["block"],
                            {"start": F.col("n_ids")}).select("block", "start")
    kind = blocks.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        book = Codebook(shared.value)
        for batch in batches:
            for i in range(batch.num_rows):
                sizes = batch["sizes"][i].values.to_numpy()
                ids = book.decode(batch["bits"][i].as_py(),
                                  batch["checkpoints"][i].values.to_numpy(), int(sizes.sum()))
                ends = np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch["keys"][i].values, pa.array(batch["start"][i].as_py() + ends - sizes),
                     pa.array(sizes), binary_runs(ids, sizes)],
                    ["key", "start", "n_tokens", "ids"])

    # Two numbers per block; sorting the blocks to join them would move all coded bits.
    return blocks.join(broadcast_if_bounded(starts), "block").select("start", "keys", "sizes", "checkpoints", "bits"
                                               ).mapInArrow(
        unpack, f"key {kind}, start long, n_tokens long, ids binary")


def tokenized_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Write the token ids of all documents, then read back each document's place and checksum."""
    path = scratch_path(spark, "token-files")
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    write_token_files(documents, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
