"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed from left to right into phrases: each is the shortest run of words
that is not yet in the text's own dictionary, and joins it.  Texts that a compressor
could code with each other's dictionary share phrases, so the overlap of two phrase
sets tells their likeness.  A fingerprint keeps the smallest hash of the set in each of
``BINS`` equal parts of the hash range; equal bins of two fingerprints estimate the
overlap.

Words are separated by blanks.  In scripts that write none between words, each character
counts as a word.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.words import mix, text_slices, word_hashes
from coursepulse.session import cut_lineage

#: Parts of the hash range; the estimate's error is about 0.5 / sqrt(BINS).
BINS = 128
#: The value of a bin without phrases.
EMPTY = 0xFFFF

#: Characters of scripts without blanks between words.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"

_RESULT = [("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
           ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
           ("near_next", pa.float64())]
_EDGE = [("part", pa.int32()), ("first_text", pa.string()), ("last_text", pa.string())]

_MASK = (1 << 61) - 1


def phrase_hashes(words: list[int]) -> set[int]:
    """Hashes of the Lempel-Ziv phrases of a row of word hashes."""
    phrases: set[int] = set()
    phrase = 0
    for word in words:
        phrase = (phrase * 1_000_003 + word) & _MASK
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = 0
    return phrases


def signatures(texts: pa.Array) -> np.ndarray:
    """One row of ``BINS`` numbers per text; a text without words has empty bins only."""
    hashes, offsets = word_hashes(pc.replace_substring_regex(texts, UNSPACED, r" \0 "))
    words = (hashes >> np.uint64(3)).tolist()
    out = np.full((len(texts), BINS), EMPTY, np.uint16)
    for i, (first, end) in enumerate(zip(offsets, offsets[1:])):
        if end > first:
            phrases = phrase_hashes(words[first:end])
            spread = mix(np.fromiter(phrases, np.uint64, len(phrases)))
            values = np.minimum(spread >> np.uint64(48), np.uint64(EMPTY - 1)).astype(np.uint16)
            np.minimum.at(out[i], (spread % np.uint64(BINS)).astype(np.int64), values)
    return out


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either side fills; 1 if neither fills any."""
    filled = (left != EMPTY) | (right != EMPTY)
    equal = (left == right) & filled
    total = filled.sum(axis=1)
    return np.where(total > 0, equal.sum(axis=1) / np.maximum(total, 1), 1.0)


def encoded(signature: np.ndarray) -> list[str]:
    """Each signature as text."""
    return [base64.b64encode(row.astype("<u2").tobytes()).decode() for row in signature]


def compared_with_next(keys: list, texts: list[str]) -> dict[str, list]:
    """All results for each text but the last, whose neighbour is not known yet."""
    edited = [text[:len(text) - len(text) // 2] + after[:len(text) // 2]
              for text, after in zip(texts, texts[1:])]
    own, changed = signatures(pa.array(texts)), signatures(pa.array(edited, pa.string()))
    return {
        "key": keys[:-1], "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": encoded(own[:-1]), "edited_fingerprint": encoded(changed),
        "near_edited": likeness(own[:-1], changed).tolist(),
        "near_next": likeness(own[:-1], own[1:]).tolist()}


def compare_neighbours(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every document, and the same document with its second half replaced by
    the beginning of the next one in order of ``key`` (after the last: the first).

    Columns: the key, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness, 0 to 1, to the
    edited and to the next text).  A null text is empty; two texts without words are
    alike.  Null keys come first; rows with one key are documents of their own.  Other
    columns are ignored.  An empty table gives an empty result.

    The texts are range-partitioned once.  Each task compares the neighbours that it
    holds and hands on its first and last text, which are compared afterwards.
    """
    kind = documents.schema[key].dataType.simpleString()
    columns = (f"key {kind}, n_chars long, edited_sha256 string, fingerprint string,"
               " edited_fingerprint string, near_edited double, near_next double")

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, schema = TaskContext.get().partitionId(), None
        keys, texts, first = [], [], None
        for batch in batches:
            schema = pa.schema([("key", batch["key"].type), *_RESULT, *_EDGE])
            for piece in text_slices(batch, "text"):
                keys += piece["key"].to_pylist()
                texts += pc.fill_null(piece["text"], "").to_pylist()
                first = texts[0] if first is None else first
                done = compared_with_next(keys, texts)
                blank = [None] * len(done["key"])
                yield pa.RecordBatch.from_pydict(
                    done | {"part": blank, "first_text": blank, "last_text": blank}, schema)
                keys, texts = keys[-1:], texts[-1:]
        if texts:
            blank = {name: [None] for name, _ in _RESULT}
            yield pa.RecordBatch.from_pydict(
                blank | {"key": keys, "part": [part], "first_text": [first], "last_text": texts},
                schema)

    walked = cut_lineage(
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key", "text")
        .mapInArrow(walk, columns + ", part int, first_text string, last_text string"),
        "neighbours")

    # One row per task that had documents: a few numbers for the driver.
    parts = [r.part for r in walked.where("part is not null").select("part").orderBy("part").collect()]
    after = documents.sparkSession.createDataFrame(
        list(zip(parts, parts[1:] + parts[:1])), "part int, next_part int")
    edges = walked.where("part is not null").select("key", "part", "first_text", "last_text")
    closed = edges.drop("first_text").join(after, "part").join(
        edges.select(F.col("part").alias("next_part"), "first_text"), "next_part")

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("key", batch["key"].type), *_RESULT])
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pydict(compared_with_next(
                    [row["key"], None], [row["last_text"], row["first_text"]]), schema)

    return (walked.where("part is null").drop("part", "first_text", "last_text")
            .unionByName(closed.select("key", "last_text", "first_text").mapInArrow(close, columns))
            .withColumnRenamed("key", key))


def fingerprint_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to an edit of half the text."""
    return compare_neighbours(spark.read.parquet(f"{tables_root}/documents.parquet"))
