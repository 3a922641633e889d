"""Language identification by word pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.  A word
can be cut into pieces in many ways; its probability in a language is the sum over all
of them, which a forward pass over the word's bytes gives.  A text's languages are
compared by the product over its words.

Training counts the words of each language over all labelled rows, then fits the piece
probabilities to those counts by expectation maximisation: forward and backward passes
share each word's count among the pieces of all its segmentations.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.llm.words import distinct_words, forget, remembered, text_slices
from coursepulse.session import cut_lineage

#: File of the vocabulary below the tokenizer folder: one base64 piece and its rank per line.
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Share of the probability that all pieces have alike, so that no word is impossible.
FLOOR = 1e-3
#: Passes of expectation maximisation.
ROUNDS = 2
#: Bytes of text whose words are counted or scored together, and of words whose segmentations
#: are summed together.
SLICE_BYTES, LATTICE_BYTES = 8 << 20, 1 << 19
#: The prediction for a text without letters.
UNDETERMINED = "und"

_LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
_BASE, _SPREAD, _BITS = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15), np.uint64(42)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the pieces in ascending order, a bitmap that rules most others out, and the
    longest piece's length in bytes."""

    hashes: np.ndarray
    known: np.ndarray
    longest: int

    def __len__(self) -> int:
        return len(self.hashes)


def load_vocabulary(path: str) -> Vocabulary:
    """All pieces of the file, and all single bytes."""
    return remembered(("vocabulary", path), lambda: _read_vocabulary(path))


def _read_vocabulary(path: str) -> Vocabulary:
    with open(path, "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file if line.strip()}
    pieces |= {bytes([b]) for b in range(256)}
    hashes = []
    for piece in pieces:
        value = 0
        for byte in piece:
            value = (value * int(_BASE) + byte + 1) % (1 << 64)
        hashes.append(value)
    ordered = np.unique(np.array(hashes, np.uint64))
    known = np.zeros(1 << 22, bool)
    known[(ordered * _SPREAD) >> _BITS] = True
    return Vocabulary(ordered, known, max(map(len, pieces)))


def word_units(words: list[str]) -> list[list[bytes]]:
    """The letter runs of each word in lower case with a leading space."""
    return [[b" " + letters.encode("utf-8", "surrogatepass") for letters in _LETTERS.findall(word.lower())]
            for word in words]


def alike(units: pa.Array) -> Iterator[np.ndarray]:
    """Numbers of the units, the longest first, in groups of about ``LATTICE_BYTES`` bytes."""
    lengths = pc.binary_length(units).to_numpy()
    order = np.argsort(-lengths, kind="stable")
    first = 0
    while first < len(order):
        end = first + max(1, LATTICE_BYTES // int(lengths[order[first]]))
        yield order[first:end]
        first = end


def lattice(units: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, list]:
    """Where the vocabulary's pieces lie in each unit; the longest unit must come first.

    Returns the units' lengths and steps (end, length, units, pieces) in order of end.
    """
    data = units.cast(pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset:data.offset + len(data) + 1]
    lengths = np.diff(offsets)
    raw, width = np.frombuffer(data.buffers()[2], np.uint8), int(lengths[0])
    inside = np.arange(width) < lengths[:, None]
    letters = np.zeros(inside.shape, np.uint64)
    letters[inside] = raw[offsets[0]:offsets[-1]]
    letters += np.uint64(1)

    steps = []
    hashes = np.zeros(inside.shape, np.uint64)
    for length in range(1, min(width, vocabulary.longest) + 1):
        n = int(np.searchsorted(-lengths, -length, "right"))
        hashes = hashes[:n, :width - length + 1] * _BASE + letters[:n, length - 1:]
        maybe = vocabulary.known[(hashes * _SPREAD) >> _BITS] & inside[:n, length - 1:]
        rows, at = np.nonzero(maybe)
        found = hashes[rows, at]
        piece = np.minimum(np.searchsorted(vocabulary.hashes, found), len(vocabulary) - 1)
        real = vocabulary.hashes[piece] == found
        rows, at, piece = rows[real], at[real], piece[real]
        order = np.argsort(at, kind="stable")
        rows, at, piece = rows[order], at[order], piece[order]
        cuts = np.flatnonzero(np.diff(at, prepend=-1, append=-1))
        steps += [(int(at[a]) + length, length, rows[a:b], piece[a:b]) for a, b in zip(cuts, cuts[1:])]
    return lengths, sorted(steps, key=lambda s: s[:2])


class Plain:
    """Probabilities as they are."""

    zero, one, add, times, by, log = 0.0, 1.0, np.add, np.multiply, np.divide, np.log
    of = value = np.asarray


class Logs:
    """Probabilities as logarithms, which takes longer but never becomes too small."""

    zero, one, add, times, by, of, value = -np.inf, 0.0, np.logaddexp, np.add, np.subtract, np.log, np.exp
    log = np.asarray


def numbers(lengths: np.ndarray) -> type[Plain] | type[Logs]:
    """How to count with units of these lengths.  A piece has a chance above 1e-8."""
    return Plain if lengths[0] <= 36 else Logs


def forward(lengths: np.ndarray, steps: list, chances: np.ndarray,
            kind: type[Plain] | type[Logs]) -> np.ndarray:
    """Probability of every beginning of each unit per language, over all segmentations."""
    reached = np.full((lengths[0] + 1, len(lengths), chances.shape[1]), kind.zero)
    reached[0] = kind.one
    for end, length, rows, pieces in steps:
        reached[end, rows] = kind.add(reached[end, rows],
                                      kind.times(reached[end - length, rows], chances[pieces]))
    return reached


def expected_pieces(units: pa.Array, counts: np.ndarray, vocabulary: Vocabulary,
                    chances: np.ndarray) -> np.ndarray:
    """How often each piece is used in the units, given ``counts`` of them in one language."""
    used = np.zeros(len(vocabulary))
    for some in alike(units):
        lengths, steps = lattice(units.take(pa.array(some)), vocabulary)
        kind = numbers(lengths)
        each = kind.of(chances)
        reached = forward(lengths, steps, each[:, None], kind)[:, :, 0]
        left = np.full_like(reached, kind.zero)
        whole = lengths, np.arange(len(lengths))
        left[whole] = kind.by(kind.of(counts[some]), reached[whole])
        for end, length, rows, pieces in reversed(steps):
            passing = kind.times(left[end, rows], each[pieces])
            used += np.bincount(pieces, kind.value(kind.times(passing, reached[end - length, rows])),
                                len(vocabulary))
            left[end - length, rows] = kind.add(left[end - length, rows], passing)
    return used


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities (pieces by languages) over the vocabulary at ``path``."""

    path: str
    languages: tuple[str, ...]
    chances: np.ndarray


def _labelled_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        for part in text_slices(batch, "text", SLICE_BYTES):
            words, codes, offsets = distinct_words(part["text"])
            coded = part["lang"].dictionary_encode()
            spoken = np.repeat(coded.indices.to_numpy(), np.diff(offsets))
            n = len(coded.dictionary)
            counts = np.bincount(codes * n + spoken, minlength=len(words) * n).reshape(-1, n)
            units = word_units(words.to_pylist())
            sizes = np.array([len(u) for u in units], np.int64)
            flat = pa.array([u for of in units for u in of], pa.binary())
            word = np.repeat(np.arange(len(units)), sizes)
            for k in range(n):
                of = counts[word, k]
                said = np.flatnonzero(of)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(coded.dictionary[k], len(said)), flat.take(pa.array(said)),
                     pa.array(of[said])], ["lang", "unit", "n"])


def train(labelled: DataFrame, vocabulary_folder: str | None = None,
          rounds: int = ROUNDS) -> LanguageModel:
    """Fit piece probabilities per value of ``lang`` to all of ``text``.

    Rows without a text or a language teach nothing.  Without any words the model
    has no languages.  Only piece counts per language reach the driver.
    """
    path = os.path.join(vocabulary_folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = labelled.where("text is not null and lang is not null").select("lang", "text")
    words = cut_lineage(
        rows.mapInArrow(_labelled_words, "lang string, unit binary, n long")
        .groupBy("lang", "unit").agg(F.sum("n").alias("n")), "language-words")
    languages = tuple(sorted(r.lang for r in words.select("lang").distinct().collect()))
    size = len(load_vocabulary(path))
    chances = np.full((size, len(languages)), 1 / size)

    for _ in range(rounds if languages else 0):
        current = chances

        def use(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary = load_vocabulary(path)
            used = np.zeros((len(vocabulary), len(languages)))
            for batch in batches:
                names = batch["lang"].dictionary_encode()
                for i, name in enumerate(names.dictionary.to_pylist()):
                    of = batch.filter(pa.array(names.indices.to_numpy() == i))
                    k = languages.index(name)
                    used[:, k] += expected_pieces(of["unit"], of["n"].to_numpy(), vocabulary,
                                                  current[:, k])
            piece, k = np.nonzero(used)
            yield pa.RecordBatch.from_arrays(
                [pa.array(piece), pa.array(k), pa.array(used[piece, k])], ["piece", "k", "n"])

        totals = (words.mapInArrow(use, "piece long, k long, n double")
                  .groupBy("piece", "k").agg(F.sum("n").alias("n")).toPandas())
        used = np.zeros_like(chances)
        used[totals["piece"], totals["k"]] = totals["n"]
        chances = (1 - FLOOR) * used / used.sum(axis=0) + FLOOR / size
    return LanguageModel(path, languages, chances)


def predict(model: LanguageModel, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its posterior probability for each text, languages being equally likely."""
    words, codes, offsets = distinct_words(texts)
    units = word_units(words.to_pylist())
    sizes = np.array([len(u) for u in units], np.int64)
    each = pa.array([u for of in units for u in of], pa.binary()).dictionary_encode()
    logs = np.zeros((len(each.dictionary), len(model.languages)))
    vocabulary = load_vocabulary(model.path)
    for some in alike(each.dictionary):
        lengths, steps = lattice(each.dictionary.take(pa.array(some)), vocabulary)
        kind = numbers(lengths)
        reached = forward(lengths, steps, kind.of(model.chances), kind)
        logs[some] = kind.log(reached[lengths, np.arange(len(lengths))])

    # Sums of a text's words, by differences of running sums over words and units.
    unit_sums = np.vstack([np.zeros(logs.shape[1]), np.cumsum(logs[each.indices.to_numpy()], axis=0)])
    ends = np.concatenate([[0], np.cumsum(sizes)])
    by_word = unit_sums[ends[1:]] - unit_sums[ends[:-1]]
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    scores = np.column_stack([np.bincount(text, by_word[codes, k], len(texts))
                              for k in range(len(model.languages))] or [np.zeros((len(texts), 0))])
    spoken = np.bincount(text, sizes[codes], len(texts)) > 0
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    best = scores.argmax(axis=1)
    posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    return ([model.languages[b] if s else UNDETERMINED for b, s in zip(best, spoken)],
            np.where(spoken, posterior, 0.0))


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) of a text column.

    A text that is null or has no letter gives ``und`` and 0, and so does every text
    if the model has learned no language.  Equal texts have equal results.
    """
    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text",
                                SLICE_BYTES):
            some, how_sure = predict(model, part["text"])
            names += some
            scores.append(how_sure)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))],
            ["lang_pred", "score"])

    return predicted(text)


def held_out(key: Column) -> Column:
    """The quarter of the rows that is kept for checking: crc32 of the key mod 4 is 2."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, tables_root: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters."""
    documents = spark.read.parquet(f"{tables_root}/documents.parquet").select(
        "doc_id", "text", "lang", held_out(F.col("doc_id")).alias("held_out"))
    model = train(documents.where(~F.col("held_out")))
    return documents.select("doc_id", "held_out", language_of(model, F.col("text")).alias("out")
                            ).select("doc_id", "held_out", "out.*")
