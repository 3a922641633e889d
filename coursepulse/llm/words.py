"""Words of whole texts as 64-bit hashes, computed on Arrow buffers.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z.  Equal words have equal hashes in
every process, and different words have different ones except with a chance of
about 2**-64 for each pair.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once, which bounds the memory of the hashing arrays.
SEGMENT_BYTES = 1 << 20
#: Bytes of text in one slice of a record batch, unless one text is longer.
SLICE_BYTES = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLANKS = np.zeros(256, bool)
_BLANKS[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each unsigned 64-bit value over the whole result."""
    values = values.copy()
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_VALUES[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]


_remembered: dict[Any, Any] = {}


def remembered(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` gives, kept for the next tasks of this Python worker.

    A worker serves the tasks of several operators, so it keeps one thing at a time: what
    one operator has remembered makes room for the next.
    """
    if key not in _remembered:
        forget()
        _remembered[key] = make()
    return _remembered[key]


def forget() -> None:
    """Make room for a task that needs nothing of what this Python worker remembers."""
    _remembered.clear()
    release_memory()


def release_memory() -> None:
    """Give back memory that no array needs any more; waiting Python workers would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, column: str,
                slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``slice_bytes`` of text, or one row."""
    lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(lengths, dtype=np.int64) // slice_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)
    release_memory()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each begins (one offset more
    than texts).  A null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's first n powers modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    both = []
    for factor in (_BASE, inverse):
        steps = np.full(n, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


class RollingHash:
    """Karp-Rabin hashes of all runs in a row of word hashes, each in constant time."""

    def __init__(self, words: np.ndarray) -> None:
        power, self._inverse = _powers(len(words) + 1)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * power[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        """The hashes of the runs of ``length`` words that begin at ``starts``."""
        return (self._sums[starts + length] - self._sums[starts]) * self._inverse[starts]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one offset more than texts)."""
    data, offsets = utf8_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = ~_BLANKS[data]
    first = letters.copy()
    first[1:] &= ~letters[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = letters[begins]
    last = letters.copy()
    last[:-1] &= ~letters[1:]
    ends = offsets[1:][offsets[1:] > 0] - 1
    last[ends] = letters[ends]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1

    hashes = np.empty(len(starts), np.uint64)
    power = inverse = np.zeros(0, np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        until = max(done + 1, int(np.searchsorted(stops, begin + SEGMENT_BYTES, "right")))
        span = int(stops[until - 1] - begin)
        if span > len(power):
            power, inverse = _powers(span)
        sums = np.zeros(span + 1, np.uint64)
        np.cumsum(_VALUES[data[begin:begin + span]] * power[:span], out=sums[1:])
        s, e = starts[done:until] - begin, stops[done:until] - begin
        hashes[done:until] = (sums[e] - sums[s]) * inverse[s]
        done = until
    return mix(hashes), np.searchsorted(starts, offsets)


def windows(hashes: np.ndarray, offsets: np.ndarray,
            width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``width`` words that lies inside one text.

    Returns the hashes in order and each text's first one.  A text of fewer words
    has none.
    """
    n = len(hashes) - width + 1
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    if n <= 0 or not counts.any():
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    joined = hashes[:n].copy()
    for k in range(1, width):
        joined *= _BASE
        joined += hashes[k:k + n]
    text = np.repeat(np.arange(len(counts)), np.diff(offsets))
    inside = text[:n] == text[width - 1:]
    return mix(joined[inside]), np.concatenate([[0], np.cumsum(counts)])


def distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The different words of some texts, as written.

    Returns them, the number of each word of the texts in order, and each text's first
    word (one offset more than texts).  A null has no words.
    """
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    offsets = np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())])
    written = pc.binary_length(coded.dictionary).to_numpy() > 0
    if written.all():
        return coded.dictionary, codes, offsets
    kept = written[codes]  # blanks at either end of a text leave an empty word
    before = np.concatenate([[0], np.cumsum(kept)])
    renumbered = np.cumsum(written) - 1
    return coded.dictionary.filter(pa.array(written)), renumbered[codes[kept]], before[offsets]
