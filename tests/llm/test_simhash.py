"""SimHash groups against a plain version that compares every pair."""

import random

import numpy as np
import pytest
import xxhash

from coursepulse.llm import simhash
from oracle import data_root


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(keys, prints):
    root = list(range(len(keys)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(keys)):
        for j in np.flatnonzero(np.bitwise_count(prints[i] ^ prints[:i]) <= simhash.RADIUS):
            root[find(i)] = find(int(j))
    smallest = {}
    for i, key in enumerate(keys):
        smallest[find(i)] = min(key, smallest.get(find(i), key))
    return [smallest[find(i)] for i in range(len(keys))]


def test_fingerprints_of_odd_texts():
    texts = [None, "", " \t\n", "one", "One TWO", "a b c d", "a b  c\td e", "É É É É é",
             "x " * 50, "no break space is a letter"]
    assert [simhash.simhash(t) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(str(i % 97) for i in range(3000))
    whole = simhash.simhash(text)
    for size in (1, 7, 1000):
        monkeypatch.setattr(simhash, "PIECE_BYTES", size)
        assert simhash.simhash(text) == whole == plain_fingerprint(text)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_all_pairs(spark, scale):
    rows = simhash.group_similar_documents(spark, data_root(scale)).collect()
    texts = {r.doc_id: r.text for r in
             spark.read.parquet(f"{data_root(scale)}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    keys = [r.doc_id for r in rows]
    assert [int(r.fingerprint, 16) for r in rows] == [plain_fingerprint(texts[k]) for k in keys]
    prints = np.array([int(r.fingerprint, 16) for r in rows], np.uint64)
    assert [r.component_id for r in rows] == plain_components(keys, prints)
    assert len({r.component_id for r in rows}) < len(rows)


@pytest.mark.parametrize("variants", [simhash.VARIANTS, 4000])
def test_dense_and_sparse_fingerprints(spark, monkeypatch, variants):
    """Small ``variants`` make the groups around the dense region large, so they are divided."""
    monkeypatch.setattr(simhash, "VARIANTS", variants)
    monkeypatch.setattr(simhash, "GROUP_ROWS", 64)
    rng = random.Random(5)
    centre = rng.getrandbits(64)
    prints = {rng.getrandbits(64) for _ in range(300)} | {0, 1, (1 << 64) - 1}
    for _ in range(300):
        value = centre
        for bit in rng.sample(range(64), rng.randrange(9)):
            value ^= 1 << bit
        prints.add(value)
    prints = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.near_fingerprints(frame).collect()
    index = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for link in links:
        root[find(index[link.fingerprint])] = find(index[link.other])
    keys = list(range(len(prints)))
    smallest = {}
    for i in keys:
        smallest[find(i)] = min(i, smallest.get(find(i), i))
    assert [smallest[find(i)] for i in keys] == plain_components(keys, prints)


def test_empty_table_null_and_repeated_keys(spark):
    schema = "doc_id long, text string, fingerprint string, key int"
    assert simhash.find_similar(spark.createDataFrame([], schema)).collect() == []
    rows = [(3, "a b c d e", "x", 1), (3, "a b c d e", "x", 1), (None, "a b c d e", None, None),
            (5, None, None, None), (6, "", None, None)]
    out = simhash.find_similar(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in out) == [
        (0, 3), (3, 3), (3, 3), (5, 5), (6, 5)]
