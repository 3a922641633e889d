"""Groups of near duplicates against a plain join of all pairs."""

import re
from collections import defaultdict

import pytest

from coursepulse.llm import near_duplicates
from oracle import data_root


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_groups(texts):
    sets = {key: shingles(text) for key, text in texts.items()}
    root = {key: key for key in texts}

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    holders = defaultdict(list)
    for key, own in sets.items():
        for shingle in own:
            holders[shingle].append(key)
    pairs = {(a, b) for keys in holders.values() for a in keys for b in keys if a < b}
    for a, b in pairs:
        common = len(sets[a] & sets[b])
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return sorted((key, len(sets[key]), find(key)) for key in texts)


@pytest.mark.parametrize("scale, large", [("sf0.01", near_duplicates.LARGE_REGION), ("odd", 0)])
def test_documents_match_all_pairs(spark, monkeypatch, scale, large):
    monkeypatch.setattr(near_duplicates, "LARGE_REGION", large)
    texts = {r.doc_id: r.text for r in
             spark.read.parquet(f"{data_root(scale)}/documents.parquet").collect()}
    found = near_duplicates.group_documents(spark, data_root(scale)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_groups(texts)


def test_many_versions_of_one_text(spark):
    """Each version differs from its neighbours in one word, so distant ones are only linked
    through others, and texts of other lengths share their words."""
    words = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(w if k >= i else f"{w}x" for k, w in enumerate(words)) for i in range(60)}
    texts |= {100 + n: " ".join(words[:n]) for n in range(0, 61, 3)}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = near_duplicates.find_groups(frame).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == plain_groups(texts)
