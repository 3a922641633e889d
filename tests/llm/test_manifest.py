"""Merkle manifests against trees built level by level in plain Python."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import manifest
from oracle import data_root

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """The root, and for each leaf the hashes beside its way to it."""
    beside = [[] for _ in leaves]
    level, owners = leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, below in enumerate(owners):
            for leaf in below:
                beside[leaf] += [level[i ^ 1]] if i ^ 1 < len(level) else []
        owners = [sum(owners[i:i + 2], []) for i in range(0, len(level), 2)]
        level = [sha("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
    return level[0], beside


def plain_proofs(rows):
    """(key, leaf, group root, root, digest of the proof) of rows (group, key, leaf)."""
    groups = defaultdict(list)
    for group, key, leaf in rows:
        groups[group].append((key is not None, key, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, above = tree([trees[g][0] for g in names])
    return sorted((-1 if key is None else key, leaf, trees[g][0], root, sha("".join(beside + above[i])))
                  for i, g in enumerate(names)
                  for (_, key, leaf), beside in zip(sorted(groups[g]), trees[g][1]))


def proofs(spark, rows, path):
    manifest.write_manifest(rows, path)
    out = manifest.read_proofs(spark, path).withColumn("folded", manifest.fold(
        F.col("leaf"), F.col("proof"))).withColumn("digest", manifest.proof_digest(F.col("proof")))
    found = out.collect()
    assert all(r.folded == r.root for r in found)
    return sorted((-1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.digest) for r in found)


def test_addresses_cut_trees_at_half_height():
    assert [a.tolist() for a in manifest.addresses(3)] == [
        [0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]
    for height in range(9):
        assert sorted(np.concatenate(manifest.addresses(height))) == list(range((2 << height) - 1))
    for height in range(60):
        assert sum(manifest.block_heights(height)) == height


@pytest.mark.parametrize("height", [1, 2, 10])
def test_proofs_match_plain_trees(spark, tmp_path, monkeypatch, height):
    """Groups of many sizes, cut into small subtrees and left whole."""
    monkeypatch.setattr(manifest, "BLOCK_HEIGHT", height)
    rows = [(group, key, sha(f"{group} {key}")) for group, n in
            [(None, 3), ("", 1), ("de", 2), ("é", 37), ("z", 64), ("zz", 65)] for key in range(n)]
    frame = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    assert proofs(spark, frame, f"{tmp_path}/manifest") == plain_proofs(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_documents_match_plain_trees(spark, tmp_path, scale):
    documents = spark.read.parquet(f"{data_root(scale)}/documents.parquet")
    rows = []
    for r in documents.collect():
        values = [None if r[c] is None else str(r[c]) for c in COLUMNS]
        rows.append((r.lang, r.doc_id, sha("".join(
            "-" if v is None else f"{len(v.encode())}:{v}" for v in values))))
    frame = documents.select("doc_id", "lang", manifest.leaf_of(COLUMNS).alias("leaf"))
    assert proofs(spark, frame, f"{tmp_path}/manifest") == plain_proofs(rows)


def test_a_changed_row_leads_to_another_root(spark, tmp_path):
    frame = spark.range(9).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"),
                                  F.sha2(F.col("id").cast("string").cast("binary"), 256).alias("leaf"))
    manifest.write_manifest(frame, f"{tmp_path}/manifest")
    claimed = manifest.read_proofs(spark, f"{tmp_path}/manifest").select(
        "root", manifest.fold(F.sha2(F.lit(b"other"), 256), F.col("proof")).alias("folded"))
    assert claimed.where("folded = root").isEmpty() and claimed.count() == 9


def test_repeated_rows_null_keys_and_an_empty_table(spark, tmp_path):
    rows = [("en", 1, sha("a")), ("en", 1, sha("a")), ("en", 1, sha("b")), ("en", None, sha("c"))]
    schema = "lang string, doc_id long, leaf string"
    assert proofs(spark, spark.createDataFrame(rows, schema), f"{tmp_path}/some") == plain_proofs(rows)
    assert proofs(spark, spark.createDataFrame([], schema), f"{tmp_path}/none") == []
