"""Prefix trees of conversations against a plain version that lists all members of all nodes."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coursepulse.llm.trie import prefix_tree
from oracle import data_root

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
           "ends_sha256"]


def plain_tree(conversations):
    """Rows as in COLUMNS of {id: [(role, text)]}."""
    members = defaultdict(list)
    for key, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(key)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    rows = []
    for node, keys in members.items():
        under = list(below(node))
        ends = sorted(k for k in keys if len(conversations[k]) == len(node))
        rows.append((min(keys), len(node), min(members[node[:-1]]) if node else None, len(keys),
                     len(children[node]), sum(not children[n] for n in under),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=str)


def found(frame):
    return sorted((tuple(r[c] for c in COLUMNS) for r in frame.collect()), key=str)


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_conversations_match_a_plain_tree(spark, scale):
    turns = spark.read.parquet(f"{data_root(scale)}/conversations.parquet").where("turn is not null")
    # Turns of one number may follow each other in any order, so each conversation has one of each.
    turns = turns.groupBy("conv_id", "turn").agg(F.min("role").alias("role"), F.min("text").alias("text"))
    plain = defaultdict(list)
    for r in turns.orderBy("conv_id", "turn").collect():
        plain[r.conv_id].append((r.role or "", r.text or ""))
    assert found(prefix_tree(turns)) == plain_tree(plain)


def test_copies_prefixes_and_conversations_without_turns(spark):
    said = {12: "ab", 3: "ab", 7: "abc", 2: "abd", 9: "", 10: "b", 100: "ab", 11: "bbbb", 4: "a", 5: "abcé"}
    rows = [(key, i, "user", c * 3) for key, text in said.items() for i, c in enumerate(text)]
    turns = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(k,) for k in [*said, 9]], "conv_id long")
    plain = {k: [("user", c * 3) for c in text] for k, text in said.items()}
    assert found(prefix_tree(turns, ids)) == plain_tree(plain)


def test_null_and_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, None, "x"), (1, 0, "", None), (1, 0, "", None), (None, 0, "user", "x")]
    assert found(prefix_tree(spark.createDataFrame(rows, SCHEMA))) == plain_tree(
        {1: [("", "x"), ("", ""), ("", "")]})
    assert found(prefix_tree(spark.createDataFrame([], SCHEMA))) == []


def test_many_copies_of_one_conversation(spark):
    """Their ids are hashed in pieces that come from several tasks."""
    turns = spark.range(25_000).selectExpr("id as conv_id", "0 as turn", "'user' as role", "'hi' as text")
    assert found(prefix_tree(turns)) == plain_tree({i: [("user", "hi")] for i in range(25_000)})
