"""Balance, gapless slots and limited movement of the bounded-load ring."""

from __future__ import annotations

from collections import Counter

import pytest

from coursepulse.llm import sharding


def shards_of(df, **options):
    return {r.k: (r.shard, r.slot) for r in sharding.assign_shards(df, "k", **options).collect()}


def test_counts_differ_by_one_and_slots_have_no_gaps(spark):
    found = shards_of(spark.range(1003).withColumnRenamed("id", "k"), shards=8)
    counts = Counter(s for s, _ in found.values())
    assert sorted(counts.values()) == [125] * 5 + [126] * 3
    assert all(sorted(t for s, t in found.values() if s == shard) == list(range(n))
               for shard, n in counts.items())


def test_few_keys_move_when_a_shard_joins(spark):
    df = spark.range(4000).withColumnRenamed("id", "k")
    before, after = (shards_of(df, shards=n, headroom=0.1) for n in (8, 9))
    moved = sum(before[k][0] != after[k][0] for k in before)
    assert moved < 0.25 * len(before)
    assert max(Counter(s for s, _ in after.values()).values()) <= 1.1 * 4000 / 9 + 1


def test_equal_and_null_keys_spill_over(spark):
    df = spark.createDataFrame([(7, "x", 1)] * 50 + [(None, "y", 2)] * 30 + [(1, None, 3)],
                               "k long, slot string, n int")
    rows = sharding.assign_shards(df, "k", shards=4).collect()
    assert len(rows) == 81
    assert sorted(Counter(r.shard for r in rows).values()) == [20, 20, 20, 21]


def test_empty_table(spark):
    assert sharding.assign_shards(spark.range(0), "id").count() == 0


@pytest.mark.parametrize("rows", [[0, 5, 0, 5], [10, 0, 0, 0]])
def test_arcs_fill_exactly(rows):
    import numpy as np
    pieces = sharding.place_arcs(np.array(rows), np.array([0, 1, 0, 1]), [5, 5])
    assert sum(end - first for _, first, end, _, _ in pieces) == 10
