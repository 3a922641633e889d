"""Components compared with a plain search."""

from __future__ import annotations

import random

from coursepulse.operators.components import connected_components


def test_chains_stars_and_random_links(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(400, 460)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)] + [(7, 7)]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    for node in near:
        seen, todo = {node}, [node]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        assert found[node] == min(seen)
    assert set(found) == set(near)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
