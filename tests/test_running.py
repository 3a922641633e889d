"""Running totals over ranges, compared with a plain loop."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from coursepulse.operators.running import running_totals


def test_totals_match_a_loop_with_a_dominant_and_a_null_group(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), i, rng.randrange(9)) for i in range(3000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i long, v long")
    got = {r.i: (r.total, r.n) for r in running_totals(
        df, ["g"], ["i"], {"total": F.col("v"), "n": F.lit(1)}).collect()}
    sums, counts = {}, {}
    for g, i, v in sorted(rows, key=lambda r: r[1]):
        assert got[i] == (sums.get(g, 0), counts.get(g, 0))
        sums[g], counts[g] = sums.get(g, 0) + v, counts.get(g, 0) + 1


def test_no_keys_and_no_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "i long")
    assert {r.i: r.t for r in running_totals(df, [], ["i"], {"t": F.col("i")}).collect()} == {
        1: 0, 2: 1, 3: 3}
    assert running_totals(df.where("i > 9"), [], ["i"], {"t": F.col("i")}).count() == 0
