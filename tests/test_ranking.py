"""Distributed ordering helpers against plain single-partition computations."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyscope.operators.ranking import global_rank, top_n_per_group, with_previous


def test_with_previous_matches_lag(spark):
    rng = random.Random(4)
    rows = []
    for key in ["hot", "cold", None]:
        orders = rng.sample(range(0, 5000), 300 if key == "hot" else 20)
        rows += [(key, o, rng.choice([None, float(o)])) for o in orders]
    df = spark.createDataFrame(rows, "k string, o bigint, v double").repartition(5)
    got = with_previous(df, ["k"], "o", ["v"], F.floor(F.col("o") / 97))
    w = Window.partitionBy("k").orderBy("o")
    want = df.select("k", "o", "v", F.lag("o").over(w).alias("prev_o"), F.lag("v").over(w).alias("prev_v"))
    assert got.count() == want.count()
    null_safe = [got[c].eqNullSafe(want[c]) for c in ["k", "o"]]
    joined = got.alias("g").join(want.alias("w"), null_safe[0] & null_safe[1])
    mismatches = joined.where(~(F.col("g.prev_o").eqNullSafe(F.col("w.prev_o")))
                              | ~(F.col("g.prev_v").eqNullSafe(F.col("w.prev_v"))))
    assert mismatches.count() == 0


def test_top_n_per_group_with_salt(spark):
    rng = random.Random(9)
    rows = [(g, i, rng.randint(0, 50)) for g in range(3) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, i int, score int")
    order = [F.col("score").desc(), F.col("i").asc()]
    for n in (7, 1500):  # within and above the optimizer's group-limit threshold
        got = top_n_per_group(df, ["g"], order, n, salt_cols=["i"], salt_buckets=16)
        want = {g: sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:n] for g in range(3)}
        for r in got.collect():
            assert want[r.g][r["rank"] - 1] == (r.g, r.i, r.score)
        assert got.count() == sum(len(v) for v in want.values())


def test_global_rank_is_dense_total_order(spark):
    rng = random.Random(1)
    df = spark.createDataFrame([(i, rng.randint(0, 20)) for i in range(3000)], "i int, c int").repartition(6)
    ranked = global_rank(df, [F.col("c").desc(), F.col("i").asc()]).collect()
    order = sorted(ranked, key=lambda r: r["rank"])
    assert [r["rank"] for r in order] == list(range(1, 3001))
    assert [(r.c, r.i) for r in order] == sorted(((r.c, r.i) for r in ranked), key=lambda t: (-t[0], t[1]))


def test_running_sum_matches_cumulative_sum(spark):
    rng = random.Random(8)
    rows = [(i * 3 + rng.randint(0, 2), rng.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "o bigint, v bigint").repartition(7)
    from tallyscope.operators.ranking import running_sum

    got = {r.o: r.total for r in running_sum(df, "o", "v", "total").collect()}
    acc = 0
    for o, v in sorted(rows):
        acc += v
        assert got[o] == acc
