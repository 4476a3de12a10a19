"""Top-k search and sharding against brute force."""

import numpy as np
from pyspark.sql import functions as F

from stagewise.llm import sharding, topk


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    rows = [(i, draw.normal(size=6).round(2).tolist()) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 360)]  # equal vectors tie
    rows += [rows[5], (900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    vectors = table.select("vec_id", topk.quantized(F.col("embedding")).alias("vector"))
    found = topk.top_k(vectors, F.col("vec_id") % 50 == 0, k=7).collect()

    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows[:360]}
    expected = set()
    for q in range(0, 360, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_top_k_with_few_candidates_and_none(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2]), (2, [-3])], "vec_id long, vector array<long>")
    found = topk.top_k(table, F.col("vec_id") == 0, k=10).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 2), (2, -3)]
    assert topk.top_k(table, F.col("vec_id") == 99).count() == 0


def test_feistel_is_a_bijection_at_every_size():
    for size in (1, 2, 3, 5, 16, 17, 1000):
        out = sharding.FeistelPermutation(size, seed=3).apply(np.arange(size))
        assert sorted(out.tolist()) == list(range(size))


def test_shards_are_even_gapless_and_reproducible(spark):
    rows = spark.createDataFrame([(i if i % 7 else None, i % 3) for i in range(1000)], "doc_id long, other long")

    def placed(table):
        return sharding.assign_shards(table, ["doc_id", "other"], 24).collect()

    first = placed(rows)
    slots = {}
    for row in first:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(slots) == list(range(24)) and {len(s) for s in slots.values()} <= {41, 42}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, first)) == sorted(map(str, placed(rows.repartition(5))))
    assert placed(rows.limit(0)) == []
