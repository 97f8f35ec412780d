"""Neighbours against exact search: equal where one leaf holds all, high recall otherwise."""

import numpy as np
from pyspark.sql import functions as F

from feedpulse.llm import neighbours


def _exact(ids, x, k):
    out = {}
    for i in range(0, len(ids), 20):
        score = (x[i] * x).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [int(ids[j]) for j in order]
    return out


def _found(rows):
    got = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append(r.vec_id)
    return got


def test_exact_with_copies_and_unusable_vectors(spark):
    x = np.random.default_rng(2).standard_normal((300, 6)).astype(np.float32).astype(float)
    x[40:120] = x[0]
    x[7] *= 30
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [float("nan")] * 6), (1060, [None] * 6), (1080, [float("inf")] * 6), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<float>").withColumn("score", F.lit("old"))
    assert _found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20).collect()) == _exact(np.arange(300), x, 20)
    assert neighbours.nearest(df.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    few = neighbours.nearest(df.where("vec_id in (0, 1, 2)"), F.col("vec_id") == 0, 20).collect()
    assert len(few) == 2


def test_recall_on_directionless_vectors(spark):
    x = np.random.default_rng(4).standard_normal((6000, 16)).astype(np.float32).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    got = _found(neighbours.nearest(df, F.col("vec_id") % 20 == 0, 20, sample=3000).collect())
    want = _exact(np.arange(6000), x, 20)
    assert np.mean([len(set(got[q]) & set(w)) / 20 for q, w in want.items()]) >= 0.9
    assert all(len(v) == 20 for v in got.values())
