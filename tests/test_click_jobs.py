"""Jobs around the click model and the install fact, against plain versions."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from feedpulse.plans import hashed_ranking, install_load, ranking, session_rerank
from feedpulse.sources.tables import Tables

DAY = dt.date(2026, 10, 30)


def test_magnitudes_and_article_names(spark):
    numbers = {"HISTORY_READ_COUNT": "7", "HISTORY_READ_DISPLAY_RATIO": "0.5", "PICTURE_COUNT": "x"}
    row = spark.createDataFrame([(numbers, "Big news: BIG win!", 10003, " Daily ")], "m map<string,string>, t string, c int, s string")
    got = row.select(hashed_ranking.magnitude_names(F.col("m"), 1).alias("m"), hashed_ranking.article_names(F.col("t"), F.col("c"), F.col("s")).alias("a")).first()
    assert {"history_read_count~3", "history_read_display_ratio~8", "picture_count~unknown"} < set(got.m)
    assert got.a == ["channel=10003", "source=daily", "title:big", "title:news", "title:big", "title:win"]


def test_weights_of_hashed_features(spark, tmp_path):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        names = [f"f{j}" for j in range(6) if rng.random() < 0.5] + ["always"]
        rows.append((names, 1 if rng.random() < (0.9 if "f0" in names else 0.2) else -1))
    sample = hashed_ranking._hashed(spark.createDataFrame(rows, "names array<string>, label int"))
    got = hashed_ranking.feature_weights(sample, str(tmp_path)).collect()
    assert got[0].name == "f0" and got[0].weight > 1.5 and len(got) == 7
    # The gradient of mean loss + |w|^2 / 2n vanishes at the optimum, whatever the intercept.
    weights = {r.name: r.weight for r in got}
    score = np.array([sum(weights[n] for n in names) for names, _ in rows])
    y = np.array([label > 0 for _, label in rows], float)
    b = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-score - b))
        b += (y - p).sum() / (p * (1 - p)).sum()
    for name, w in weights.items():
        has = np.array([name in names for names, _ in rows])
        assert abs(((p - y) * has).sum() + w) < 1e-2


def test_rerank_learns_from_earlier_days_only(spark, sf001, tmp_path):
    got = session_rerank.session_rerank_job(spark, sf001, store=str(tmp_path / "model")).collect()
    t = Tables(spark, sf001)
    train = ranking.training_rows(ranking.dense_sample(t.sample_features, t.actions, DAY - dt.timedelta(days=10), DAY)).collect()
    x, y = np.array([r.x for r in train]), np.array([r.y for r in train])
    low, high = x[:, :-1].min(axis=0), x[:, :-1].max(axis=0)
    scale = lambda v: np.c_[np.where(high > low, (v - low) / np.where(high > low, high - low, 1), 0), np.ones(len(v))]
    xs, w, c = scale(x[:, :-1]), np.zeros(14), 0.015625
    for _ in range(50):
        p = 1 / (1 + np.exp(y * (xs @ w)))
        w -= np.linalg.solve(np.eye(14) + c * (xs * (p * (1 - p))[:, None]).T @ xs, w - c * xs.T @ (p * y))
    offered = session_rerank.candidates(t.sample_features, DAY).collect()
    want = {(r.did, r.session, r.news_id): q for r, q in zip(offered, 1 / (1 + np.exp(-scale(np.array([r.x for r in offered])) @ w)))}
    assert len(got) == len(want)
    sessions = defaultdict(list)
    for r in got:
        assert abs(r.probability - want[r.did, r.session, r.news_id]) < 1e-6
        sessions[r.did, r.session].append((-r.probability, r.news_id, r["rank"]))
    assert all([x[2] for x in sorted(rows)] == list(range(1, len(rows) + 1)) for rows in sessions.values())


def test_loading_a_day_twice_changes_nothing(spark, sf001, tmp_path):
    store, t = str(tmp_path / "fact"), Tables(spark, sf001)
    run = lambda day: sorted(install_load.install_load_report_job(spark, sf001, day, store).collect())
    days = [DAY - dt.timedelta(days=2), DAY]
    first = [run(d) for d in days]
    fact = install_load.load_day(t.actions, t.installs, store, DAY).collect()
    assert len({r.device_id for r in fact}) == len(fact)
    assert [run(d) for d in days][1] == first[1]
    added = [r for r in fact if r.added == DAY]
    total, = [r for r in first[1] if r.device_type == "all"]
    assert total[5:] == (len(added), sum(20261001 <= r.datenum <= 20261030 for r in fact), len(fact))
    assert sum(r.new_installs for r in first[1]) == 2 * len(added) > 0
