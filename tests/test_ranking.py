"""Click-through samples and linear rankers on small rows built here.

The sample is checked against a plain-Python restatement; the models
against independent numpy minimisers of the same objectives; AUC against
the pairwise definition.
"""

import datetime as dt
import json
import math

import numpy as np
import pytest

from pyspark.sql import functions as F

from feedpulse.operators.auc import exact_auc
from feedpulse.plans import ranking

DAY = dt.date(2026, 10, 5)
T0 = int(dt.datetime(2026, 10, 5, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
KEYS = ranking.DENSE_FEATURES


def _features(rng, drop=()):
    d = {}
    for k in KEYS:
        if k in drop:
            continue
        v = round(float(rng.uniform(0, 2 if "RATIO" in k else 50)), 3)
        d[k] = str(v) if rng.random() < 0.3 else v  # numbers or numeric strings
    return json.dumps(d)


def _tables(spark):
    rng = np.random.default_rng(3)
    feats, acts = [], []
    for u in range(12):
        did = f"{u:016x}"
        for i in range(8):
            item = f"item{i}"
            t = T0 + (u * 8 + i) * 1000
            drop = ("VIDEO_COUNT",) if (u + i) % 5 == 0 else ()
            feats.append((did, "s1", item, t, _features(rng, drop)))
            if i == 0:  # logged again later: the later row wins
                feats.append((did, "s1", item, t + 500, _features(rng)))
            r = rng.random()
            if r < 0.25:
                acts.append(("020103", did, t + 10, DAY, item, "s1"))
            elif r < 0.32:
                acts.append(("020204", did, t + 10, DAY, item, "s1"))
                acts.append(("020103", did, t + 20, DAY, item, "s1"))
    # odd rows: truncated JSON, null features, a click without session,
    # a click outside the day range, a repeated identical action
    feats.append(("ffff000000000000", "s1", "item0", T0, '{"HISTORY_DISPLAY_COUNT": 3'))
    feats.append(("ffff000000000001", "s1", "item0", T0, None))
    acts.append(("020103", "0000000000000000", T0 + 5, DAY, "item1", None))
    acts.append(("020207", "0000000000000001", T0 - 10 * 86_400_000, DAY, "item2", "s1"))
    acts.append(acts[0])
    sf = spark.createDataFrame(feats, "did string, session string, news_id string, time bigint, features string")
    ac = spark.createDataFrame(acts, "event_id string, did string, time bigint, dt date, news_id string, session string")
    return feats, acts, sf, ac


def _expected_sample(feats, acts):
    lo = int(dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    hi = lo + 86_400_000
    latest = {}
    for did, _, item, t, f in feats:
        if f is None or not (lo <= t < hi):
            continue
        key = (did, item)
        if key not in latest or t > latest[key][0]:
            latest[key] = (t, f)
    weights = {"020103": 1, "020204": 3, "020207": 3}
    label = {}
    for code, did, t, _, item, session in acts:
        if code in weights and session is not None and lo <= t < hi:
            label[(did, item)] = max(label.get((did, item), -1), weights[code])
    out = {}
    for key, (_, f) in latest.items():
        try:
            m = json.loads(f)
        except ValueError:
            continue
        vals = []
        for k in KEYS:
            v = float(m[k]) if k in m else 0.001
            if "RATIO" in k:
                v = min(v, 1.0)
            vals.append(round(v, 5))
        idx = [i + 1 for i, v in enumerate(vals) if v != 0]
        out[key] = (label.get(key, -1), idx, [vals[i - 1] for i in idx])
    return out


@pytest.fixture(scope="module")
def built(spark):
    feats, acts, sf, ac = _tables(spark)
    sample = ranking.dense_sample(sf, ac, DAY, DAY + dt.timedelta(days=1)).cache()
    return feats, acts, sample


def test_dense_sample_matches_plain_python(built):
    feats, acts, sample = built
    got = {(r.did, r.news_id): (r.label, list(r.indices), [round(v, 5) for v in r.values]) for r in sample.collect()}
    assert got == _expected_sample(feats, acts)


def test_libsvm_lines_round_trip(built):
    _, _, sample = built
    lines = {r.value for r in ranking.libsvm_lines(sample).collect()}
    for r in sample.collect():
        parts = [str(r.label)] + [f"{i}:{v}" for i, v in zip(r.indices, r.values)]
        assert " ".join(parts) in lines


def test_sampling_is_deterministic_and_by_label(spark):
    _, _, sf, ac = _tables(spark)
    end = DAY + dt.timedelta(days=1)
    a = ranking.dense_sample(sf, ac, DAY, end, pos_rate=1.0, neg_rate=0.5, seed=5)
    b = ranking.dense_sample(sf, ac, DAY, end, pos_rate=1.0, neg_rate=0.5, seed=5)
    full = ranking.dense_sample(sf, ac, DAY, end)
    keys = lambda d: sorted((r.did, r.news_id) for r in d.collect())
    assert keys(a) == keys(b)
    assert a.where("label > 0").count() == full.where("label > 0").count()
    assert a.where("label < 0").count() < full.where("label < 0").count()


def _xy(sample):
    rows = ranking.training_rows(sample).select("x", "y").collect()
    return np.array([list(r.x) for r in rows]), np.array([r.y for r in rows])


def _l2(X, y, c=1.0):
    w = np.zeros(X.shape[1])
    for _ in range(100):
        s = 1 / (1 + np.exp(y * (X @ w)))
        g = w - c * X.T @ (y * s)
        H = np.eye(len(w)) + c * (X.T * (s * (1 - s))) @ X
        w = w - np.linalg.solve(H, g)
    return w


def _obj(kind, w, X, y, c=1.0):
    z = y * (X @ w)
    if kind == "l2_logistic":
        return 0.5 * w @ w + c * np.logaddexp(0, -z).sum()
    if kind == "l1_logistic":
        return np.abs(w).sum() + c * np.logaddexp(0, -z).sum()
    return 0.5 * w @ w + c * np.maximum(0, 1 - z).sum()


def _l1_lower(X, y, c=1.0):
    """Coordinate Newton descent on the L1 objective (plain restatement)."""
    w = np.zeros(X.shape[1])
    z = X @ w
    for _ in range(3000):
        for j in range(len(w)):
            s = 1 / (1 + np.exp(y * z))
            g = c * (-(y * s) @ X[:, j])
            h = c * ((s * (1 - s)) @ X[:, j] ** 2) + 1e-12
            if g + 1 <= h * w[j]:
                d = -(g + 1) / h
            elif g - 1 >= h * w[j]:
                d = -(g - 1) / h
            else:
                d = -w[j]
            f0 = abs(w[j]) + c * np.logaddexp(0, -y * z).sum()
            t = 1.0
            while t > 1e-12:
                zn = z + t * d * X[:, j]
                if abs(w[j] + t * d) + c * np.logaddexp(0, -y * zn).sum() <= f0:
                    w[j] += t * d
                    z = zn
                    break
                t /= 2
    return _obj("l1_logistic", w, X, y, c)


def _svm_lower(X, y, c=1.0):
    """Lower bound of the hinge optimum: minimum of a Huber-smoothed hinge
    (never above the hinge), found by Newton steps with line search."""
    mu = 1e-3
    w = np.zeros(X.shape[1])

    def f(w):
        m = 1 - y * (X @ w)
        return 0.5 * w @ w + c * np.where(m <= 0, 0, np.where(m < mu, m * m / (2 * mu), m - mu / 2)).sum()
    for mu in (2.0, 0.2, 0.02, 2e-3, 2e-4, 2e-5, 2e-6):
        for _ in range(200):
            m = 1 - y * (X @ w)
            dh = np.where(m <= 0, 0, np.where(m < mu, m / mu, 1.0))
            g = w - c * X.T @ (y * dh)
            act = (m > 0) & (m < mu)
            step = np.linalg.solve(np.eye(len(w)) + c * X[act].T @ X[act] / mu, g)
            t, f0 = 1.0, f(w)
            while t > 1e-14 and f(w - t * step) > f0 - 1e-4 * t * (g @ step):
                t /= 2
            if t <= 1e-14:
                break
            w = w - t * step
    return f(w)


def test_l2_logistic_is_exact(built):
    _, _, sample = built
    X, y = _xy(sample)
    w = np.array(ranking.fit_linear(ranking.training_rows(sample), 1.0, "l2_logistic"))
    assert np.allclose(w, _l2(X, y), rtol=1e-6, atol=1e-8)


def test_l1_logistic_reaches_the_minimum(built):
    _, _, sample = built
    X, y = _xy(sample)
    w = np.array(ranking.fit_linear(ranking.training_rows(sample), 1.0, "l1_logistic"))
    assert _obj("l1_logistic", w, X, y) <= _l1_lower(X, y) * 1.005


def test_svm_within_half_percent_of_optimum(built):
    _, _, sample = built
    X, y = _xy(sample)
    w = np.array(ranking.fit_linear(ranking.training_rows(sample), 1.0, "l2_svm"))
    assert _obj("l2_svm", w, X, y) <= _svm_lower(X, y) * 1.005


def test_exact_auc_matches_pairwise_definition(spark):
    rng = np.random.default_rng(1)
    scores = [float(v) for v in rng.integers(0, 6, 80)]  # many ties
    pos = [bool(v) for v in rng.random(80) < 0.4]
    df = spark.createDataFrame(list(zip(scores, pos)), "s double, pos boolean")
    got = exact_auc(df, "s", "pos", partitions=4).first()["auc"]
    P = [s for s, p in zip(scores, pos) if p]
    N = [s for s, p in zip(scores, pos) if not p]
    want = sum((a > b) + 0.5 * (a == b) for a in P for b in N) / (len(P) * len(N))
    assert math.isclose(got, want, rel_tol=1e-12)


def test_exact_auc_on_many_distinct_scores(spark):
    df = spark.range(0, 200_000, 1, 8).select((F.pmod(F.xxhash64("id"), F.lit(10**9)) / 1e9).alias("s"), (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)) == 0).alias("pos"))
    s, pos = (np.array(c) for c in zip(*df.collect()))
    rank = np.empty(len(s))
    rank[np.argsort(s)] = np.arange(1, len(s) + 1)
    n = pos.sum()
    want = (rank[pos].sum() - n * (n + 1) / 2) / (n * (len(s) - n))
    assert [exact_auc(df, "s", "pos").first()["auc"] for _ in range(2)] == pytest.approx([want] * 2, rel=1e-9)


def test_regression_measures_of_constant_labels(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (1, [2.0, 1.0])], "label int, x array<double>")
    assert ranking.ranker_regression_eval(rows, [1.0, 0.5]).first()["r2"] == 0.0


def test_metrics_and_cv_are_bounded_and_repeatable(built):
    _, _, sample = built
    rows = ranking.training_rows(sample).cache()
    w = ranking.fit_linear(rows, 1.0)
    m = ranking.classification_metrics(
        rows.select(ranking.decision(w).alias("s"), (rows.label > 0).alias("pos"))).first()
    for k in ("accuracy", "precision", "recall", "f1", "balanced_accuracy", "auc"):
        assert 0.0 <= m[k] <= 1.0
    a = ranking.ranker_cv(rows, k=3).first()
    b = ranking.ranker_cv(rows, k=3).first()
    assert a == b and a["rows"] == rows.count() and 0 <= a["accuracy"] <= 1


def test_cross_validation_matches_per_fold_fits(built):
    _, _, sample = built
    rows = ranking.training_rows(sample).cache()
    held = {(r.did, r.news_id): r.s for r in ranking.cross_validated(rows, 1.0, k=3, seed=13).collect()}
    folds = {(r.did, r.news_id): r.fold for r in ranking._folds(rows, 3, 13).select("did", "news_id", "fold").collect()}
    data = rows.select("did", "news_id", "x", "y").collect()
    assert len(held) == len(data)
    for f in range(3):
        train = [r for r in data if folds[(r.did, r.news_id)] != f]
        w = _l2(np.array([list(r.x) for r in train]), np.array([r.y for r in train]))
        for r in data:
            if folds[(r.did, r.news_id)] == f:
                assert held[(r.did, r.news_id)] == pytest.approx(float(np.dot(r.x, w)), rel=1e-6, abs=1e-8)


def test_class_weights_match_weighted_newton(built):
    _, _, sample = built
    X, y = _xy(sample)
    cw = {1: 3.0, -1: 0.5}
    r = np.where(y > 0, cw[1], cw[-1])
    w = np.zeros(X.shape[1])
    for _ in range(100):
        s = 1 / (1 + np.exp(y * (X @ w)))
        g = w - X.T @ (r * y * s)
        H = np.eye(len(w)) + (X.T * (r * s * (1 - s))) @ X
        w = w - np.linalg.solve(H, g)
    got = np.array(ranking.fit_linear(ranking.training_rows(sample), 1.0, "l2_logistic", cw))
    assert np.allclose(got, w, rtol=1e-6, atol=1e-8)
