"""Removed words against a brute-force count of all windows, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from feedpulse.llm import substring_dedup
from feedpulse.llm.fm_index import FMIndex


def _brute(texts, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def _texts():
    rng = random.Random(12)
    word = lambda: f"w{rng.randrange(3000)}"
    passages = [[word() for _ in range(n)] for n in (34, 35, 36, 60, 150)]
    texts = []
    for _ in range(80):
        parts = [[word() for _ in range(rng.randint(0, 60))] for _ in range(3)]
        if rng.random() < 0.7:
            parts.insert(1, rng.choice(passages))
        texts.append("\n".join(" ".join(p) for p in parts))
    texts += texts[:4] + [None, "", " \t ", "a " * 34, "b " * 200, "b " * 36, "É é\x0b" * 40, " ".join("xyz"[i % 3] for i in range(300)), "x" * 300_000]
    return texts + [" ".join(passages[4][:100] + passages[4][50:])]


def test_equals_brute_force(spark):
    texts = _texts()
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in substring_dedup.remove_repeated(df).collect()}
    assert got == dict(enumerate(_brute(texts, 35)))
    assert substring_dedup.remove_repeated(df.limit(0)).count() == 0


def test_a_text_that_repeats_only_itself(spark):
    for text in ("b " * 35, "b " * 36, "b " * 68, "x y z " * 13, "own words first " + "b c " * 20 + "and last"):
        got = substring_dedup.remove_repeated(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert (got.n_words, got.n_removed, got.kept_text) == _brute([text], 35)[0]


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(40)))
    rows = [(1, text), (1, text), (None, "a b"), (None, None)]
    got = sorted((r.n_words, r.n_removed) for r in substring_dedup.remove_repeated(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0), (2, 0), (40, 40), (40, 40)]


def test_index_counts_matches():
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, 4, rng.integers(1, 12)) for _ in range(50)]
    weights = rng.integers(1, 4, 50)
    index = FMIndex(np.concatenate(rows), np.r_[0, np.cumsum([len(r) for r in rows])], weights, 12)
    for size in (1, 2, 4):
        for row in rows:
            wanted = row[:size]
            low, high = np.array([0]), np.array([len(index.text)])
            for w in wanted[::-1]:
                low, high = index.extend(np.array([w + 1]), low, high)
            count = sum(n * sum(np.array_equal(r[i:i + len(wanted)], wanted) for i in range(len(r) - len(wanted) + 1)) for r, n in zip(rows, weights))
            assert index.weight[high[0]] - index.weight[low[0]] == count
