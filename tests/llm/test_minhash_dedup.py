"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

import numpy as np

from feedpulse.llm import minhash_dedup as m


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def _brute(rows):
    sets = [_set(t) for _, t in rows]
    part = [i for i, _ in rows]
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = part[i], part[j]
                part = [min(a, b) if p in (a, b) else p for p in part]
    return {(i, len(s), c) for (i, _), s, c in zip(rows, sets, part)}


def _texts():
    rng = random.Random(3)
    vocabulary = ["w%d" % i for i in range(400)]
    out = []
    for size in (3, 5, 9, 40, 120, 400):  # words made up for the test
        base = [rng.choice(vocabulary) for _ in range(size)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            words = list(base)
            for _ in range(edits):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            out.append(" ".join(words))
            out.append("\n".join(words + [rng.choice(vocabulary)]).upper())
    return out


def test_components_equal_brute_force(spark, monkeypatch):
    odd = [None, "", " \t\n", "é", "É", "one", "ONE", "x" * 300_000, "a b c d e", "a\x0bb\x0cc d\re"]
    rows = list(enumerate(_texts() + odd, start=100))
    docs = spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, component_id string")
    for block in (m.BLOCK, 3):
        monkeypatch.setattr(m, "BLOCK", block)
        got = m.near_duplicates(docs).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == _brute(rows)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, "A B C")], "doc_id long, text string")
    got = sorted(map(tuple, m.near_duplicates(docs).collect()), key=str)
    assert got == [(4, 1, 4, True), (4, 1, 4, True), (9, 1, 4, False), (None, 1, 4, True)]
    assert m.near_duplicates(docs.limit(0)).count() == 0


def test_a_repeated_id_without_text_hides_no_links(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:99 - i]) for i in range(3)]
    for empty in (None, " "):
        docs = spark.createDataFrame([*enumerate(texts, start=1), (2, empty)], "doc_id long, text string")
        got = sorted((r.doc_id, r.n_shingles, r.component_id) for r in m.near_duplicates(docs).collect())
        assert got == [(1, 95, 1), (2, 0, 2), (2, 94, 1), (3, 93, 1)]


def test_estimate_follows_the_similarity():
    rng = np.random.default_rng(5)
    pool = np.unique(rng.integers(0, 2**63, 9000, dtype=np.uint64) * np.uint64(2))
    for shared in (0, 2000, 4000):
        a, b = np.sort(pool[:4000]), np.sort(pool[4000 - shared:8000 - shared])
        sketch = m.registers([a, b])
        about, used = m.similarity_estimate(sketch[0], sketch[1:], 4000, np.array([4000]))
        true = shared / (8000 - shared)
        assert abs(about[0] - true) < 5 * np.sqrt(true * (1 - true) / used[0]) + 1e-3
