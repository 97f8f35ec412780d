"""Phrases against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

from feedpulse.llm import collocations

SCHEMA = "lang string, text string"


def _plain(rows, best=2000):
    f = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", text):
            words = re.findall("[^\x20\x09]+", piece)
            for n in (1, 2, 3):
                f[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, times in f.items():
        found = {p: a for p, a in times.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (times[p[:k]] * times[p[k:]]), k, times[p[:k]], times[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        n = sum(a for p, a in times.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return sorted(out)


def _rows():
    rng = random.Random(5)
    common = [f"W{i}" for i in range(12)]
    fixed = ["New York City", "of the", "É é", "one two three four", "a\x0bb", "x  y\tz"]
    rows = []
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(common) + rng.choice(["", "", ",", ".", "\n"]) for _ in range(rng.randint(0, 60))]
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(words)))
    return rows + rows[:20] + [(None, None), ("fr", None), ("es", "only few words"), ("en", "same " * 3000), ("en", "x" * 300_000), ("de", ".,;")]


def test_equals_plain_counting(spark):
    rows = _rows()
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], SCHEMA + ", phrase int")
    got = sorted(tuple(r) for r in collocations.collocations(df).collect())
    assert got == _plain(rows) and len(got) > 100
    few = sorted(tuple(r) for r in collocations.collocations(df, best=7).collect())
    assert few == _plain(rows, 7)


def test_shared_slots_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SLOTS", 1 << 15)
    monkeypatch.setattr(collocations, "SENT", 50)
    rows = _rows()[:200]
    assert sorted(tuple(r) for r in collocations.collocations(spark.createDataFrame(rows, SCHEMA)).collect()) == _plain(rows)


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
