"""Exact spans against a plain regex version; all values are made up for the test."""

import os
import random
import re

from feedpulse.llm import personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def _plain(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_exact_spans_equal_plain_regexes(spark, sf001):
    rng = random.Random(8)
    bits = ["a", "b.c", "@", "x-1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (017) 555-7713", "10.0.0.255", "1.2.3.256", "001.2.3.4.5.6.7.8", " ", "é", "🙂", "\n", "+", "7", "--", "_"]
    made = ["".join(rng.choices(bits, k=rng.randint(1, 14))) for _ in range(600)]
    long = ["1" * 9_000, "1 " * 5_000, "a" * 9_000, "a." * 4_000 + "@b.c", "+1" + "-" * 50_000, "1.1.1.1 " * 800]
    texts = [None, "", *made, *long]
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, exact string")
    got = {r.doc_id: [tuple(s) for s in r.exact] for r in personal_data.find(df).collect()}
    assert got == {i: _plain(t) for i, t in enumerate(texts)}
    real = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    got = {r.doc_id: [tuple(s) for s in r.exact] for r in personal_data.find(real).collect()}
    assert got == {r.doc_id: _plain(r.text) for r in real.collect()}
    assert personal_data.find(df.limit(0)).count() == 0


def test_texts_full_of_matches(spark):
    texts = ["10.0.0.1 " * 100_000, "+1 555-123-4567 555-123-4567 " * 20_000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find(df).collect()}
    assert all([tuple(s) for s in got[i].exact] == _plain(t) for i, t in enumerate(texts))
    assert len(got[0].exact) == 100_000


def test_spans_apart_from_others(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(60):
        cuts = sorted(rng.sample(range(2000), 2 * rng.randint(0, 150)))
        others = [(a, a + rng.randint(1, 12)) for a in rng.sample(range(2000), rng.randint(0, 90))]
        rows.append((list(zip(cuts[::2], cuts[1::2])), others))
    kind = "array<struct<start:int,end:int>>"
    df = spark.createDataFrame(rows, f"spans {kind}, others {kind}")
    for r in df.select("*", personal_data.apart_from(df["spans"], df["others"]).alias("free")).collect():
        assert r.free == [s for s in r.spans if not any(o.start < s.end and s.start < o.end for o in r.others)]


def test_votes_add_spans(spark):
    secret = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(i, f"the token = \"{secret[:-2]}{i:02d}\" stays, call (017) 555-77{i:02d} now") for i in range(40)]
    rows += [(100 + i, f"see http://host/a_long_public_page_number_{i}") for i in range(40)]
    got = {r.doc_id: {s.kind for s in r.spans} for r in personal_data.find(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()}
    assert all(got[i] == {"token", "national_phone"} for i in range(40)) and not any(got[100 + i] for i in range(40))


def test_reliabilities_separate_a_noisy_labeler():
    share = personal_data.vote_probabilities({"yyy": 400, "yyn": 380, "nny": 390, "nnn": 410, "yn-": 5})
    assert share["yyn"] > 0.95 and share["nny"] < 0.05
