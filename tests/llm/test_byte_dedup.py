"""Removed bytes against a set of all earlier strings, on texts made up for the test."""

import random

import numpy as np
import pytest

from feedpulse.llm import byte_dedup
from feedpulse.llm.run_index import RunIndex, join

SCHEMA = "doc_id long, text string"


def _plain(rows, window=100):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for a in range(len(data) - window + 1):
            if data[a:a + window] in seen:
                gone[a:a + window] = True
            seen.add(data[a:a + window])
        out[i] = (len(data), int(gone.sum()), int((np.diff(np.r_[False, gone].astype(int)) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone[:-1]]))
    return out


def _texts():
    rng = random.Random(4)
    some = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    shared = [some(n) for n in (80, 99, 100, 101, 130, 400, 1500)]
    texts = []
    for _ in range(120):
        texts.append("".join(rng.choice(shared) if rng.random() < 0.5 else some(rng.randint(0, 150)) for _ in range(rng.randint(0, 8))))
    long = some(3000)
    texts += [long[:k] + "#" + long[k:] for k in range(100, 2900, 400)] + texts[:5]
    return texts + [None, "", "a" * 99, "a" * 101, "a" * 5000, "ab" * 700, "x\0" * 90, "€" * 300, long * 2]


def _result(df):
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in byte_dedup.remove_earlier(df).collect()}


@pytest.mark.parametrize("many", [16, 2])
def test_equals_brute_force(spark, monkeypatch, many):
    monkeypatch.setattr(byte_dedup, "MANY", many)
    texts = _texts()
    random.Random(1).shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA + ", n_spans string").repartition(5)
    got, want = _result(df), _plain(rows)
    assert {i: x[:3] for i, x in got.items()} == {i: x[:3] for i, x in want.items()}
    assert got == want


def test_texts_longer_than_a_stretch(spark):
    rng = np.random.default_rng(2)
    text = bytes(rng.integers(97, 123, 4_300_000).astype(np.uint8)).decode()
    rows = [(1, text[4_100_000:]), (2, text), (3, text[:200_000] + text)]
    got = _result(spark.createDataFrame(rows, SCHEMA))
    assert [got[i][:3] for i in (1, 2, 3)] == [(200_000, 0, 0), (4_300_000, 200_000, 1), (4_500_000, 4_500_000, 1)]


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = "".join(map(str, range(200)))
    rows = [(5, text), (5, text), (None, text), (7, None)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = sorted((r.doc_id or 0, r.n_removed) for r in byte_dedup.remove_earlier(df).collect())
    assert got == [(0, len(text)), (5, 0), (5, 0), (7, 0)]
    assert byte_dedup.remove_earlier(df.limit(0)).count() == 0


def test_matching_statistics():
    rng = np.random.default_rng(1)
    for letters in (2, 4, 200):
        parts = [rng.integers(0, letters, rng.integers(1, 60)).astype(np.uint8) for _ in range(30)]
        queries = [rng.integers(0, letters + 1, rng.integers(1, 70)).astype(np.uint8) for _ in range(30)] + [np.concatenate(parts[i:i + 2]) for i in range(8)]
        text, starts = join(queries)
        got = RunIndex(join(parts)[0]).lengths(text, starts, np.array([len(q) for q in queries]))
        known = [p.tobytes() for p in parts]
        for query, start in zip(map(bytes, queries), starts):
            want = [max(n for n in range(len(query) - i + 1) if any(query[i:i + n] in p for p in known)) for i in range(len(query))]
            assert got[start:start + len(query)].tolist() == want
