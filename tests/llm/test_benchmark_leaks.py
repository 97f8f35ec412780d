"""Leaks against brute-force approximate search, on passages made up for the test."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from feedpulse.llm import benchmark_leaks as m


def _brute(text, window, edits):
    row = [0] * (len(text) + 1)
    for i, byte in enumerate(window, 1):
        new = [i]
        for j, other in enumerate(text, 1):
            new.append(min(row[j - 1] + (byte != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row) <= edits


def test_windows_equal_brute_force():
    rng = random.Random(6)
    letters = "etaoin shrdlu"
    items = ["".join(rng.choices(letters, k=n)) for n in (40, 90, 130, 260)]
    known = m.Windows([1, 2, 3, 4], items)
    texts = []
    for item in items * 12:
        edited = list(item)
        for _ in range(rng.randint(0, 12)):
            at = rng.randrange(len(edited))
            edited[at:at + rng.randint(0, 1)] = rng.choices(letters, k=rng.randint(0, 2))
        texts.append("".join(rng.choices(letters, k=rng.randint(0, 60))) + "".join(edited) + "".join(rng.choices(letters, k=rng.randint(0, 60))))
    data, offsets = m.plain(pa.array(texts))
    want = {(i, w) for i in range(len(texts)) for w in range(len(known.bytes))
            if _brute(data[offsets[i]:offsets[i + 1]], known.bytes[w], known.edits[w])}
    assert len(want) > 40 and {(i, w) for i, w, _ in m._leaks(pa.array(texts), known)} == want


def test_rows_pass_whole_with_their_leaks(spark, monkeypatch):
    item = "What is the capital of the made-up country that this question asks for?"
    texts = [None, "", "x", item, "Intro.\n" + item.upper().replace(" ", "  ") + " end", item[:25], "y " * 60_000 + item]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)] * 2, "doc_id long, text string, leaks string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, ""), (10, "short"), (None, item[::-1])], "item_id long, text string")
    for size in (m.BLOCK_BYTES, 60):
        monkeypatch.setattr(m, "BLOCK_BYTES", size)
        got = m.mark(docs, bench).collect()
        assert len(got) == 2 * len(texts) and all(r.text == texts[r.doc_id] for r in got)
        assert {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in got} == {i: [(7, 0)] if i in (3, 4, 6) else [] for i in range(len(texts))}
    assert m.mark(docs.limit(0), bench).count() == 0 and m.mark(docs, bench.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_items_as_whole_words_and_one_word_items_alone():
    known = m.Windows([1, 2, 3, 4], ["What is 2+2?", "Yes.", "yes", "?!"])
    texts = ["What is 2 + 2", "so: what IS 2-2, then", "what is 2 22", "somewhat is 2 2", "what is 22", "yes", " Yes!", "yes, yes", "", None, "?!", "end of\nwhat is 2 2"]
    found = {(i, known.items[w], cost) for i, w, cost in m._leaks(pa.array(texts), known)}
    assert found == {(0, 1, 0), (1, 1, 0), (11, 1, 0), (5, 2, 0), (5, 3, 0), (6, 2, 0), (6, 3, 0)}


def test_texts_of_one_repeated_pattern(monkeypatch):
    known = m.Windows([1, 2], ["0 " * 60, "0 1 " * 8 + "2 " + "0 1 " * 8])
    texts = ["0 " * 3_000 + "0 1 " * 2_000, "0 1 " * 500, "0 " * 49]
    whole = m._leaks(pa.array(texts), known)
    monkeypatch.setattr(m, "SHARED", 1000)
    assert set(m._leaks(pa.array(texts), known)) == set(whole)
    assert {(i, known.items[w]) for i, w, _ in whole} == {(i, w) for i in (0, 1, 2) for w in (1, 2) if any(
        known.items[u] == w and _brute(np.frombuffer(f" {texts[i][:9_000]}".encode(), np.uint8), known.bytes[u], known.edits[u]) for u in range(len(known.bytes)))}


def test_memory_of_a_long_repeated_pattern():
    known = m.Windows([1], ["0 " * 60])
    tracemalloc.start()
    found = m._leaks(pa.array(["0 " * 1_000_000]), known)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {cost for _, _, cost in found} == {0} and most < 800 << 20
