"""Repeated runs of lines on texts made up for the test."""

import random

from feedpulse.llm import line_dedup


def _run(spark, texts):
    df = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, n_removed string")
    return line_dedup.drop_repeated_lines(df)


def test_later_runs_go_and_first_ones_stay(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\nq\nb"), (4, "a\n\nb\n\nc\nz"), (5, None), (6, ""), (7, "\n\n"), (8, "k\nl\nm\nn\nk\nl\nm"),
             (9, "x\nb\nc\nd\ny"), (None, "r\ns\nt"), (10, "r\ns\nt"), (11, "a"), (11, "a")]
    got = sorted(((r.doc_id, r.text, r.n_removed) for r in _run(spark, texts).collect()), key=str)
    want = [(1, "a\nb\nc\nd", 0), (2, "x\ny", 3), (3, "a\nq\nb", 0), (4, "z", 5), (5, None, 0), (6, "", 0), (7, "\n\n", 0), (8, "k\nl\nm\nn", 3),
            (9, "", 5), (None, "r\ns\nt", 0), (10, "", 3), (11, "a", 0), (11, "a", 0)]
    assert got == sorted(want, key=str)
    assert _run(spark, texts).limit(0).count() == 0 and _run(spark, [(1, None)]).count() == 1


def test_long_lines_and_runs_of_two_go_between_any_neighbours(spark):
    long, short = " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))
    texts = [(1, f"a\n{long}\nb\n{short}"), (2, f"c\n  {long}\nd"), (3, long), (4, f"{short}\ne"), (5, f"f\n{long}\n{long}\n\ng")]
    texts += [(10 + i, f"own {i}\nleft {i}\nx {i // 2}\ny {i // 2}\nright {i}\nend {i}") for i in range(40)]
    got = {r.doc_id: (r.text, r.n_removed) for r in _run(spark, texts).collect()}
    assert [got[i] for i in range(1, 6)] == [(texts[0][1], 0), ("c\nd", 1), ("", 1), (texts[3][1], 0), ("f\n\ng", 2)]
    assert all(got[10 + i] == ((f"own {i}\nleft {i}\nright {i}\nend {i}", 2) if i % 2 else (texts[5 + i][1], 0)) for i in range(40))


def test_guarantee_on_random_texts(spark):
    rng = random.Random(4)
    texts = [(i, "\n".join(f"line {rng.randrange(40)}" if rng.random() < 0.3 else f"own {i} {j}" for j in range(rng.randint(1, 30)))) for i in range(60)]
    passage = [f"shared {i}" for i in range(4)]
    for i in range(0, 60, 2):
        lines = texts[i][1].split("\n")
        at = rng.randint(0, len(lines))
        texts[i] = (i, "\n".join(lines[:at] + passage + lines[at:]))
    got = {r.doc_id: r.text.split("\n") for r in _run(spark, texts).collect()}
    before = {i: t.split("\n") for i, t in texts}
    assert [i for i in got if "shared 1" in got[i]] == [0]
    assert {line for t in got.values() for line in t if line} == {line for t in before.values() for line in t}
