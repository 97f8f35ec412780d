"""Manifests against a plain recursive tree, on rows made up for the test."""

import zlib
from hashlib import sha256

from feedpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string"


def _h(parts):
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)


def _tree(nodes):
    """The root, and for every node the runs on its way up with its place in each."""
    ways, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for way, i in zip(ways, at):
            way.append((runs[i // 3], i % 3))
        at, level = [i // 3 for i in at], [_h(run) for run in runs]
    return level[0], ways


def _plain(rows):
    parts = {}
    for row in sorted(rows):
        parts.setdefault(row[1], []).append(row)
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in parts[s]]) for s in order}
    root, tops = _tree([trees[s][0] for s in order])
    out = {}
    for s, top in zip(order, tops):
        for row, way in zip(parts[s], trees[s][1]):
            even = zlib.crc32(str(row[0]).encode()) % 2 == 0
            node = _leaf((*row[:4], row[4] and row[4].replace("\n", "")) if even else row)
            for run, i in way + top:
                node = _h([*run[:i], node, *run[i + 1:]])
            beside = _h("".join(x for j, x in enumerate(run) if j != i) for run, i in way + top)
            out[row[0]] = (_leaf(row), trees[s][0], root, beside, node, node == root)
    return out


def _result(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    return [tuple(r) for r in manifest.manifest_job(spark, str(tmp_path)).collect()]


def test_equals_a_plain_tree(spark, tmp_path):
    rows = [(i * 7 % 100_003 if i % 5 else i * 1_000_003, "big", "en", i, f"text {i}\nmore é") for i in range(5000)]
    rows += [(10**12 + i, s, None, None, t) for i, (s, t) in enumerate([(None, "a\n"), (None, None), ("", ""), ("é", "x"), ("z", "\n"), ("z", "b"), ("z", "c"), ("z", "d")])]
    rows = list({r[0]: r for r in rows}.values())
    got = _result(spark, rows, tmp_path)
    assert {r[0]: r[1:] for r in got} == _plain(rows) and len(got) == len(rows)


def test_one_row_and_none(spark, tmp_path):
    assert _result(spark, [(5, "s", "en", 1, "a")], tmp_path / "one") == [(5, *_plain([(5, "s", "en", 1, "a")])[5])]
    assert _result(spark, [], tmp_path / "none") == []


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    a, b, c, lost = (1, "s", "en", 1, "a"), (1, "s", "en", 1, "b"), (2, "s", "en", 1, "c"), (None, "s", "en", 1, "n")
    got = _result(spark, [a, a, b, c, lost], tmp_path)
    first = min(a, b, key=_leaf)
    want = _plain([first, c])
    assert len(got) == 5 and {r[3] for r in got} == {want[2][2]}
    assert sorted(r[1] for r in got if r[6]) == sorted([_leaf(c)] + [_leaf(first)] * (2 if first is a else 1))
    assert [r[4:] for r in got if r[0] is None] == [(None, None, False)]
