"""Stages of the corpus pipeline and the whole of it, on texts made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, spans string, lang_pred string, leaks string, n_removed string"
ENGLISH = "the quick brown fox jumps over that lazy dog with nothing else to do on an autumn day while every bird sings".split()
GERMAN = "der schnelle braune fuchs springt heute ueber den faulen hund und schläft danach im garten hinter dem alten haus".split()


def _docs(spark, rows):
    own = [(i, t, lang, "s", len(t or ""), "a", "b", "c", "d", "e") for i, t, lang in rows]
    return spark.createDataFrame(own, SCHEMA)


def _text(seed, words=ENGLISH, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def _kept(stage, spark, rows, folder=""):
    docs = _docs(spark, rows)
    got = stage(spark, docs, folder)
    assert got.schema.names == docs.schema.names
    found = got.collect()
    assert all(tuple(r)[5:] == tuple("abcde") for r in found)
    return sorted(((r.doc_id, r.text, r.lang) for r in found), key=str)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, _text("benchmark", n=30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_without_any_language_label_stay(spark):
    rows = [(0, "a clean text", None), (1, "漢字", None), (2, "12 +-*", None), (3, "", None), (4, None, None)]
    assert _kept(corpus_pipeline.keep_known_languages, spark, rows) == rows[:2]


def test_language_is_filled_in(spark):
    rows = [(i, _text(i, words), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de"), (GERMAN, None)] * 3)]
    got = _kept(corpus_pipeline.keep_known_languages, spark, rows + [(20, "123", "en"), (21, None, "de"), (None, _text(9), "en")])
    assert sorted(x[2] for x in got) == ["de"] * 6 + ["en"] * 4


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c = _text("a"), _text("b"), _text("c")
    rows = [(1, a, "en"), (2, a + " end", "en"), (2, b, "en"), (4, c, "en"), (4, c, "en"), (None, c, "en"), (5, None, "en"), (6, "", "en"), (6, "", "en")]
    got = _kept(corpus_pipeline.drop_near_duplicates, spark, rows)
    texts = [t for _, t, _ in got]
    assert len(got) == 6 and texts.count(c) == texts.count(b) == 1 and (a in texts) != (a + " end" in texts)
    assert texts.count("") == 2 and texts.count(None) == 1


def test_repeated_lines_and_leaks_go(spark, folder):
    lines = [_text(i) for i in range(4)]
    rows = [(1, "\n".join(lines[:3]), "en"), (2, "\n".join([lines[3], *lines[:2]]), "en"), (3, "\n".join(lines[:2]), "en"), (4, None, "en"), (5, "", "en")]
    got = _kept(corpus_pipeline.drop_repeated_lines, spark, rows)
    assert [(i, t and t.strip()) for i, t, _ in got] == [(1, rows[0][1]), (2, lines[3]), (4, None), (5, "")]
    rows = [(1, _text(1), "en"), (2, _text(2) + " " + _text("benchmark", n=30) + " " + _text(3), "en"), (3, None, None)]
    assert [x[0] for x in _kept(corpus_pipeline.drop_benchmark_leaks, spark, rows, folder)] == [1, 3]


def test_whole_pipeline(spark, folder, tmp_path):
    rows = [(i, _text(i, words), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 4)]
    rows += [(20, _text(0), "en"), (21, _text("x") + " " + _text("benchmark", n=30), "en"), (22, None, None), (23, "+ -", "en")]
    _docs(spark, rows).write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    assert len(got) == 8 and all(r.n_tokens == len(r.ids) > 0 for r in got) and {r.doc_id for r in got} - {20} <= set(range(8))
    _docs(spark, []).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
