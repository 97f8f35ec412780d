"""Held-out accuracy, mixed texts, odd texts, and the path against all paths."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedpulse.llm import language


@pytest.fixture(scope="module")
def model(spark):
    made_up = {"aa": "the quick brown fox jumps over that lazy dog with nothing to do ", "bb": "der schnelle braune fuchs springt ueber den faulen hund und schläft ",
               "cc": "съешь же ещё этих мягких французских булок да выпей чаю "}
    rows = [(t * n, k) for k, t in made_up.items() for n in (1, 3, 9)] + [(None, "aa"), ("the", None), ("", "dd")]
    return language.train(spark.createDataFrame(rows, "text string, lang string"))


def test_odd_and_mixed_texts(spark, model):
    texts = {1: None, 2: "", 3: "12 +-* \n", 4: "The DOG", 5: "французских", 6: "漢字", 7: "x" * 400_000,
             8: "the quick brown fox jumps over that lazy dog. der schnelle braune fuchs springt ueber den faulen hund und schläft"}
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts.items()] * 2, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in language.label(docs, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["und", "und", "und", "aa", "cc"]
    assert got[6].lang_pred in model.languages and got[7].lang_pred in model.languages
    assert [s.lang for s in got[8].spans] == ["aa", "bb"]
    assert texts[8][got[8].spans[1].start:].startswith("der") and got[8].spans[1].end == len(texts[8])
    assert language.label(docs.limit(0), model).count() == 0


def test_paths_are_the_best_of_all_paths(monkeypatch):
    rng = np.random.default_rng(1)
    texts = [rng.normal(size=(rng.integers(0, 7), 3)) * rng.choice([1, 4]) for _ in range(80)]
    for cells in (language.PATH_CELLS, 30):
        monkeypatch.setattr(language, "PATH_CELLS", cells)
        for s, found in zip(texts, language.best_paths(texts, 2.5)):
            value = lambda p: sum(s[i, l] for i, l in enumerate(p)) - 2.5 * sum(a != b for a, b in zip(p, p[1:]))
            assert value(found) == pytest.approx(max(map(value, itertools.product(range(3), repeat=len(s)))), abs=1e-5)


def test_held_out_accuracy(spark, sf001):
    got = language.language_job(spark, sf001)
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    right = got.where("held_out").join(truth.where("lang is not null"), "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.97


def test_rare_languages_are_learned_beside_very_common_ones(spark):
    rows = [(f"the fox number {i} jumps over that lazy dog", "aa") for i in range(3000)] + [("the same text again and again", "aa")] * 500
    rows += [("der braune fuchs springt ueber den faulen hund", "bb")]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), most=20)
    docs = spark.createDataFrame([(1, "braune fuchs"), (2, "lazy dog")], "doc_id long, text string")
    assert [r.lang_pred for r in language.label(docs, model).orderBy("doc_id").collect()] == ["bb", "aa"]
