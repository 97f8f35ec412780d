"""Language identification of whole texts, with spans for mixed ones.

A model holds, per learned language, log weights of hashed letter runs of
three and four letters (word borders count) and the scripts that the language
is written in.  Each word gets a score per language; languages not written in
the word's script are out.  The best path over the words, with a penalty for
every switch of language, labels the spans, and the language that most letters
fall to is the prediction; its share of the letters is the score.

The weights are fitted on labelled rows.  Of a language with more than
``TRAINING_DOCS`` different texts about that many are taken, whole, by a hash
of their text; smaller languages are learned from all they have.  A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.words import slices

TRAINING_DOCS = 5_000    # different texts learned from, for each language
SLOTS = 1 << 16          # hashed letter runs of each length
SWITCH = 12.0            # log score that a change of language costs
FOREIGN_SCRIPT = -40.0
MOST_LANGUAGES = 400
UNKNOWN = "und"
SLICE_BYTES = 1 << 20
PATH_CELLS = 1 << 23     # word scores walked together, unless one text has more

# First and last code point of the blocks of each script; letters elsewhere count as one more.
SCRIPTS = [
    [(0x41, 0x24F), (0x1E00, 0x1EFF)],                      # Latin
    [(0x370, 0x3FF), (0x1F00, 0x1FFF)],                     # Greek
    [(0x400, 0x52F)],                                       # Cyrillic
    [(0x531, 0x58F)],                                       # Armenian
    [(0x590, 0x5FF)],                                       # Hebrew
    [(0x600, 0x6FF), (0x750, 0x77F)],                       # Arabic
    [(0x900, 0x97F)], [(0x980, 0x9FF)],                     # Devanagari, Bengali
    [(0xB80, 0xBFF)], [(0xC00, 0xC7F)],                     # Tamil, Telugu
    [(0xE00, 0xE7F)],                                       # Thai
    [(0x10A0, 0x10FF)],                                     # Georgian
    [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],                   # Hangul
    [(0x3040, 0x30FF)],                                     # Kana
    [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FFFF)],  # Han
]


@lru_cache(maxsize=1)
def script_table() -> np.ndarray:
    """The script number of every letter's code point, 0 for what is no letter."""
    table = np.fromiter((chr(c).isalpha() for c in range(0x30000)), np.int8, 0x30000) * np.int8(len(SCRIPTS) + 1)
    for number, blocks in enumerate(SCRIPTS, 1):
        for first, last in blocks:
            table[first:last + 1] = np.where(table[first:last + 1] > 0, number, 0)
    return table


@dataclass
class Words:
    """The words of some texts: where they lie and the letter runs they hold."""

    starts: np.ndarray       # first code point, over all texts
    ends: np.ndarray
    first: np.ndarray        # first word of each text, and their number
    text_starts: np.ndarray
    script: np.ndarray
    grams: tuple[np.ndarray, np.ndarray]
    cuts: np.ndarray         # of the letter runs, where words begin and end


def words_of(texts: pa.Array) -> Words:
    low = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    points = np.frombuffer(("\n".join([*low.to_pylist(), ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.asarray(pc.utf8_length(low), np.int64) + 1
    text_starts = np.r_[0, np.cumsum(lengths)]
    scripts = script_table()[np.minimum(points, 0x2FFFF)]
    letter = scripts > 0
    before = np.r_[False, letter[:-1]]
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(~letter & before)
    c = np.where(letter, points, 0).astype(np.uint64)
    back = [np.zeros_like(c) for _ in range(3)]
    for n in range(3):
        back[n][n + 1:] = c[:-n - 1]
        if n:
            back[n][back[n - 1] == 0] = 0
    three = (c * np.uint64(0x9E3779B97F4A7C15)) ^ (back[0] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (back[1] * np.uint64(0x165667B19E3779F9))
    four = (three + back[2] * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9FB21C651E98DF25)
    three *= np.uint64(0xD6E8FEB86659FD93)
    shift = np.uint64(64 - (SLOTS.bit_length() - 1))
    return Words(starts, ends, np.searchsorted(starts, text_starts), text_starts, scripts[starts],
                 ((three >> shift).astype(np.int64), (four >> shift).astype(np.int64)), np.c_[starts, ends + 1].reshape(-1))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray      # (run length, slot, language)
    written_in: np.ndarray   # (script, language): whether the language uses the script
    common: int              # the language of most training letters


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of letter runs (kind 0 and 1) and of words by script (kind 2), per language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), object)
        for lang in set(langs):
            texts = batch.column(0).filter(pa.array(langs == lang))
            own = counts.setdefault(lang, np.zeros((3, SLOTS), np.int64))
            for lo, hi in slices(texts, SLICE_BYTES):
                w = words_of(texts.slice(lo, hi - lo))
                inside = np.zeros(int(w.text_starts[-1]) + 1, np.int8)
                np.add.at(inside, w.starts, 1)
                np.add.at(inside, w.ends + 1, -1)
                inside = np.cumsum(inside)[:len(w.grams[0])] > 0
                for kind in (0, 1):
                    own[kind] += np.bincount(w.grams[kind][inside], minlength=SLOTS)
                own[2] += np.bincount(w.script, minlength=SLOTS)
    for lang, own in counts.items():
        kind, slot = np.nonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(kind), pa.string()), pa.array(kind * SLOTS + slot), pa.array(own[kind, slot])],
                                         ["lang", "place", "n"])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = TRAINING_DOCS) -> Model:
    """A model of the languages in ``lang_col``; rows without text or label are left out."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    # A share of all hash values holds about ``most`` different texts of each language, however many there are.
    sizes = rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).limit(MOST_LANGUAGES + 1).collect()
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"more than {MOST_LANGUAGES} languages")
    large = [x for r in sizes if r.n > most for x in (F.lit(r.lang), F.lit(most / r.n * 2.0**64 - 2.0**63))]
    if large:
        share = F.try_element_at(F.create_map(*large), F.col("lang"))
        rows = rows.where(share.isNull() | (F.xxhash64("text") < share)).dropDuplicates(["lang", "text"])
    found = rows.mapInArrow(_count_rows, "lang string, place long, n long").groupBy("lang", "place").agg(F.sum("n").alias("n"))
    languages = sorted(r.lang for r in sizes)
    counts = np.zeros((3, SLOTS, max(1, len(languages))))
    table = found.toPandas()  # at most three tables of slots per language
    counts.reshape(3 * SLOTS, -1)[table["place"], np.searchsorted(languages, table["lang"]) if len(table) else []] = table["n"]
    weights = np.log(counts[:2] + 0.5) - np.log(counts[:2].sum(axis=1, keepdims=True) + 0.5 * SLOTS)
    weights -= weights.mean(axis=2, keepdims=True)
    written = counts[2, :len(SCRIPTS) + 2]
    return Model(languages, weights.astype(np.float32), written > 0.001 * written.sum(axis=0, keepdims=True), int(written.sum(axis=0).argmax()))


def word_scores(w: Words, model: Model) -> np.ndarray:
    """(word, language) log scores, relative to the mean language."""
    if not len(w.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    scores = np.add.reduceat(model.weights[0][w.grams[0]] + model.weights[1][w.grams[1]], w.cuts[:-1] if w.cuts[-1] >= len(w.grams[0]) else w.cuts, axis=0)[::2]
    allowed = model.written_in[w.script]
    return np.where(allowed | ~allowed.any(axis=1, keepdims=True), scores, FOREIGN_SCRIPT + np.minimum(scores, 0))


def best_paths(texts: list[np.ndarray], switch: float = SWITCH) -> list[np.ndarray]:
    """For the word scores of each text, the languages on the path of largest total score less the switches."""
    out: list[np.ndarray] = []
    open_texts = []
    for i, scores in enumerate(texts):
        best = int(scores.sum(axis=0).argmax()) if len(scores) else 0
        out.append(np.full(len(scores), best))
        gain = np.cumsum(scores - scores[:, best:best + 1], axis=0, dtype=np.float64)
        low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
        # With m switches at most m - 1 inner stretches and both ends can be in another language:
        # if none of the inner ones gains a switch's worth, nor both ends together, one language is best.
        if len(scores) and max((gain - low).max(), max(gain.max(), 0) + (gain[-1] - low[-1]).max()) > switch:
            open_texts.append(i)
    open_texts.sort(key=lambda i: -len(texts[i]))
    while open_texts:
        together = max(1, PATH_CELLS // texts[open_texts[0]].size)
        for i, path in zip(open_texts, _walked([texts[i] for i in open_texts[:together]], switch)):
            out[i] = path
        open_texts = open_texts[together:]
    return out


def _walked(texts: list[np.ndarray], switch: float) -> list[np.ndarray]:
    """Viterbi paths of several texts, longest first, one word of each at a time."""
    sizes = np.array([len(t) for t in texts])
    scores = np.zeros((sizes[0], len(texts), texts[0].shape[1]), np.float32)
    for j, text in enumerate(texts):
        scores[:len(text), j] = text
    alive = np.searchsorted(-sizes, -np.arange(sizes[0]))  # texts that have a word at each place
    back = np.zeros(scores.shape, np.int16)
    total, rows, own = scores[0].astype(np.float64), np.arange(len(texts)), np.arange(scores.shape[2])
    for at in range(1, sizes[0]):
        now = total[:alive[at]]
        top = now.argmax(axis=1)
        changed = (now[rows[:len(now)], top] - switch)[:, None]
        back[at, :len(now)] = np.where(now >= changed, own, top[:, None])
        np.maximum(now, changed, out=now)
        now += scores[at, :len(now)]
    state, path = total.argmax(axis=1), np.empty(scores.shape[:2], np.int64)
    for at in range(sizes[0] - 1, 0, -1):
        n = alive[at]
        path[at, :n] = state[:n]
        state[:n] = back[at, rows[:n], state[:n]]
    path[0] = state
    return [path[:n, j] for j, n in enumerate(sizes)]


def label(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, score and spans: array of (start, end, lang) in characters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score", "spans") if text_col not in ("lang_pred", "score", "spans") else docs
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        names = np.array(m.languages or [UNKNOWN], object)
        for batch in batches:
            for lo, hi in slices(batch.column(batch.num_columns - 1), SLICE_BYTES):
                rows = batch.slice(lo, hi - lo)
                w = words_of(rows.column(rows.num_columns - 1))
                scores = word_scores(w, m) if m.languages else np.zeros((len(w.starts), 1), np.float32)
                paths = best_paths([scores[a:b] for a, b in zip(w.first[:-1], w.first[1:])])
                langs, shares, spans = [], [], []
                for i in range(rows.num_rows):
                    a, b = w.first[i], w.first[i + 1]
                    if a == b:
                        langs.append(UNKNOWN)
                        shares.append(0.0)
                        spans.append([])
                        continue
                    path = paths[i]
                    letters = np.bincount(path, w.ends[a:b] - w.starts[a:b])
                    top = int(letters.argmax()) if scores[a:b].any() else m.common
                    langs.append(names[top])
                    shares.append(float(letters.max() / letters.sum()))
                    cut = np.flatnonzero(np.r_[True, path[1:] != path[:-1]])
                    ends = w.ends[a:b][np.r_[cut[1:] - 1, len(path) - 1]] - w.text_starts[i]
                    spans.append([{"start": int(s), "end": int(e), "lang": names[p]} for s, e, p in
                                  zip(w.starts[a:b][cut] - w.text_starts[i], ends, path[cut])])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.array(langs, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, pa.list_(span))],
                    [*rows.schema.names[:-1], "lang_pred", "score", "spans"])

    empty = {"lang_pred": F.lit(""), "score": F.lit(0.0), "spans": F.lit(None).cast("array<struct<start:int,end:int,lang:string>>")}
    return kept.withColumn("_labelled_text", F.col(text_col).cast("string")).mapInArrow(run, kept.withColumns(empty).schema)


def held_out(id_column: Column) -> Column:
    """Whether a row belongs to the fifth that the model never learns from."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def language_job(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the rows that aren't held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return label(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "spans")
