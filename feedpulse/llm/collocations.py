"""Phrases whose words stand together more often than apart, per language.

Phrases are counted by dynamic itemset counting.  The corpus is scanned shard
by shard, in a cycle.  A phrase of two or three words is counted from the
first shard before which both its shorter phrases had reached the threshold,
for exactly one full cycle, so that its count is exact.  Words, pairs and
triples are counted in the same scan, and a phrase that ends its cycle below
the threshold is dropped.

Tasks look up what has reached the threshold in two tables of fixed size.
Phrases that share a slot can only start each other's successors too early,
which costs work but changes no count.  Phrases are held as 64-bit hashes; the
words of those that reach the threshold are fetched at the end.

Texts are lower-cased (A-Z) and split at ``.,;:!?`` and line breaks; a phrase
never crosses such a place.  Null texts count as empty, null languages as
``und``.  Repeated rows count each time.  Ties in score go to the larger count,
then to the smaller phrase.  An empty table gives no phrases.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.words import gram_hashes, mix, slices, utf8, word_hashes, word_spans
from feedpulse.session import checkpoint_dir

LEAST = 10            # times a phrase must occur
BEST = 2000           # phrases reported for each language
LONGEST = 3
SHARDS = 2
SLOTS = 1 << 24       # slots of a table of reached phrases, one byte each
WANTED_SLOTS = 1 << 27
SENT = 1 << 21        # different phrases that a task holds before it passes them on
NEVER = 255
_SIZE_BITS = 2        # the low bits of a phrase's hash give its number of words; 0 stands for all words of a language

_ENDS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[_ENDS] = 32


def _phrases(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(hashes of all runs of 1, 2 and 3 words, which of them lie within one piece, texts, word starts and ends) of parts of a batch
    of (language hash, text)."""
    for lo, hi in slices(batch.column(1)):
        raw, offsets = utf8(batch.column(1).slice(lo, hi - lo))
        text = _FOLDED[raw]
        starts, ends, first = word_spans(text, offsets)
        if not len(starts):
            continue
        languages = mix(np.asarray(batch.column(0).slice(lo, hi - lo)).view(np.uint64))
        doc = np.repeat(np.arange(hi - lo), np.diff(first))
        words = mix(word_hashes(text, starts, ends) + languages[doc])
        piece = np.cumsum(_ENDS[raw], dtype=np.int64)[starts] + doc
        hashes = [words, *(gram_hashes(words, n) for n in range(2, LONGEST + 1))]
        keys = [h & ~np.uint64(3) | np.uint64(n) for n, h in enumerate(hashes, 1)]
        # Both parts of ``piece`` only grow, so equal sums mean one text and one piece.
        yield keys, [piece[:len(k)] == piece[len(words) - len(k):] for k in keys], text, starts, ends, doc, lo


def _slot(keys: np.ndarray, slots: int) -> np.ndarray:
    return (keys >> np.uint64(_SIZE_BITS)) & np.uint64(slots - 1)


def _scan(batches: Iterator[pa.RecordBatch], step: int, reached: list[np.ndarray], most: int) -> Iterator[pa.RecordBatch]:
    """(phrase, since, times) of all phrases that are counted in this step."""
    held, size = [], 0
    for batch in batches:
        for keys, inside, *_, doc, lo in _phrases(batch):
            if step < SHARDS:
                languages, times = np.unique(np.asarray(batch.column(0)).view(np.uint64)[lo + doc], return_counts=True)
                held += [(languages & ~np.uint64(3), np.zeros(len(languages), np.uint8), times), _counted(keys[0], np.zeros(len(keys[0]), np.uint8))]
            for n in range(1, LONGEST):
                met = reached[n - 1][_slot(keys[n - 1], len(reached[n - 1]))]
                since = np.maximum(met[:-1], met[1:])
                now = inside[n] & (since < step) & (since >= max(0, step - SHARDS))
                held.append(_counted(keys[n][now], since[now] + np.uint8(1)))
            size += sum(len(k) for k, *_ in held[-LONGEST:])
            if size > 2 * most:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > most:
                    yield _batch(held.pop())
                    size = 0
    if held:
        yield _batch(_merged(held))


def _counted(keys: np.ndarray, since: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, at, times = np.unique(keys, return_index=True, return_counts=True)
    return keys, since[at], times


def _merged(held: list[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, since, times = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys)
    first = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0][:len(keys)])
    return keys[order][first], since[order][first], np.add.reduceat(times[order], first) if len(first) else times


def _batch(rows: tuple) -> pa.RecordBatch:
    keys, since, times = rows
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(since.astype(np.int8)), pa.array(times)], ["phrase", "since", "times"])


def _bitmap(phrases: DataFrame, slots: int) -> np.ndarray:
    """Packed bits, one for each slot, set where ``phrases`` has a phrase.  This is all that the driver sees of them."""
    slot = F.shiftright("phrase", _SIZE_BITS).bitwiseAND(F.lit(slots - 1))
    pages = phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit(32767))))
    out = np.zeros(slots // 8, np.uint8)
    for page, bits in pages.toLocalIterator():
        out[page << 12:(page + 1) << 12] = np.frombuffer(bits, np.uint8)
    return out


def _shared(spark: SparkSession, *tables: np.ndarray) -> Broadcast:
    """Tables for all tasks; sparse ones take little room.  Destroy them when the step's rows are stored."""
    return spark.sparkContext.broadcast([zlib.compress(t.tobytes(), 1) for t in tables])


def _tables(shared: Broadcast) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(t), np.uint8) for t in shared.value]


def _size() -> Column:
    return F.col("phrase").bitwiseAND(F.lit(3))


def counted(texts: DataFrame, folder: str, least: int = LEAST) -> DataFrame:
    """(phrase, times) of all phrases of ``texts`` (language, text) that occur ``least`` times, and of every language's words together.

    Each step's counts are written below ``folder``."""
    spark = texts.sparkSession
    reached = [np.full(SLOTS, NEVER, np.uint8) for _ in range(LONGEST - 1)]
    state = None
    for step in range(LONGEST * SHARDS):
        shared = _shared(spark, *reached)
        shard = texts.where(F.pmod(F.xxhash64("text"), F.lit(SHARDS)) == step % SHARDS)
        new = shard.mapInArrow(lambda batches, step=step, shared=shared: _scan(batches, step, _tables(shared), SENT), "phrase long, since byte, times long")
        rows = new if state is None else state.unionByName(new)
        summed = rows.groupBy("phrase", "since").agg(F.sum("times").alias("times"))
        open_ = F.col("since") + SHARDS > step + 1
        summed.where(open_ | (F.col("times") >= least) | (_size() == 0)).write.parquet(f"{folder}/{step}")
        shared.destroy()
        state = spark.read.parquet(f"{folder}/{step}")
        for n in range(1, LONGEST):
            if n - 1 <= step < n * SHARDS:
                now = np.unpackbits(_bitmap(state.where((_size() == n) & (F.col("times") >= least)), SLOTS), bitorder="little").astype(bool)
                reached[n - 1] = np.where(now & (reached[n - 1] == NEVER), np.uint8(step), reached[n - 1])
    return state.select("phrase", "times")


def _named(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(phrase, language, words, cuts) of wanted phrases, mostly once for each task; a cut is the pair of parts before and after it."""
    sent = np.empty(0, np.uint64)
    for batch in batches:
        for keys, inside, text, starts, ends, doc, lo in _phrases(batch):
            for n in range(2, LONGEST + 1):
                slot = _slot(keys[n - 1], WANTED_SLOTS)
                at = np.flatnonzero(inside[n - 1] & ((wanted[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1).astype(bool))
                own, first = np.unique(keys[n - 1][at], return_index=True)
                new = np.isin(own, sent, invert=True)
                own, at = own[new], at[first[new]]
                sent = np.concatenate([sent if len(sent) < SENT else sent[:0], own])
                cuts = np.stack([x for k in range(1, n) for x in (keys[k - 1][at], keys[n - k - 1][at + k])], axis=1).view(np.int64)
                pairs = pa.StructArray.from_arrays([pa.array(cuts[:, ::2].ravel()), pa.array(cuts[:, 1::2].ravel())], ["left", "right"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(own.view(np.int64)), batch.column(0).take(pa.array(lo + doc[at])),
                    pa.array([b" ".join(text[starts[i + k]:ends[i + k]].tobytes() for k in range(n)).decode() for i in at], pa.string()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * (n - 1)), pairs)], ["phrase", "language", "words", "cuts"])


def named(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with language, words and cuts.  A share of the texts has most of them; the others are looked up everywhere."""
    spark, found = texts.sparkSession, []
    for some in (texts.where(F.pmod(F.xxhash64("text"), F.lit(8)) == 0), texts):
        shared = _shared(spark, _bitmap(phrases, WANTED_SLOTS))
        rows = some.mapInArrow(lambda batches, shared=shared: _named(batches, *_tables(shared)), "phrase long, language long, words string, cuts array<struct<left:long,right:long>>")
        one = rows.groupBy("phrase").agg(F.min(F.struct("language", "words", "cuts")).alias("one"))
        found.append(phrases.join(one, "phrase").select(*phrases.columns, "one.*").checkpoint())
        shared.destroy()
        phrases = phrases.join(found[-1].select("phrase"), "phrase", "left_anti")
    return found[0].unionByName(found[1])


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of every language by how much of their parts' occurrences they make up.

    A phrase counts a times, the parts before and after a cut l and r times, and
    the cut scores floor(1000000 * a * a / (l * r)); a phrase has the score of
    its lowest cut.  Phrases that mostly occur within one longer phrase are left
    out."""
    folder = f"{checkpoint_dir(docs.sparkSession)}/phrases-{uuid4().hex}"
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(F.xxhash64(lang).alias("language"), F.col(text_col).cast("string").alias("text"))
    state = counted(texts, folder, least)
    phrases = named(texts, state.where(_size() >= 2).withColumnRenamed("times", "a"))
    part = lambda side: state.select(F.col("phrase").alias(side), F.col("times").alias(side[0]))
    cuts = phrases.select("phrase", "a", F.posexplode("cuts").alias("k", "cut")).select("phrase", "a", "k", "cut.*").join(part("left"), "left").join(part("right"), "right")
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(13,0)) * cast(a as decimal(13,0)) div (cast(l as decimal(13,0)) * cast(r as decimal(13,0)))")
    lowest = cuts.groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    longer = phrases.where(_size() == LONGEST).select(F.explode(F.array(F.col("cuts")[0]["right"], F.col("cuts")[1]["left"])).alias("phrase"), F.col("a").alias("within"))
    most = longer.groupBy("phrase").agg(F.max("within").alias("within"))
    own = phrases.join(most, "phrase", "left").where(F.col("within").isNull() | (100 * F.col("within") < 50 * F.col("a"))).join(lowest, "phrase")
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("cut.score"), F.desc("a"), "words"))
    top = own.select("language", "words", "a", "cut").withColumn("rank", place.cast("long")).where(F.col("rank") <= best)
    totals = state.where(_size() == 0).select("phrase", F.col("times").alias("n"))
    names = docs.select(lang.alias("lang")).distinct().withColumn("language", F.xxhash64("lang"))
    top = top.withColumn("phrase", F.expr("language & ~3L")).join(totals, "phrase").join(names, "language")
    return top.select("lang", "rank", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text"))
