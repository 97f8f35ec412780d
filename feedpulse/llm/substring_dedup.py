"""Removing word sequences that occur more than once in a collection.

A window is ``WINDOW`` words in a row.  Every word that lies in a window whose
words also stand somewhere else, in the same text or another, is removed.

Windows are routed by content: each belongs to the smallest hashed run of six
words in it (its anchor), so equal windows always meet, and neighbouring
windows with one anchor travel together as a segment.  Anchors that occur once
drop out early, unless their segment repeats a window in itself.  Equal
segments are counted before their words are fetched, once for each different
segment.  A shard of segments becomes an FM-index, and backward search gives
the stretches of every segment that occur more than once.

Words are runs of characters other than blank, tab and 0x0A-0x0D, as they
stand.  Null and empty texts have no words.  Repeated rows count as two texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.arrow_groups import by_key, whole_groups
from feedpulse.llm.fm_index import FMIndex
from feedpulse.llm.words import gram_hashes, mix, slices, utf8, word_hashes, word_spans
from feedpulse.session import checkpoint_dir

WINDOW = 35
ANCHOR = 6               # words of an anchor
SHARD_WORDS = 3_000_000  # words in one index, about


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:])


def segments(words: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """(text, first word, number of words, anchor, digest, repeats a window in itself) of all segments of some texts."""
    grams = gram_hashes(words, anchor)
    if len(words) < window:
        return *(np.empty(0, np.int64) for _ in range(5)), np.empty(0, bool)
    least = _sliding_min(mix(grams), window - anchor + 1)
    whole = gram_hashes(words, window)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[:len(least)] == text[window - 1:]
    new = np.r_[True, (least[1:] != least[:-1]) | ~inside[:-1]]
    # A repetitive text can keep one anchor for long: no segment has more windows than a window has words.
    runs = np.flatnonzero(new)
    since = np.arange(len(least)) - np.repeat(runs, np.diff(np.r_[runs, len(least)]))
    start = np.flatnonzero(inside & (since % (window - 1) == 0))
    stop = np.r_[start[1:], len(least)]
    out = np.flatnonzero(~inside)
    if len(out):
        stop = np.minimum(stop, np.r_[out, len(least)][np.searchsorted(out, start)])
    digest = mix(whole[start] + mix(whole[stop - 1] + (stop - start).astype(np.uint64)))
    return (text[start], start - first[text[start]], stop - start + window - 1, least[start].view(np.int64), digest.view(np.int64),
            _holds_twice(whole, start, stop))


def _holds_twice(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether each range of ``values`` holds an equal value twice."""
    sizes = stop - start
    owner = np.repeat(np.arange(len(start)), sizes)
    own = values[np.arange(len(owner)) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)] + mix(owner.astype(np.uint64))
    ordered = np.sort(own)
    twice = np.zeros(len(start), bool)
    twice[owner[np.isin(own, ordered[1:][ordered[1:] == ordered[:-1]])]] = True
    return twice


def _segment_rows(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """All segments; a negative size marks one that repeats a window in itself."""
    for batch in batches:
        keys = np.asarray(batch.column(0))
        for lo, hi in slices(batch.column(1)):
            raw, offsets = utf8(batch.column(1).slice(lo, hi - lo))
            starts, ends, first = word_spans(raw, offsets)
            text, at, size, own, digest, twice = segments(word_hashes(raw, starts, ends), first, window, anchor)
            size = np.where(twice, -size, size)  # the sign costs no room in the shuffle
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(digest), pa.array(keys[lo:hi][text]), pa.array(at.astype(np.int32)), pa.array(size.astype(np.int32))],
                                             ["anchor", "digest", "key", "at", "size"])


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted segments: (anchor, digest, times, words)."""
    for batch in batches:
        for lo, hi in slices(batch.column(0)):
            raw, offsets = utf8(batch.column(0).slice(lo, hi - lo))
            starts, ends, first = word_spans(raw, offsets)
            wanted = batch.column(1).slice(lo, hi - lo)
            each = wanted.flatten()
            row = np.repeat(np.arange(hi - lo), np.asarray(wanted.value_lengths()))
            begin = first[row] + np.asarray(each.field("at"))
            a, b = starts[begin], ends[begin + np.asarray(each.field("size")) - 1]
            yield pa.RecordBatch.from_arrays([each.field("anchor"), each.field("digest"), each.field("times"), pa.array([raw[i:j].tobytes().decode() for i, j in zip(a, b)], pa.string())],
                                             ["anchor", "digest", "times", "words"])


def _searched(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for table, _ in whole_groups(batches, "anchor"):
        held.append(table)
        size += table.num_rows * window * 3 // 2
        if size >= SHARD_WORDS:
            yield from _search_shard(pa.concat_tables(held), window)
            held, size = [], 0
    if held:
        yield from _search_shard(pa.concat_tables(held), window)


def _search_shard(table: pa.Table, window: int) -> Iterator[pa.RecordBatch]:
    table = table.combine_chunks()
    words, sizes = [], []
    for chunk in table["words"].chunks:
        for lo, hi in slices(chunk):
            raw, offsets = utf8(chunk.slice(lo, hi - lo))
            starts, ends, first = word_spans(raw, offsets)
            words.append(word_hashes(raw, starts, ends))
            sizes.append(np.diff(first))
    sizes = np.concatenate(sizes)
    index = FMIndex(np.concatenate(words), np.r_[0, np.cumsum(sizes)], np.asarray(table["times"]), int(sizes.max()))
    found = index.repeated(sizes, window)
    if found:
        row, a, b = np.array(found, np.int64).T
        yield pa.RecordBatch.from_arrays([table["anchor"].combine_chunks().take(pa.array(row)), table["digest"].combine_chunks().take(pa.array(row)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32))],
                                         ["anchor", "digest", "first", "last"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words that no range covers, joined by one blank, for texts in the last but one column."""
    for batch in batches:
        texts, ranges = batch.columns[-2:]
        for lo, hi in slices(texts):
            raw, offsets = utf8(texts.slice(lo, hi - lo))
            starts, ends, first = word_spans(raw, offsets)
            own = ranges.slice(lo, hi - lo)
            each = own.flatten()
            row = np.repeat(np.arange(hi - lo), np.asarray(own.value_lengths().fill_null(0)))
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, first[row] + np.asarray(each.field("first")), 1)
            np.add.at(change, first[row] + np.asarray(each.field("last")) + 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            counts = np.r_[0, np.cumsum(keep)][first]
            starts, sizes = starts[keep], ends[keep] - starts[keep] + 1
            final = counts[1:][np.diff(counts) > 0] - 1
            sizes[final] -= 1
            ends = np.cumsum(sizes)
            take = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
            data = np.r_[raw, np.uint8(32)][take]
            blank = np.ones(len(sizes), bool)
            blank[final] = False
            data[ends[blank] - 1] = 32
            text = pa.LargeStringArray.from_buffers(hi - lo, pa.py_buffer(np.r_[0, ends][counts].astype(np.int64)), pa.py_buffer(data.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(lo, hi - lo) for c in batch.columns[:-2]), text.cast(pa.string()), pa.array(np.diff(first)), pa.array(np.diff(first) - np.diff(counts))],
                [*batch.schema.names[:-2], "kept_text", "n_words", "n_removed"])


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with kept_text, n_words and n_removed instead of ``text_col``."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(_row_key(id_col, text_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    cut = texts.mapInArrow(lambda batches: _segment_rows(batches, window, anchor), "anchor long, digest long, key long, at int, size int")
    met = cut.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1 or size < 0")
    met = met.drop("n").withColumn("size", F.abs("size")).checkpoint()
    different = met.groupBy("anchor", "digest").agg(F.count("*").alias("times"), F.min(F.struct("key", "at", "size")).alias("one"))
    wanted = different.groupBy(F.col("one.key").alias("key")).agg(F.collect_list(F.struct("one.at", "one.size", "anchor", "digest", "times")).alias("wanted"))
    words = texts.join(wanted, "key").select("text", "wanted").mapInArrow(_fetched, "anchor long, digest long, times long, words string")
    found = by_key(words, "anchor").mapInArrow(lambda batches: _searched(batches, window), "anchor long, digest long, first int, last int")
    ranges = (met.join(found.distinct(), ["anchor", "digest"]).groupBy(F.col("key").alias("_key"))
              .agg(F.collect_set(F.struct((F.col("at") + F.col("first")).alias("first"), (F.col("at") + F.col("last")).alias("last"))).alias("_ranges")))
    kept = [c for c in docs.columns if c not in (text_col, "kept_text", "n_words", "n_removed")]
    joined = docs.select(*kept, F.col(text_col).cast("string").alias("_text"), _row_key(id_col, text_col).alias("_own")).join(ranges, F.col("_own") == F.col("_key"), "left")
    schema = docs.select(*kept, F.lit("").alias("kept_text"), F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed")).schema
    return joined.select(*kept, "_text", "_ranges").mapInArrow(_kept, schema)


def substring_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, removed words and a digest of what is kept."""
    out = remove_repeated(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
