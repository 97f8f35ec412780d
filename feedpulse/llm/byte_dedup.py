"""Removing byte strings that an earlier place of the collection already has.

A window is ``WINDOW`` bytes of one text.  Every byte in a window whose bytes
also start earlier, in a text with a smaller id or further ahead in the same
text, is removed.

Windows meet by content.  Each belongs to the smallest hashed run of ``GRAM``
bytes in it (its anchor), and neighbouring windows of one anchor form a
segment.  Tasks merge their equal segments and pass on one row for each anchor,
packed by the hundreds, so a passage that many texts share takes little room.
Of equal segments the first stays.  Different segments of one anchor go to a
shard, whose first segments become a run-length index; the later ones are
streamed through it, and long matches are marked.  An anchor with more than
``MANY`` different segments would fill a shard: its windows are compared one by
one, by their hashes.

Texts count as UTF-8, null ones as empty.  What is kept is returned as bytes,
since a removed string can begin inside a character.  Rows that agree in id and
text count as one document and keep the same; rows with one id and different
texts follow each other in the order of a hash; rows without an id come last.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.arrow_groups import by_key, whole_groups
from feedpulse.llm.run_index import RunIndex, join
from feedpulse.llm.words import SLICE_BYTES, mix, slices, utf8
from feedpulse.operators.sinks import stored
from feedpulse.session import checkpoint_dir

WINDOW = 100
GRAM = 24
MANY = 32                  # different segments of an anchor that a shard takes
SHARD_BYTES = 1_500_000
_PLACE_BITS = np.uint64(23)  # of a window's place among SLICE_BYTES

# What is known of a range of windows.  It is removed unless it is the first of its kind.
SEGMENT, FIRST, FIRST_SINGLE, GONE = range(4)
_FIELDS = [("anchor", np.int64), ("digest", np.int64), ("id", np.int64), ("key", np.int64), ("at", np.int32), ("size", np.uint8), ("state", np.uint8)]
# Within its task a segment is the only one of its anchor, the first of several, one of the others, or a copy of one.
# A settled one is known to be the first of its kind in all tasks.
_ALONE, _SHARED, _OTHER, _COPY, _SETTLED = range(5)


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    h = (a * np.uint64(0x9E3779B97F4A7C15)) ^ b
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def _hashes(raw: np.ndarray, *sizes: int) -> list[np.ndarray]:
    """A hash of every run of each of the given sizes (at least 8)."""
    units = {8: mix(np.lib.stride_tricks.sliding_window_view(raw, 8).copy().view(np.uint64)[:, 0])}
    out = []
    for size in sizes:
        width = max(w for w in units if w <= size)
        while width * 2 <= size:
            units[width * 2] = _pair(units[width][:-width], units[width][width:])
            width *= 2
        rest = size - width
        out.append(_pair(units[width][:len(raw) - size + 1], units[width][rest:]))
    return out


def _cut(raw: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, ...]:
    """(first window, windows, anchor, digest) of the segments of a stretch of texts; ``row`` is the text of each byte."""
    gram, whole = _hashes(raw, GRAM, WINDOW)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    least, width, span = gram & ~low | np.arange(len(gram), dtype=np.uint64), 1, WINDOW - GRAM + 1
    while width * 2 <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    place = (np.minimum(least[:len(whole)], least[span - width:]) & low).astype(np.int64)
    inside = row[:len(whole)] == row[WINDOW - 1:]
    edge = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (row[1:len(whole)] != row[:len(whole) - 1]), True])
    start, stop = edge[:-1], edge[1:]
    start, stop = start[inside[start]], stop[inside[start]]
    digest = _pair(whole[start], whole[stop - 1] + (stop - start).astype(np.uint64))
    return start, stop - start, gram[place[start]], digest


def _segments(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Packed segments of (id, key, text), dealt out by anchor."""
    for batch in batches:
        ids, keys = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for lo, hi in slices(batch.column(2)):
            raw, offsets = utf8(batch.column(2).slice(lo, hi - lo))
            row = np.repeat(np.arange(hi - lo, dtype=np.int32), np.diff(offsets))
            found = []
            for begin in range(0, len(raw) - WINDOW + 1, SLICE_BYTES):   # a longer text is cut at fixed places
                end = begin + SLICE_BYTES + WINDOW - 1
                start, *rest = _cut(raw[begin:end], row[begin:end])
                found.append((start + begin, *rest))
            if found:
                start, size, anchor, digest = (np.concatenate(x) for x in zip(*found))
                own = lo + row[start]
                yield from _packed(_merged([anchor.view(np.int64), digest.view(np.int64), ids[own], keys[own], (start - offsets[row[start]]).astype(np.int32), size.astype(np.uint8)]), buckets)


def _merged(rows: list[np.ndarray]) -> list[np.ndarray]:
    """``rows`` with their states, as far as one task can tell them."""
    anchor, digest, ids, keys, at, _ = rows
    order = np.lexsort((at, keys, ids, digest))
    same = np.r_[False, np.diff(digest[order]) == 0]
    again = same & np.r_[False, (np.diff(keys[order]) == 0) & (np.diff(at[order]) == 0)]   # a repeated row
    state = np.full(len(order), _ALONE, np.uint8)
    state[order[same]] = _COPY
    first = order[~same]
    by_anchor = first[np.argsort(anchor[first], kind="stable")]
    more = np.diff(anchor[by_anchor]) == 0
    state[by_anchor[:-1][more]] = _SHARED
    state[by_anchor[1:][more]] = _OTHER
    keep = np.sort(order[~again])
    return [x[keep] for x in (*rows, state)]


def _packed(rows: list[np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    # Only one segment of an anchor has to meet those of other tasks; the rest may go anywhere.
    bucket = (mix(np.where(rows[-1] >= _OTHER, rows[3] + rows[4], rows[0]).view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
    rows = [x[order] for x in rows]
    data = [b"".join(x[a:b].tobytes() for x in rows) for a, b in zip(edges[:-1], edges[1:])]
    yield pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), pa.array(data, pa.binary())], ["bucket", "data"])


def _unpacked(data: pa.ChunkedArray) -> list[np.ndarray]:
    width, parts = sum(np.dtype(t).itemsize for _, t in _FIELDS), []
    for piece in data:
        piece, at, own = piece.as_buffer(), 0, []
        n = piece.size // width
        for _, kind in _FIELDS:
            own.append(np.frombuffer(piece, kind, n, at))
            at += n * np.dtype(kind).itemsize
        parts.append(own)
    return [np.concatenate(x) for x in zip(*parts)]


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies, and the segments whose anchor has different ones."""
    for table, _ in whole_groups(batches, "bucket"):
        anchor, digest, ids, keys, at, _, state = rows = _unpacked(table["data"])
        own = np.flatnonzero(state < _OTHER)
        own = own[np.lexsort((at[own], keys[own], ids[own], digest[own], anchor[own]))]
        new = np.r_[True, np.diff(anchor[own]) != 0][:len(own)]
        group = np.cumsum(new) - 1
        new |= np.r_[True, np.diff(digest[own]) != 0][:len(own)]
        again = ~new & np.r_[False, (np.diff(keys[own]) == 0) & (np.diff(at[own]) == 0)][:len(own)]   # a repeated row
        elsewhere = np.bincount(group, state[own] == _SHARED)[group] > 0
        several = np.bincount(group, new)[group] > 1
        state[own] = np.where(new, np.where(elsewhere, state[own], _SETTLED), _COPY)
        keep = np.ones(len(state), bool)
        keep[own] = np.where(new, elsewhere | several, ~again)
        yield pa.RecordBatch.from_arrays([pa.array(x[keep].astype(np.int32) if x.dtype.itemsize == 1 else x[keep]) for x in rows], [name for name, _ in _FIELDS])


def _fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of wanted segments; where ``many`` is set, the segment without a digest and the digest of each of its windows."""
    for batch in batches:
        for lo, hi in slices(batch.column(0)):
            raw, offsets = utf8(batch.column(0).slice(lo, hi - lo))
            wanted = batch.column(1).slice(lo, hi - lo)
            each = wanted.flatten()
            row = np.repeat(np.arange(hi - lo), np.asarray(wanted.value_lengths()))
            start, size = offsets[row] + np.asarray(each.field("at")), np.asarray(each.field("size")).astype(np.int64)
            many = each.field("many").to_numpy(zero_copy_only=False)
            few = np.flatnonzero(~many)
            fields = ["anchor", "digest", "id", "key", "at", "size"]
            names = [*fields, "data"]
            if len(few):
                data = [raw[a:a + n + WINDOW - 1].tobytes() for a, n in zip(start[few], size[few])]
                yield pa.RecordBatch.from_arrays([*(each.field(f).take(pa.array(few)) for f in fields), pa.array(data, pa.binary())], names)
            hot = np.flatnonzero(many)
            if len(hot):
                n = size[hot]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                own, spans = np.repeat(hot, n), n + WINDOW - 1
                inner = np.arange(spans.sum()) - np.repeat(np.cumsum(spans) - spans, spans)
                whole, = _hashes(raw[np.repeat(start[hot], spans) + inner], WINDOW)
                digest = whole[np.repeat(np.cumsum(spans) - spans, n) + step].view(np.int64)
                own, blank = pa.array(np.r_[hot, own]), pa.nulls(len(hot) + len(own), pa.binary())
                at = np.asarray(each.field("at").take(own)) + np.r_[np.zeros(len(hot), int), step]
                yield pa.RecordBatch.from_arrays([
                    pa.nulls(len(own), pa.int64()), pa.concat_arrays([pa.nulls(len(hot), pa.int64()), pa.array(digest)]), each.field("id").take(own), each.field("key").take(own),
                    pa.array(at.astype(np.int32)), pa.array(np.r_[n, np.ones(len(step), int)].astype(np.int32)), blank], names)


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for table, _ in whole_groups(batches, "anchor"):
        held.append(table)
        size += table["data"].nbytes
        if size >= SHARD_BYTES:
            yield _marked(pa.concat_tables(held))
            held, size = [], 0
    if held:
        yield _marked(pa.concat_tables(held))


def _marked(table: pa.Table) -> pa.RecordBatch:
    """Ranges of windows that an earlier segment of the same anchor has too.

    The first segments of all anchors form one index, the second ones the next."""
    anchor, digest, ids, keys, at = (np.asarray(table[c]) for c in ("anchor", "digest", "id", "key", "at"))
    order = np.lexsort((digest, at, keys, ids, anchor))
    order = order[np.r_[True, (np.diff(anchor[order]) != 0) | (np.diff(digest[order]) != 0)]]    # repeated rows were fetched twice
    begins = np.flatnonzero(np.r_[True, np.diff(anchor[order]) != 0, True])
    rank = np.arange(len(order)) - np.repeat(begins[:-1], np.diff(begins))
    more = np.repeat(np.diff(begins), np.diff(begins))
    data = [np.frombuffer(x.as_buffer(), np.uint8) for x in table["data"].take(pa.array(order))]
    sizes = np.array([len(x) for x in data])
    text, starts = join(data)
    seen = np.zeros(len(text) + 1, bool)
    for turn in range(int(more.max()) - 1):
        index = RunIndex(join([data[i] for i in np.flatnonzero((rank == turn) & (more > turn + 1))])[0])
        later = np.flatnonzero(rank > turn)
        seen[:-1] |= index.lengths(text, starts[later], sizes[later], WINDOW) >= WINDOW
    change = np.flatnonzero(np.diff(np.r_[False, seen].astype(np.int8)))
    first, stop = change[::2], change[1::2]
    own = np.searchsorted(starts, first, "right") - 1
    return pa.RecordBatch.from_arrays([pa.array(keys[order[own]]), pa.array((at[order[own]] + first - starts[own]).astype(np.int32)), pa.array((stop - first).astype(np.int32))],
                                      ["key", "at", "size"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of texts in the last but one column, for the ranges of windows in the last."""
    for batch in batches:
        for lo, hi in slices(batch.columns[-2]):
            raw, offsets = utf8(batch.columns[-2].slice(lo, hi - lo))
            ranges = batch.columns[-1].slice(lo, hi - lo)
            each = ranges.flatten()
            at = offsets[np.repeat(np.arange(hi - lo), np.asarray(ranges.value_lengths().fill_null(0)))] + np.asarray(each.field("at"))
            known = np.asarray(each.field("known"))
            sign = np.where((known == FIRST) | (known == FIRST_SINGLE), -1, 1).astype(np.int32)
            change = np.zeros(len(raw) + 1, np.int32)
            np.add.at(change, at, sign)
            np.add.at(change, at + np.asarray(each.field("size")), -sign)
            repeated = np.flatnonzero(np.diff(np.r_[False, np.cumsum(change) > 0].astype(np.int8)))
            change[:] = 0
            np.add.at(change, repeated[::2], 1)
            np.add.at(change, repeated[1::2] + WINDOW - 1, -1)
            gone = np.cumsum(change)[:-1] > 0
            spans = gone.copy()
            spans[1:] &= ~gone[:-1]
            inner = offsets[(offsets > 0) & (offsets < len(raw))]
            spans[inner] = gone[inner]
            count = lambda marks: np.diff(np.r_[0, np.cumsum(marks, dtype=np.int64)][offsets])
            removed = count(gone)
            left = np.r_[0, np.cumsum(np.diff(offsets) - removed)]
            kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), hi - lo, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(raw[~gone].tobytes())])
            yield pa.RecordBatch.from_arrays([*(c.slice(lo, hi - lo) for c in batch.columns[:-2]), kept.cast(pa.binary()), pa.array(np.diff(offsets)), pa.array(removed), pa.array(count(spans))],
                                             [*batch.schema.names[:-2], "kept", "n_bytes", "n_removed", "n_spans"])


def remove_earlier(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with kept (bytes), n_bytes, n_removed and n_spans (removed runs) instead of ``text_col``."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/segments-{uuid4().hex}"
    text, key = F.col(text_col).cast("string"), F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), key.alias("key"), text.alias("text"))
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = texts.mapInArrow(lambda batches: _segments(batches, buckets), "bucket long, data binary")
    met = stored(by_key(packed, "bucket").mapInArrow(_met, "anchor long, digest long, id long, key long, at int, size int, state int"), f"{folder}/met")

    segments = met.where(F.col("state") != _COPY)
    first = segments.groupBy("anchor", "digest").agg(F.min(F.struct("id", "key", "at", "size", "state")).alias("one")).select("anchor", "digest", "one.*")
    several = first.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = (first.join(several, "anchor").withColumn("many", F.col("n") > MANY).groupBy(F.col("key").alias("own"))
              .agg(F.collect_list(F.struct("anchor", "digest", "id", "key", "at", "size", "many")).alias("wanted")))
    pieces = texts.join(wanted, F.col("key") == F.col("own")).select("text", "wanted").mapInArrow(_fetched, "anchor long, digest long, id long, key long, at int, size int, data binary")
    pieces = stored(pieces, f"{folder}/pieces")

    marked = by_key(pieces.where("data is not null"), "anchor").mapInArrow(_searched, "key long, at int, size int")
    first_single = pieces.where("data is null and digest is not null").groupBy("digest").agg(F.min(F.struct("id", "key", "at", "size")).alias("one")).select("one.*")
    open_ = F.col("state") != _SETTLED

    def ranges_of(*known: tuple[DataFrame, int]) -> DataFrame:
        return reduce(DataFrame.unionAll, [rows.select("key", "at", "size", F.lit(what).alias("known")) for rows, what in known])

    found = stored(ranges_of((first.where(open_), FIRST), (first_single, FIRST_SINGLE), (marked, GONE)), f"{folder}/found")
    ranges = ranges_of((segments.where(open_), SEGMENT), (pieces.where("digest is null"), GONE), (met.where(F.col("state") == _COPY), GONE)).unionAll(found)
    ranges = ranges.groupBy(F.col("key").alias("_key")).agg(F.collect_set(F.struct("at", "size", "known")).alias("_ranges"))

    new = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    others = [c for c in docs.columns if c != text_col and c not in new]
    schema = docs.select(*others, *(F.lit(None).cast(kind).alias(c) for c, kind in new.items())).schema
    joined = docs.select(*others, text.alias("_text"), key.alias("_own")).join(ranges, F.col("_own") == F.col("_key"), "left")
    return joined.select(*others, "_text", "_ranges").mapInArrow(_kept, schema)


def byte_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and runs, and a digest of what is kept."""
    out = remove_earlier(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
