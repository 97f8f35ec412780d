"""Benchmark passages inside documents, found with the q-gram lemma.

Texts are compared as lower-case letters and digits with single blanks.  Each
benchmark item is cut into windows of ``WINDOW`` bytes that overlap by half;
a shorter item is one window.  A window of n bytes that occurs with at most e
edits shares n - q + 1 - q * e runs of q bytes with the document, all within e
diagonals.  So shared runs are counted in overlapping diagonal bands, bands
that reach the bound are kept, and a banded alignment decides.

Items under ``SHORTEST`` bytes must occur without edits and as whole words.
Those under ``Q`` bytes, a word or two, would be found in nearly any text:
they leak only into texts that consist of nothing else.

The benchmark is the query set: it is broadcast in blocks of at most about
``BLOCK_BYTES``, and documents are read where they lie, without a shuffle.
Null or empty texts, on either side, leak nothing.  A null item id is reported
as null; repeated items are reported once per id.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.words import slices, utf8

Q = 8                    # bytes of a run: one 64-bit number
WINDOW = 100
SHORTEST = 32            # bytes from which an item may occur with edits
EDITS = 0.08             # edits per byte of a window
BLOCK_BYTES = 8 << 20
SHARED = 1 << 22         # shared runs that are counted at once
_FILTER_BITS = 22


def _plain_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    other = [b for b in range(128) if not chr(b).isalnum()]
    table[other] = 32
    return table


_PLAIN = _plain_table()


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in lower case with single blanks for what is no letter or digit, and their offsets.

    Every text begins and ends with a blank, so runs of one text never reach into the next."""
    low = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    blanks = pa.scalar(" ", pa.large_string())
    raw, offsets = utf8(pc.binary_join_element_wise(blanks, low, blanks, pa.scalar("", pa.large_string())))
    raw = _PLAIN[raw]
    blank = raw == 32
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[offsets[:-1]] = keep[offsets[1:] - 1] = True
    return raw[keep], np.r_[0, np.cumsum(keep)][offsets]


def runs(data: np.ndarray) -> np.ndarray:
    """The ``Q`` bytes from every position as one number."""
    if len(data) < Q:
        return np.empty(0, np.uint64)
    return np.ndarray((len(data) - Q + 1,), np.uint64, np.ascontiguousarray(data).data, strides=(1,))


def _place(codes: np.ndarray) -> np.ndarray:
    return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)


class Windows:
    """The windows of some benchmark items and an index of their runs."""

    def __init__(self, ids: list, texts: list[str | None]):
        data, offsets = plain(pa.array(texts, pa.large_string()))
        self.items, self.bytes, edits = [], [], []
        self.alone: dict[bytes, list[int]] = {}

        def add(item, text: bytes, most: int) -> None:
            self.items.append(item)
            self.bytes.append(np.frombuffer(text, np.uint8))
            edits.append(most)

        for item, lo, hi in zip(ids, offsets[:-1], offsets[1:]):
            text = data[lo:hi].tobytes().strip()
            if len(text) >= SHORTEST:
                for at in sorted({*range(0, max(1, len(text) - WINDOW), WINDOW // 2), max(0, len(text) - WINDOW)}):
                    add(item, text[at:at + WINDOW], int(len(text[at:at + WINDOW]) * EDITS))
            elif len(text) >= Q:
                add(item, b" " + text + b" ", 0)
            elif text:
                self.alone.setdefault(text, []).append(len(self.items))
                add(item, b"", 0)
        self.lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.edits = np.array(edits, np.int64)
        self.least = self.lengths - Q + 1 - Q * self.edits
        codes = np.concatenate([runs(b) for b in self.bytes]) if self.bytes else np.empty(0, np.uint64)
        order = np.argsort(codes, kind="stable")
        owner = np.repeat(np.arange(len(self.bytes)), np.maximum(self.lengths - Q + 1, 0))
        within = np.concatenate([np.arange(len(b) - Q + 1) for b in self.bytes]) if self.bytes else owner
        self.window, self.offset = owner[order], within[order]
        self.codes, self.first = np.unique(codes[order], return_index=True)
        self.first = np.r_[self.first, len(codes)]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_place(self.codes)] = True

    def shared(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(position, window, offset) of every run that a text shares with a window, about ``SHARED`` at once."""
        at = np.flatnonzero(self.filter[_place(codes)])
        place = np.searchsorted(self.codes, codes[at])
        place[place == len(self.codes)] = 0
        hit = self.codes[place] == codes[at]
        at, place = at[hit], place[hit]
        times = self.first[place + 1] - self.first[place]
        part = np.cumsum(times) // SHARED
        for lo, hi in itertools.pairwise(np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(at) else ()):
            some = times[lo:hi]
            listed = np.repeat(self.first[place[lo:hi]] - np.r_[0, np.cumsum(some)[:-1]], some) + np.arange(some.sum())
            yield np.repeat(at[lo:hi], some), self.window[listed], self.offset[listed]


def banded_edits(regions: np.ndarray, window: np.ndarray) -> np.ndarray:
    """The fewest edits of ``window`` against each region, over alignments inside the region's diagonals."""
    width = regions.shape[1] - len(window) + 1
    slope = np.arange(width)
    cost = np.zeros((len(regions), width), np.int64)
    for i, byte in enumerate(window):
        step = cost + (regions[:, i:i + width] != byte)
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - slope, axis=1) + slope
    return cost.min(axis=1)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and how often each occurs, or the sum of its counts."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return keys[first], np.diff(np.r_[first, len(keys)]) if counts is None else np.add.reduceat(counts, first)


def _leaks(texts: pa.Array, known: Windows) -> list[tuple[int, int, int]]:
    """(row, window, edits) of every window that occurs in a text within its edits."""
    data, offsets = plain(texts)
    found: dict[tuple[int, int], int] = {}
    for i in np.flatnonzero(np.diff(offsets) < Q + 3) if known.alone else ():
        found |= {(int(i), unit): 0 for unit in known.alone.get(data[offsets[i]:offsets[i + 1]].tobytes().strip(), ())}
    units, least = len(known.bytes), -2 * WINDOW
    span = len(data) - 2 * least
    counted: tuple[list, list] = ([], [])
    for at, window, offset in known.shared(runs(data)):
        row = np.searchsorted(offsets, at, "right") - 1
        step = known.edits[window] + 1
        diagonal = (at - offset - offsets[row]) // step
        for shift in (0, 1):  # each band is two steps wide, so every alignment lies in one band whole
            band = (diagonal + shift) // 2 * 2 - shift
            counted[shift].append(_summed((row * units + window) * span + band - least))  # one number sorts much faster than three
    for parts in counted:
        if not parts:
            continue
        keys, counts = parts[0] if len(parts) == 1 else _summed(*map(np.concatenate, zip(*parts)))
        r, w, b = keys // span // units, keys // span % units, keys % span + least
        first = np.flatnonzero(counts >= known.least[w])
        first = first[np.argsort(w[first], kind="stable")]
        for some in np.split(first, np.flatnonzero(np.diff(w[first])) + 1) if len(first) else ():
            unit = int(w[some[0]])
            text, edits = known.bytes[unit], int(known.edits[unit])
            reach = 2 * (edits + 1) + 2 * edits + len(text)
            begin = offsets[r[some]] + b[some] * (edits + 1) - edits
            for lo in range(0, len(some), 4096):
                own = r[some[lo:lo + 4096]]
                open_rows = np.array([i for i in np.unique(own) if found.get((int(i), unit)) != 0], np.int64)
                left = np.isin(own, open_rows)  # nothing beats an exact copy
                if not left.any():
                    continue
                own, place = own[left], begin[lo:lo + 4096][left][:, None] + np.arange(reach)
                inside = (place >= offsets[own][:, None]) & (place < offsets[own + 1][:, None])
                regions = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0)
                for i, cost in zip(own, banded_edits(regions, text)):
                    if cost <= edits:
                        found[int(i), unit] = min(int(cost), found.get((int(i), unit), edits))
    return [(i, unit, cost) for (i, unit), cost in found.items()]


def mark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
         leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with an array of (item_id, windows, edits): the items that leak, how many of their
    windows occur, and the fewest edits of one."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    kind = "array<struct<item_id:bigint,windows:int,edits:int>>"
    out = docs.drop(leaks_col).withColumn(leaks_col, F.array().cast(kind))
    at = docs.drop(leaks_col).columns.index(text_col)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        known = docs.sparkSession.sparkContext.broadcast(Windows([r[0] for r in rows], [r[1] for r in rows]))
        out = out.mapInArrow(_marker(known, at), out.schema)
    return out


def _marker(known, at: int):
    leak = pa.list_(pa.struct([("item_id", pa.int64()), ("windows", pa.int32()), ("edits", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.large_string())
            for lo, hi in slices(texts):
                rows = batch.slice(lo, hi - lo)
                leaks = rows.column(rows.num_columns - 1).to_pylist()
                each: dict[tuple[int, int | None], list[int]] = {}
                for row, window, edits in _leaks(texts.slice(lo, hi - lo), known.value) if known.value.bytes else []:
                    each.setdefault((row, known.value.items[window]), []).append(edits)
                for (row, item), edits in each.items():
                    leaks[row].append({"item_id": item, "windows": len(edits), "edits": min(edits)})
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(leaks, leak)], rows.schema.names)
    return run


def leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document and benchmark item that leaks into it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = mark(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
