"""Near-duplicate documents by HyperMinHash sketches.

A document is the set of its distinct runs of five words (A-Z folded).  The
set is split over 128 buckets by the top bits of a 64-bit hash; each bucket
keeps only the leading-zero count and ten mantissa bits of its smallest hash.
Documents that agree on all five registers of one of 25 bands are candidates.
An estimate of the Jaccard similarity from the registers, corrected for
chance agreement of the short registers, thins the candidates, and the full
sets decide.

Documents with equal sets are one class from the start.  Classes that share a
band key are compared inside one task, block by block for large groups, and
only a spanning forest of the confirmed links leaves the task, so the rows
made stay proportional to the rows read.

Texts without words have an empty set and link with nothing; a text with
fewer words than a run is one run.  Null texts count as empty.  Rows with a
null id keep a null component and are kept.  Repeated rows share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm.arrow_groups import by_key, whole_groups
from feedpulse.llm.words import gram_hashes, mix, slices, utf8, word_hashes, word_spans
from feedpulse.operators.components import connected_components
from feedpulse.session import checkpoint_dir

BUCKETS = 128            # registers of a sketch, a power of two
MANTISSA_BITS = 10
ROWS_PER_BAND = 5
WORDS = 5                # words of a run
PERCENT = 85             # least similarity of a link
PERCENT_KEPT_ONCE = 80   # of documents of which one stays
BLOCK = 1024             # classes compared at once in one task

_BUCKET_BITS = BUCKETS.bit_length() - 1
_BORROW = np.argsort(np.argsort(np.random.default_rng(11).random((BUCKETS, BUCKETS)), axis=1), axis=1)


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of every text's word runs."""
    for lo, hi in slices(texts):
        raw, offsets = utf8(texts.slice(lo, hi - lo))
        starts, ends, first = word_spans(raw, offsets)
        hashes = word_hashes(raw, starts, ends, fold_case=True)
        grams = gram_hashes(hashes, words)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                yield gram_hashes(hashes[a:b], int(b - a))
            else:
                yield np.empty(0, np.uint64)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of compressed registers per set; 0 marks an empty bucket."""
    out = np.zeros((len(sets), BUCKETS), np.uint16)
    sizes = np.array([len(s) for s in sets], np.int64)
    if not sizes.sum():
        return out
    values = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bucket = (values >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)
    place = owner * BUCKETS + bucket
    least = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])  # sets are sorted
    rest = values[least] << np.uint64(_BUCKET_BITS)
    zeros = 64 - np.frexp(np.maximum(rest, np.uint64(1)).astype(np.float64))[1].clip(1, 64)
    mantissa = ((rest << zeros.astype(np.uint64)) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out.reshape(-1)[place[least]] = (zeros << MANTISSA_BITS) + mantissa.astype(np.int64) + 1
    return out


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One key per band and sketch.  An empty register borrows the value of the
    filled one that comes first in an order of its own, so that small sets agree
    as often as large ones."""
    filled = sketch.copy()
    for i in np.flatnonzero((sketch == 0).any(axis=1) & (sketch != 0).any(axis=1)):
        have, empty = np.flatnonzero(sketch[i]), np.flatnonzero(sketch[i] == 0)
        filled[i, empty] = sketch[i, have[_BORROW[np.ix_(empty, have)].argmin(axis=1)]]
    bands = BUCKETS // ROWS_PER_BAND
    rows = filled[:, :bands * ROWS_PER_BAND].reshape(len(sketch), bands, ROWS_PER_BAND).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(sketch), bands))
    for r in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(1 << 16) + rows[:, :, r] + np.uint64(r))
    return keys.view(np.int64)


def similarity_estimate(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of one sketch with others, and the buckets it rests on.

    Registers of unrelated minima agree by chance with a probability of about
    0.72 * 2^-bits * nm / (n + m)^2; that share is taken off."""
    used = np.maximum(((many != 0) | (one != 0)).sum(axis=1), 1)
    same = ((many == one) & (one != 0)).sum(axis=1) / used
    chance = 0.7213 * 2.0 ** -MANTISSA_BITS * size * sizes / (size + sizes) ** 2
    return (same - chance) / (1 - chance), used


def _sketch(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column(1), words))
        for lo in range(0, len(sets), 2000):
            part = sets[lo:lo + 2000]
            wide = [mix(s ^ np.uint64(0xA5A5)) for s in part]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(lo, len(part)), pa.array([len(s) for s in part], pa.int64()),
                pa.array([int(np.sum(s, dtype=np.uint64).view(np.int64)) for s in part], pa.int64()),
                pa.array([int(np.sum(s, dtype=np.uint64).view(np.int64)) for s in wide], pa.int64()),
                pa.array([r.tobytes() for r in registers(part)], pa.binary())],
                ["id", "n_shingles", "set_a", "set_b", "registers"])


def sketches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS) -> DataFrame:
    """(id, n_shingles, set_a, set_b, registers) of every document; equal sets
    have equal n_shingles, set_a and set_b."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        lambda batches: _sketch(batches, words), "id long, n_shingles long, set_a long, set_b long, registers binary")


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = band_keys(np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, BUCKETS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(batch.column(0)), keys.shape[1])), pa.array(keys.reshape(-1))], ["id", "band_key"])


def _linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the pairs whose full sets are similar enough."""
    filled = [i for i, s in enumerate(sets) if len(s)]  # an id can have an empty text besides its own
    if len(filled) < len(sets):
        return [(filled[i], filled[j]) for i, j in _linked([sets[i] for i in filled], percent)]
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets], np.int64)
    sketch = registers(sets)
    terms = np.unique(np.concatenate(sets), return_inverse=True)[1]
    bounds = np.r_[0, np.cumsum(sizes)]
    part = np.arange(len(sets))
    present = np.zeros(int(terms.max()) + 1, np.int64)
    least = percent / 100
    links = []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        rest = rest[(part[rest] != part[i]) & (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))]
        if not len(rest):
            continue
        about, used = similarity_estimate(sketch[i], sketch[rest], sizes[i], sizes[rest])
        rest = rest[about >= least - 5 * np.sqrt(least * (1 - least) / used)]
        if not len(rest):
            continue
        present[terms[bounds[i]:bounds[i + 1]]] = 1
        counts = sizes[rest]
        begin = np.r_[0, np.cumsum(counts)]
        at = np.arange(begin[-1]) + np.repeat(bounds[rest] - begin[:-1], counts)
        shared = np.add.reduceat(present[terms[at]], begin[:-1])
        present[terms[bounds[i]:bounds[i + 1]]] = 0
        for j in rest[100 * shared >= percent * (sizes[i] + counts - shared)]:
            if part[j] != part[i]:
                links.append((i, int(j)))
                part[part == part[j]] = part[i]
    return links


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "block"):
        ids = np.asarray(table["id"])
        texts = table["text"].combine_chunks()
        sets = []
        for chunk in (texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]):
            sets += shingle_sets(chunk, words)
        links = [(ids[lo + i], ids[lo + j]) for lo, hi in zip(bounds[:-1], bounds[1:]) for i, j in _linked(sets[lo:hi], percent)]
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["src", "dst"])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """(id_col, n_shingles, component_id, kept) per document.

    Documents whose sets share at least ``percent`` % of their union are
    linked; component_id is the smallest id reachable over links and kept
    marks that document."""
    checkpoint_dir(docs.sparkSession)
    same = ["n_shingles", "set_a", "set_b"]
    sketched = sketches(docs, id_col, text_col, words).checkpoint()
    classes = sketched.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min_by("registers", "id").alias("registers"), F.min("id").alias("id"))
    classes = classes.select("id", "registers", *same).checkpoint()
    rows = classes.select("id", "registers").mapInArrow(_band_rows, "id long, band_key long")
    # The same few classes meet in many bands: compare each set of members once.
    groups = (rows.groupBy("band_key").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("who"))
              .where("members > 1").groupBy("members", "who").agg(F.min("band_key").alias("band_key")))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(5)), blocks).cast("int")
    met = rows.join(groups, "band_key").select("id", F.explode(F.transform(
        F.sequence(F.lit(0), blocks - 1), lambda o: F.xxhash64("band_key", F.least(o, own), F.greatest(o, own)))).alias("block"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    links = by_key(met.join(texts, "id"), "block").mapInArrow(
        lambda batches: _confirmed(batches, words, percent), "src long, dst long")
    parts = connected_components(links)
    named = classes.join(parts, classes["id"] == parts["node"], "left").select(
        *(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "id").alias("component_id"))
    joined = sketched.join(named, [sketched[c] == named[f"_{c}"] for c in same], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Component and kept flag of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT_KEPT_ONCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, and all rows without words.

    Rows are told apart by id and text together, so ids may be missing or stand
    more than once.  Rows that agree in both are copies like others."""
    own = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    found = near_duplicates(own, "_row", text_col, percent=percent).checkpoint()
    gone = found.where("not kept").select("_row").distinct()
    again = found.where("kept and n_shingles > 0").groupBy("_row").agg(F.count("*").alias("_n")).where("_n > 1").select("_row")
    left = own.join(gone, "_row", "left_anti")
    once = left.join(again, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(again, "_row", "left_anti").unionByName(once).select(docs.columns)
