"""Byte-level BPE: texts to token ids and back.

Ids are those of the tiktoken library for a local rank file and a split
pattern.  Long texts are encoded in parts that end where a word meets a blank
or a line feed: the pattern never matches across such a place, so the ids are
those of the whole text.  The rank file is read once and broadcast (it is
refused beyond ``MOST_RANK_BYTES``), so executors need no copy of it.

A null text counts as empty and gives no ids.  Decoding joins the raw bytes
of the ids, which need not be valid UTF-8 when a list of ids was cut.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
PART = 1 << 16                     # characters encoded at once, at least
MOST_RANK_BYTES = 64 << 20

_SAFE = re.compile(r"(?<=\S)[ \n]")


def read_ranks(path: str) -> bytes:
    """A rank file's lines of base64 token and rank."""
    if os.path.getsize(path) > MOST_RANK_BYTES:
        raise ValueError(f"{path} has more than {MOST_RANK_BYTES} bytes")
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=4)
def encoder(ranks: bytes, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content, without special tokens."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def parts(text: str, size: int = PART) -> Iterator[str]:
    """``text`` cut at safe places, each part at least ``size`` characters long but for the last."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def token_ids(text: str, tokenizer: tiktoken.Encoding) -> np.ndarray:
    return np.concatenate([np.asarray(tokenizer.encode_to_numpy(p, disallowed_special=()), np.int32) for p in parts(text)])


def encode(docs: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with the token ids of ``text_col`` as an array of ints in ``ids_col``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    kept = docs.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(shared.value, pattern)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                ids = [token_ids(t or "", tokenizer) for t in rows.column(rows.num_columns - 1).to_pylist()]
                ends = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))],
                    [*rows.schema.names[:-1], ids_col])

    fed = kept.withColumn("_encoded_text", F.col(text_col).cast("string"))
    return fed.mapInArrow(run, kept.withColumn(ids_col, F.lit(None).cast("array<int>")).schema)


def decode(tokens: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded", pattern: str = PATTERN) -> DataFrame:
    """``tokens`` with the bytes that ``ids_col`` stands for in ``bytes_col``; a null list gives no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(ranks)
    kept = tokens.drop(bytes_col)
    at = kept.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(shared.value, pattern)
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                rows = batch.slice(lo, 500)
                texts = [tokenizer.decode_bytes(i.values.to_numpy().tolist() if i.is_valid else []) for i in rows.column(at)]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.binary())], [*rows.schema.names, bytes_col])

    return kept.mapInArrow(run, kept.withColumn(bytes_col, F.lit(None).cast("binary")).schema)


def round_trip_job(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = decode(encode(docs, ranks).drop("text"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
