"""Preparing a text corpus for training a language model.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before has kept and returns what it keeps, with the same columns; the last one
returns token ids instead of texts.  ``run`` writes every step's result to the
cluster's shared folder and reads it again, so that a lost executor costs at
most one step's work.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import benchmark_leaks, language, line_dedup, minhash_dedup, tokens
from feedpulse.session import checkpoint_dir

LEAST_SHARE = 0.5        # of a text's letters that its main language must have


def _beside(docs: DataFrame, taken: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` done on ``docs`` whose own columns of the names in ``taken`` are set aside meanwhile."""
    aside = {c: f"_own_{c}" for c in docs.columns if c in taken}
    done = work(docs.withColumnsRenamed(aside)).drop(*aside)
    return done.withColumnsRenamed({new: old for old, new in aside.items()}).select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters, mainly in one language; a missing ``lang`` is filled in.

    Where no text has a ``lang``, no language can be learned and all documents with letters stay as they are."""
    model = language.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    certain = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SHARE)
    return _beside(docs, ("lang_pred", "score", "spans"),
                   lambda own: language.label(own, model).where(certain).withColumn("lang", F.coalesce("lang", "lang_pred")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines that an earlier one has; those with nothing else go."""
    kept = _beside(docs.withColumn("_lines_before", F.length("text")), ("n_removed",), line_dedup.drop_repeated_lines)
    kept = kept.where("length(text) = _lines_before or _lines_before is null or trim(text) != ''").drop("_lines_before")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash_dedup.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _beside(docs, ("leaks",), lambda own: benchmark_leaks.mark(own, benchmark).where(F.size("leaks") == 0))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANKS))
    return tokens.encode(docs.select("doc_id", "lang", "source", "text"), ranks).withColumn("n_tokens", F.size("ids")).drop("text")


STAGES = [
    ("language", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of the documents that every stage keeps."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
