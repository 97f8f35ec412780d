"""The licence of every file or page of a tree.

Sentences that speak of a licence are compared with the notices of known
licences by the cosine of their TF-IDF vectors; word statistics cover all such
sentences of the table.  A notice in a file of its own licence name, or in the
page of a directory itself, holds for the directory and all below it; other
notices hold for their own file.  A file without a notice takes the licence of
its nearest ancestor directory that has one.

Equal sentences are scored once, and a directory's licence is one row however
many files are below it.  Null or empty texts have no notice; a null path has
no ancestors.  Of equally close notices the first by name counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir

LEAST_COSINE = 0.6

# Short notices and the openings of full texts, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
]
_HINT = "(?i)licen[cs]|permission is|redistribution|public domain|spdx|mozilla public"
_LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|notice)[^/]*$|/$"


def sentences(text: Column) -> Column:
    """The distinct sentences of a text or an HTML page that speak of a licence."""
    plain = F.regexp_replace(text, "<[^<>]*+>", "\n")
    return F.array_distinct(F.filter(F.transform(F.split(plain, r"\n|(?<=[.;]) "), F.trim), lambda s: s.rlike(_HINT)))


def _terms(rows: DataFrame) -> DataFrame:
    """(sentence, term, tf) with single words and word pairs."""
    words = F.filter(F.split(F.lower("sentence"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    terms = rows.withColumn("w", words).select("sentence", F.explode(F.concat("w", F.zip_with(
        F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0))), F.slice("w", F.lit(2), F.size("w")), lambda a, b: F.concat_ws(" ", a, b)))).alias("term"))
    return terms.groupBy("sentence", "term").agg(F.count("*").alias("tf"))


def match_notices(found: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE) -> DataFrame:
    """(sentence, licence, score) for the distinct sentences of ``found`` that are close to a notice."""
    spark = found.sparkSession
    known = spark.createDataFrame(notices, "licence string, sentence string")
    unique = found.select("sentence").unionByName(known.select("sentence")).distinct()
    terms = _terms(unique)
    total = unique.count()
    weights = terms.groupBy("term").agg((F.log(F.lit(total) / F.count("*")) + 1).alias("idf"))
    vectors = terms.join(weights, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = vectors.groupBy("sentence").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    vectors = vectors.join(norms, "sentence").select("sentence", "term", (F.col("weight") / F.col("norm")).alias("weight"))
    theirs = known.join(vectors, "sentence").select("licence", F.col("sentence").alias("notice"), "term", F.col("weight").alias("their_weight"))
    scores = vectors.join(theirs, "term").groupBy("sentence", "licence", "notice").agg(F.sum(F.col("weight") * F.col("their_weight")).alias("score"))
    best = F.min_by(F.struct("licence", "score"), F.struct(-F.round("score", 9), "licence")).alias("best")
    return scores.where(F.col("score") >= least).groupBy("sentence").agg(best).select("sentence", "best.*")


def scan(files: DataFrame, path: Column, text: Column, notices: list[tuple[str, str]] = NOTICES, least: float = LEAST_COSINE,
         keep: list[str] | None = None) -> DataFrame:
    """``files`` (or its columns ``keep``) with licence, score and found_in: ``notice``, the ancestor directory, or null."""
    checkpoint_dir(files.sparkSession)
    kept = [c for c in keep or files.columns if c not in ("licence", "score", "found_in")]
    rows = files.select(*kept, path.alias("_path"), F.coalesce(sentences(text), F.array().cast("array<string>")).alias("_said")).checkpoint()
    known = match_notices(rows.select(F.explode("_said").alias("sentence")), notices, least)
    said = rows.select("_said").where(F.size("_said") > 0).distinct()
    best = F.min_by(F.struct("licence", "score"), F.struct(-F.round("score", 9), "licence")).alias("_own")
    own = said.select("_said", F.explode("_said").alias("sentence")).join(known, "sentence").groupBy("_said").agg(best)
    rows = rows.join(own, "_said", "left")
    folder = F.regexp_extract("_path", "^(.*)/", 1)
    folders = (rows.where(F.col("_own").isNotNull() & F.col("_path").rlike(_LICENCE_FILE)).select(folder.alias("_folder"), "_own")
               .groupBy("_folder").agg(F.min_by("_own", F.struct(-F.round("_own.score", 9), "_own.licence")).alias("_above")))
    folders = folders.withColumn("_depth", F.size(F.split("_folder", "/"))).checkpoint()
    depths = F.array(*(F.lit(r[0]) for r in folders.select("_depth").distinct().collect())).cast("array<int>")
    # Only ancestors as deep as some licensed directory are looked up; the deepest match is the nearest.
    open_folders = rows.where("_own is null and _path like '%/%'").select(folder.alias("_for")).distinct()
    above = (open_folders.withColumn("_parts", F.split("_for", "/")).withColumn("_depth", F.explode(F.filter(depths, lambda d: d <= F.size(F.split("_for", "/")))))
             .withColumn("_folder", F.array_join(F.slice("_parts", F.lit(1), F.col("_depth")), "/")).join(folders, ["_folder", "_depth"])
             .groupBy("_for").agg(F.max_by(F.struct("_above", "_folder"), "_depth").alias("_near")))
    out = rows.withColumn("_for", F.when(F.col("_own").isNull(), folder)).join(above, "_for", "left")
    return out.select(*kept, F.coalesce("_own.licence", "_near._above.licence").alias("licence"), F.coalesce("_own.score", "_near._above.score").alias("score"),
                      F.when(F.col("_own").isNotNull(), "notice").otherwise(F.col("_near._folder")).alias("found_in"))


def licence_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence of every web page, by its own notice or that of a directory above."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    path = F.regexp_extract("url", "://([^?#]*)", 1)
    return scan(pages, path, F.col("html"), keep=["page_id", "url"])
