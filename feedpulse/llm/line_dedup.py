"""Removing runs of lines that an earlier document, or the same one, already has.

Lines are compared by hash; blank lines do not count.  Every two lines in a
row give a fingerprint, and so does every single line of ``LONG_LINE`` words or
more.  What a fingerprint covers is deleted from all places but its first, so
all runs of two or more equal lines go, and long lines also between different
neighbours.  The first occurrence always stays.  Documents are ordered by id.

Each later place is compared with the first one only, never with all others,
so a passage that a third of all documents share costs one row for each.

Null texts stay null and empty ones empty.  Repeated rows are treated alike.
Rows with a null id come first in the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir

LONG_LINE = 50           # words from which a line is a run by itself


def _row_key(id_col: str, text_col: str) -> Column:
    """Rows of equal id and text have equal keys; the order is that of the ids."""
    return F.struct(F.coalesce(F.col(id_col).cast("long"), F.lit(-2**63)).alias("id"), F.xxhash64(text_col).alias("text"))


def line_hashes(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, place, line, long): of the lines that aren't blank, their numbers and hashes, and whether they are long."""
    words = rf"^\s*+(?:\S++\s++){{{LONG_LINE - 1}}}\S"
    lines = F.transform(F.split(text_col, "\n"), lambda line, i: F.struct(i.alias("place"), F.trim(line).alias("line")))
    lines = F.transform(F.filter(lines, lambda line: line["line"] != ""), lambda line: F.struct(
        line["place"].alias("place"), F.xxhash64(line["line"]).alias("line"), line["line"].rlike(words).alias("long")))
    once = docs.where(F.col(text_col).isNotNull()).select(_row_key(id_col, text_col).alias("key"), lines.alias("lines"))
    once = once.where((F.size("lines") > 1) | F.exists("lines", lambda line: line["long"])).groupBy("key").agg(F.first("lines").alias("lines"))
    return once.select("key", *(F.col("lines")[c].alias(c) for c in ("place", "line", "long")))


def fingerprints(hashed: DataFrame) -> DataFrame:
    """(key, hash, first, last): every two lines in a row and every long line, with the line numbers they cover."""
    def mark(value: Column, first: Column, last: Column) -> Column:
        return F.struct(value.alias("hash"), F.get("place", first).alias("first"), F.get("place", last).alias("last"))

    pairs = F.transform(F.slice("line", 2, F.size("line")), lambda line, i: mark(F.xxhash64(F.get("line", i), line), i, i + 1))
    single = F.filter(F.transform("line", lambda line, i: F.when(F.get("long", i), mark(F.xxhash64(line), i, i))), lambda m: m.isNotNull())
    return hashed.select("key", F.explode(F.concat(pairs, single)).alias("mark")).select("key", "mark.*")


def repeated_runs(hashed: DataFrame) -> DataFrame:
    """(key, runs): the first and last line number of every later repeated run."""
    marks = fingerprints(hashed)
    origin = marks.groupBy("hash").agg(F.min(F.struct("key", "first")).alias("origin"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = marks.join(origin, "hash").where(F.struct("key", "first") != F.col("origin"))
    covered = later.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("covered"))

    def apart(i: Column) -> Column:
        """Whether a run ends before number ``i``."""
        return F.coalesce(F.get("covered", i - 1)["last"] < F.get("covered", i)["first"], F.lit(True))

    begins = F.filter("covered", lambda _, i: apart(i))
    ends = F.filter("covered", lambda _, i: apart(i + 1))
    return covered.select("key", F.zip_with(begins, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        removed_col: str = "n_removed") -> DataFrame:
    """``docs`` with the repeated runs deleted from ``text_col`` and the number of deleted lines in ``removed_col``."""
    checkpoint_dir(docs.sparkSession)
    hashed = line_hashes(docs, id_col, text_col).checkpoint()
    runs = repeated_runs(hashed).withColumnRenamed("key", "_key").withColumnRenamed("runs", "_runs")
    keyed = docs.drop(removed_col).withColumn("_own", _row_key(id_col, text_col))
    joined = keyed.join(runs, keyed["_own"] == runs["_key"], "left")
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.exists("_runs", lambda r: i.between(r["first"], r["last"])))
    text = F.when(F.col("_runs").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    lines = lambda t: F.length(t) - F.length(F.replace(t, F.lit("\n"), F.lit(""))) + F.when(t == "", 0).otherwise(1)
    columns = [text.alias(c) if c == text_col else F.col(c) for c in docs.columns if c != removed_col]
    return joined.select(*columns, F.col(text_col).alias("_before")).withColumn(
        removed_col, F.coalesce(lines(F.col("_before")) - lines(F.col(text_col)), F.lit(0)).cast("int")).drop("_before")


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated runs of lines."""
    return drop_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
