"""Readers for the plain-text exchange formats the jobs write or consume:
topic vectors ``id<TAB>v,v,...``, similarity lists ``id<TAB>id:w;id:w``,
``id,text`` document files, and tab-separated article dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_vector_lines(spark: SparkSession, path: str) -> DataFrame:
    """(id, vec array<double>) from 'id<TAB>v,v,...' lines."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts[0].alias("id"),
        F.transform(F.split(parts[1], ","), lambda v: v.try_cast("double")).alias("vec"))


def read_similarity_lists(spark: SparkSession, path: str) -> DataFrame:
    """(id, rank, neighbour, weight) from 'id<TAB>n1:w1;n2:w2' lines; rank
    is the 1-based position in the list."""
    parts = F.split(F.col("value"), "\t", 2)
    rows = spark.read.text(path).select(parts[0].alias("id"), F.posexplode(F.split(parts[1], ";")).alias("pos", "e"))
    pair = F.split(F.col("e"), ":", 2)
    return rows.where(F.col("e") != "").select(
        "id", (F.col("pos") + 1).cast("int").alias("rank"), pair[0].alias("neighbour"),
        pair[1].try_cast("double").alias("weight"))


def read_id_text(spark: SparkSession, path: str) -> DataFrame:
    """(id, text) from 'id,text' lines, split at the first comma only."""
    parts = F.split(F.col("value"), ",", 2)
    return spark.read.text(path).select(parts[0].alias("id"), parts[1].alias("text"))


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A tab-separated dump with a fixed schema; short or malformed lines are dropped."""
    return (spark.read.schema(schema).option("sep", "\t").option("mode", "DROPMALFORMED")
            .csv(path))


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as tab-separated text; ``single_file`` merges the output
    into one file for export (only for small results)."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("sep", "\t").csv(path)
