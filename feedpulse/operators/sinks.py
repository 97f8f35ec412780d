"""Sinks: idempotent partition writes, dated tables with retention, and
published key/value sets.

Writes replace whole partitions (dynamic partition overwrite), so re-running
a day replaces it instead of adding to it.  Dated tables live in the
catalog; expiring old days is a partition drop that Spark carries out on the
table it manages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing exactly the
    partitions present in ``df`` and keeping all others."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The Parquet rows at ``path``; none where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read from there.

    Spark keeps a query's shuffle files until its driver collects garbage;
    those of this write go as soon as it ends, so that the steps of a long job
    don't add up on the executors' disks."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(name, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_all(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Publish ``df`` as the whole new content at ``path`` (a full set such
    as a queue, a scored set or serving keys)."""
    df.write.mode("overwrite").format(fmt).save(path)


def write_dated(spark: SparkSession, df: DataFrame, table: str, day_col: str, day, keep_days: int | None,
                location: str | None = None) -> None:
    """Write ``df`` (all rows of day ``day``) as that day's partition of the
    catalog table ``table``, replacing it on re-run, then drop the
    partitions older than ``keep_days`` days before ``day``."""
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))
    rows = df.withColumn(day_col, F.lit(day))
    if not spark.catalog.tableExists(table):
        w = rows.write.format("parquet").partitionBy(day_col)
        if location:
            w = w.option("path", location)
        w.saveAsTable(table)
    else:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        rows.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    if keep_days is not None:
        drop_older(spark, table, day_col, day - dt.timedelta(days=keep_days))


def drop_older(spark: SparkSession, table: str, day_col: str, cutoff: dt.date) -> list[str]:
    """Drop the day partitions of ``table`` older than ``cutoff``."""
    dropped = []
    for row in spark.sql(f"SHOW PARTITIONS {table}").collect():
        spec = dict(p.split("=", 1) for p in row[0].split("/"))
        value = spec.get(day_col)
        if value is not None and dt.date.fromisoformat(value) < cutoff:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({day_col} = DATE'{value}')")
            dropped.append(value)
    return dropped


def keyed_rows(df: DataFrame, key: str, field: str | None, value: str, expires_at=None) -> DataFrame:
    """Serving rows (key, field, value[, expires_at]) for a key/value store;
    ``value`` is written as text (JSON for structured values)."""
    cols = [F.col(key).cast("string").alias("key")]
    cols.append(F.col(field).cast("string").alias("field") if field else F.lit(None).cast("string").alias("field"))
    v = F.col(value)
    cols.append(F.when(v.isNull(), None).otherwise(v.cast("string")).alias("value"))
    if expires_at is not None:
        cols.append(F.col(expires_at).alias("expires_at"))
    return df.select(*cols)
