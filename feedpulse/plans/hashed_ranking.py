"""Click-through samples of yes-or-no features, and what a model learns from them.

Every row has a set of feature names: the magnitude of each logged number, and
for items of the article store their channel, source and title words.  A
number's magnitude is its logarithm in whole steps, so counts of one and of a
million both fall into sensible classes without any table of bounds.  Names are
hashed into a fixed space, which keeps models of any vocabulary the same size.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedpulse import config
from feedpulse.functions.dates import day_of_seconds, to_date
from feedpulse.functions.hashing import hash_index
from feedpulse.operators.versions import new_store, publish
from feedpulse.plans.ranking import DENSE_FEATURES, RATIO_FEATURES, labelled_features, uniform
from feedpulse.sources.tables import Tables

ACTIVE = 5               # clicks or stronger that make a device's rows count
MOST_PASSES = 500


def _days(days):
    return config.default_days(config.SAMPLE_DAYS) if days is None else tuple(map(to_date, days))


def magnitude_names(features: Column, steps: int) -> Column:
    """The magnitude of every logged number, in ``steps`` classes for each doubling; shares count in thousandths."""
    def name(key: str) -> Column:
        value = F.try_element_at(features, F.lit(key)).try_cast("double") * (1000 if key in RATIO_FEATURES else 1)
        size = F.floor(F.log2(1 + F.greatest(value, F.lit(0.0))) * steps).cast("string")
        return F.concat(F.lit(key.lower() + "~"), F.when(value.isNull(), "unknown").otherwise(size))
    return F.array(*map(name, DENSE_FEATURES))


def article_names(title: Column, channel: Column, source: Column) -> Column:
    """Channel, source and the different words of the title."""
    words = F.filter(F.split(F.lower(title), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    facts = F.array(F.concat(F.lit("channel="), channel.cast("string")), F.concat(F.lit("source="), F.lower(F.trim(source))))
    return F.array_compact(F.concat(facts, F.transform(words, lambda w: F.concat(F.lit("title:"), w))))


def _hashed(rows: DataFrame) -> DataFrame:
    return (rows.withColumn("names", F.array_distinct("names"))
            .withColumn("indices", F.array_sort(F.array_distinct(F.transform("names", lambda name: hash_index(name))))))


def article_sample(sample_features: DataFrame, actions: DataFrame, articles: DataFrame, start, end, least: int = ACTIVE) -> DataFrame:
    """(did, news_id, label, names, indices) of items with an article, for devices with ``least`` positive labels on them."""
    known = articles.select(F.col("url_sign").alias("news_id"), "title", "channel_id", "source_name")
    rows = labelled_features(sample_features, actions, start, end).join(known, "news_id")
    active = rows.where("label > 0").groupBy("did").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    names = F.concat(magnitude_names(F.col("m"), 1), article_names(F.col("title"), F.col("channel_id"), F.col("source_name")))
    return _hashed(rows.join(active, "did", "left_semi").select("did", "news_id", "label", names.alias("names")))


def log_sample(sample_features: DataFrame, actions: DataFrame, start, end) -> DataFrame:
    """The same of all items and devices, from finer magnitudes of the logged numbers alone."""
    rows = labelled_features(sample_features, actions, start, end)
    return _hashed(rows.select("did", "news_id", "label", magnitude_names(F.col("m"), 3).alias("names")))


def _article_sample(spark: SparkSession, root: str, days) -> DataFrame:
    t = Tables(spark, root)
    return article_sample(t.sample_features, t.actions, t.articles, *_days(days))


def article_sample_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    return _article_sample(spark, root, days).select("did", "news_id", "label", "indices")


def log_sample_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    t = Tables(spark, root)
    return log_sample(t.sample_features, t.actions, *_days(days)).select("did", "news_id", "label", "indices")


def feature_name_map(hashed: DataFrame) -> DataFrame:
    """The different (idx, name) of a sample, by index."""
    names = hashed.select(F.explode("names").alias("name")).distinct()
    return names.select(hash_index(F.col("name")).alias("idx"), "name").orderBy("idx", "name")


def feature_name_map_job(spark: SparkSession, root: str, days=None, store: str | None = None) -> DataFrame:
    """The map, which is also stored for readers of the weights."""
    names = feature_name_map(_article_sample(spark, root, days))
    publish(names, store or new_store(spark, "feature-names"))
    return names


def _renumbered(batches: Iterator[pa.RecordBatch], used: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(label, indices) with each index as its place among the sorted ``used`` ones."""
    for batch in batches:
        indices = batch.column(1)
        places = pa.array(np.searchsorted(used, np.asarray(indices.flatten())).astype(np.int32))
        sizes = np.r_[0, np.cumsum(np.asarray(indices.value_lengths()))].astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(sizes), places)], ["label", "indices"])


def feature_weights(hashed: DataFrame, folder: str, c: float = 1.0) -> DataFrame:
    """(name, idx, weight) of an L2 logistic click model over the hashed features, highest weight first.

    The sample is computed once and written below ``folder``; every pass of the
    fit reads it there.  The model has one weight for each index in use, at most
    the size of the hash space.  Names that share an index share its weight.
    Raises if the fit doesn't settle."""
    spark = hashed.sparkSession
    hashed.select((F.col("label") > 0).cast("double").alias("label"), "indices", "names").write.parquet(f"{folder}/sample")
    sample = spark.read.parquet(f"{folder}/sample")
    names = feature_name_map(sample).persist()
    used = np.array([r.idx for r in names.select("idx").distinct().orderBy("idx").collect()], np.int32)
    if not len(used):
        return names.select("name", "idx", F.lit(0.0).alias("weight"))
    places = sample.select("label", "indices").mapInArrow(lambda batches: _renumbered(batches, used), "label double, indices array<int>")
    # The columns of a sparse vector, which the reader then takes as one.
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(len(used)).alias("size"), F.col("indices"), F.transform("indices", lambda i: F.lit(1.0)).alias("values"))
    places.select("label", vector.alias("features")).write.parquet(f"{folder}/vectors")
    data = spark.read.schema(StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())])).parquet(f"{folder}/vectors")
    model = LogisticRegression(regParam=1.0 / (c * data.count()), standardization=False, maxIter=MOST_PASSES, tol=1e-7).fit(data)
    if model.summary.totalIterations >= MOST_PASSES:
        raise RuntimeError(f"the model has not settled after {MOST_PASSES} passes")
    learned = spark.createDataFrame(pa.table({"idx": used, "weight": model.coefficients.toArray()}))
    return names.join(learned, "idx").select("name", "idx", "weight").orderBy(F.desc("weight"), "name")


def feature_weights_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    return feature_weights(_article_sample(spark, root, days), new_store(spark, "hashed-sample"))


def drawn(rows: DataFrame, pos_rate: float, neg_rate: float, seed: int = 7) -> DataFrame:
    """Rows kept at one rate for positive labels and another for the rest, by seed and (did, news_id) alone."""
    rate = F.when(F.col("label") > 0, F.lit(pos_rate)).otherwise(F.lit(neg_rate))
    return rows.where(uniform(seed, "did", "news_id") < rate)


def sample_export(sample_features: DataFrame, actions: DataFrame, articles: DataFrame, start, end, pos_rate: float = 0.90,
                  neg_rate: float = 0.18, seed: int = 7, fetched_before: int = 10) -> DataFrame:
    """(did, news_id, label, indices): the ranker's training rows, labels 1 and -1.

    Articles count if they were fetched from ``fetched_before`` days before ``start`` up to the day ``end``."""
    fetched = day_of_seconds("fetch_time").between(F.lit(start - dt.timedelta(days=fetched_before)), F.lit(end))
    rows = drawn(article_sample(sample_features, actions, articles.where(fetched), start, end), pos_rate, neg_rate, seed)
    return rows.select("did", "news_id", F.when(F.col("label") > 0, 1).otherwise(-1).alias("label"), "indices")


def training_lines(rows: DataFrame) -> DataFrame:
    """'label index:1 ...' for each row."""
    return rows.select(F.concat_ws(" ", F.col("label").cast("string"), F.array_join(F.transform("indices", lambda i: F.concat(i.cast("string"), F.lit(":1"))), " ")).alias("value"))


def sample_export_job(spark: SparkSession, root: str, days=None, pos_rate: float = 0.90, neg_rate: float = 0.18, seed: int = 7,
                      store: str | None = None) -> DataFrame:
    """Replace the training file and return its rows."""
    t = Tables(spark, root)
    rows = sample_export(t.sample_features, t.actions, t.articles, *_days(days), pos_rate, neg_rate, seed)
    publish(training_lines(rows), store or new_store(spark, "training-file"), fmt="text")
    return rows
