"""Re-ranking the articles offered in each session by click probability.

The model learns from the days before.  The logged numbers are brought to the
range 0..1 by their smallest and largest value in those days; these ranges are
part of the saved model and are applied to later rows as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import epoch_ms, to_date
from feedpulse.operators.topk import top_k
from feedpulse.operators.versions import new_store, publish, published
from feedpulse.plans.ranking import DENSE_FEATURES, decision, dense_sample, dense_values, fit_linear, training_rows
from feedpulse.sources.tables import Tables

MODEL = "idx int, low double, high double, weight double"


def scaled(x: Column, ranges: list[tuple[float, float]]) -> Column:
    """Each value as its place in its range, 0 where the range is one point; the closing constant stays 1."""
    parts = [(x[i] - F.lit(low)) / F.lit(high - low) if high > low else F.lit(0.0) for i, (low, high) in enumerate(ranges)]
    return F.array(*parts, F.lit(1.0))


def train(rows: DataFrame, c: float) -> list[tuple[int, float, float, float]]:
    """(index, low, high, weight) for every number and the constant, from ``ranking.training_rows``."""
    n = len(DENSE_FEATURES)
    found = rows.agg(*[f(F.col("x")[i]) for i in range(n) for f in (F.min, F.max)]).first()
    ranges = [(found[2 * i] or 0.0, found[2 * i + 1] or 0.0) for i in range(n)]
    weights = fit_linear(rows.withColumn("x", scaled(F.col("x"), ranges)), c)
    return [(i + 1, float(low), float(high), weight) for i, ((low, high), weight) in enumerate(zip([*ranges, (1.0, 1.0)], weights))]


def candidates(sample_features: DataFrame, day: dt.date) -> DataFrame:
    """(did, session, news_id, x) of the items logged on ``day``, each as it was logged last."""
    on_day = (F.col("time") >= epoch_ms(day)) & (F.col("time") < epoch_ms(day + dt.timedelta(days=1)))
    rows = sample_features.where(on_day).withColumn("m", F.from_json("features", "map<string,string>")).where("m is not null")
    last = rows.groupBy("did", "session", "news_id").agg(F.max(F.struct("time", "features")).alias("last"))
    return last.select("did", "session", "news_id", dense_values(F.from_json("last.features", "map<string,string>")).alias("x"))


def rerank(rows: DataFrame, model: list) -> DataFrame:
    """Probability and place of every candidate within its (did, session); equal ones by news_id."""
    x = scaled(F.col("x"), [(m[1], m[2]) for m in model[:-1]])
    rows = rows.select("did", "session", "news_id", x.alias("x"))
    rows = rows.select("did", "session", "news_id", (1 / (1 + F.exp(-decision([m[3] for m in model])))).alias("probability"))
    ranked = top_k(rows, ["did", "session"], [F.desc("probability"), F.asc("news_id")], None)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def session_rerank_job(spark: SparkSession, root: str, day=None, c: float = 0.015625, store: str | None = None) -> DataFrame:
    """Train on the ten days before ``day``, save the model with its ranges, and rank the items of ``day``."""
    t, day = Tables(spark, root), to_date(day or config.default_as_of().date() - dt.timedelta(days=1))
    rows = training_rows(dense_sample(t.sample_features, t.actions, day - dt.timedelta(days=config.SAMPLE_DAYS), day)).persist()
    folder, model = store or new_store(spark, "session-model"), spark.createDataFrame(train(rows, c), MODEL)
    publish(model, folder)
    return rerank(candidates(t.sample_features, day), published(spark, folder, model.schema).orderBy("idx").collect())
