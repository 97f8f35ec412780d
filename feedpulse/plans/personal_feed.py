"""A ranked list of unread articles for every device, by its interest in their topics.

An article's score for a device is the sum of the device's shares over the
article's topics, so articles with the same topics score alike.  Devices are
therefore scored against the different sets of topics, which are far fewer than
articles, and only as many sets are kept as fill the device's list.  Then the
newest articles of those sets are looked up: what is shuffled grows with the
number of devices, not with devices times articles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import to_datetime
from feedpulse.functions.devices import has_device
from feedpulse.operators.topk import top_k
from feedpulse.operators.versions import replaced
from feedpulse.plans.interest import user_topic_interest
from feedpulse.plans.topics import topic_queue
from feedpulse.sources.events import events_in_days
from feedpulse.sources.tables import Tables

SETS_AT_ONCE = 20_000    # sets of topics sent to all tasks together
CELLS = 1 << 22          # scores that a task computes at once


def _filled(batches: Iterator[pa.RecordBatch], sets: list[list[int]], sizes: np.ndarray, first: int, k: int) -> Iterator[pa.RecordBatch]:
    """(did, set, score, depth): the best sets of topics that fill a list of ``k``, and how many of their newest articles it may take.

    A set tied with the last one needed is kept too."""
    topics = 1 + max((t for s in sets for t in s), default=0)
    holds = np.zeros((topics, len(sets)))
    for i, own in enumerate(sets):
        holds[own, i] = 1
    step = max(1, CELLS // len(sets))
    for batch in batches:
        for lo in range(0, batch.num_rows, step):
            part = batch.slice(lo, step)
            shares = np.zeros((part.num_rows, topics))
            read = np.zeros((part.num_rows, len(sets)), np.int64)
            for column, target, offset in ((1, shares, 0), (2, read, first)):
                each = part.column(column).flatten()
                row = np.repeat(np.arange(part.num_rows), np.asarray(part.column(column).value_lengths().fill_null(0)))
                at = np.asarray(each.field(0)) - offset
                inside = (at >= 0) & (at < target.shape[1])
                target[row[inside], at[inside]] = np.asarray(each.field(1))[inside]
            scores = np.round(shares @ holds, 9)
            order = np.argsort(-scores, axis=1, kind="stable")
            ranked = np.take_along_axis(scores, order, axis=1)
            before = np.cumsum(np.take_along_axis(sizes - read, order, axis=1), axis=1)
            full = np.minimum((before < k).sum(axis=1), len(sets) - 1)
            row, at = np.nonzero((ranked > 0) & (ranked >= ranked[np.arange(len(ranked)), full][:, None]))
            own = order[row, at]
            depth = np.minimum(sizes[own], k + read[row, own])
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), pa.array(own + first), pa.array(ranked[row, at]), pa.array(depth)], ["did", "set", "score", "depth"])


def personal_feed(interest: DataFrame, queue: DataFrame, clicks: DataFrame, k: int = 50) -> DataFrame:
    """Per device its ``k`` best articles by score, then newest, then smallest url_sign.

    ``interest`` has (did, topic, share), ``queue`` (topic, url_sign, publish_time)
    and ``clicks`` the distinct (did, url_sign) that are left out."""
    spark = interest.sparkSession
    articles = queue.groupBy("url_sign", "publish_time").agg(F.array_sort(F.collect_set("topic")).alias("topics"))
    sets = articles.groupBy("topics").agg(F.count("*").alias("size")).orderBy("topics").collect()   # a short list of topics for each different set
    numbers = spark.createDataFrame([(i, r.topics) for i, r in enumerate(sets)], "set long, topics array<int>")
    placed = articles.join(numbers, "topics").select("set", "url_sign", "publish_time").persist()
    read = clicks.join(placed.select("url_sign", "set"), "url_sign")
    per_set = read.groupBy("did", "set").agg(F.count("*").alias("n")).persist()
    counts = per_set.groupBy("did").agg(F.collect_list(F.struct("set", "n")).alias("read"))
    # Nobody's list reaches further into a set than its length and what that device has read there.
    deepest = k + (per_set.agg(F.max("n")).first()[0] or 0)
    placed = top_k(placed, ["set"], [F.desc("publish_time"), F.asc("url_sign")], deepest, "place")
    profiles = interest.groupBy("did").agg(F.collect_list(F.struct("topic", "share")).alias("shares")).join(counts, "did", "left").persist()
    chosen = spark.createDataFrame([], "did string, set long, score double, depth long")
    for first in range(0, len(sets), SETS_AT_ONCE):
        some = sets[first:first + SETS_AT_ONCE]
        topics, sizes = [r.topics for r in some], np.array([r["size"] for r in some])
        chosen = chosen.unionByName(profiles.mapInArrow(
            lambda batches, topics=topics, sizes=sizes, first=first: _filled(batches, topics, sizes, first, k), chosen.schema))
    wanted = chosen.withColumn("place", F.explode(F.sequence(F.lit(1), F.col("depth").cast("int"))))
    unread = wanted.join(placed, ["set", "place"]).join(read.select("did", "url_sign"), ["did", "url_sign"], "left_anti")
    ranked = top_k(unread, ["did"], [F.desc("score"), F.desc("publish_time"), F.asc("url_sign")], k)
    return ranked.select("did", F.col("rank").cast("int").alias("rank"), "url_sign", "score")


def personal_feed_job(spark: SparkSession, root: str, as_of=None, store: str | None = None) -> DataFrame:
    """The served lists after they have been replaced."""
    t, end = Tables(spark, root), to_datetime(as_of or config.default_as_of()).date()
    start = end - dt.timedelta(days=30)
    interest = user_topic_interest(t.actions, t.news_topics, start, end).select("did", "topic", "share")
    queue = topic_queue(t.articles, t.news_topics, end - dt.timedelta(days=10), end).select("topic", "url_sign", "publish_time")
    clicked = events_in_days(t.actions, start, end).where((F.col("event_id") == config.CLICK) & has_device("did"))
    clicks = clicked.select("did", F.col("news_id").alias("url_sign")).distinct()
    return replaced(personal_feed(interest, queue, clicks), store, "personal-feed")
