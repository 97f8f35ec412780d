"""Approximate dashboard metrics with bounded error, computed from
fixed-size sketches so that no group is ever gathered whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.devices import has_device, platform
from feedpulse.sources.events import events_in_days
from feedpulse.sources.tables import Tables


def channel_uv_approx(actions: DataFrame, start, end, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices with displays per day and channel
    (HyperLogLog++; relative standard deviation ``rsd``)."""
    ev = events_in_days(actions, start, end).where((F.col("event_id") == config.DISPLAY) & has_device("did"))
    return ev.groupBy("day", "channel_id").agg(F.approx_count_distinct("did", rsd).alias("devices"))


def channel_uv_approx_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = config.default_days() if days is None else days
    return channel_uv_approx(Tables(spark, root).actions, s, e)


def daily_reads_approx(actions: DataFrame, start, end, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of distinct items read per device and day, by
    platform and overall, with the exact device count."""
    ev = events_in_days(actions, start, end).where(
        has_device("did") & F.col("event_id").isNotNull() & (F.col("event_id") != config.PUSH))
    per_device = ev.groupBy("day", "did").agg(
        F.count_distinct(F.when(F.col("event_id").isin(*config.READ_EVENTS), F.col("news_id"))).alias("reads")
    ).withColumn("platform", F.explode(F.array(platform("did"), F.lit("all"))))
    q = F.percentile_approx("reads", [0.25, 0.5, 0.75], accuracy)
    return per_device.groupBy("day", "platform").agg(F.count(F.lit(1)).alias("devices"), q.alias("q")).select(
        "day", "platform", "devices", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p25", "p50", "p75"])]
    )


def daily_reads_approx_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = config.default_days() if days is None else days
    return daily_reads_approx(Tables(spark, root).actions, s, e)
