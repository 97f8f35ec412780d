"""Loading a day's installs into the install fact, and reporting what came in.

The devices that a day adds are stored as that day's part of the fact.  Loading
the day again finds the same devices and puts the same part in its place, so
neither the fact nor the report changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import to_date, yyyymmdd
from feedpulse.operators.versions import new_store, publish, published
from feedpulse.plans.retention import CAMPAIGN, new_installs
from feedpulse.sources.tables import Tables

GROUP = [*CAMPAIGN, "device_type"]


def load_day(actions: DataFrame, installs: DataFrame, store: str, day: dt.date) -> DataFrame:
    """The fact after ``day``: ``installs`` and what the days loaded into ``store`` added (column ``added``, null for ``installs``)."""
    spark = actions.sparkSession
    base = installs.select("device_id", *GROUP, "datenum", "install_time").withColumn("added", F.lit(None).cast("date"))
    earlier = published(spark, f"{store}/added", base.schema, ["added"]).where(F.col("added") != F.lit(day))
    known = base.unionByName(earlier)
    new = new_installs(actions, known, day, day + dt.timedelta(days=1)).withColumn("added", F.lit(day))
    publish(new.select(*base.columns), f"{store}/added", ["added"], spark.createDataFrame([(day,)], "added date"))
    return base.unionByName(published(spark, f"{store}/added", base.schema, ["added"]))


def load_report(fact: DataFrame, day: dt.date) -> DataFrame:
    """Per campaign and device type with devices added on ``day``, and for all together: those, the month's and all installs."""
    own = F.struct(*[F.lower(c).alias(c) for c in GROUP])
    every = F.struct(*[F.lit("all").alias(c) for c in GROUP])
    # The overall row is marked, as a campaign may itself be called "all".
    keyed = fact.select("datenum", "added", F.explode(F.array(F.struct(own.alias("key"), F.lit(False).alias("total")), F.struct(every.alias("key"), F.lit(True).alias("total")))).alias("g"))
    month = F.col("datenum").between(yyyymmdd(F.lit(day.replace(day=1))), yyyymmdd(F.lit(day)))
    rows = keyed.groupBy("g").agg(F.count_if(F.col("added") == F.lit(day)).alias("new_installs"), F.count_if(month).alias("month_installs"), F.count("*").alias("total_installs"))
    return rows.where("new_installs > 0").select(F.lit(day).alias("day"), "g.key.*", "new_installs", "month_installs", "total_installs")


def install_load_report_job(spark: SparkSession, root: str, day=None, store: str | None = None) -> DataFrame:
    """Load ``day`` and return its report as stored."""
    t, day = Tables(spark, root), to_date(day or config.default_as_of().date() - dt.timedelta(days=1))
    store = store or new_store(spark, "install-fact")
    report = load_report(load_day(t.actions, t.installs, store, day), day)
    publish(report, f"{store}/report", ["day"], spark.createDataFrame([(day,)], "day date"))
    return published(spark, f"{store}/report", report.schema, ["day"]).where(F.col("day") == F.lit(day))
