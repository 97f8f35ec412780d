"""The nightly reporting run: one filing day of the event log in, all reports
of the days it touches out.

Rows are filed up to several days after their event, so a filing day renews
the reports of earlier days too.  A record of which filing days hold rows of
which event day tells the run what to renew and which folders of the log to
read for it; the rest of the log is not opened.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import day_of_ms, epoch_ms, to_date
from feedpulse.operators.versions import new_store, publish, published
from feedpulse.plans import engagement, retention
from feedpulse.sources.tables import Tables

# Each report of single days: (tables, log, first day, day after the last) -> rows with ``day``.
REPORTS = {
    "daily_kpi": lambda t, log, s, e: retention.daily_kpi(log, s, e),
    "first_install": lambda t, log, s, e: retention.first_install(log, s, e),
    "channel_kpi": lambda t, log, s, e: engagement.channel_kpi(log, s, e),
    "item_channel_ctr": lambda t, log, s, e: engagement.item_channel_ctr(log, s, e),
    "channel_top_read": lambda t, log, s, e: engagement.channel_top_read(log, t.articles, t.channel_settings, s, e),
    "channel_top_rate": lambda t, log, s, e: engagement.channel_top_rate(log, t.articles, t.channel_settings, s, e),
    "channel_source_report": lambda t, log, s, e: engagement.channel_source_report(log, t.articles, s, e),
    "video_daily": lambda t, log, s, e: engagement.video_daily(log, t.videos, s, e),
}


def record_filing(actions: DataFrame, store: str, filing_day: dt.date) -> DataFrame:
    """(filed, day): which filing days up to ``filing_day`` hold rows of which event days.

    Only ``filing_day`` and days not yet recorded are read.  Null times and those past year 9999 belong to no day."""
    spark = actions.sparkSession
    pairs = actions.select(F.col("dt").alias("filed"), day_of_ms("time").alias("day"))
    known = [r[0] for r in published(spark, f"{store}/filing", pairs.schema, ["filed"]).select("filed").distinct().collect()]
    unread = (F.col("filed") < F.lit(filing_day)) & ~F.col("filed").isin([d for d in known if d != filing_day])
    new = pairs.where((F.col("filed") == F.lit(filing_day)) | unread).where("day < date'9999-12-31'").distinct()
    publish(new, f"{store}/filing", ["filed"])
    return published(spark, f"{store}/filing", pairs.schema, ["filed"]).where(F.col("filed") <= F.lit(filing_day))


def run_filing_day(t: Tables, store: str, filing_day) -> DataFrame:
    """Renew every report of every day that ``filing_day`` has rows of; returns (day, report, rows).

    The log counts up to ``filing_day``.  Running a day again changes nothing, and
    after all filing days in order the store equals reports over the whole log."""
    spark, filing_day = t.actions.sparkSession, to_date(filing_day)
    record = record_filing(t.actions, store, filing_day)
    # Both lists are of days, not of rows.
    days = sorted(r[0] for r in record.where(F.col("filed") == F.lit(filing_day)).select("day").distinct().collect())
    if not days:
        return spark.createDataFrame([], "day date, report string, rows long")
    folders = [r[0] for r in record.where(F.col("day").isin(days)).select("filed").distinct().collect()]
    start, end = days[0], days[-1] + dt.timedelta(days=1)
    within = (F.col("time") >= epoch_ms(start)) & (F.col("time") < epoch_ms(end)) & day_of_ms("time").isin(days)
    log = t.actions.where(F.col("dt").isin(folders) & within)
    parts = spark.createDataFrame([(d,) for d in days], "day date")
    done = [publish(report(t, log, start, end), f"{store}/{name}", ["day"], parts).withColumn("report", F.lit(name))
            for name, report in REPORTS.items()]
    return reduce(DataFrame.unionByName, done).select("day", "report", "rows")


def stored_report(t: Tables, store: str, name: str) -> DataFrame:
    """All days of a report as the runs have left them."""
    day = config.default_as_of().date()
    return published(t.actions.sparkSession, f"{store}/{name}", REPORTS[name](t, t.actions, day, day).schema, ["day"])


def daily_report_run_job(spark: SparkSession, root: str, filing_day=None, store: str | None = None) -> DataFrame:
    """Run one filing day, by default the last full one, on the store given or a new one."""
    day = filing_day or config.default_as_of().date() - dt.timedelta(days=1)
    return run_filing_day(Tables(spark, root), store or new_store(spark, "reports"), day)
