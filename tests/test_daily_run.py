"""Stored parts, and the nightly reporting run against reports over the whole log."""

import datetime as dt
import os
from types import SimpleNamespace

from pyspark.sql import functions as F
from feedpulse.plans import daily_run
from feedpulse.sources.tables import Tables


def _rows(df):
    return sorted(map(str, df.collect()))


def test_filing_days_in_order_equal_the_whole_log(spark, data_dir, tmp_path):
    source = Tables(spark, os.path.join(data_dir, "sf0.001"))
    log = source.actions.where(F.col("dt") >= "2026-10-28").persist()
    first, last = log.agg(F.min("dt"), F.max("dt")).first()
    t = SimpleNamespace(actions=log, articles=source.articles, videos=source.videos, channel_settings=source.channel_settings)
    store = str(tmp_path / "store")
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for day in days:
        done = daily_run.run_filing_day(t, store, day).collect()
    touched = {r[0] for r in log.where(F.col("dt") == F.lit(last)).select(F.to_date(F.timestamp_millis("time"))).distinct().collect()} - {None}
    assert {(r.day, r.report) for r in done} == {(d, name) for d in touched for name in daily_run.REPORTS}
    again = daily_run.run_filing_day(t, store, last).collect()
    assert sorted(again) == sorted(done)
    for name, report in daily_run.REPORTS.items():
        assert _rows(daily_run.stored_report(t, store, name)) == _rows(report(t, log, dt.date(2026, 10, 1), dt.date(2026, 12, 1))), name
