"""Rows of the event log are placed by their event time, however late they were filed."""

import datetime as dt

from feedpulse.sources.events import events_in_days, events_in_window


def test_late_filed_rows_count(spark):
    noon = dt.datetime(2026, 10, 12, 12, tzinfo=dt.timezone.utc)
    rows = [(f"d{late}", int(noon.timestamp() * 1000), noon.date() + dt.timedelta(days=late)) for late in (0, 3, 4, 6, 400)]
    rows.append(("other", int((noon + dt.timedelta(days=1)).timestamp() * 1000), noon.date()))
    log = spark.createDataFrame(rows, "did string, time bigint, dt date")
    assert events_in_days(log, "2026-10-12", "2026-10-13").count() == 5
    assert events_in_window(log, dt.datetime(2026, 10, 12), dt.datetime(2026, 10, 13)).count() == 5
    assert events_in_days(log, "2026-10-12", "2026-10-13", filed=(noon.date(), noon.date())).count() == 1
