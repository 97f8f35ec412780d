"""Scans of the client event log.

The log is partitioned by ``dt``, the day folder a row was filed under,
while reports are by the UTC day of the event time.  Rows may be filed any
number of days late, so the event time alone decides what a scan returns; its
bounds reach the Parquet scan and skip row groups outside them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedpulse.functions.dates import day_of_ms, epoch_ms, to_date
from feedpulse.functions.devices import has_device


def _filed_between(actions: DataFrame, filed: tuple[dt.date, dt.date] | None) -> DataFrame:
    return actions if filed is None else actions.where(F.col("dt").between(*map(F.lit, filed)))


def events_in_days(actions: DataFrame, start, end, *, filed: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Rows whose event time falls on a UTC day in [start, end), with ``day``.

    ``filed`` bounds the day folders to read; give it only where ingest has
    recorded the first and last folder that hold rows of these days."""
    s, e = to_date(start), to_date(end)
    lo, hi = epoch_ms(s), epoch_ms(e)
    return (
        _filed_between(actions, filed)
        .where((F.col("time") >= F.lit(lo)) & (F.col("time") < F.lit(hi)))
        .withColumn("day", day_of_ms("time"))
    )


def events_in_window(actions: DataFrame, lo, hi, *, hi_inclusive: bool = False,
                     filed: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Rows with lo <= time < hi (or <= hi), instants given as UTC datetimes."""
    lo_ms, hi_ms = epoch_ms(lo), epoch_ms(hi)
    upper: Column = F.col("time") <= F.lit(hi_ms) if hi_inclusive else F.col("time") < F.lit(hi_ms)
    return (
        _filed_between(actions, filed)
        .where((F.col("time") >= F.lit(lo_ms)) & upper)
        .withColumn("day", day_of_ms("time"))
    )


def with_device(events: DataFrame) -> DataFrame:
    """Drop rows without a usable device id (null or empty)."""
    return events.where(has_device("did"))


def of_kind(events: DataFrame, *codes: str) -> DataFrame:
    return events.where(F.col("event_id").isin(list(codes)))
