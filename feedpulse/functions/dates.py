"""Time and calendar expressions.  Days are UTC days, computed from epoch
values arithmetically so they do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def day_of_ms(col: str | Column) -> Column:
    """UTC date of an epoch-milliseconds value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def day_of_seconds(col: str | Column) -> Column:
    """UTC date of an epoch-seconds value."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(86_400)).cast("int"))


def ts_of_ms(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(c)


def date_of_yyyymmdd(col: str | Column) -> Column:
    """Date of an integer ``yyyymmdd`` value; malformed values give null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_date(c.cast("string"), "yyyyMMdd") if hasattr(F, "try_to_date") else F.to_date(c.cast("string"), "yyyyMMdd")


def yyyymmdd(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd").cast("int")


def iso_week_key(day: str | Column) -> Column:
    """ISO year * 100 + ISO week of a date, e.g. 2016-01-01 -> 201553."""
    d = F.col(day) if isinstance(day, str) else day
    return F.extract(F.lit("YEAROFWEEK"), d) * 100 + F.weekofyear(d)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def epoch_ms(value) -> int:
    """Epoch milliseconds of a naive UTC datetime (or ISO text)."""
    t = to_datetime(value)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return int(t.timestamp() * 1000)


def epoch_s(value) -> int:
    return epoch_ms(value) // 1000


def ts_literal(value) -> Column:
    """A timestamp literal for a naive UTC datetime, independent of the
    session time zone."""
    return F.timestamp_millis(F.lit(epoch_ms(value)))
