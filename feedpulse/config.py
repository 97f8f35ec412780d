"""Event codes, defaults and tunables shared by the jobs."""

from __future__ import annotations

import datetime as _dt

# Client event codes of the event log.
DISPLAY = "020104"
CLICK = "020103"
VIDEO_PLAY = "020301"
PUSH = "020106"
PUSH_CLICK = "020105"
LIKE = "020204"
COLLECT = "020205"
COMMENT = "020207"
INSTALLS = ("040101", "040102")
USER_QUERY = "010132"
OTHER_PLAY = "020102"

# Codes that make a device "active" on a day.
ACTIVE_EVENTS = (CLICK, DISPLAY, VIDEO_PLAY)
# Codes whose news_id is a read item.
READ_EVENTS = (CLICK, VIDEO_PLAY)

# Reporting instant of the bundled job definitions (UTC midnight after the
# last day they report on).  Schedulers pass their own ``as_of``.
DEFAULT_AS_OF = _dt.datetime(2026, 10, 31, 0, 0, 0)
# Length of the default day range that ends at ``DEFAULT_AS_OF``.
DEFAULT_SPAN_DAYS = 30

# How long the live counters keep a day open for late rows.
LIVE_LATE_DAYS = 3


def default_as_of() -> _dt.datetime:
    return DEFAULT_AS_OF


# Tasks of one pass of an iterative MLlib fit.  Each pass returns partial sums of
# its tasks to the driver, so their number doesn't follow that of the input's files.
FIT_TASKS = 12

# Days of logged features that the click models learn from.
SAMPLE_DAYS = 10


def default_days(span: int = DEFAULT_SPAN_DAYS) -> tuple[_dt.date, _dt.date]:
    """Half-open day range of ``span`` days ending at the default as_of."""
    end = DEFAULT_AS_OF.date()
    return end - _dt.timedelta(days=span), end
