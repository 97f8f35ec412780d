"""Topic vectors, topic words, document neighbours and the resumable
streams, on small inputs."""

import datetime as dt
import os

import numpy as np
import pytest

from feedpulse import config
from feedpulse.sources.tables import SCHEMAS
from feedpulse.streaming import counters
from tests.sqlcheck import assert_same, duck

# Made-up article texts for the test: three themes, plus an exact copy.
THEMES = {
    "sport": "match goal team coach league season player score win final",
    "money": "market stock price bank rate inflation trade investor fund bond",
    "space": "rocket orbit moon launch star planet crew station mission satellite",
}


def _docs(spark):
    rng = np.random.default_rng(11)
    rows = []
    for t, (name, vocab) in enumerate(THEMES.items()):
        words = vocab.split()
        for i in range(8):
            body = " ".join(rng.choice(words, size=30))
            rows.append((f"{name}{i}", f"<p>{body}</p>", name.title()))
    rows.append(("copy", rows[0][1], rows[0][2]))
    return spark.createDataFrame(rows, "url_sign string, json_text string, title string")


def test_streams_resume_without_double_counting(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duck(root)
    run = counters.new_run_dir(spark, "test_counters")
    first = counters.live_item_counters_job(spark, root, run)
    assert_same(first, con, counters.LIVE_ITEM_COUNTERS_SQL)
    again = counters.live_item_counters_job(spark, root, run)  # restart on the same checkpoint
    assert_same(again, con, counters.LIVE_ITEM_COUNTERS_SQL)
    run2 = counters.new_run_dir(spark, "test_score")
    counters.live_popular_score_job(spark, root, None, run2)
    assert_same(counters.live_popular_score_job(spark, root, None, run2), con, counters.LIVE_POPULAR_SCORE_SQL)


def test_a_clock_far_ahead_closes_no_days(spark, tmp_path):
    schema = SCHEMAS["actions"]
    day = lambda n: dt.date(2026, 5, n)
    ms = lambda d: int(dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc).timestamp()) * 1000
    files = [[(day(10), day(10)), (dt.date(2031, 1, 1), day(10))], [(day(9), day(10)), (day(10), day(11))], [(day(10), day(12)), (day(9), day(12))]]
    for rows in files:
        made = [{"event_id": config.CLICK, "did": "d", "time": ms(event), "dt": filed, "news_id": "a"} for event, filed in rows]
        spark.createDataFrame([tuple(r.get(f) for f in schema.names) for r in made], schema).coalesce(1).write.mode("append").parquet(str(tmp_path / "actions.parquet"))
    events = counters.stream_table(spark, str(tmp_path), "actions", files_per_batch=1)
    got = counters.live_item_counters(spark, events, str(tmp_path / "run")).collect()
    assert sorted((r.event_day, r["count"]) for r in got) == [(day(9), 2), (day(10), 3), (dt.date(2031, 1, 1), 1)]
