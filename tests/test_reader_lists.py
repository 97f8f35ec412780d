"""Lists made from what devices read: also-read articles and personal feeds."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.plans import also_read, personal_feed
from tests.shuffles import shuffled_mb
from tests.sqlcheck import assert_same, duck


def test_also_read_equals_sql(spark, sf001):
    assert_same(also_read.also_read_job(spark, sf001), duck(sf001), also_read.ALSO_READ_SQL)


@pytest.mark.parametrize("block", [2, 7])
def test_heavy_devices_are_counted_in_blocks(spark, block):
    rng = random.Random(block)
    reads = {("heavy", f"i{i}") for i in range(30)} | {(f"d{rng.randrange(9)}", f"i{rng.randrange(30)}") for _ in range(90)}
    want = defaultdict(int)
    for did, a in reads:
        for other, b in reads:
            if did == other and a < b:
                want[a, b] += 1
    got = also_read.shared_readers(spark.createDataFrame(sorted(reads), "did string, item string"), block)
    assert {(r.a, r.b): r.common for r in got.collect()} == want


def test_long_reading_lists_shuffle_no_pairs(spark):
    day = dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc)
    reads = [(did, first + n) for did, first in (("one", 0), ("two", 1990)) for n in range(2000)]
    reads += [(f"d{n}", n) for n in range(3990)]   # every article has a second reader
    made = spark.createDataFrame(reads, "did string, n long")
    clicks = made.select("did", F.format_string("i%05d", "n").alias("news_id"), F.lit(config.CLICK).alias("event_id"),
                         F.lit(int(day.timestamp()) * 1000).alias("time"), F.lit(day.date()).alias("dt"))
    before = shuffled_mb(spark)
    got = also_read.also_read(clicks, dt.date(2026, 10, 1), dt.date(2026, 10, 31), k=4).collect()
    both = [f"i{n:05}" for n in range(1990, 2000)]
    assert sorted((r.item, r["rank"], r.neighbour, r.common, r.similarity) for r in got) == [
        (a, i, b, 2, 2 / 3) for a in both for i, b in enumerate([b for b in both if b != a][:4], 1)]
    assert shuffled_mb(spark) - before < 5


@pytest.mark.parametrize("at_once", [3, 1000])
def test_feed_equals_scoring_every_article(spark, monkeypatch, at_once):
    monkeypatch.setattr(personal_feed, "SETS_AT_ONCE", at_once)
    rng = random.Random(3)
    articles = {f"a{i:03}": (rng.randrange(40), rng.sample(range(6), rng.randint(1, 3))) for i in range(120)}
    interest = {f"d{i}": {t: rng.choice([0.1, 0.2, 0.3, 0.0]) for t in rng.sample(range(8), rng.randint(1, 5))} for i in range(25)}
    clicks = {(d, a) for d in interest for a in rng.sample(sorted(articles), rng.choice([0, 3, 110]))} | {("d1", "gone")}
    want = []
    for did, shares in interest.items():
        rows = [(-round(sum(shares.get(t, 0) for t in topics), 9), -time, a) for a, (time, topics) in articles.items() if (did, a) not in clicks]
        want += [(did, i, a, -s) for i, (s, _, a) in enumerate(sorted(r for r in rows if r[0] < 0)[:10], 1)]
    got = personal_feed.personal_feed(
        spark.createDataFrame([(d, t, float(s)) for d, own in interest.items() for t, s in own.items()], "did string, topic int, share double"),
        spark.createDataFrame([(t, a, time) for a, (time, topics) in articles.items() for t in topics], "topic int, url_sign string, publish_time long"),
        spark.createDataFrame(sorted(clicks), "did string, url_sign string"), 10)
    assert sorted((r.did, r["rank"], r.url_sign, round(r.score, 9)) for r in got.collect()) == sorted(want)


def test_feed_job_runs_on_the_tables(spark, sf001):
    rows = personal_feed.personal_feed_job(spark, sf001).collect()
    assert rows and max(r["rank"] for r in rows) <= 50 and len({(r.did, r.url_sign) for r in rows}) == len(rows)
