"""Loading days again, feature maps of odd JSON, and duplicate pairs by fingerprint bands."""

import datetime as dt

from feedpulse.operators.sinks import read_if_there
from feedpulse.plans import engagement, ingest, retention

DAY = dt.date(2024, 5, 1)


def test_a_repaired_row_leaves_the_quarantine(spark, tmp_path):
    kind = ("event_id string, did string, time long, dt date, news_id string, news array<string>, prefer string, channel_id string, "
            "refer string, referrer string, session string, dispatch_id string, abflag string")
    rest = [None] * 9
    rows = lambda did: spark.createDataFrame([("e", "d1", 1, DAY, *rest), ("e", did, 1, DAY, *rest)], kind)
    assert ingest.ingest_event_log(rows(None), f"{tmp_path}/log") == {"accepted": 1, "rejected": 1}
    assert ingest.ingest_event_log(rows("d2"), f"{tmp_path}/log") == {"accepted": 2, "rejected": 0}


def test_feature_map_of_odd_objects(spark):
    texts = [r'{"A":1.50,"b":"x\ny","c":{"d":[1,2]},"e":null}', '{"a":1,"a":2}', "{}"]
    rows = spark.createDataFrame([(t,) for t in texts], "features string").select(ingest.feature_map().alias("m")).collect()
    assert [r.m for r in rows] == [{"A": "1.50", "b": "x\ny", "c": '{"d":[1,2]}', "e": None}, {"a": "2"}, {}]


def test_a_video_day_counts_once_however_often_it_is_loaded(spark, tmp_path):
    load = lambda day, shows: engagement.add_video_days(
        spark.createDataFrame([(day, "v", shows, 1)], "day date, item string, shows long, clicks long"), f"{tmp_path}/days").collect()
    later = DAY + dt.timedelta(days=1)
    load(later, 5)
    load(DAY, 7)
    assert [tuple(r) for r in load(DAY, 7)] == [("v", 12, 2, 2, later)]


def test_missing_folders_read_as_no_rows(spark, tmp_path):
    assert read_if_there(spark, f"{tmp_path}/none", "a int").count() == 0


def test_late_lags_join_the_stored_retention_history(spark, tmp_path):
    kind = "base_day date, device_type string, utm_source string, utm_medium string, utm_campaign string, history map<string,string>"
    store = str(tmp_path / "history")

    def load(*rows):
        new = spark.createDataFrame([(day, "all", source, "m", "c", history) for day, source, history in rows], kind)
        return {(r.base_day, r.utm_source): r.history for r in retention.store_history(new, store).collect()}

    later = DAY + dt.timedelta(days=1)
    load((DAY, "a", {"1": "0.500", "2": "0.250"}), (DAY, "b", {"1": "1.000"}), (later, "a", {"1": "0.100"}))
    want = {(DAY, "a"): {"1": "0.500", "2": "0.300", "3": "0.125"}, (DAY, "b"): {"1": "1.000"}, (DAY, "c"): {"3": "0.000"}, (later, "a"): {"1": "0.100"}}
    late = (DAY, "a", {"2": "0.300", "3": "0.125"}), (DAY, "c", {"3": "0.000"})
    assert load(*late) == want and load(*late) == want and load() == want
    assert [len(list((tmp_path / "history/rows").glob(f"run=*/base_day={d}"))) for d in (DAY, later)] == [3, 1]
