"""Serving sets that change as a whole, and loads that replace only their own rows."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.plans import ingest

AT = dt.datetime(2026, 10, 31)


def test_a_delivery_replaces_only_itself(spark, tmp_path):
    day = int(dt.datetime(2026, 10, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    frame = lambda rows: spark.createDataFrame(rows, "did string, session string, news_id string, time long, features string")
    store = str(tmp_path / "log")
    assert ingest.ingest_feature_log(frame([("a", "s", "n", day, '{"x": 1}'), ("b", "s", "n", day, '{"x": ')]), store, "one") == {"accepted": 1, "rejected": 1}
    ingest.ingest_feature_log(frame([("c", "s", "n", day, '{"x": 2}')]), store, "two")
    assert ingest.ingest_feature_log(frame([("b", "s", "n", day, '{"x": 3}')]), store, "one") == {"accepted": 1, "rejected": 0}
    schema = ingest.tag_features(frame([])).withColumns({"accepted": F.lit(True), "batch": F.lit("")}).schema
    assert sorted((r.did, r.features["x"]) for r in ingest.published(spark, store, schema, ["batch"]).collect()) == [("b", "3"), ("c", "2")]


def test_feature_maps_keep_the_text_of_numbers(spark):
    texts = ['{"a": 1.50, "b": "x[1", "c": null}', '{"a": 1, "a": 2}', '{"a": {"n": 1}, "b": 2.0}', "{}", "[1]", None]
    got = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, f string").select("i", ingest.feature_map("f").alias("m")).orderBy("i").collect()
    assert [r.m for r in got[:4]] == [{"a": "1.50", "b": "x[1", "c": None}, {"a": "2"}, {"a": '{"n":1}', "b": "2.0"}, {}] and got[5].m is None
    assert json.loads(got[2].m["a"]) == {"n": 1}
