"""Ingest of the raw event and feature logs into typed tables.

Each input row is either accepted or set aside with a reason, in one pass:
the tagged rows are written once, partitioned by day with their status, so
accepted plus rejected always equals the input and a day's re-run replaces both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import day_of_ms, epoch_ms, to_date, ts_of_ms
from feedpulse.operators.sinks import overwrite_partitions
from feedpulse.operators.versions import publish, published
from feedpulse.sources.tables import Tables

EVENT_COLUMNS = ["event_id", "did", "event_time", "event_day", "file_day", "news_id", "news", "prefer",
                 "channel_id", "refer", "referrer", "session", "dispatch_id", "abflag"]


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for bad, reason in checks:
        expr = F.when(bad, F.lit(reason)) if expr is None else expr.when(bad, F.lit(reason))
    return expr


def tag_events(actions: DataFrame) -> DataFrame:
    """Typed event rows with ``reason`` (null when the row is usable)."""
    reason = _first_reason(
        (F.col("event_id").isNull(), "missing event_id"),
        (F.col("did").isNull(), "missing did"),
        (F.trim("did") == "", "blank did"),
        (F.col("time").isNull(), "missing time"),
    )
    channel = F.trim("channel_id")
    return actions.select(
        "event_id", "did", ts_of_ms("time").alias("event_time"), day_of_ms("time").alias("event_day"),
        F.col("dt").alias("file_day"), "news_id", "news", "prefer",
        F.when(channel == "", None).otherwise(channel).alias("channel_id"),
        "refer", "referrer", "session", "dispatch_id", "abflag", reason.alias("reason"),
    )


def event_log_ingest(actions: DataFrame) -> DataFrame:
    """The accepted rows of the event log, typed (repeats kept)."""
    return tag_events(actions).where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def event_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return event_log_ingest(Tables(spark, root).actions)


def ingest_event_log(actions: DataFrame, out_path: str, days=None) -> dict[str, int]:
    """Write the tagged log under ``out_path`` partitioned by file_day,
    replacing the file days present; return accepted / rejected
    counts of what was written."""
    tagged = tag_events(actions)
    if days is not None:
        s, e = to_date(days[0]), to_date(days[1])
        tagged = tagged.where((F.col("file_day") >= F.lit(s)) & (F.col("file_day") < F.lit(e)))
    tagged = tagged.withColumn("status", F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))
    overwrite_partitions(tagged, out_path, ["file_day"])
    written = tagged.sparkSession.read.parquet(out_path)
    if days is not None:
        written = written.where((F.col("file_day") >= F.lit(s)) & (F.col("file_day") < F.lit(e)))
    counts = {r["status"]: r["n"] for r in written.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {"accepted": counts.get("accepted", 0), "rejected": counts.get("rejected", 0)}


def read_event_table(spark: SparkSession, path: str) -> DataFrame:
    """Accepted rows of an ingested event table."""
    return spark.read.parquet(path).where(F.col("status") == "accepted").select(*EVENT_COLUMNS)


# ---------------------------------------------------------------- feature log

# The next number of a JSON text, after anything that is no number, strings included.
_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def feature_map(features: str | Column = "features") -> Column:
    """map<string,string> of a JSON object: keys keep their case, numbers and
    nested values their text, strings are unquoted, JSON null is null.  Of a
    repeated key the last value counts."""
    f = F.col(features) if isinstance(features, str) else features
    exact = F.from_json(F.regexp_replace(f, _NUMBER, '$1"$2"'), "map<string,string>")  # parsing alone turns 1.50 into 1.5
    # Most objects are flat and name each key once: one parse is enough for them.
    flat = ~f.rlike(r"(?s)[{\[].*[{\[]") & (F.size(F.array_distinct(F.map_keys(exact))) == F.size(exact))
    parsed = F.from_json(f, "map<string,string>")
    values = F.zip_with(F.map_values(parsed), F.map_values(exact), lambda v, e: F.when(v.rlike(r"^[{\[]"), v).otherwise(e))
    keys, values = F.reverse(F.map_keys(parsed)), F.reverse(values)
    once = F.array_distinct(keys)
    last = F.map_from_arrays(once, F.transform(once, lambda k: F.get(values, F.array_position(keys, k).cast("int") - 1)))
    return F.when(flat, exact).otherwise(last)


def is_json_object(features: str | Column = "features") -> Column:
    f = F.col(features) if isinstance(features, str) else features
    return F.from_json(f, "map<string,string>").isNotNull()


def tag_features(sample_features: DataFrame) -> DataFrame:
    reason = _first_reason(
        (F.col("did").isNull(), "missing did"),
        (F.col("session").isNull(), "missing session"),
        (F.col("news_id").isNull(), "missing news_id"),
        (F.col("time").isNull(), "missing time"),
        (F.col("features").isNull(), "missing features"),
        (~is_json_object("features"), "features not a JSON object"),
    )
    return sample_features.select(
        "did", "session", "news_id", ts_of_ms("time").alias("event_time"), day_of_ms("time").alias("event_day"),
        F.when(reason.isNull(), feature_map("features")).alias("features"), reason.alias("reason"),
    )


def feature_log_ingest(sample_features: DataFrame) -> DataFrame:
    """Accepted feature-log rows with the feature JSON parsed to a map."""
    return tag_features(sample_features).where(F.col("reason").isNull()).drop("reason")


def feature_log_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    return feature_log_ingest(Tables(spark, root).sample_features)


def ingest_feature_log(sample_features: DataFrame, store: str, batch: str) -> dict[str, int]:
    """Load one delivery of the feature log, accepted and rejected rows alike.

    ``batch`` names the delivery, a file or an hour for instance.  Loading it again
    replaces its rows and no others, whatever days they fall on."""
    tagged = tag_features(sample_features).withColumns({"accepted": F.col("reason").isNull(), "batch": F.lit(batch)})
    publish(tagged, store, ["batch"], tagged.sparkSession.createDataFrame([(batch,)], "batch string"))
    stored = published(tagged.sparkSession, store, tagged.schema, ["batch"]).where(F.col("batch") == batch)
    counts = stored.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).first()
    return {"accepted": counts[0], "rejected": counts[1]}


# ---------------------------------------------------------------- latest features


def latest_sample_features(sample_features: DataFrame, start, end) -> DataFrame:
    """Per (device, item): the logged feature row with the greatest time,
    then the greatest features text, over UTC days [start, end)."""
    s, e = to_date(start), to_date(end)
    rows = sample_features.where(
        F.col("did").isNotNull() & F.col("news_id").isNotNull() & F.col("session").isNotNull()
        & F.col("features").isNotNull() & (F.col("time") >= epoch_ms(s)) & (F.col("time") < epoch_ms(e)))
    best = rows.groupBy("did", "news_id").agg(F.max(F.struct("time", "features", "session")).alias("b"))
    return best.select("did", "news_id", F.col("b.session").alias("session"), F.col("b.features").alias("features"),
                       ts_of_ms(F.col("b.time")).alias("event_time"))


def latest_sample_features_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = config.default_days() if days is None else days
    return latest_sample_features(Tables(spark, root).sample_features, s, e)


def _window_ms():
    s, e = config.default_days()
    return epoch_ms(s), epoch_ms(e)


LATEST_SAMPLE_FEATURES_SQL = """
select did, news_id, arg_max(session, (time, features, session)) as session,
       arg_max(features, (time, features, session)) as features, make_timestamp(max(time) * 1000) as event_time
from sample_features
where did is not null and news_id is not null and session is not null and time is not null
  and features is not null and time >= {0} and time < {1}
group by did, news_id
""".format(*_window_ms())

EVENT_LOG_INGEST_SQL = """
select event_id, did, make_timestamp(time * 1000) as event_time, cast(epoch_ms(time) as date) as event_day,
       dt as file_day, news_id, news, prefer, nullif(trim(channel_id), '') as channel_id, refer, referrer,
       session, dispatch_id, abflag
from actions where event_id is not null and did is not null and trim(did) <> '' and time is not null
"""
