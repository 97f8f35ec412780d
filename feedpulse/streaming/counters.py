"""Stream-maintained item counters and decayed scores.

The event log is read as a file stream.  Counts are kept per (item, UTC
event day, kind) in Spark's state store; the watermark trails the newest
event time by the filing slack plus one day, so rows filed up to three days
after their event day still update their day.  For the watermark no row is
newer than its filing day: a device whose clock runs ahead keeps its event
day but does not close the days of others.  Days that fall behind the
watermark are final: they are appended once to a Parquet sink, whose commit
log makes the output exactly-once across restarts.  Days still open live in
the checkpoint's state, which Spark's state reader exposes, so the current
counters are the sink's final days plus the open days of the state.

Restarting with the same checkpoint resumes after the last committed batch;
no row is counted twice.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import epoch_ms, to_datetime
from feedpulse.operators.decay import ENGAGEMENT_WEIGHTS, weight_of
from feedpulse.operators.sinks import read_if_there
from feedpulse.session import checkpoint_dir
from feedpulse.sources.tables import SCHEMAS, table_path

# Event-time delay of the watermark: the filing slack of late rows plus the
# length of the day they belong to.
LATE_DELAY = f"{config.LIVE_LATE_DAYS + 1} days"


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table of ``root`` read as a file stream with its fixed schema.  A
    table kept as a single file is streamed from its folder, filtered to it."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, name)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def item_counter_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregate: per (day window, item, event day, kind) the count of
    display-list entries ('display') and clicks ('click').  The window is that
    of the event day, or of the day after filing where the clock was ahead."""
    filed = F.timestamp_seconds((F.unix_date("dt") + 1).cast("long") * 86400)
    ev = (events.where(F.col("time").isNotNull() & F.col("did").isNotNull() & (F.col("did") != ""))
          .withColumn("event_day", F.date_from_unix_date(F.floor(F.col("time") / 86_400_000).cast("int")))
          .withColumn("ts", F.least(F.timestamp_millis("time"), filed)).withWatermark("ts", LATE_DELAY))
    shown = ev.where(F.col("event_id") == config.DISPLAY).select(
        "ts", "event_day", F.explode("news").alias("item"), F.lit("display").alias("kind"))
    clicked = ev.where(F.col("event_id") == config.CLICK).select("ts", "event_day", F.col("news_id").alias("item"),
                                                                 F.lit("click").alias("kind"))
    rows = shown.unionByName(clicked).where(F.col("item").isNotNull() & (F.col("item") != ""))
    return rows.groupBy(F.window("ts", "1 day").alias("w"), "item", "event_day", "kind").agg(F.count(F.lit(1)).alias("count"))


def run_to_end(agg: DataFrame, run_dir: str, name: str):
    """Process everything available now (or resume from the checkpoint), then stop."""
    q = (agg.writeStream.queryName(f"{name}_{uuid.uuid4().hex[:8]}").outputMode("append").format("parquet")
         .option("path", f"{run_dir}/final").option("checkpointLocation", f"{run_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def _final_and_open(spark: SparkSession, run_dir: str, sink_schema: str) -> DataFrame:
    """Rows of the finalised days (sink) and of the open days (state)."""
    final = read_if_there(spark, f"{run_dir}/final", sink_schema)
    state = spark.read.format("statestore").load(f"{run_dir}/checkpoint").select("key.*", "value.*")
    if "window" in state.columns:  # the state keeps the window key under its own name
        state = state.withColumnRenamed("window", "w")
    return final, state


def live_item_counters(spark: SparkSession, events: DataFrame, run_dir: str) -> DataFrame:
    """Run (or resume) the counter stream in ``run_dir`` and return the
    current counters: item, event_day, kind, count."""
    run_to_end(item_counter_updates(events), run_dir, "live_item_counters")
    final, state = _final_and_open(spark, run_dir, "w struct<start:timestamp,end:timestamp>, item string, event_day date, kind string, count bigint")
    cols = ["item", "event_day", "kind", "count"]
    return final.select(*cols).unionByName(state.select(*cols)).groupBy("item", "event_day", "kind").agg(F.sum("count").alias("count"))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's sink and checkpoint, under the
    cluster's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def live_item_counters_job(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "live_item_counters")
    return live_item_counters(spark, stream_table(spark, root, "actions"), run_dir)


# ---------------------------------------------------------------- decayed score


def popular_score_updates(events: DataFrame, as_of, window_hours: float = 24, half_life_hours: float = 8.0) -> DataFrame:
    """Streaming aggregate: per (day window, item) the decayed engagement of
    rows with time in [as_of - window, as_of]."""
    t = to_datetime(as_of)
    hi = epoch_ms(t)
    lo = hi - int(window_hours * 3_600_000)
    ev = (events.where(F.col("did").isNotNull() & F.col("news_id").isNotNull() & F.col("time").between(lo, hi)
                       & F.col("event_id").isin(*ENGAGEMENT_WEIGHTS))
          .withColumn("ts", F.timestamp_millis("time")).withWatermark("ts", LATE_DELAY))
    decay = F.pow(F.lit(0.5), ((F.lit(hi) - F.col("time")) / F.lit(3_600_000.0)) / F.lit(half_life_hours))
    rows = ev.select("ts", F.col("news_id").alias("item"), (weight_of() * decay).alias("v"))
    return rows.groupBy(F.window("ts", "1 day").alias("w"), "item").agg(F.sum("v").alias("score"))


def live_popular_score(spark: SparkSession, events: DataFrame, as_of, run_dir: str) -> DataFrame:
    """Run (or resume) the score stream and return item, score: the sum of
    the final and open days' partial scores."""
    run_to_end(popular_score_updates(events, as_of), run_dir, "live_popular_score")
    final, state = _final_and_open(spark, run_dir, "w struct<start:timestamp,end:timestamp>, item string, score double")
    parts = final.select("item", "score").unionByName(
        state.select("item", F.col("sum").alias("score") if "sum" in state.columns else "score"))
    return parts.groupBy("item").agg(F.sum("score").alias("score"))


def live_popular_score_job(spark: SparkSession, root: str, as_of=None, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "live_popular_score")
    return live_popular_score(spark, stream_table(spark, root, "actions"), as_of or config.default_as_of(), run_dir)


LIVE_ITEM_COUNTERS_SQL = """
with ev as (
  select * from actions where time is not null and did is not null and did <> ''
),
r as (
  select unnest(news) as item, time, 'display' as kind from ev where event_id = '020104'
  union all
  select news_id as item, time, 'click' as kind from ev where event_id = '020103'
)
select item, cast(to_timestamp(time / 1000) at time zone 'UTC' as date) as event_day, kind, count(*) as count
from r where item is not null and item <> ''
group by all
"""


def _popular_score_sql() -> str:
    from feedpulse.operators.decay import decayed_sql

    return decayed_sql(config.default_as_of())


LIVE_POPULAR_SCORE_SQL = _popular_score_sql()
