"""Feed engagement reports: channel KPIs, item click rates, top lists,
source reports, A/B strategy reports, serving counters and video reports.

All of them start from the event log restricted to a day range and share
the view-set / clicked-set relation of ``feedpulse.operators.feed``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import epoch_ms, epoch_s, to_date, to_datetime, ts_literal
from feedpulse.functions.devices import has_device
from feedpulse.operators.feed import clicked_items, flag_clicked, safe_ratio, view_items
from feedpulse.operators.topk import top_k
from feedpulse.operators.sinks import overwrite_partitions
from feedpulse.sources.events import events_in_days, events_in_window
from feedpulse.sources.tables import Tables

# ---------------------------------------------------------------- helpers


def _feed_events(actions: DataFrame, start, end) -> DataFrame:
    """Event rows of [start, end) with a time and a non-empty device id."""
    return events_in_days(actions, start, end).where(has_device("did"))


def item_channel_rows(actions: DataFrame, start, end) -> DataFrame:
    """Per (item, day, channel_id): shows = view sets holding the item,
    clicks = those whose device read it the same day."""
    ev = _feed_events(actions, start, end)
    flagged = flag_clicked(view_items(ev), clicked_items(ev))
    return flagged.groupBy("item", "day", "channel_id").agg(
        F.count(F.lit(1)).alias("shows"), F.count_if("clicked").alias("clicks")
    )


def _days(days):
    if days is None:
        return config.default_days()
    return to_date(days[0]), to_date(days[1])


# ---------------------------------------------------------------- channel_kpi


def channel_kpi(actions: DataFrame, start, end) -> DataFrame:
    """Daily per-channel list-feed KPIs.

    uv = view sets (device x channel x day), later/older = list requests by
    pull direction, displays = summed view-set sizes, clicks = summed
    intersections with the device's clicked set (a click counts in every
    channel that showed the item), pv = clicks, avg_user_ctr = mean over
    view sets of intersection / size.
    """
    ev = _feed_events(actions, start, end)
    displays = ev.where((F.col("event_id") == config.DISPLAY) & (F.size("news") > 0))
    per_set = (
        flag_clicked(view_items(displays), clicked_items(ev))
        .groupBy("day", "did", "channel_id")
        .agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("hit"))
    )
    sets = per_set.groupBy("day", "channel_id").agg(
        F.count(F.lit(1)).alias("uv"),
        F.sum("shown").alias("displays"),
        F.sum("hit").alias("clicks"),
        F.avg(F.col("hit") / F.col("shown")).alias("avg_user_ctr"),
    )
    requests = displays.groupBy("day", "channel_id").agg(
        F.count_if(F.col("prefer") == "later").alias("later_requests"),
        F.count_if(F.col("prefer") == "older").alias("older_requests"),
    )
    s, r = sets.alias("s"), requests.alias("r")
    joined = s.join(
        r, (F.col("s.day") == F.col("r.day")) & F.col("s.channel_id").eqNullSafe(F.col("r.channel_id")), "left"
    )
    return joined.select(
        F.col("s.day").alias("day"),
        F.col("s.channel_id").alias("channel_id"),
        F.col("uv"),
        F.col("clicks").alias("pv"),
        F.coalesce("later_requests", F.lit(0)).cast("bigint").alias("later_requests"),
        F.coalesce("older_requests", F.lit(0)).cast("bigint").alias("older_requests"),
        F.col("displays").cast("bigint").alias("displays"),
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("avg_user_ctr").cast("double").alias("avg_user_ctr"),
    ).withColumn("pv", F.col("pv").cast("bigint"))


def channel_kpi_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return channel_kpi(Tables(spark, root).actions, s, e)


def _lit_window(days=None) -> dict:
    s, e = _days(days)
    return {"lo": epoch_ms(s), "hi": epoch_ms(e)}


_FEED_CTE = """
ev as (
  select *, cast(epoch_ms(time) as date) as day from actions
  where time >= {lo} and time < {hi} and did is not null and did <> ''
),
views as (
  select distinct * from (
    select day, did, channel_id, unnest(news) as item from ev where event_id = '020104')
),
clicks as (
  select distinct day, did, news_id as item, true as hit from ev
  where event_id in ('020103', '020301') and news_id is not null
),
vc as (
  select v.day, v.did, v.channel_id, v.item, coalesce(c.hit, false) as clicked
  from views v left join clicks c on v.day = c.day and v.did = c.did and v.item = c.item
),
ict as (
  select item, day, channel_id, count(*) as shows, count(*) filter (where clicked) as clicks
  from vc group by item, day, channel_id
)
"""

CHANNEL_KPI_SQL = ("with " + _FEED_CTE + """,
disp as (select * from ev where event_id = '020104' and len(news) > 0),
sets as (
  select day, did, channel_id, count(*) as shown, count(*) filter (where clicked) as hit
  from vc group by day, did, channel_id
),
agg as (
  select day, channel_id, count(*) as uv, sum(shown) as displays, sum(hit) as clicks,
         avg(hit / shown) as avg_user_ctr
  from sets group by day, channel_id
),
req as (
  select day, channel_id, count(*) filter (where prefer = 'later') as later_requests,
         count(*) filter (where prefer = 'older') as older_requests
  from disp group by day, channel_id
)
select a.day, a.channel_id, a.uv, cast(a.clicks as bigint) as pv,
       coalesce(r.later_requests, 0) as later_requests, coalesce(r.older_requests, 0) as older_requests,
       cast(a.displays as bigint) as displays, cast(a.clicks as bigint) as clicks, a.avg_user_ctr
from agg a left join req r on a.day = r.day and a.channel_id is not distinct from r.channel_id
""").format(**_lit_window())

# ---------------------------------------------------------------- item_channel_ctr


def item_channel_ctr(actions: DataFrame, start, end, min_show: int = 20) -> DataFrame:
    """Per (item, day, channel): shows, same-day clicks after display, click
    rate (0 under ``min_show`` shows) and whether the item was pushed that day."""
    rows = item_channel_rows(actions, start, end)
    ev = _feed_events(actions, start, end)
    pushed = (
        ev.where((F.col("event_id") == config.PUSH) & F.col("news_id").isNotNull())
        .select("day", F.col("news_id").alias("item"))
        .distinct()
        .withColumn("pushed", F.lit(True))
    )
    return (
        rows.join(pushed, ["day", "item"], "left")
        .select(
            "item", "day", "channel_id", "shows", "clicks",
            F.when(F.col("shows") >= min_show, F.col("clicks") / F.col("shows")).otherwise(F.lit(0.0)).alias("ctr"),
            F.coalesce("pushed", F.lit(False)).alias("pushed"),
        )
    )


def item_channel_ctr_job(spark: SparkSession, root: str, days=None, min_show: int = 20) -> DataFrame:
    s, e = _days(days)
    return item_channel_ctr(Tables(spark, root).actions, s, e, min_show)


ITEM_CHANNEL_CTR_SQL = ("with " + _FEED_CTE + """,
pushed as (select distinct day, news_id as item from ev where event_id = '020106' and news_id is not null)
select i.item, i.day, i.channel_id, i.shows, i.clicks,
       case when i.shows >= 20 then i.clicks / i.shows else 0.0 end as ctr,
       p.item is not null as pushed
from ict i left join pushed p on i.day = p.day and i.item = p.item
""").format(**_lit_window())

# ---------------------------------------------------------------- top lists


def _listed_channels(rows: DataFrame, channel_settings: DataFrame) -> DataFrame:
    """Drop channels whose settings leave them out of top lists."""
    excluded = channel_settings.where(F.col("in_top_lists") == 0).select(
        F.col("channel_id").cast("string").alias("channel_id")
    )
    # channel_settings is a fixed per-channel table, so broadcasting it is bounded.
    return rows.join(F.broadcast(excluded), "channel_id", "left_anti")


def _with_article(ranked: DataFrame, articles: DataFrame) -> DataFrame:
    arts = articles.select(F.col("url_sign").alias("item"), "source_name", "title")
    return ranked.join(arts, "item", "inner")


def channel_top_read(actions, articles, channel_settings, start, end, k: int = 20) -> DataFrame:
    """Per day and channel, the k items with most same-day clicks after
    display; ranks are taken before items without an article are dropped."""
    rows = _listed_channels(item_channel_rows(actions, start, end), channel_settings)
    ranked = top_k(rows, ["day", "channel_id"], [F.desc("clicks"), F.desc("shows"), F.asc("item")], k)
    return _with_article(ranked, articles).select(
        "day", "channel_id", "rank", "item", "shows", "clicks", "source_name", "title"
    )


def channel_top_read_job(spark: SparkSession, root: str, days=None, k: int = 20) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return channel_top_read(t.actions, t.articles, t.channel_settings, s, e, k)


def channel_top_rate(actions, articles, channel_settings, start, end, k: int = 20, min_show: int = 20) -> DataFrame:
    """Per day and channel, the k items with the best click rate (rate 0
    below ``min_show`` shows)."""
    rows = _listed_channels(item_channel_rows(actions, start, end), channel_settings).withColumn(
        "ctr", F.when(F.col("shows") >= min_show, F.col("clicks") / F.col("shows")).otherwise(F.lit(0.0))
    )
    ranked = top_k(rows, ["day", "channel_id"], [F.desc("ctr"), F.desc("shows"), F.asc("item")], k)
    return _with_article(ranked, articles).select(
        "day", "channel_id", "rank", "item", "shows", "clicks", "ctr", "source_name", "title"
    )


def channel_top_rate_job(spark: SparkSession, root: str, days=None, k: int = 20, min_show: int = 20) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return channel_top_rate(t.actions, t.articles, t.channel_settings, s, e, k, min_show)


_TOP_SQL = ("with " + _FEED_CTE + """,
listed as (
  select i.*, case when i.shows >= 20 then i.clicks / i.shows else 0.0 end as ctr from ict i
  where not exists (select 1 from channel_settings s
                    where s.in_top_lists = 0 and cast(s.channel_id as varchar) = i.channel_id)
),
ranked as (
  select *, cast(row_number() over (partition by day, channel_id order by {order}) as integer) as rank
  from listed
)
select r.day, r.channel_id, r.rank, r.item, r.shows, r.clicks, {extra} a.source_name, a.title
from ranked r join articles a on a.url_sign = r.item
where r.rank <= 20
""")

CHANNEL_TOP_READ_SQL = _TOP_SQL.format(order="clicks desc, shows desc, item asc", extra="", lo="{lo}", hi="{hi}").format(**_lit_window())
CHANNEL_TOP_RATE_SQL = _TOP_SQL.format(order="ctr desc, shows desc, item asc", extra="r.ctr,", lo="{lo}", hi="{hi}").format(**_lit_window())

# ---------------------------------------------------------------- channel_source_report


def channel_source_report(actions: DataFrame, articles: DataFrame, start, end) -> DataFrame:
    """Per day, channel and article source: item rows, clicked item rows,
    summed shows and clicks."""
    rows = item_channel_rows(actions, start, end)
    arts = articles.select(F.col("url_sign").alias("item"), "source_name")
    return (
        rows.join(arts, "item", "inner")
        .groupBy("day", "channel_id", "source_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(F.col("clicks") > 0).alias("clicked_items"),
            F.sum("shows").cast("bigint").alias("shows"),
            F.sum("clicks").cast("bigint").alias("clicks"),
        )
    )


def channel_source_report_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return channel_source_report(t.actions, t.articles, s, e)


CHANNEL_SOURCE_REPORT_SQL = ("with " + _FEED_CTE + """
select i.day, i.channel_id, a.source_name, count(*) as items,
       count(*) filter (where i.clicks > 0) as clicked_items,
       cast(sum(i.shows) as bigint) as shows, cast(sum(i.clicks) as bigint) as clicks
from ict i join articles a on a.url_sign = i.item
group by i.day, i.channel_id, a.source_name
""").format(**_lit_window())

# ---------------------------------------------------------------- display_clicked_flag


def display_clicked_flag(actions: DataFrame, start, end) -> DataFrame:
    """Per view set: its size, how many of its items the device read that
    day, and whether it read any."""
    ev = _feed_events(actions, start, end)
    return (
        flag_clicked(view_items(ev), clicked_items(ev))
        .groupBy("day", "did", "channel_id")
        .agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicked"))
        .withColumn("any_click", F.col("clicked") > 0)
    )


def display_clicked_flag_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return display_clicked_flag(Tables(spark, root).actions, s, e)


DISPLAY_CLICKED_FLAG_SQL = ("with " + _FEED_CTE + """
select day, did, channel_id, count(*) as shown, count(*) filter (where clicked) as clicked,
       count(*) filter (where clicked) > 0 as any_click
from vc group by day, did, channel_id
""").format(**_lit_window())

# ---------------------------------------------------------------- item_counters


def item_counters(actions: DataFrame, as_of, window_days: int = 15, ttl_days: int = 3) -> DataFrame:
    """Raw display and click event counts per item over the window before
    ``as_of``, as serving keys expiring ``ttl_days`` after it."""
    t = to_datetime(as_of)
    ev = events_in_window(actions, t - dt.timedelta(days=window_days), t).where(F.col("did").isNotNull())
    shown = ev.where(F.col("event_id") == config.DISPLAY).select(
        F.explode("news").alias("item"), F.lit("display").alias("kind")
    )
    clicked = ev.where(F.col("event_id") == config.CLICK).select(
        F.col("news_id").alias("item"), F.lit("click").alias("kind")
    )
    return (
        shown.unionByName(clicked)
        .where(F.col("item").isNotNull() & (F.col("item") != ""))
        .groupBy("item", "kind")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("expires_at", ts_literal(t + dt.timedelta(days=ttl_days)))
    )


def item_counters_job(spark: SparkSession, root: str, as_of=None, window_days: int = 15, ttl_days: int = 3) -> DataFrame:
    return item_counters(Tables(spark, root).actions, as_of or config.default_as_of(), window_days, ttl_days)


def _as_of_ms(as_of=None, minus_days: float = 0) -> int:
    t = to_datetime(as_of or config.default_as_of())
    return epoch_ms(t - dt.timedelta(days=minus_days))


ITEM_COUNTERS_SQL = f"""
with ev as (
  select * from actions where time >= {_as_of_ms(None, 15)} and time < {_as_of_ms()} and did is not null
),
x as (
  select unnest(news) as item, 'display' as kind from ev where event_id = '020104'
  union all
  select news_id as item, 'click' as kind from ev where event_id = '020103'
)
select item, kind, count(*) as count,
       make_timestamp({_as_of_ms(None, -3)} * 1000) as expires_at
from x where item is not null and item <> '' group by item, kind
"""

# ---------------------------------------------------------------- strategy_report


def strategy_of(abflag: str = "abflag", flag: str = "rank"):
    """Experiment arm under ``flag`` when abflag is a JSON object, or a JSON
    string whose content is an object; else null."""
    as_map = F.from_json(F.col(abflag), "map<string,string>")
    inner = F.get_json_object(F.col(abflag), "$")
    nested = F.when(F.trim(F.col(abflag)).startswith('"'), F.from_json(inner, "map<string,string>"))
    return F.coalesce(as_map, nested)[flag]


def strategy_report(actions: DataFrame, start, end, flag: str = "rank") -> DataFrame:
    """A/B report per day and strategy: devices, display keys, clicked
    display keys and their ratio.  A display key is (day, dispatch, item,
    device); it is clicked when a click of the same dispatch, item and device
    exists that day, in any channel."""
    ev = events_in_days(actions, start, end).where(F.col("did").isNotNull() & F.col("dispatch_id").isNotNull())
    shown = (
        ev.where(F.col("event_id") == config.DISPLAY)
        .select("day", "dispatch_id", F.explode("news").alias("item"), "did", strategy_of("abflag", flag).alias("strategy"))
        .distinct()
    )
    clicks = (
        ev.where((F.col("event_id") == config.CLICK) & F.col("news_id").isNotNull())
        .select("day", "dispatch_id", F.col("news_id").alias("item"), "did")
        .distinct()
        .withColumn("hit", F.lit(True))
    )
    return (
        shown.join(clicks, ["day", "dispatch_id", "item", "did"], "left")
        .groupBy("day", "strategy")
        .agg(
            F.count_distinct("did").alias("users"),
            F.count(F.lit(1)).alias("displays"),
            F.count("hit").alias("clicks"),
        )
        .withColumn("ctr", F.col("clicks") / F.col("displays"))
    )


def strategy_report_job(spark: SparkSession, root: str, days=None, flag: str = "rank") -> DataFrame:
    s, e = _days(days)
    return strategy_report(Tables(spark, root).actions, s, e, flag)


STRATEGY_REPORT_SQL = """
with ev as (
  select *, cast(epoch_ms(time) as date) as day,
    case
      when try(json_type(abflag::json)) = 'OBJECT' then json_extract_string(abflag, '$.rank')
      when try(json_type(abflag::json)) = 'VARCHAR'
           and try(json_type(json_extract_string(abflag, '$')::json)) = 'OBJECT'
        then json_extract_string(json_extract_string(abflag, '$'), '$.rank')
    end as strategy
  from actions
  where time >= {lo} and time < {hi} and did is not null and dispatch_id is not null
),
shown as (
  select distinct * from (
    select day, dispatch_id, unnest(news) as item, did, strategy from ev where event_id = '020104')
),
clicks as (
  select distinct day, dispatch_id, news_id as item, did, true as hit
  from ev where event_id = '020103' and news_id is not null
)
select s.day, s.strategy, count(distinct s.did) as users, count(*) as displays,
       count(c.hit) as clicks, count(c.hit) / count(*) as ctr
from shown s left join clicks c
  on s.day = c.day and s.dispatch_id = c.dispatch_id and s.item = c.item and s.did = c.did
group by s.day, s.strategy
""".format(**_lit_window())

# ---------------------------------------------------------------- query_counts


def query_counts(actions: DataFrame, start, end) -> DataFrame:
    """Search queries logged in [start, end), counted as logged text."""
    return (
        events_in_days(actions, start, end)
        .where((F.col("event_id") == config.USER_QUERY) & F.col("did").isNotNull() & F.col("news_id").isNotNull())
        .groupBy(F.col("news_id").alias("query"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def query_counts_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return query_counts(Tables(spark, root).actions, s, e)


QUERY_COUNTS_SQL = """
select news_id as query, count(*) as count from actions
where time >= {lo} and time < {hi} and event_id = '010132' and did is not null and news_id is not null
group by news_id
""".format(**_lit_window())

# ---------------------------------------------------------------- video reports


def latest_videos(videos: DataFrame) -> DataFrame:
    """One metadata row per video article: the latest ingest (greatest
    update_time, then smallest youtube_video_id)."""
    w = Window.partitionBy("news_url_sign").orderBy(F.desc("update_time"), F.asc("youtube_video_id"))
    return videos.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def video_daily(actions: DataFrame, videos: DataFrame, start, end, channel_floor: int = 30001) -> DataFrame:
    """Per (day, video item): devices shown it in a video channel, those of
    them that read it the same day, and the rate, with video metadata."""
    ev = _feed_events(actions, start, end)
    shown = view_items(
        ev, keys=("day", "did"), where=F.col("channel_id").try_cast("int") >= channel_floor
    )
    rows = (
        flag_clicked(shown, clicked_items(ev))
        .groupBy("day", "item")
        .agg(F.count(F.lit(1)).alias("shows"), F.count_if("clicked").alias("clicks"))
        .withColumn("ctr", F.col("clicks") / F.col("shows"))
    )
    meta = latest_videos(videos).select(
        F.col("news_url_sign").alias("item"), "youtube_video_id", "youtube_channel_id", "youtube_channel_name", "title"
    )
    return rows.join(meta, "item", "inner").select(
        "day", "item", "shows", "clicks", "ctr", "youtube_video_id", "youtube_channel_id", "youtube_channel_name", "title"
    )


def video_daily_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return video_daily(t.actions, t.videos, s, e)


_VIDEO_DAILY_CTE = """
ev as (
  select *, cast(epoch_ms(time) as date) as day from actions
  where time >= {lo} and time < {hi} and did is not null and did <> ''
),
shown as (
  select distinct * from (
    select day, did, unnest(news) as item from ev
    where event_id = '020104' and try_cast(channel_id as integer) >= 30001)
),
clicks as (
  select distinct day, did, news_id as item, true as hit from ev
  where event_id in ('020103', '020301') and news_id is not null
),
daily as (
  select s.day, s.item, count(*) as shows, count(c.hit) as clicks, count(c.hit) / count(*) as ctr
  from shown s left join clicks c on s.day = c.day and s.did = c.did and s.item = c.item
  group by s.day, s.item
),
vid as (
  select * from (
    select *, row_number() over (partition by news_url_sign order by update_time desc, youtube_video_id) as r
    from videos) where r = 1
),
vd as (
  select d.day, d.item, d.shows, d.clicks, d.ctr, v.youtube_video_id, v.youtube_channel_id,
         v.youtube_channel_name, v.title
  from daily d join vid v on v.news_url_sign = d.item
)
"""

VIDEO_DAILY_SQL = ("with " + _VIDEO_DAILY_CTE + " select * from vd").format(**_lit_window())


def video_cumulative(daily: DataFrame) -> DataFrame:
    """All-time shows and plays per item from daily video rows, each day
    counted once (``daily`` holds at most one row per day and item)."""
    return daily.groupBy("item").agg(
        F.sum("shows").cast("bigint").alias("shows"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.count_distinct("day").cast("int").alias("days"),
        F.max("day").alias("last_day"),
    )


def add_video_days(daily: DataFrame, path: str) -> DataFrame:
    """Add daily video rows to the store at ``path`` and return the totals.

    The store keeps one partition a day, so a day loaded again replaces itself
    and is never added twice, whatever the order of loading."""
    overwrite_partitions(daily.select("day", "item", "shows", "clicks"), path, ["day"])
    return video_cumulative(daily.sparkSession.read.parquet(path))


def video_cumulative_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    return video_cumulative(video_daily_job(spark, root, days))


VIDEO_CUMULATIVE_SQL = ("with " + _VIDEO_DAILY_CTE + """
select item, cast(sum(shows) as bigint) as shows, cast(sum(clicks) as bigint) as clicks,
       cast(count(distinct day) as integer) as days, max(day) as last_day
from vd group by item
""").format(**_lit_window())

# ---------------------------------------------------------------- hot_video


def video_show_play(actions: DataFrame, lo, hi, channel: str = "30001") -> DataFrame:
    """Per item over [lo, hi): devices shown it in ``channel`` (shows) and
    those of them that played it in any channel (plays)."""
    ev = events_in_window(actions, lo, hi).where(has_device("did"))
    shown = view_items(ev, keys=("did",), where=F.col("channel_id") == channel)
    played = clicked_items(ev, codes=(config.VIDEO_PLAY, config.OTHER_PLAY), keys=("did",))
    return (
        flag_clicked(shown, played, keys=("did", "item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("shows"), F.count_if("clicked").alias("plays"))
    )


def hot_video(actions: DataFrame, pinned_videos: DataFrame, lo, hi, min_show: int = 100, k: int = 200,
              channel: str = "30001") -> DataFrame:
    """Hot video list: items shown to over ``min_show`` devices ranked by
    play rate (then shows, then item), top k, pinned videos first."""
    stats = video_show_play(actions, lo, hi, channel).where(F.col("shows") > min_show)
    stats = stats.withColumn("rate", F.col("plays") / F.col("shows"))
    # pinned_videos is a fixed, hand-kept list: broadcasting it is bounded.
    pins = F.broadcast(pinned_videos.select(F.col("news_id").alias("item"), "position"))
    ranked = top_k(stats, [], [F.desc("rate"), F.desc("shows"), F.asc("item")], k)
    rest = ranked.join(pins.select("item"), "item", "left_anti").select(
        F.lit(1).alias("_grp"), F.col("rank").alias("_ord"), "item", F.lit(False).alias("pinned"),
        F.col("shows").cast("bigint").alias("shows"), F.col("plays").cast("bigint").alias("plays"), "rate",
    )
    head = pins.select(
        F.lit(0).alias("_grp"), F.col("position").alias("_ord"), "item", F.lit(True).alias("pinned"),
        F.lit(None).cast("bigint").alias("shows"), F.lit(None).cast("bigint").alias("plays"),
        F.lit(None).cast("double").alias("rate"),
    )
    # The list holds at most k + pins rows, so one global ordering is cheap.
    w = Window.orderBy("_grp", "_ord", "item")
    return head.unionByName(rest).withColumn("rank", F.row_number().over(w)).select(
        "rank", "item", "pinned", "shows", "plays", "rate"
    )


def hot_video_job(spark: SparkSession, root: str, as_of=None, days: int = 3, min_show: int = 100, k: int = 200) -> DataFrame:
    t = Tables(spark, root)
    hi = to_datetime(as_of or config.default_as_of())
    return hot_video(t.actions, t.pinned_videos, hi - dt.timedelta(days=days), hi, min_show, k)


_SHOW_PLAY_CTE = """
ev as (
  select * from actions where time >= {lo} and time < {hi} and did is not null and did <> ''
),
shown as (
  select distinct * from (
    select did, unnest(news) as item from ev where event_id = '020104' and channel_id = '30001')
),
played as (
  select distinct did, news_id as item, true as hit from ev
  where event_id in ('020301', '020102') and news_id is not null
),
sp as (
  select s.item, count(*) as shows, count(p.hit) as plays
  from shown s left join played p on s.did = p.did and s.item = p.item group by s.item
)
"""

HOT_VIDEO_SQL = ("with " + _SHOW_PLAY_CTE + """,
ranked as (
  select *, plays / shows as rate, row_number() over (order by plays / shows desc, shows desc, item) as r
  from sp where shows > 100
),
lst as (
  select 0 as g, position as o, news_id as item, true as pinned, null::bigint as shows,
         null::bigint as plays, null::double as rate from pinned_videos
  union all
  select 1, r, item, false, shows, plays, rate from ranked
  where r <= 200 and item not in (select news_id from pinned_videos)
)
select cast(row_number() over (order by g, o, item) as integer) as rank, item, pinned, shows, plays, rate from lst
""").format(lo=_as_of_ms(None, 3), hi=_as_of_ms())

# ---------------------------------------------------------------- dispatch_score


def dispatch_score(actions: DataFrame, articles: DataFrame, as_of, days: int = 3, channel: str = "30001") -> DataFrame:
    """Dispatch score per video item: 600 e^(-age/3 days) + 5000 ln(1 + plays/shows)
    + 100 likes/plays + 300 e^(-shows/3000); 0 for items without an article."""
    t = to_datetime(as_of)
    lo = t - dt.timedelta(days=days)
    ev = events_in_window(actions, lo, t).where(has_device("did"))
    items = (
        view_items(ev, keys=(), where=F.col("channel_id") == channel)
        .unionByName(
            ev.where(F.col("event_id").isin(config.VIDEO_PLAY, config.OTHER_PLAY) & F.col("news_id").isNotNull())
            .select(F.col("news_id").alias("item"))
        )
        .distinct()
    )
    stats = video_show_play(actions, lo, t, channel)
    arts = articles.select(F.col("url_sign").alias("item"), "fetch_time", F.coalesce("liked", F.lit(0)).alias("liked"))
    x = items.join(stats, "item", "left").join(arts, "item", "left")
    shows = F.coalesce("shows", F.lit(0)).cast("bigint")
    clicks = F.coalesce("plays", F.lit(0)).cast("bigint")
    age = F.lit(epoch_s(t)) - F.col("fetch_time")
    score = (
        F.lit(600.0) * F.exp(-age / F.lit(259200.0))
        + F.lit(5000.0) * F.log1p(safe_ratio(clicks, shows))
        + F.lit(100.0) * safe_ratio(F.col("liked"), clicks)
        + F.lit(300.0) * F.exp(-shows / F.lit(3000.0))
    )
    return x.select(
        "item", shows.alias("shows"), clicks.alias("clicks"),
        F.when(F.col("fetch_time").isNull(), F.lit(0.0)).otherwise(score).alias("score"),
    )


def dispatch_score_job(spark: SparkSession, root: str, as_of=None, days: int = 3) -> DataFrame:
    t = Tables(spark, root)
    return dispatch_score(t.actions, t.articles, as_of or config.default_as_of(), days)


DISPATCH_SCORE_SQL = ("with " + _SHOW_PLAY_CTE + """,
items as (
  select item from shown
  union
  select news_id from ev where event_id in ('020301', '020102') and news_id is not null
),
x as (
  select i.item, coalesce(sp.shows, 0) as shows, coalesce(sp.plays, 0) as clicks, a.fetch_time,
         coalesce(a.liked, 0) as liked, a.url_sign is not null as has_article
  from items i left join sp on sp.item = i.item left join articles a on a.url_sign = i.item
)
select item, shows, clicks,
  case when not has_article then 0.0 else
    600.0 * exp(-({as_of_s} - fetch_time) / 259200.0)
    + 5000.0 * ln(1 + case when shows > 0 then clicks / shows else 0.0 end)
    + 100.0 * case when clicks > 0 then liked / clicks else 0.0 end
    + 300.0 * exp(-shows / 3000.0) end as score
from x
""").format(lo=_as_of_ms(None, 3), hi=_as_of_ms(), as_of_s=_as_of_ms() // 1000)
