"""Device KPIs, installs and retention cohorts.

Report-day jobs take a half-open range of report days and produce the rows
of every report day in it, so one run can backfill a month and a daily run
passes a one-day range.  Cohort pairs (base day, report day) are made by
exploding each cohort row to the few report days that measure it and
equi-joining on (device, day), never by joining devices with themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.campaign import campaign_of, campaign_sql
from feedpulse.functions.dates import date_of_yyyymmdd, day_of_ms, epoch_ms, to_date, yyyymmdd
from feedpulse.functions.devices import has_device, platform
from feedpulse.operators.quantiles import exact_median
from feedpulse.operators.versions import new_store, publish, published
from feedpulse.sources.events import events_in_days
from feedpulse.sources.tables import Tables

CAMPAIGN = ["utm_source", "utm_medium", "utm_campaign"]


def _days(days):
    if days is None:
        return config.default_days()
    return to_date(days[0]), to_date(days[1])


def _with_all(col: Column, label: str = "all") -> Column:
    """Explode a row into its own group and the overall group."""
    return F.explode(F.array(col, F.lit(label)))


def _lit_window(days=None) -> dict:
    s, e = _days(days)
    return {"lo": epoch_ms(s), "hi": epoch_ms(e), "d0": s.isoformat(), "d1": e.isoformat()}


# ---------------------------------------------------------------- daily_kpi


def daily_kpi(actions: DataFrame, start, end) -> DataFrame:
    """Per report day and platform (and 'all'): devices seen, active devices,
    installers, mean and exact median of distinct items read per device."""
    ev = (
        events_in_days(actions, start, end)
        .where(has_device("did") & F.col("event_id").isNotNull() & (F.col("event_id") != config.PUSH))
    )
    per_device = ev.groupBy("day", "did").agg(
        F.max(F.col("event_id").isin(*config.ACTIVE_EVENTS).cast("int")).alias("active"),
        F.max(F.col("event_id").isin(*config.INSTALLS).cast("int")).alias("installer"),
        F.count_distinct(F.when(F.col("event_id").isin(*config.READ_EVENTS), F.col("news_id"))).alias("reads"),
    ).withColumn("platform", _with_all(platform("did")))
    totals = per_device.groupBy("day", "platform").agg(
        F.count(F.lit(1)).alias("all_users"),
        F.sum("active").cast("bigint").alias("active_users"),
        F.sum("installer").cast("bigint").alias("installers"),
        F.avg("reads").alias("mean_reads"),
    )
    med = exact_median(per_device, ["day", "platform"], "reads", "median_reads")
    return totals.join(med, ["day", "platform"]).select(
        "day", "platform", "all_users", "active_users", "installers", "mean_reads", "median_reads"
    )


def daily_kpi_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return daily_kpi(Tables(spark, root).actions, s, e)


DAILY_KPI_SQL = """
with ev as (
  select *, cast(epoch_ms(time) as date) as day from actions
  where time >= {lo} and time < {hi} and did is not null and did <> ''
    and event_id is not null and event_id <> '020106'
),
dev as (
  select day, did, case when contains(did, '-') then 'ios' else 'android' end as plat,
    max(case when event_id in ('020103', '020104', '020301') then 1 else 0 end) as active,
    max(case when event_id in ('040101', '040102') then 1 else 0 end) as installer,
    count(distinct case when event_id in ('020103', '020301') then news_id end) as reads
  from ev group by day, did
),
x as (select *, plat as platform from dev union all select *, 'all' from dev)
select day, platform, count(*) as all_users, cast(sum(active) as bigint) as active_users,
       cast(sum(installer) as bigint) as installers, avg(reads) as mean_reads,
       cast(median(reads) as double) as median_reads
from x group by day, platform
""".format(**_lit_window())

# ---------------------------------------------------------------- active days


def active_days(actions: DataFrame, start, end) -> DataFrame:
    """Distinct (did, day) with a click, display or play on that UTC day."""
    return (
        events_in_days(actions, start, end)
        .where(has_device("did") & F.col("event_id").isin(*config.ACTIVE_EVENTS))
        .select("did", "day")
        .distinct()
    )


def _measure(cohort: DataFrame, active: DataFrame, span: int, start, end, keys: list[str]) -> DataFrame:
    """Cohort rows (did, base_day, keys...) measured on each report day
    base_day + 1 .. base_day + span inside [start, end)."""
    s, e = to_date(start), to_date(end)
    pairs = cohort.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(span)))).withColumn(
        "day", F.date_add("base_day", F.col("lag"))
    ).where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    hits = active.withColumn("_hit", F.lit(1))
    return (
        pairs.join(hits, ["did", "day"], "left")
        .groupBy("day", "base_day", "lag", *keys)
        .agg(F.count(F.lit(1)).alias("cohort"), F.count("_hit").alias("returned"))
        .withColumn("rate", F.col("returned") / F.col("cohort"))
        .withColumn("lag", F.col("lag").cast("int"))
    )


# ---------------------------------------------------------------- active_revisit


def active_revisit(actions: DataFrame, start, end, span: int = 7) -> DataFrame:
    """For each report day D in range and base day B in [D - span, D): the
    share of B's active devices active again on D, by platform and 'all'."""
    s, e = to_date(start), to_date(end)
    active = active_days(actions, s - dt.timedelta(days=span), e)
    cohort = active.select("did", F.col("day").alias("base_day")).withColumn("platform", _with_all(platform("did")))
    return _measure(cohort, active, span, s, e, ["platform"]).select(
        "day", "base_day", "lag", "platform", "cohort", "returned", "rate"
    )


def active_revisit_job(spark: SparkSession, root: str, days=None, span: int = 7) -> DataFrame:
    s, e = _days(days)
    return active_revisit(Tables(spark, root).actions, s, e, span)


_ACTIVE_CTE = """
act as (
  select distinct did, cast(epoch_ms(time) as date) as day from actions
  where time >= {alo} and time < {hi} and did is not null and did <> ''
    and event_id in ('020103', '020104', '020301')
),
rep as (select cast(unnest(range(date '{d0}', date '{d1}', interval 1 day)) as date) as day)
"""

ACTIVE_REVISIT_SQL = ("with " + _ACTIVE_CTE + """,
coh as (
  select a.did, a.day as base_day, p.platform
  from act a,
       lateral (select unnest([case when contains(a.did, '-') then 'ios' else 'android' end, 'all']) as platform) p
)
select r.day, c.base_day, cast(r.day - c.base_day as integer) as lag, c.platform,
       count(*) as cohort, count(b.did) as returned, count(b.did) / count(*) as rate
from rep r join coh c on c.base_day >= r.day - 7 and c.base_day < r.day
left join act b on b.did = c.did and b.day = r.day
group by r.day, c.base_day, c.platform
""").format(alo=epoch_ms(_days(None)[0] - dt.timedelta(days=7)), **_lit_window())

# ---------------------------------------------------------------- installs from the log


def install_events(actions: DataFrame, start, end) -> DataFrame:
    """Install rows of [start, end) with a device, and their parsed campaign."""
    c = campaign_of("referrer")
    return (
        events_in_days(actions, start, end)
        .where(has_device("did") & F.col("event_id").isin(*config.INSTALLS))
        .select("did", "day", "time", c.utm_source.alias("utm_source"), c.utm_medium.alias("utm_medium"),
                c.utm_campaign.alias("utm_campaign"))
    )


def _first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Earliest install per key; equal times keep the smallest campaign."""
    best = F.min(F.struct("time", *CAMPAIGN)).alias("_b")
    return rows.groupBy(*keys).agg(best).select(
        *keys, F.col("_b.time").alias("time"), *[F.col(f"_b.{c}").alias(c) for c in CAMPAIGN]
    )


def first_install(actions: DataFrame, start, end) -> DataFrame:
    """One row per (device, install day): the earliest install event of the
    day with its campaign."""
    return _first(install_events(actions, start, end), ["did", "day"]).select(
        "did", "day", F.timestamp_millis("time").alias("install_time"), *CAMPAIGN
    )


def first_install_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return first_install(Tables(spark, root).actions, s, e)


def _campaign_cols(ref: str = "referrer") -> str:
    c = campaign_sql(ref)
    return ", ".join(f"{v} as {k}" for k, v in c.items())


_INSTALL_EV_CTE = """
iev as (
  select did, cast(epoch_ms(time) as date) as day, time, {camp} from actions
  where time >= {ilo} and time < {hi} and did is not null and did <> '' and event_id in ('040101', '040102')
)
"""

FIRST_INSTALL_SQL = ("with " + _INSTALL_EV_CTE + """
select did, day, make_timestamp(min(time) * 1000) as install_time,
       arg_min(utm_source, (time, utm_source, utm_medium, utm_campaign)) as utm_source,
       arg_min(utm_medium, (time, utm_source, utm_medium, utm_campaign)) as utm_medium,
       arg_min(utm_campaign, (time, utm_source, utm_medium, utm_campaign)) as utm_campaign
from iev group by did, day
""").format(camp=_campaign_cols(), ilo=_lit_window()["lo"], **_lit_window())

# ---------------------------------------------------------------- install_retention


def install_retention(actions: DataFrame, start, end, span: int = 7) -> DataFrame:
    """For each report day D: the install cohorts of the ``span`` days before
    D by campaign (and 'all'), each device at its earliest install within
    [D - span, D), and the share of each cohort active on D."""
    s, e = to_date(start), to_date(end)
    daily_first = _first(install_events(actions, s - dt.timedelta(days=span), e), ["did", "day"])
    # Each device-day's first install can be the cohort entry of report days
    # day+1 .. day+span; per (device, report day) keep the earliest.
    cand = daily_first.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(span)))).withColumn(
        "rday", F.date_add("day", F.col("lag"))
    ).where((F.col("rday") >= F.lit(s)) & (F.col("rday") < F.lit(e)))
    best = cand.groupBy("did", "rday").agg(F.min(F.struct("time", *CAMPAIGN, "day")).alias("_b"))
    cohort = best.select(
        "did", F.col("rday").alias("day"), F.col("_b.day").alias("base_day"),
        F.explode(F.array(
            F.struct(*[F.col(f"_b.{c}").alias(c) for c in CAMPAIGN]),
            F.struct(*[F.lit("all").alias(c) for c in CAMPAIGN]),
        )).alias("c"),
    ).select("did", "day", "base_day", *[F.col(f"c.{c}").alias(c) for c in CAMPAIGN])
    hits = active_days(actions, s, e).withColumn("_hit", F.lit(1))
    return (
        cohort.join(hits, ["did", "day"], "left")
        .groupBy("day", "base_day", *CAMPAIGN)
        .agg(F.count(F.lit(1)).alias("cohort"), F.count("_hit").alias("returned"))
        .select(
            "day", "base_day", F.datediff("day", "base_day").cast("int").alias("lag"), *CAMPAIGN,
            "cohort", "returned", (F.col("returned") / F.col("cohort")).alias("rate"),
        )
    )


def install_retention_job(spark: SparkSession, root: str, days=None, span: int = 7) -> DataFrame:
    s, e = _days(days)
    return install_retention(Tables(spark, root).actions, s, e, span)


_INSTALL_RETENTION_CTE = """
firsts as (
  select did, day, min((time, utm_source, utm_medium, utm_campaign)) as b from iev group by did, day
),
cand as (
  select f.did, r.day as rday, f.day as base_day, f.b from firsts f join rep r
    on f.day >= r.day - 7 and f.day < r.day
),
best as (
  select did, rday, arg_min(base_day, (b, base_day)) as base_day, min(b) as b from cand group by did, rday
),
coh as (
  select did, rday as day, base_day, b[2] as utm_source, b[3] as utm_medium, b[4] as utm_campaign from best
  union all
  select did, rday, base_day, 'all', 'all', 'all' from best
),
ir as (
  select c.day, c.base_day, cast(c.day - c.base_day as integer) as lag, c.utm_source, c.utm_medium,
         c.utm_campaign, count(*) as cohort, count(a.did) as returned, count(a.did) / count(*) as rate
  from coh c left join act a on a.did = c.did and a.day = c.day
  group by c.day, c.base_day, c.utm_source, c.utm_medium, c.utm_campaign
)
"""

INSTALL_RETENTION_SQL = ("with " + _ACTIVE_CTE + "," + _INSTALL_EV_CTE + "," + _INSTALL_RETENTION_CTE
                         + " select * from ir").format(
    camp=_campaign_cols(), alo=epoch_ms(_days(None)[0] - dt.timedelta(days=7)),
    ilo=epoch_ms(_days(None)[0] - dt.timedelta(days=7)), **_lit_window())

# ---------------------------------------------------------------- retention_wide


def retention_wide(actions: DataFrame, start, end, span: int = 7) -> DataFrame:
    """Install retention as one row per (install day, campaign) with the rate
    at lag n in column ratio<n>; null where not measured in the range."""
    long = install_retention(actions, start, end, span)
    wide = long.groupBy("base_day", *CAMPAIGN).pivot("lag", list(range(1, span + 1))).agg(F.first("rate"))
    return wide.select("base_day", *CAMPAIGN, *[F.col(str(n)).cast("double").alias(f"ratio{n}") for n in range(1, span + 1)])


def retention_wide_job(spark: SparkSession, root: str, days=None, span: int = 7) -> DataFrame:
    s, e = _days(days)
    return retention_wide(Tables(spark, root).actions, s, e, span)


RETENTION_WIDE_SQL = ("with " + _ACTIVE_CTE + "," + _INSTALL_EV_CTE + "," + _INSTALL_RETENTION_CTE + """
select base_day, utm_source, utm_medium, utm_campaign,
""" + ",\n".join(f"  max(rate) filter (where lag = {n}) as ratio{n}" for n in range(1, 8)) + """
from ir group by base_day, utm_source, utm_medium, utm_campaign
""").format(camp=_campaign_cols(), alo=epoch_ms(_days(None)[0] - dt.timedelta(days=7)),
            ilo=epoch_ms(_days(None)[0] - dt.timedelta(days=7)), **_lit_window())

# ---------------------------------------------------------------- install fact


def _fact(installs: DataFrame) -> DataFrame:
    """Install fact rows with campaign and device type normalised."""
    return installs.select(
        "device_id", *[F.lower(F.col(c)).alias(c) for c in CAMPAIGN],
        F.lower(F.trim(F.col("device_type"))).alias("device_type"),
        date_of_yyyymmdd("datenum").alias("install_day"),
    )


def _explode_all(f: DataFrame, keys: list[str]) -> DataFrame:
    """Each row once under its own keys and once under all-'all' keys."""
    return f.select("device_id", "install_day", F.explode(F.array(
        F.struct(*[F.col(k) for k in keys]), F.struct(*[F.lit("all").alias(k) for k in keys])
    )).alias("_k")).select("device_id", "install_day", *[F.col(f"_k.{k}").alias(k) for k in keys])


def _report_with_keys(base: DataFrame, keys: list[str], s: dt.date, e: dt.date) -> DataFrame:
    """Per report day in [s, e) and key with any install up to it: distinct
    devices installed on the day, month to date and up to the day.

    Devices are first counted per (key, install day); the report grid is one
    row per (key, report day).  Both sides are aggregates (keys x days), so
    their join stays small however many devices install.
    """
    rows = base.where(F.col("install_day") < F.lit(e))
    first = rows.groupBy(*keys).agg(F.min("install_day").alias("first_day"))
    grid = first.select(*keys, F.explode(F.sequence(F.greatest("first_day", F.lit(s)), F.lit(e - dt.timedelta(days=1)))).alias("day"))
    per_day = rows.groupBy(*keys, "install_day").agg(F.count_distinct("device_id").alias("n"))
    j = grid.join(per_day, keys, "inner").where(F.col("install_day") <= F.col("day"))
    return j.groupBy("day", *keys).agg(
        F.sum(F.when(F.col("install_day") == F.col("day"), F.col("n")).otherwise(0)).cast("bigint").alias("daily"),
        F.sum(F.when(F.trunc("install_day", "MM") == F.trunc("day", "MM"), F.col("n")).otherwise(0)).cast("bigint").alias("month_to_date"),
        F.sum("n").cast("bigint").alias("total"),
    )


def install_report(installs: DataFrame, start, end) -> DataFrame:
    """Per report day in [start, end) and campaign with any install up to
    it (plus 'all'): distinct devices installed on the day, month to date,
    and all time up to the day."""
    base = _explode_all(_fact(installs), CAMPAIGN)
    return _report_with_keys(base, CAMPAIGN, to_date(start), to_date(end)).select(
        "day", *CAMPAIGN, "daily", "month_to_date", "total")


def install_report_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return install_report(Tables(spark, root).installs, s, e)


_FACT_CTE = """
fact as (
  select device_id, lower(utm_source) as utm_source, lower(utm_medium) as utm_medium,
         lower(utm_campaign) as utm_campaign, lower(trim(device_type)) as device_type,
         strptime(cast(datenum as varchar), '%Y%m%d')::date as install_day
  from installs
)
"""

INSTALL_REPORT_SQL = ("with " + _FACT_CTE + """,
rep as (select cast(unnest(range(date '{d0}', date '{d1}', interval 1 day)) as date) as day),
f as (
  select device_id, install_day, utm_source, utm_medium, utm_campaign from fact
  union all select device_id, install_day, 'all', 'all', 'all' from fact
),
camps as (select utm_source, utm_medium, utm_campaign, min(install_day) as first_day from f group by all)
select r.day, c.utm_source, c.utm_medium, c.utm_campaign,
  (select count(distinct device_id) from f where f.utm_source = c.utm_source and f.utm_medium = c.utm_medium
     and f.utm_campaign = c.utm_campaign and f.install_day = r.day) as daily,
  (select count(distinct device_id) from f where f.utm_source = c.utm_source and f.utm_medium = c.utm_medium
     and f.utm_campaign = c.utm_campaign and f.install_day <= r.day
     and f.install_day >= date_trunc('month', r.day)) as month_to_date,
  (select count(distinct device_id) from f where f.utm_source = c.utm_source and f.utm_medium = c.utm_medium
     and f.utm_campaign = c.utm_campaign and f.install_day <= r.day) as total
from rep r join camps c on c.first_day <= r.day
""").format(**_lit_window())


def new_installs(actions: DataFrame, known: DataFrame, start, end) -> DataFrame:
    """The first install in [start, end) of each device that ``known`` lacks, as rows of the install fact."""
    cand = _first(install_events(actions, start, end), ["did"]).select(
        F.col("did").alias("device_id"), *CAMPAIGN, platform("did").alias("device_type"),
        yyyymmdd(day_of_ms("time")).alias("datenum"), F.floor(F.col("time") / 1000).cast("bigint").alias("install_time"))
    return cand.join(known.select("device_id"), "device_id", "left_anti")


def install_fact_load(actions: DataFrame, installs: DataFrame, start, end) -> DataFrame:
    """The install fact after loading the install days [start, end) in
    order: existing rows unchanged (device type lower-cased) plus, for each
    device not yet present, its first install in the range."""
    existing = installs.select(
        "device_id", *CAMPAIGN, F.lower(F.col("device_type")).alias("device_type"), "datenum", "install_time"
    )
    return existing.unionByName(new_installs(actions, installs, start, end))


def install_fact_load_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return install_fact_load(t.actions, t.installs, s, e)


INSTALL_FACT_LOAD_SQL = ("with " + _INSTALL_EV_CTE + """,
cand as (
  select did as device_id,
    arg_min(utm_source, (time, utm_source, utm_medium, utm_campaign)) as utm_source,
    arg_min(utm_medium, (time, utm_source, utm_medium, utm_campaign)) as utm_medium,
    arg_min(utm_campaign, (time, utm_source, utm_medium, utm_campaign)) as utm_campaign,
    case when contains(did, '-') then 'ios' else 'android' end as device_type,
    cast(strftime(cast(epoch_ms(min(time)) as date), '%Y%m%d') as integer) as datenum,
    cast(floor(min(time) / 1000) as bigint) as install_time
  from iev group by did
)
select device_id, utm_source, utm_medium, utm_campaign, lower(device_type) as device_type, datenum, install_time
from installs
union all
select * from cand where device_id not in (select device_id from installs)
""").format(camp=_campaign_cols(), ilo=_lit_window()["lo"], **_lit_window())


# ---------------------------------------------------------------- retention from the fact


def install_retention_fact(installs: DataFrame, actions: DataFrame, start, end, span: int = 90) -> DataFrame:
    """For each report day D in range: installs of [D - span, D) by install
    day, device type and campaign (plus 'all'), and the share active on D."""
    s, e = to_date(start), to_date(end)
    keys = ["device_type", *CAMPAIGN]
    f = _fact(installs).where((F.col("install_day") >= F.lit(s - dt.timedelta(days=span))) & (F.col("install_day") < F.lit(e)))
    f = f.select("device_id", F.col("install_day").alias("base_day"), F.explode(F.array(
        F.struct(*keys), F.struct(*[F.lit("all").alias(k) for k in keys])
    )).alias("k")).select("device_id", "base_day", "k.*")
    sizes = f.groupBy("base_day", *keys).agg(F.count_distinct("device_id").alias("cohort"))
    grid = sizes.withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(span)))).withColumn(
        "day", F.date_add("base_day", F.col("lag"))).where((F.col("day") >= F.lit(s)) & (F.col("day") < F.lit(e)))
    # Returned devices: each active (device, report day) meets at most one
    # install row, so this join is linear in the active rows.
    act = active_days(actions, s, e).withColumnRenamed("did", "device_id")
    returned = (
        f.join(act, "device_id")
        .where((F.col("day") > F.col("base_day")) & (F.col("day") <= F.date_add("base_day", F.lit(span))))
        .groupBy("day", "base_day", *keys).agg(F.count_distinct("device_id").alias("returned"))
    )
    return grid.join(returned, ["day", "base_day", *keys], "left").select(
        "day", "base_day", F.col("lag").cast("int").alias("lag"), *keys, "cohort",
        F.coalesce("returned", F.lit(0)).cast("bigint").alias("returned"),
        (F.coalesce("returned", F.lit(0)) / F.col("cohort")).alias("rate"),
    )


def install_retention_fact_job(spark: SparkSession, root: str, days=None, span: int = 90) -> DataFrame:
    t = Tables(spark, root)
    s, e = _days(days)
    return install_retention_fact(t.installs, t.actions, s, e, span)


_RETENTION_FACT_CTE = """
f as (
  select device_id, install_day as base_day, device_type, utm_source, utm_medium, utm_campaign from fact
  union all select device_id, install_day, 'all', 'all', 'all', 'all' from fact
),
rf as (
  select r.day, f.base_day, cast(r.day - f.base_day as integer) as lag, f.device_type, f.utm_source,
         f.utm_medium, f.utm_campaign, count(distinct f.device_id) as cohort,
         count(distinct a.did) as returned, count(distinct a.did) / count(distinct f.device_id) as rate
  from rep r join f on f.base_day >= r.day - 90 and f.base_day < r.day
  left join act a on a.did = f.device_id and a.day = r.day
  group by r.day, f.base_day, f.device_type, f.utm_source, f.utm_medium, f.utm_campaign
)
"""

INSTALL_RETENTION_FACT_SQL = ("with " + _ACTIVE_CTE + "," + _FACT_CTE + "," + _RETENTION_FACT_CTE
                              + " select * from rf").format(alo=_lit_window()["lo"], **_lit_window())


def retention_history(installs: DataFrame, actions: DataFrame, start, end, span: int = 90) -> DataFrame:
    """Per install day, device type and campaign: map lag (text) -> rate
    rounded half-up to 3 decimals, written with exactly 3 decimals."""
    rows = install_retention_fact(installs, actions, start, end, span)
    entry = F.struct(F.col("lag").cast("string"), F.format_string("%.3f", F.round("rate", 3)))
    return rows.groupBy("base_day", "device_type", *CAMPAIGN).agg(
        F.map_from_entries(F.collect_list(entry)).alias("history")
    )


def merge_history(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge freshly computed lags into a stored history table; a lag
    present in both takes the new value."""
    keys = ["base_day", "device_type", *CAMPAIGN]
    o, n = stored.alias("o"), new.alias("n")
    j = o.join(n, keys, "full")
    old, fresh = F.coalesce(F.col("o.history"), F.create_map()), F.coalesce(F.col("n.history"), F.create_map())
    kept = F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(fresh), k))
    return j.select(*keys, F.map_concat(kept, fresh).alias("history"))


def store_history(new: DataFrame, store: str) -> DataFrame:
    """Merge new lags into the history kept at ``store`` and return all of it.

    Only the install days of ``new`` are written again.  A run that breaks off
    changes nothing, and repeating one leaves the history as it is."""
    spark, by, new = new.sparkSession, ["base_day"], new.persist()
    stored = published(spark, store, new.schema, by)
    touched = new.select("base_day").distinct()  # at most the report days and the span before them
    publish(merge_history(stored.join(F.broadcast(touched), by, "left_semi"), new), store, by)
    new.unpersist()
    return published(spark, store, new.schema, by)


def retention_history_job(spark: SparkSession, root: str, days=None, span: int = 90, store: str | None = None) -> DataFrame:
    """The retention history after the report days; without a ``store`` a new one begins."""
    t = Tables(spark, root)
    s, e = _days(days)
    return store_history(retention_history(t.installs, t.actions, s, e, span), store or new_store(spark, "retention-history"))


RETENTION_HISTORY_SQL = ("with " + _ACTIVE_CTE + "," + _FACT_CTE + "," + _RETENTION_FACT_CTE + """
select base_day, device_type, utm_source, utm_medium, utm_campaign,
       map_from_entries(list((cast(lag as varchar), printf('%.3f', round(rate, 3))))) as history
from rf group by base_day, device_type, utm_source, utm_medium, utm_campaign
""").format(alo=_lit_window()["lo"], **_lit_window())

# ---------------------------------------------------------------- product_installs


def product_installs(installs: DataFrame, start, end) -> DataFrame:
    """Distinct installed devices per install day and device type, plus 'all'."""
    s, e = to_date(start), to_date(end)
    f = _fact(installs).where((F.col("install_day") >= F.lit(s)) & (F.col("install_day") < F.lit(e)))
    return (
        f.select(F.col("install_day").alias("day"), "device_id", _with_all(F.col("device_type")).alias("device_type"))
        .groupBy("day", "device_type")
        .agg(F.count_distinct("device_id").alias("installs"))
    )


def product_installs_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = _days(days)
    return product_installs(Tables(spark, root).installs, s, e)


PRODUCT_INSTALLS_SQL = ("with " + _FACT_CTE + """,
x as (select install_day as day, device_id, device_type from fact
      union all select install_day, device_id, 'all' from fact)
select day, device_type, count(distinct device_id) as installs from x
where day >= date '{d0}' and day < date '{d1}' group by day, device_type
""").format(**_lit_window())
