"""Duplicate stories across sources: exact-copy clusters, text fingerprints
and near-duplicate hot stories.

Exact copies never need pairs: two articles with equal normalised bodies
and different sources link, so the articles of one body form one cluster as
soon as the body has two sources.  Grouping by a digest of the body finds
them with partial aggregation, however many copies one body has.

Near duplicates (fingerprints at most 4 bits apart, different sources) are
found without comparing all pairs.  The graph is built on distinct
fingerprints, so a story that many sources carry word for word is one node;
candidates share one of 5 interleaved bands (any two fingerprints at most 4
bits apart agree on a whole band), and are then checked exactly.  Clusters are
the connected components of the checked edges, and fingerprints that two
sources share.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import epoch_s, to_date
from feedpulse.functions.fingerprint import fingerprint, hamming, word_tokens
from feedpulse.functions.text import normalised_body, strip_tags
from feedpulse.operators.components import connected_components
from feedpulse.sources.tables import Tables

MIN_BODY_LENGTH = 100
HOT_MIN_ARTICLES = 3
HOT_MIN_SOURCES = 3


def _default_days(days: int):
    end = config.default_as_of().date()
    return end - dt.timedelta(days=days), end


def published_in(articles: DataFrame, start, end) -> DataFrame:
    """Visible articles published on UTC days [start, end) with a raw body
    longer than MIN_BODY_LENGTH characters."""
    s, e = to_date(start), to_date(end)
    return articles.where(
        (F.col("is_visible") == 1)
        & (F.col("publish_time") >= epoch_s(s)) & (F.col("publish_time") < epoch_s(e))
        & (F.length("json_text") > MIN_BODY_LENGTH))


def _source() -> F.Column:
    return F.lower(F.trim(F.col("source_name")))


def _cluster_rows(members: DataFrame) -> DataFrame:
    """members (url_sign, src, cluster_key) -> url_sign, cluster (smallest
    url_sign), size, sources, hot."""
    stats = members.groupBy("cluster_key").agg(
        F.min("url_sign").alias("cluster"), F.count(F.lit(1)).alias("size"),
        F.count_distinct("src").alias("sources"))
    return members.join(stats, "cluster_key").select(
        "url_sign", "cluster", "size", "sources",
        ((F.col("size") > HOT_MIN_ARTICLES) & (F.col("sources") > HOT_MIN_SOURCES)).alias("hot"))


def story_clusters(articles: DataFrame, start, end) -> DataFrame:
    """Clusters of exact body copies spanning at least two sources."""
    arts = published_in(articles, start, end).select(
        "url_sign", _source().alias("src"), F.sha2(normalised_body(F.col("json_text")), 256).alias("body"))
    linked = arts.groupBy("body").agg(F.count_distinct("src").alias("n_src")).where(F.col("n_src") >= 2)
    members = arts.join(linked.select("body"), "body").withColumnRenamed("body", "cluster_key")
    return _cluster_rows(members)


def story_clusters_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    s, e = days or _default_days(2)
    return story_clusters(Tables(spark, root).articles, s, e)


STORY_CLUSTERS_SQL = """
with a as (
  select url_sign, lower(trim(source_name)) as src,
         lower(trim(regexp_replace(regexp_replace(json_text, '<[^>]+>', '', 'gs'), '\\s+', ' ', 'g'))) as body
  from articles
  where is_visible = 1 and publish_time >= {lo} and publish_time < {hi} and length(json_text) > 100
),
g as (select body, min(url_sign) as cluster, count(*) as size, count(distinct src) as sources
      from a group by body having count(distinct src) >= 2)
select a.url_sign, g.cluster, g.size, g.sources, (g.size > 3 and g.sources > 3) as hot
from a join g on a.body = g.body
""".format(lo=epoch_s(_default_days(2)[0]), hi=epoch_s(_default_days(2)[1]))


# ---------------------------------------------------------------- fingerprints


def text_fingerprints(articles: DataFrame) -> DataFrame:
    """url_sign, hi, lo, bits (128-character bit string), bands of each
    article's tag-free text."""
    fp = fingerprint(word_tokens(strip_tags(F.col("json_text"))))
    return articles.select("url_sign", fp.alias("fp")).select(
        "url_sign", "fp.hi", "fp.lo", "fp.bits", "fp.bands")


def text_fingerprints_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Fingerprints of the visible articles published in the last 10 days."""
    s, e = days or _default_days(10)
    arts = Tables(spark, root).articles
    recent = arts.where((F.col("is_visible") == 1) & (F.col("publish_time") >= epoch_s(s))
                        & (F.col("publish_time") < epoch_s(e)))
    return text_fingerprints(recent).select("url_sign", "bits")


def near_duplicate_clusters(fingerprinted: DataFrame, max_distance: int = 4) -> DataFrame:
    """fingerprinted (url_sign, src, hi, lo, bands) -> cluster rows of the
    articles linked to another source's article at most ``max_distance``
    bits away."""
    nodes = fingerprinted.groupBy("hi", "lo").agg(
        F.first("bands").alias("bands"), F.min("src").alias("one"), (F.min("src") != F.max("src")).alias("shared"))
    nodes = nodes.withColumn("node", F.struct("hi", "lo"))
    keyed = nodes.select("node", "one", "shared", F.posexplode("bands").alias("band", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    # A fingerprint of several sources always has one that differs from the other side's.
    other_source = F.col("a.shared") | F.col("b.shared") | (F.col("a.one") != F.col("b.one"))
    cand = a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.node") < F.col("b.node")) & other_source)
    edges = cand.where(hamming(F.col("a.node.hi"), F.col("a.node.lo"), F.col("b.node.hi"), F.col("b.node.lo")) <= max_distance) \
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    linked = nodes.join(connected_components(edges), "node", "left").where("shared or component is not null")
    members = fingerprinted.join(linked.select("hi", "lo", F.coalesce("component", "node").alias("cluster_key")), ["hi", "lo"])
    return _cluster_rows(members.select("url_sign", "src", "cluster_key"))


def hot_stories(articles: DataFrame, start, end, max_distance: int = 4) -> DataFrame:
    tokens = word_tokens(strip_tags(F.col("json_text")))
    arts = published_in(articles, start, end).where(F.size(tokens) > 0)  # a text without words resembles nothing
    fp = fingerprint(tokens)
    fingerprinted = arts.select("url_sign", _source().alias("src"), fp.alias("fp")).select(
        "url_sign", "src", "fp.hi", "fp.lo", "fp.bands")
    return near_duplicate_clusters(fingerprinted, max_distance)


def hot_stories_job(spark: SparkSession, root: str, days=None) -> DataFrame:
    """Near-duplicate clusters of the last 2 days; ``hot`` marks clusters of
    over 3 articles from over 3 sources."""
    s, e = days or _default_days(2)
    return hot_stories(Tables(spark, root).articles, s, e)
