"""Dated, cleaned snapshot of the article store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse import config
from feedpulse.functions.dates import to_date
from feedpulse.operators.sinks import write_dated
from feedpulse.sources.tables import Tables

# White space removed at both ends of cleaned text: ASCII white space plus the
# other characters Python's str.isspace() accepts.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def clean_text(col: str) -> Column:
    """Newline, carriage return and tab each become one space; white space
    is then trimmed from both ends."""
    c = F.translate(F.col(col), "\n\r\t", "   ")
    return F.regexp_replace(c, f"^{_WS}+|{_WS}+$", "")


SNAPSHOT_COLUMNS = ["url_sign", "source_url", "channel_id", "title", "source_name", "publish_time", "fetch_time",
                    "json_text"]


def article_snapshot(articles: DataFrame, day) -> DataFrame:
    """Text articles (content_type 0) with fixed columns and cleaned text."""
    d = to_date(day)
    return articles.where(F.col("content_type") == 0).select(
        F.lit(d).alias("snapshot_day"), "url_sign", "source_url", "channel_id", clean_text("title").alias("title"),
        clean_text("source_name").alias("source_name"), "publish_time", "fetch_time",
        clean_text("json_text").alias("json_text"),
    )


def article_snapshot_job(spark: SparkSession, root: str, day=None) -> DataFrame:
    return article_snapshot(Tables(spark, root).articles, day or config.default_as_of().date())


def save_article_snapshot(spark: SparkSession, articles: DataFrame, day, table: str, keep_days: int = 7,
                          location: str | None = None) -> None:
    """Write the snapshot of ``day`` as its partition of ``table`` (replacing
    it on re-run) and drop snapshots older than ``keep_days``."""
    snap = article_snapshot(articles, day).drop("snapshot_day")
    write_dated(spark, snap, table, "snapshot_day", to_date(day), keep_days, location)


ARTICLE_SNAPSHOT_SQL = """
select date '{day}' as snapshot_day, url_sign, source_url, channel_id,
  regexp_replace(translate(title, chr(10) || chr(13) || chr(9), '   '), '^\\s+|\\s+$', '', 'g') as title,
  regexp_replace(translate(source_name, chr(10) || chr(13) || chr(9), '   '), '^\\s+|\\s+$', '', 'g') as source_name,
  publish_time, fetch_time,
  regexp_replace(translate(json_text, chr(10) || chr(13) || chr(9), '   '), '^\\s+|\\s+$', '', 'g') as json_text
from articles where content_type = 0
""".format(day=config.default_as_of().date().isoformat())
