"""Typed readers for the input tables.

Each table is read with a fixed schema, so a drifting file never changes a
job's types, and a job names only the columns it needs, so Parquet reads
only those (column pruning) and filters reach the scan (pushdown).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "actions": _schema(
        ("event_id", S), ("did", S), ("time", L), ("dt", T.DateType()), ("news_id", S),
        ("news", T.ArrayType(S)), ("prefer", S), ("channel_id", S), ("refer", S),
        ("referrer", S), ("session", S), ("dispatch_id", S), ("abflag", S),
    ),
    "sample_features": _schema(
        ("did", S), ("session", S), ("news_id", S), ("time", L), ("features", S),
    ),
    "articles": _schema(
        ("url_sign", S), ("source_url", S), ("channel_id", I), ("title", S),
        ("source_name", S), ("publish_time", L), ("fetch_time", L), ("json_text", S),
        ("content_type", I), ("tag", S), ("is_visible", I), ("liked", I),
    ),
    "videos": _schema(
        ("news_url_sign", S), ("youtube_video_id", S), ("youtube_channel_id", S),
        ("youtube_channel_name", S), ("title", S), ("is_valid", I), ("status", I),
        ("update_time", L),
    ),
    "installs": _schema(
        ("device_id", S), ("utm_source", S), ("utm_medium", S), ("utm_campaign", S),
        ("device_type", S), ("datenum", I), ("install_time", L),
    ),
    "posts": _schema(
        ("status_id", S), ("account", S), ("url", S), ("favorite_count", I),
        ("retweet_count", I), ("created_at", T.TimestampType()),
    ),
    "news_topics": _schema(("news_id", S), ("topic", T.ArrayType(D))),
    "channel_settings": _schema(
        ("channel_id", I), ("name", S), ("max_age_days", D), ("min_score", D),
        ("in_top_lists", I),
    ),
    "pinned_videos": _schema(
        ("position", I), ("news_id", S), ("pinned_at", T.TimestampType()),
    ),
    "stop_words": _schema(("word", S)),
    "keyword_rules": _schema(("term", S), ("shown", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table of the folder ``root`` with its fixed schema.

    A table is either one Parquet file or a folder of Parquet files, possibly
    partitioned by a column such as ``dt``; both read the same way.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
