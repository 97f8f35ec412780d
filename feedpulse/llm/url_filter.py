"""Judging URLs by fixed rules and by mined token combinations.

A fixed rule names a host and the start of a path; it fits the host and all
its subdomains, and the longest fitting rule decides.  URLs that a rule
decides are also the labelled examples: frequent combinations of URL tokens
are mined from them (FP-growth) together with the verdict, and the confident,
well supported ones become association rules for all other URLs.  A rule
stands in the index under its rarest token, so a URL only meets rules that
share a telling token with it.  The most confident matching rule decides;
without one a URL is allowed.

URLs that are null or have no ``://`` have an empty host and path, no tokens,
and are allowed.  Tokens are host labels, path segments and query keys, with
digits masked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir

BLOCK, ALLOW = "block", "allow"
LEAST_SUPPORT = 0.002        # share of the labelled URLs that hold a combination and its verdict
LEAST_CONFIDENCE = 0.9

_A_Z, _a_z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/"), Rule(BLOCK, "example.com", "/de/"), Rule(ALLOW, "org", "/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, with A-Z in lower case, and the path of a URL."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _A_Z, _a_z), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        chosen = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a URL, sorted."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    segments = F.transform(F.split(path, "/"), lambda t: F.concat(F.lit("path:"), F.lower(t)))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda t: F.concat(F.lit("query:"), F.substring_index(t, "=", 1)))
    masked = F.transform(F.concat(labels, segments, keys), lambda t: F.regexp_replace(t, "[0-9]+", "0"))
    return F.array_sort(F.array_distinct(F.filter(masked, lambda t: ~t.endswith(":"))))


def mine_rules(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE) -> tuple[DataFrame, DataFrame]:
    """Rules (tokens, verdict, confidence, support, rarest) from rows of ``tokens`` and ``verdict``, and (token, head).

    A combination is dropped when a part of it already tells as much.  So a
    token that only comes with one verdict is a rule by itself and in no other,
    and of tokens that always come together one, their head, stands in the
    rules for all.  Every other frequent token of a URL goes into mining."""
    spark = labelled.sparkSession
    total = labelled.count()
    if not total:
        return (spark.createDataFrame([], "tokens array<string>, verdict string, confidence double, support double, rarest string"),
                spark.createDataFrame([], "token string, head string"))
    sets = labelled.groupBy("tokens", "verdict").agg(F.count("*").alias("times"))
    where = [F.bit_xor(F.xxhash64(F.lit(seed), "tokens", "verdict")).alias(f"where{seed}") for seed in (1, 2)]
    counts = (sets.withColumn("token", F.explode("tokens")).groupBy("token")
              .agg(F.sum("times").alias("n"), F.min("verdict").alias("verdict"), F.max("verdict").alias("other"), *where)
              .where(F.col("n") >= support * total))
    pure = F.col("verdict") == F.col("other")
    heads = counts.groupBy("n", "where1", "where2").agg(F.min("token").alias("head"))
    common = counts.join(heads, ["n", "where1", "where2"]).select("token", "head", "n", "verdict", pure.alias("pure")).checkpoint()
    mixed = common.where("not pure").select("token", "head")
    items = (sets.withColumn("token", F.explode_outer("tokens")).join(mixed, "token", "left")
             .groupBy("tokens", "verdict", "times").agg(F.collect_set("head").alias("some"))
             .select(F.concat("some", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"), F.explode(F.sequence(F.lit(1), F.col("times").cast("int")))))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items.select("items"))
    rules = model.associationRules.where(F.col("consequent")[0].startswith("verdict:")).select(
        F.array_sort("antecedent").alias("tokens"), F.substring_index(F.col("consequent")[0], ":", -1).alias("verdict"), "confidence", "support")
    rules = rules.where(~F.exists("tokens", lambda t: t.startswith("verdict:"))).checkpoint()
    weaker = rules.select("tokens", "verdict", "confidence", F.posexplode("tokens").alias("place", "gone")).withColumn(
        "part", F.array_remove("tokens", F.col("gone"))).select("tokens", "verdict", "confidence", "part")
    parts = rules.select(F.col("tokens").alias("part"), "verdict", F.col("confidence").alias("known"))
    told = weaker.join(parts, ["part", "verdict"]).where("known >= confidence").select("tokens", "verdict").distinct()
    least = rules.join(told, ["tokens", "verdict"], "left_anti")
    rarest = least.select("tokens", F.explode("tokens").alias("token")).join(common, "token").groupBy("tokens").agg(F.min_by("token", F.struct("n", "token")).alias("rarest"))
    alone = common.where("pure and token = head").select(F.array("token").alias("tokens"), "verdict", F.lit(1.0).alias("confidence"), (F.col("n") / total).alias("support"), F.col("token").alias("rarest"))
    return least.join(rarest, "tokens").unionByName(alone), common.select("token", "head")


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, url_col: str = "url", support: float = LEAST_SUPPORT,
          confidence: float = LEAST_CONFIDENCE) -> DataFrame:
    """``pages`` with host, path, rule and verdict (those names are replaced if present)."""
    checkpoint_dir(pages.sparkSession)
    url = F.col(url_col).cast("string")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(url)
    parsed = pages.select(*kept, url.alias("_url"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    parsed = parsed.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("_fixed"), url_tokens(F.col("_url"), F.col("host"), F.col("path")).alias("_tokens"))
    labelled = parsed.where("_fixed is not null").select(F.col("_tokens").alias("tokens"), F.col("_fixed.verdict").alias("verdict"))
    mined, heads = mine_rules(labelled, support, confidence)
    mined = mined.select(F.col("tokens").alias("wanted"), "verdict", "confidence", "support", F.col("rarest").alias("token"))
    open_sets = (parsed.where("_fixed is null").select("_tokens").distinct().withColumn("token", F.explode("_tokens")).join(heads, "token")
                 .groupBy("_tokens").agg(F.collect_set("head").alias("_heads")))
    matched = (open_sets.withColumn("token", F.explode("_heads")).join(mined, "token")
               .where(F.size(F.array_except("wanted", "_heads")) == 0)
               .groupBy("_tokens").agg(F.max(F.struct("confidence", "support", "verdict"))["verdict"].alias("_mined")))
    return parsed.join(matched, "_tokens", "left").select(
        *kept, "host", "path", F.col("_fixed.rule").alias("rule"), F.coalesce("_fixed.verdict", "_mined", F.lit(ALLOW)).alias("verdict"))


def judge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"))
