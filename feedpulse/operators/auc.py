"""Exact area under the ROC curve without a global sort in one task.

Scores are aggregated to (score, positives, negatives) and put into ranges
with fixed bounds, and the count of negatives below each score is a distributed
prefix sum: a running sum inside each range plus the total of all
lower ranges (one small row per range).  Ties count one half.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_auc(df: DataFrame, score: str, positive: str, partitions: int = 64) -> DataFrame:
    """One row: auc = P(score of a random positive > that of a random
    negative) + 0.5 P(equal); 0 when either class is empty."""
    per = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(F.col(positive)).alias("pos"), F.count_if(~F.col(positive)).alias("neg"))
    # Fixed bounds: every branch of the plan puts a score into the same range.
    cuts = sorted(set(per.approxQuantile("s", [i / partitions for i in range(1, partitions)], 0.001)))
    ranged = per.withColumn("pid", F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= F.col("s"))))
    totals = ranged.groupBy("pid").agg(F.sum("neg").alias("pneg"))
    offsets = totals.withColumn(
        "off", F.coalesce(F.sum("pneg").over(Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    w = Window.partitionBy("pid").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.withColumn("nb", F.coalesce(F.sum("neg").over(w), F.lit(0))).join(
        F.broadcast(offsets.select("pid", "off")), "pid")  # at most one row per range
    num = F.sum(F.col("pos") * (F.col("nb") + F.col("off") + F.col("neg") * 0.5))
    agg = below.agg(num.alias("num"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return agg.select(F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("num") / (F.col("P") * F.col("N")))
                      .otherwise(F.lit(0.0)).alias("auc"))
