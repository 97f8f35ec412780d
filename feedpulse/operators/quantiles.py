"""Exact medians of integer-valued measures without gathering a group.

The measure is first counted per value (partial aggregation shrinks every
group to its distinct values), then a running count over the few distinct
values of each group locates the middle rank(s).  No task ever holds the
rows of a whole group, however large the group is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(values: DataFrame, group: list[str], value: str, out: str = "median") -> DataFrame:
    """Median of ``value`` per group; an even count averages the two middle values."""
    hist = values.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    wg = Window.partitionBy(*group)
    run = (
        hist.withColumn("_hi", F.sum("_n").over(w))
        .withColumn("_lo", F.col("_hi") - F.col("_n"))
        .withColumn("_total", F.sum("_n").over(wg))
    )
    # 0-based middle ranks: floor((n-1)/2) and ceil((n-1)/2).
    lo_rank = F.floor((F.col("_total") - 1) / 2)
    hi_rank = F.ceil((F.col("_total") - 1) / 2)
    holds = lambda r: (F.col("_lo") <= r) & (r < F.col("_hi"))
    return run.groupBy(*group).agg(
        ((F.max(F.when(holds(lo_rank), F.col(value))) + F.max(F.when(holds(hi_rank), F.col(value)))) / 2.0)
        .cast("double").alias(out)
    )
