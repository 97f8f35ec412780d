"""Connected components of an edge list, as iterated DataFrame joins.

Every node starts with its own id as label; each round a node takes the
smallest label among itself and its neighbours, then follows its label's
label (pointer jumping), which halves long chains.  The loop ends when no
label changes.  Lineage is cut every few rounds with a reliable checkpoint
in the cluster's checkpoint folder, so a lost executor recomputes at most a
few rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", checkpoint_every: int = 3) -> DataFrame:
    """(node, component) for every node of ``edges``; component = the
    smallest node id connected to it.  Node ids must be comparable.  Labels
    only ever fall, so the rounds end by themselves."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label"))
    labels = labels.checkpoint()
    for i in count():
        hop = both.join(labels.withColumnRenamed("node", "b").withColumnRenamed("label", "lb"), "b") \
            .groupBy(F.col("a").alias("node")).agg(F.min("lb").alias("nl"))
        step = labels.join(hop, "node", "left").select("node", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jumping: a node adopts the label of its label.
        jumped = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
        jumped = jumped.checkpoint() if (i + 1) % checkpoint_every == 0 else jumped.cache()
        old = labels.withColumnRenamed("label", "old")
        changed = jumped.join(old, "node").where(F.col("label") != F.col("old")).count()
        labels.unpersist()
        labels = jumped
        if changed == 0:
            break
    return labels.select("node", F.col("label").alias("component"))
