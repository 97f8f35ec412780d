"""A Merkle manifest of a document table: one digest for the whole, and a proof for every row.

A row's leaf is the digest of its columns.  Per source the leaves stand in
order of id; every three in a row become one node, level by level, until one
is left, and the sources' nodes become the root in the same way.  The proof of
a row is the path of its neighbours' digests up to the root.

The place of a leaf is found without sorting the rows.  The ids of a source
form a bitmap of which only words with a set bit are kept.  A directory counts
the bits before every word, in pages of at most 1,024 entries, and a row's
place is that count plus the bits before its own.  The leaves of 3**7 places
are then reduced together in one task, so that few shuffles build the tree.

Null columns count as "-".  Rows that agree in every column share one leaf.
Of different rows with one source and id, the smallest digest enters the tree
and the others don't verify.  A row without an id has a leaf, but no place and
no proof.  An empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.session import checkpoint_dir

FAN = 3
LEVELS = 7              # levels that one task reduces
BLOCK = FAN ** LEVELS   # nodes that it holds
PAGE_BITS = 10
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<left:string,right:string>>"


def leaf_digest(columns: dict[str, Column]) -> Column:
    """The digest of a row: each column as its length in bytes, a colon and its value."""
    values = [c.cast("string") for c in columns.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the digests beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def proof_digest(path: Column) -> Column:
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def places(ids: DataFrame) -> DataFrame:
    """(part, word, bits, before, n): the non-zero bitmap words of ``ids`` (part, id), the ids before each, and the part's size."""
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    words = ids.groupBy("part", F.shiftright("id", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).withColumn("ones", F.bit_count("bits").cast("long"))
    low, high = words.agg(F.min("word"), F.max("word")).first()
    out, level, shift = words, words.select("part", F.col("word").alias("entry"), "ones"), 0
    counted = []
    while True:
        last = low is None or low >> shift == high >> shift
        page = Window.partitionBy("part", F.shiftright("entry", PAGE_BITS))
        before = F.sum("ones").over(page.orderBy("entry").rowsBetween(Window.unboundedPreceding, -1))
        counted.append((shift, level.select("part", "entry", F.coalesce(before, F.lit(0)).alias(f"before_{shift}"))))
        if last:
            break
        level = level.groupBy("part", F.shiftright("entry", PAGE_BITS).alias("entry")).agg(F.sum("ones").alias("ones"))
        shift += PAGE_BITS
    for shift, counts in counted:
        out = out.withColumn("entry", F.shiftright("word", shift)).join(counts, ["part", "entry"]).drop("entry")
    sizes = words.groupBy("part").agg(F.sum("ones").alias("n"))
    before = reduce(Column.__add__, [F.col(f"before_{shift}") for shift, _ in counted])
    return out.withColumn("before", before).join(sizes, "part").select("part", "word", "bits", "before", "n")


def _levels(table: pa.Table, done: int) -> list[list[str]]:
    """The digests of a block's nodes, level by level; of several rows with one place the smallest counts."""
    slots = {}
    for slot, digest in zip(table["slot"].to_pylist(), table["digest"].to_pylist()):
        slots[slot] = min(digest, slots.get(slot, digest))
    n, levels = -(-table["n"][0].as_py() // FAN ** done), [[slots[s] for s in sorted(slots)]]
    while n > 1 and len(levels) <= LEVELS:
        below, n = levels[-1], -(-n // FAN)
        levels.append([sha256("".join(below[i:i + FAN]).encode()).hexdigest() for i in range(0, len(below), FAN)])
    return levels


def _parents(done: int):
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"part": table["part"][:1], "slot": [table["slot"][0].as_py() // BLOCK], "n": table["n"][:1], "digest": _levels(table, done)[-1]})
    return run


def _paths(done: int):
    """The rows of a block with the digests beside their way up to the block's own node."""
    def run(table: pa.Table) -> pa.Table:
        levels, out = _levels(table, done), []
        for slot in table["slot"].to_pylist():
            at, path = slot % BLOCK, []
            for level in levels[:-1]:
                start = at - at % FAN
                path.append({"left": "".join(level[start:at]), "right": "".join(level[at + 1:start + FAN])})
                at //= FAN
            out.append(path)
        return table.append_column("path", pa.array(out, pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))))
    return run


def grown(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` (part, slot, n, digest), then the nodes left after every ``LEVELS`` levels, at last one for each part."""
    most, stages = nodes.agg(F.max("n")).first()[0] or 1, [nodes]
    while len(stages) == 1 or most > BLOCK ** (len(stages) - 1):
        own = stages[-1].select("part", "slot", "n", "digest").groupBy("part", F.expr(f"slot div {BLOCK}"))
        stages.append(own.applyInArrow(_parents(LEVELS * (len(stages) - 1)), "part string, slot long, n long, digest string").checkpoint())
    return stages


def with_paths(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The first of ``stages`` with the ``path`` of every row; ``tops`` has the columns of the last one and the path above it."""
    for at in reversed(range(len(stages) - 1)):
        upper = tops.select("part", F.col("slot").alias("block"), F.col("path").alias("upper"))
        rows = stages[at].withColumn("block", F.expr(f"slot div {BLOCK}")).join(upper, ["part", "block"])
        schema = rows.withColumn("path", F.lit(None).cast(_PATH)).schema
        tops = rows.groupBy("part", "block").applyInArrow(_paths(LEVELS * at), schema).withColumn("path", F.concat("path", "upper")).drop("block", "upper")
    return tops


def _in_order(parts: DataFrame) -> DataFrame:
    """``parts`` with the place (slot) of each in the order of ``part``, and their number (n).

    The driver sees one count for every partition."""
    dealt = parts.repartitionByRange("part").sortWithinPartitions("part").withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("_at", 33)
    starts, n = [], 0
    for number, count in dealt.groupBy(task.alias("task")).count().orderBy("task").collect():
        starts.append((number, n))
        n += count
    first = parts.sparkSession.createDataFrame(starts, "_task long, _first long")
    placed = dealt.withColumn("_task", task).join(F.broadcast(first), "_task")
    return placed.withColumns({"slot": F.col("_first") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)), "n": F.lit(n).cast("long")}).drop("_at", "_task", "_first")


def manifest(rows: DataFrame, id_col: str = "doc_id", part_col: str = "source", leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with the subroot of their part, the root of the table, and their path from leaf to root."""
    checkpoint_dir(rows.sparkSession)
    own = rows.columns
    # The first character keeps a null part apart from every text, and before it.
    part = F.coalesce(F.concat(F.lit("1"), F.col(part_col).cast("string")), F.lit("0"))
    merged = rows.groupBy(*own).agg(F.count("*").alias("_times"))
    merged = merged.select(F.struct(*own).alias("row"), "_times", part.alias("part"), F.col(id_col).cast("long").alias("id"), F.col(leaf_col).alias("digest")).checkpoint()
    known = merged.where("id is not null")
    found = places(known.select("part", "id"))
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(id & 63 as int)))")
    leaves = known.withColumn("word", F.shiftright("id", 6)).join(found, ["part", "word"]).withColumn("slot", F.col("before") + below)
    stages = grown(leaves.select("row", "_times", "part", "slot", "n", "digest").checkpoint())
    parts = _in_order(stages[-1].select("part", F.col("digest").alias("subroot")))
    tree = grown(parts.select(F.lit("").alias("part"), "slot", "n", F.col("subroot").alias("digest"), F.col("part").alias("own"), "subroot"))
    top = tree[-1].first()
    root = F.lit(top and top["digest"]).cast("string")
    none = F.array().cast(_PATH)
    above = with_paths(tree, tree[-1].withColumn("path", none)).select(F.col("own").alias("part"), "subroot", "path")
    done = with_paths(stages, stages[-1].drop("digest").join(above, "part").select("part", "slot", "path"))
    done = done.join(above.select("part", "subroot"), "part").select("row", "_times", "subroot", root.alias("root"), "path")
    lost = merged.where("id is null").select("row", "_times", F.lit(None).cast("string").alias("subroot"), root.alias("root"), F.lit(None).cast(_PATH).alias("path"))
    every = done.unionByName(lost).withColumn("_time", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
    return every.select("row.*", "subroot", "root", "path")


def manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf, roots and proof, and whether a copy still verifies.

    In half of the copies the line feeds are deleted first; such a copy must fail where its text had any."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(*COLUMNS)
    columns = {c: F.col(c) for c in COLUMNS}
    touched = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    copy = columns | {"text": F.when(touched, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    rows = docs.select("doc_id", "source", leaf_digest(columns).alias("leaf"), leaf_digest(copy).alias("copy_leaf"))
    out = manifest(rows).withColumn("folded_root", folded(F.col("copy_leaf"), F.col("path")))
    return out.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), "folded_root",
                      F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
