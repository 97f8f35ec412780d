"""Nearest neighbours by inner product from a forest of random-projection trees.

The trees are fitted on a bounded sample (``SAMPLE`` vectors) and every vector
is filed under one leaf of each tree.  A query walks all trees through one
priority queue, nearest splitting planes first, and takes as many leaves as
the calibration on the sample asks for: the fewest that find ``RECALL`` of the
sample's true neighbours.  Candidates of the leaves are then scored exactly in
double precision.

Vectors of different lengths are handled by one added component that brings
all to the same norm, which turns largest inner product into smallest
distance.  Of equal vectors only the k + 1 smallest ids can be among a
query's k nearest, so the index holds no more of them; equal queries are
searched once.  Vectors that are null, zero, or hold a null or non-finite
component take no part; ties go to the smaller id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedpulse.llm.arrow_groups import by_key, whole_groups
from feedpulse.session import checkpoint_dir

SAMPLE = 16_384
TREES = 4
LEAF = 256               # sample vectors in a leaf, at least
RECALL = 0.97            # of true neighbours within the sample
TRIALS = 256             # sample vectors searched to calibrate
CELL_ROWS = 4096         # vectors scored together, about


class Forest:
    """Balanced trees over planes between random pairs of sample vectors."""

    def __init__(self, sample: np.ndarray, norm: float, k: int, trees: int = TREES, leaf: int = LEAF, recall: float = RECALL, seed: int = 1):
        self.sample, self.norm = sample, norm
        depth = max(0, int(np.log2(max(1, len(sample) / leaf))))
        self.leaves, self.trees = 1 << depth, trees
        points, rng = self._lifted(sample), np.random.default_rng(seed)
        self.planes = np.zeros((trees, self.leaves - 1, points.shape[1]))
        self.offsets = np.zeros((trees, self.leaves - 1))
        for t in range(trees):
            inside = {0: np.arange(len(points))}
            for node in range(self.leaves - 1):
                rows = inside.pop(node)
                pair = rng.choice(rows, 2) if len(rows) else [0, 0]
                normal = points[pair[0]] - points[pair[1]]
                size = np.linalg.norm(normal)
                normal = normal / size if size else rng.standard_normal(points.shape[1]) / np.sqrt(points.shape[1])
                side = points[rows] @ normal
                self.planes[t, node], self.offsets[t, node] = normal, np.median(side) if len(rows) else 0.0
                right = side > self.offsets[t, node]
                inside[2 * node + 1], inside[2 * node + 2] = rows[~right], rows[right]
        self.visits = self._calibrated(k, recall, rng)

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.norm ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.c_[vectors, rest]

    def _sides(self, points: np.ndarray) -> np.ndarray:
        """Signed distance of every point from every plane: (points, trees, planes)."""
        flat = points @ self.planes.reshape(-1, points.shape[1]).T
        return flat.reshape(len(points), self.trees, -1) - self.offsets

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in each tree, numbered over all trees."""
        sides, rows = self._sides(self._lifted(vectors)), np.arange(len(vectors))
        out = np.zeros((len(vectors), self.trees), np.int64)
        for t in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.leaves.bit_length() - 1):
                node = 2 * node + 1 + (sides[rows, t, node] > 0)
            out[:, t] = t * self.leaves + node - (self.leaves - 1)
        return out

    def ordered_leaves(self, queries: np.ndarray, most: int) -> list[list[int]]:
        """For every query the first ``most`` leaves off a queue that all trees share."""
        points = np.c_[queries * (self.norm / np.maximum(np.linalg.norm(queries, axis=1), 1e-300))[:, None], np.zeros(len(queries))]
        out = []
        for sides in self._sides(points):
            queue, leaves = [(-np.inf, t, 0) for t in range(self.trees)], []
            while queue and len(leaves) < most:
                far, t, node = heapq.heappop(queue)
                if node >= self.leaves - 1:
                    leaves.append(t * self.leaves + node - (self.leaves - 1))
                    continue
                side = sides[t, node]
                heapq.heappush(queue, (max(far, side), t, 2 * node + 1))
                heapq.heappush(queue, (max(far, -side), t, 2 * node + 2))
            out.append(leaves)
        return out

    def _calibrated(self, k: int, recall: float, rng: np.random.Generator) -> int:
        everything = self.trees * self.leaves
        if self.leaves == 1:
            return 1
        trials = rng.choice(len(self.sample), min(TRIALS, len(self.sample)), replace=False)
        scores = self.sample[trials] @ self.sample.T
        scores[np.arange(len(trials)), trials] = -np.inf
        near = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        filed = self.leaf_of(self.sample)
        first = []
        for leaves, rows in zip(self.ordered_leaves(self.sample[trials], everything), near):
            turn = np.empty(everything, np.int64)
            turn[leaves] = np.arange(everything)
            first.append(turn[filed[rows]].min(axis=1))
        return int(np.quantile(np.concatenate(first), recall, method="higher")) + 1

    def floor(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Scores that k + 1 sample vectors reach: less is not among the k nearest."""
        if len(self.sample) <= k + 1:
            return np.full(len(queries), -np.inf)
        scores = queries @ self.sample.T
        return np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)] - 1e-9 * np.maximum(1, np.abs(scores).max(axis=1))


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten() if not isinstance(column, pa.ChunkedArray) else column.combine_chunks().flatten()
    return np.asarray(flat, np.float64).reshape(len(column), -1)


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _filed(batches: Iterator[pa.RecordBatch], shared, parts: list[int], k: int) -> Iterator[pa.RecordBatch]:
    """Every vector under its leaves, and queries under those that they visit."""
    forest = shared.value
    for batch in batches:
        for lo in range(0, batch.num_rows, 1000):
            rows = batch.slice(lo, 1000)
            vectors, ids, asks = _matrix(rows.column(1)), np.asarray(rows.column(0)), np.asarray(rows.column(2).cast(pa.int8())) > 0
            cells, at, floors = [], [], []
            leaves = forest.leaf_of(vectors)
            for t in range(leaves.shape[1]):
                some = np.flatnonzero(~asks)
                cells.append(leaves[some, t] << 32 | ids[some] % np.array(parts)[leaves[some, t]])
                at.append(some)
                floors.append(np.full(len(some), np.nan))
            asked = np.flatnonzero(asks)
            if len(asked):
                for row, visited, floor in zip(asked, forest.ordered_leaves(vectors[asked], forest.visits), forest.floor(vectors[asked], k)):
                    own = np.array([leaf << 32 | p for leaf in visited for p in range(parts[leaf])], np.int64)
                    cells.append(own)
                    at.append(np.full(len(own), row))
                    floors.append(np.full(len(own), floor))
            at = np.concatenate(at)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(cells)), pa.array(ids[at]), rows.column(1).take(pa.array(at)), pa.array(np.concatenate(floors))],
                ["cell", "id", "vector", "floor"])


def _scored(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, "cell"):
        vectors, ids, floors = _matrix(table["vector"]), np.asarray(table["id"]), np.asarray(table["floor"])
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            asks = ~np.isnan(floors[lo:hi])
            x, x_ids = vectors[lo:hi][~asks], ids[lo:hi][~asks]
            q, q_ids, least = vectors[lo:hi][asks], ids[lo:hi][asks], floors[lo:hi][asks]
            for a in range(0, len(q) if len(x) else 0, 256):
                rough = q[a:a + 256] @ x.T
                slack = 1e-9 * np.maximum(1, np.abs(rough).max(axis=1))
                if len(x) > k + 1:
                    least[a:a + 256] = np.maximum(least[a:a + 256], np.partition(rough, -(k + 1), axis=1)[:, -(k + 1)] - slack)
                i, j = np.nonzero(rough >= least[a:a + 256, None])
                if len(i):
                    exact = (q[a + i] * x[j]).sum(axis=1)  # the same for equal vectors, unlike a product of matrices
                    yield pa.RecordBatch.from_arrays([pa.array(q_ids[a + i]), pa.array(x_ids[j]), pa.array(exact)], ["asked", "vec_id", "score"])


def nearest(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
            sample: int = SAMPLE) -> DataFrame:
    """(query_id, rank, vec_id, score): for every row where ``queries`` holds, the
    ``k`` found vectors of largest inner product, without the row itself.

    All usable vectors must have one length."""
    checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(queries, F.lit(False)).alias("asks")).where(usable(F.col("vector")) & F.col("id").isNotNull())
    order = Window.partitionBy("vector").orderBy("id")
    held = (rows.dropDuplicates(["id", "vector"]).select("id", "vector", F.row_number().over(order).alias("copy")).where(F.col("copy") <= k + 1)
            .select("id", "vector").checkpoint())
    asked = rows.where("asks").groupBy("vector").agg(F.min("id").alias("id"))
    drawn = held.orderBy(F.xxhash64("id"), "id").limit(sample).toPandas()
    if drawn.empty:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norm = held.agg(F.max(F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)))).first()[0]
    forest = Forest(np.array(drawn["vector"].tolist(), np.float64), norm, k)
    share = held.count() / forest.leaves
    parts = [max(1, round(share / CELL_ROWS))] * (forest.trees * forest.leaves)
    shared = vectors.sparkSession.sparkContext.broadcast(forest)
    both = held.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    filed = both.select("id", "vector", "asks").mapInArrow(
        lambda batches: _filed(batches, shared, parts, k), "cell long, id long, vector array<double>, floor double")
    found = by_key(filed, "cell").mapInArrow(lambda batches: _scored(batches, k), "asked long, vec_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    found = found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    members = rows.where("asks").select("vector", F.col("id").alias("query_id")).distinct().join(
        asked.withColumnRenamed("id", "asked"), "vector").select("query_id", "asked")
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (members.join(found, "asked").where("vec_id != query_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
