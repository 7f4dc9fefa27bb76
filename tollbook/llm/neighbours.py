"""Approximate nearest neighbours by cosine with a forest of random-projection trees.

Each tree cuts the space by planes halfway between two random vectors, until
few vectors of a sample are left in a leaf.  A query visits the leaves of all
trees in one order, kept in a priority queue by how clearly it lies on their
side of the planes.  What the visited leaves hold is ranked by exact cosine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.session import materialize
from tollbook.sources.tables import read_table

NEIGHBOURS = 5
TREES = 10
#: Vectors that the planes are fitted on, at most.
SAMPLE = 20_000
#: Sampled vectors in a leaf, at most.
LEAF = 100
#: Leaves that a query visits, over all trees.
VISITS = 200
#: Vectors of a leaf that are compared in one task, about.
CHUNK_ROWS = 50_000
QUERY_STEP = 50
SEED = 11


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Forest:
    """Planes of all trees in one table; a negative child -n - 1 stands for leaf n."""

    def __init__(self, sample: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = SEED):
        random, self.roots, self.leaves = np.random.default_rng(seed), [], 0
        normals, offsets, children = [], [], []

        def grow(rows: np.ndarray) -> int:
            for _ in range(5 if len(rows) > leaf else 0):
                a, b = sample[random.choice(rows, 2, replace=False)]
                side = sample[rows] @ (a - b) - (a @ a - b @ b) / 2
                if 0.05 < (side > 0).mean() < 0.95:
                    node = len(normals)
                    length = np.linalg.norm(a - b)
                    normals.append((a - b) / length)
                    offsets.append((a @ a - b @ b) / 2 / length)
                    children.append(None)
                    children[node] = (grow(rows[side <= 0]), grow(rows[side > 0]))
                    return node
            self.leaves += 1
            return -self.leaves

        for _ in range(trees):
            self.roots.append(grow(np.arange(len(sample))))
        self.normals = np.array(normals).reshape(len(normals), sample.shape[1])
        self.offsets, self.children = np.array(offsets), np.array(children, dtype=np.int64).reshape(-1, 2)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            groups = [(root, np.arange(len(vectors)))]
            while groups:
                node, rows = groups.pop()
                if node < 0:
                    found[rows, tree] = -node - 1
                elif len(rows):
                    above = vectors[rows] @ self.normals[node] > self.offsets[node]
                    groups += [(self.children[node, 0], rows[~above]), (self.children[node, 1], rows[above])]
        return found

    def search(self, vector: np.ndarray, visits: int = VISITS) -> list[int]:
        """The leaves that a query visits, by one queue over all trees."""
        margins = (self.normals @ vector - self.offsets).tolist()
        queue, found = [(-math.inf, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < visits:
            way, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
            else:
                below, above = self.children[node]
                heapq.heappush(queue, (max(way, margins[node]), int(below)))
                heapq.heappush(queue, (max(way, -margins[node]), int(above)))
        return found


def nearest(vectors: DataFrame, is_query, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest neighbours of each query among all other rows.

    ``vectors`` needs ``vec_id`` and ``embedding``; ``is_query`` is a condition
    on its rows.  Returns ``query_id``, ``rank``, ``vec_id`` and ``score`` (the
    cosine in double precision); ties go to the smaller ``vec_id``.  Vectors
    that are null, zero, of another length than most, or hold a null or
    non-finite component take no part, nor do rows without an id.  Of repeated
    ids one row counts.  Of equal vectors only the smallest ids can be among
    the nearest, so no more than these are indexed.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)) & F.exists("embedding", lambda x: x != 0)
    rows = materialize(rows.dropna(subset=["vec_id", "embedding"]).where(finite).dropDuplicates(["vec_id"]), "vectors")
    schema = "query_id long, vec_id long, score double"
    width = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == width["n"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = rows.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= neighbours + 1).select("vec_id", "embedding")

    sample = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    forest = spark.sparkContext.broadcast(Forest(unit(np.stack(sample["embedding"].to_list()))))
    chunks = max(1, math.ceil(width["count"] * LEAF / min(SAMPLE, width["count"]) / CHUNK_ROWS))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                leaves = forest.value.leaves_of(unit(np.stack(batch["embedding"].to_list())))
                for tree in range(leaves.shape[1]):
                    yield batch.assign(leaf=leaves[:, tree], chunk=batch["vec_id"] % chunks)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                visits = [forest.value.search(v) for v in unit(np.stack(batch["embedding"].to_list()))]
                asked = batch.assign(leaf=visits).explode("leaf").astype({"leaf": "int64"})
                for chunk in range(chunks):
                    yield asked.assign(chunk=chunk)

    def rank(queries: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        held = held.sort_values("vec_id")
        ids, own, found = held["vec_id"].to_numpy(), unit(np.stack(held["embedding"].to_list())), []
        for begin in range(0, len(queries), 500):
            some = queries.iloc[begin : begin + 500]
            asked = some["vec_id"].to_numpy()
            scores = unit(np.stack(some["embedding"].to_list())) @ own.T
            scores[asked[:, None] == ids] = -math.inf
            # Candidates of the exact ranking: all that come near the last place, as sums may differ in the last digits.
            last = np.partition(scores, -min(neighbours, len(ids)), axis=1)[:, -min(neighbours, len(ids))]
            q, v = np.nonzero((scores >= last[:, None] - 1e-12) & (scores > -math.inf))
            found.append(pd.DataFrame({"query_id": asked[q], "vec_id": ids[v], "score": scores[q, v]}))
        return pd.concat(found)

    fields = "vec_id long, embedding array<double>, leaf long, chunk long"
    held = indexed.mapInPandas(place, fields).groupBy("leaf", "chunk")
    asked = rows.where("asks").select("vec_id", "embedding").mapInPandas(ask, fields).groupBy("leaf", "chunk")
    pairs = asked.cogroup(held).applyInPandas(rank, schema).groupBy("query_id", "vec_id").agg(F.max("score").alias("near"))
    best = Window.partitionBy("query_id").orderBy(F.desc("near"), "vec_id")
    pairs = pairs.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= 2 * neighbours)

    vectors_of = rows.select("vec_id", "embedding")
    pairs = pairs.join(vectors_of, "vec_id").join(vectors_of.selectExpr("vec_id AS query_id", "embedding AS asked"), "query_id")
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    score = dot("asked", "embedding") / (F.sqrt(dot("asked", "asked")) * F.sqrt(dot("embedding", "embedding")))
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.select("query_id", "vec_id", score.alias("score")).withColumn("rank", F.row_number().over(final))
    return ranked.where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
