"""Exact search for the vectors with the largest inner products.

Vectors are dealt into shards, each with a ball tree.  A query visits a tree's
nodes in the order of the largest inner product that their ball allows and
stops when no node can beat its current k-th score.  Each query first searches
one shard; the k-th score found there lets it skip most nodes of all others.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

SHARD_VECTORS = 4096
BLOCK_QUERIES = 1024
LEAF_VECTORS = 48
RESULT = "query_id long, vec_id long, score long"


class BallTree:
    """Balls around halves of halves of the vectors, split along the widest axis."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows: list[np.ndarray] = []
        self.children: list[tuple[int, int] | None] = []
        centres, radii = [], []
        waiting = [(np.arange(len(vectors)), -1)]
        while waiting:
            rows, parent = waiting.pop()
            node = len(self.rows)
            own = vectors[rows]
            centres.append(own.mean(0))
            radii.append(math.sqrt(((own - centres[-1]) ** 2).sum(1).max()))
            self.rows.append(rows)
            self.children.append(None)
            if parent >= 0:
                self.children[parent] = (*(self.children[parent] or ()), node)
            if len(rows) > LEAF_VECTORS and radii[-1] > 0:
                half = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], len(rows) // 2)
                waiting += [(rows[half[: len(rows) // 2]], node), (rows[half[len(rows) // 2 :]], node)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product in the ball exceeds."""
        lengths = np.sqrt((queries**2).sum(1))
        # The margin covers rounding; true scores are whole numbers.
        return queries @ self.centres.T + lengths[:, None] * self.radii * (1 + 1e-9) + 1e-3

    def search(self, query: np.ndarray, bounds: np.ndarray, ids: np.ndarray, own: int, k: int, least: float) -> list[tuple[int, int]]:
        """The k best (score, id) with a score of at least ``least``; equal scores prefer small ids."""
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], 0)]
        while heap and -heap[0][0] >= least:
            _, node = heapq.heappop(heap)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(heap, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.vectors[rows] @ query
            near = scores >= least
            best += [(int(s), int(i)) for s, i in zip(scores[near], ids[rows[near]]) if i != own]
            if len(best) >= k:
                best = sorted(best, key=lambda b: (-b[0], b[1]))[:k]
                least = max(least, best[-1][0])
        return sorted(best, key=lambda b: (-b[0], b[1]))[:k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The k best vectors of each query's ``part`` among the vectors of that part."""

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            points = np.stack(left["vector"]).astype(float)
            asked = np.stack(right["asked"]).astype(float)
            tree, ids = BallTree(points), left["vec_id"].to_numpy()
            for i, (query_id, least) in enumerate(zip(right["query_id"], right["least"])):
                bounds = tree.bounds(asked[i : i + 1])[0]
                out += [(query_id, other, score) for score, other in tree.search(asked[i], bounds, ids, query_id, k, least)]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["shard", "block"]
    return vectors.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(search, RESULT)


def top_products(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """Per query and rank from 1: query_id, rank, vec_id, score.

    ``vectors`` has (vec_id, vector) with ``vector`` an array of whole numbers,
    all of one length; rows for which ``is_query`` holds are searched for among
    all rows with another vec_id.  Exact repeats count once, rows with a null
    take no part, and a query with fewer than k partners returns them all.
    """
    checkpoint_root(vectors.sparkSession)
    own = vectors.select("vec_id", "vector").dropna().distinct()
    total, asked = own.agg(F.count("*"), F.count(F.when(is_query, 1))).first()
    shards, blocks = 1 + total // SHARD_VECTORS, 1 + asked // BLOCK_QUERIES
    own = own.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    # Without new names, Spark could not tell the two uses of one table apart.
    queries = own.filter(is_query).toDF("query_id", "asked", "shard").withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(blocks)))
    dealt = own.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))

    first = nearest(dealt, queries.withColumn("least", F.lit(-math.inf)), k).checkpoint()
    known = first.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("score"))
    every = F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")
    others = (
        queries.join(known, "query_id", "left")
        .withColumn("least", F.coalesce(F.col("score").cast("double"), F.lit(-math.inf)))
        .withColumn("shard", F.explode(F.array_remove(every, F.col("shard"))))
        .select("query_id", "asked", "shard", "block", "least")
    )
    found = first.unionByName(nearest(dealt, others, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 5 best partners of every fiftieth embedding by inner product of 1/256 steps."""
    given = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = given.filter(finite & (F.size("embedding") > 0)).select("vec_id", steps.alias("vector"))
    return top_products(vectors, F.col("vec_id") % 50 == 0, 5)
