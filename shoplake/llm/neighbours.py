"""Nearest vectors by inner product: stable projections, a kd-tree and a chi-square stopping test.

Candidates and queries are dealt into blocks; Spark brings every query block together with every
candidate block.  In a block the largest inner product becomes the smallest distance by one extra
coordinate.  Gaussian projections keep distances in a chi-square distribution, so candidates are
checked in order of projected distance until a nearer one is improbable.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Projected dimensions (even), distinct vectors in a leaf, and the accepted chance of a nearer one.
PROJECTED, LEAF, MISS = 8, 64, 0.02
CANDIDATES, QUERIES = 16384, 2048


def chi_square_quantile(probability: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below."""
    def below(x: float) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))

    low, high = 0.0, 1.0
    while below(high) < probability:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < probability else (low, middle)
    return high


class ProjectedTree:
    """A kd-tree over the projections of one block of vectors; equal vectors share a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        self.ids, self.vectors = ids[order], vectors[order].astype(np.float64)
        new = np.r_[True, (self.vectors[1:] != self.vectors[:-1]).any(axis=1)]
        self._first = np.r_[np.flatnonzero(new), len(ids)]
        distinct = self.vectors[self._first[:-1]]
        squares = (distinct**2).sum(axis=1)
        self.bound = squares.max()
        lifted = np.column_stack([distinct, np.sqrt(self.bound - squares)])
        self._axes = np.random.default_rng(7).standard_normal((lifted.shape[1], PROJECTED))
        points = lifted @ self._axes
        leaves, stack = [], [np.arange(len(points))]
        while stack:
            part = stack.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            axis = np.ptp(points[part], axis=0).argmax()
            part = part[np.argpartition(points[part, axis], len(part) // 2)]
            stack += [part[:len(part) // 2], part[len(part) // 2:]]
        self._low = np.array([points[p].min(axis=0) for p in leaves])
        self._high = np.array([points[p].max(axis=0) for p in leaves])
        self._rows = [np.concatenate([np.arange(self._first[i], self._first[i + 1]) for i in p]) for p in leaves]

    def nearest(self, own: int, query: np.ndarray, k: int, limit: float) -> tuple[np.ndarray, np.ndarray]:
        """(ids, inner products) of up to k vectors, nearest first, ties by id, without id `own`."""
        place = query @ self._axes[:-1]
        gaps = np.maximum(np.maximum(self._low - place, place - self._high), 0)
        away = (gaps**2).sum(axis=1)
        order, square = np.argsort(away), float(query @ query)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        step = 4
        for at in range(0, len(order), step):
            if len(rows) == k and away[order[at]] > limit * max(self.bound + square - 2 * scores[-1], 0):
                break
            more = np.concatenate([self._rows[i] for i in order[at:at + step]])
            more = more[self.ids[more] != own]
            rough = self.vectors[more] @ query
            if len(rows) == k:
                more = more[rough >= scores[-1] - 1e-9 * max(1.0, abs(scores[-1]))]
            elif len(more) > k:
                more = more[rough >= np.partition(rough, -k)[-k] - 1e-9 * max(1.0, np.abs(rough).max())]
            exact = (self.vectors[more] * query).sum(axis=1)  # the same sum for equal vectors
            rows, scores = np.r_[rows, more], np.r_[scores, exact]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
        return self.ids[rows], scores


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k vectors with the largest inner product.

    Both inputs have vec_id and embedding.  Rows take no part if the id is null or the vector is
    null, empty, zero or holds a null or a non-finite component; vectors of another dimension are no
    candidates.  A query meets all rows but those with its own id.  Identical rows count once.
    """
    limit = chi_square_quantile(1 - MISS, PROJECTED)

    def usable(frame: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        sound = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
        return frame.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
            F.col("vec_id").isNotNull() & sound & F.exists(value, lambda x: x != 0)).dropDuplicates()

    vectors, queries = usable(vectors), usable(queries)
    blocks = -(-max(vectors.count(), 1) // CANDIDATES)
    query_blocks = -(-max(queries.count(), 1) // QUERIES)
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("embedding").alias("size")
    left = queries.select("*", size, deal(query_blocks, 1).alias("q")).withColumn("c", every(blocks))
    right = vectors.select("*", size, deal(blocks, 2).alias("c")).withColumn("q", every(query_blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["embedding"].combine_chunks()
        return table["vec_id"].to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)

    names = ["query_id", "query", "vec_id", "score"]

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            tree = ProjectedTree(*matrix(held))
            for own, query in zip(*matrix(asked)):
                ids, scores = tree.nearest(own, query.astype(np.float64), k, limit)
                found.append((np.full(len(ids), own), np.full(len(ids), zlib.crc32(query.tobytes())), ids, scores))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.float64()))], names)

    key = ["size", "q", "c"]
    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(
        search, "query_id long, query long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
