"""Nearest neighbours with vantage-point trees, one per shard of vectors.

Candidates are dealt into shards by hash.  A task builds a shard's tree, in which every
node splits its vectors by distance to a vantage point, and streams the queries through
it in blocks.  A branch is skipped when the triangle inequality puts all of it beyond
the neighbours found so far.  ``relax`` multiplies that bound: above one more branches
are skipped and some neighbours may be missed; at one the search is exact, ties included.

Vectors that are null, zero, or hold null or non-finite components take no part.  Only
vectors of equal length are compared.  Rows that share a query's id are its own, and rows of
queries with one id are one query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
LEAF = 64
QUERIES_AT_ONCE = 256


def usable(vector: str) -> Column:
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(whole & F.exists(vector, lambda x: x != 0), F.lit(False))


def distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Euclidean distances in double precision, a row per query."""
    return np.sqrt(((queries[:, None, :] - points[None, :, :]) ** 2).sum(axis=2))


class VantagePointTree:
    """Vectors of one shard, split by distance to a vantage point until leaves are small."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        self.root = self._build(np.arange(len(ids)))

    def _build(self, members: np.ndarray):
        if len(members) <= LEAF:
            return members
        vantage = self.points[members[len(members) // 2]]
        away = distances(vantage[None], self.points[members])[0]
        order = np.argsort(away, kind="stable")
        half = len(order) // 2
        near, far = order[:half], order[half:]
        return (vantage, (away[near[0]], away[near[-1]], self._build(members[near])),
                (away[far[0]], away[far[-1]], self._build(members[far])))

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """(distances, ids) of the k nearest of each query, nearest first; infinite where
        there are fewer.  ``own`` holds the queries' ids, which are not their neighbours."""
        best = np.full((len(queries), k), np.inf)
        found = np.full((len(queries), k), np.iinfo(np.int64).max)

        def visit(node, active: np.ndarray) -> None:
            if isinstance(node, np.ndarray):
                ids = np.broadcast_to(self.ids[node], (len(active), len(node)))
                away = np.where(ids == own[active][:, None], np.inf, distances(queries[active], self.points[node]))
                away, ids = np.hstack([best[active], away]), np.hstack([found[active], ids])
                first = np.lexsort((ids, away), axis=1)[:, :k]
                best[active], found[active] = np.take_along_axis(away, first, 1), np.take_along_axis(ids, first, 1)
                return
            vantage, *sides = node
            away = distances(queries[active], vantage[None])[:, 0]
            inner = away <= sides[0][1]
            for first in (True, False):
                for side, (low, high, below) in enumerate(sides):
                    turn = inner == ((side == 0) == first)
                    bound = np.maximum(low - away, away - high) * relax
                    # Rounding must not cost a neighbour at equal distance.
                    going = turn & (bound <= best[active, -1] * (1 + 1e-9) + 1e-12)
                    if going.any():
                        visit(below, active[going])

        if len(self.ids):
            visit(self.root, np.arange(len(queries)))
        return best, found


def nearest(vectors: DataFrame, ident: str, vector: str, is_query: Column, k: int = 10,
            relax: float = 1.0) -> DataFrame:
    """(query_id, rank, neighbour_id, score): for every query row its ``k`` nearest rows."""
    rows = vectors.select(F.col(ident).cast("long").alias("id"), F.col(vector).alias("v"), is_query.alias("q")) \
        .where(F.col("id").isNotNull() & usable("v"))
    shards = max(1, -(-rows.count() // SHARD_VECTORS))
    to_shard = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.size("v").alias("d"),
                           F.lit(False).alias("asks"), "id", "v")
    # A query that is repeated is searched once.
    asking = rows.where("q").groupBy("id").agg(F.min("v").alias("v")).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                    F.size("v").alias("d"), F.lit(True).alias("asks"), "id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, tree, held = None, None, []
        for batch in batches:
            shard, size, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            ids = batch.column(3).to_numpy()
            change = np.flatnonzero((np.diff(shard) != 0) | (np.diff(size) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for a, b in zip(np.r_[0, change], np.r_[change, len(ids)]):
                if a == b:
                    continue
                if key != (shard[a], size[a]):
                    key, tree, held = (shard[a], size[a]), None, []
                points = batch.column(4).slice(a, b - a).flatten().to_numpy(zero_copy_only=False) \
                    .astype(np.float64).reshape(b - a, -1)
                if not asks[a]:
                    held.append((ids[a:b], points))
                    continue
                if tree is None:
                    if not held:
                        continue
                    tree = VantagePointTree(np.concatenate([h[0] for h in held]), np.concatenate([h[1] for h in held]))
                for at in range(0, b - a, QUERIES_AT_ONCE):
                    own = ids[a:b][at:at + QUERIES_AT_ONCE]
                    score, found = tree.search(own, points[at:at + QUERIES_AT_ONCE], k, relax)
                    real = np.isfinite(score)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.broadcast_to(own[:, None], real.shape)[real]), pa.array(found[real]), pa.array(score[real])],
                        names=["query_id", "neighbour_id", "score"])

    found = (to_shard.union(asking).repartition("shard", "d").sortWithinPartitions("shard", "d", "asks")
             .mapInArrow(search, "query_id long, neighbour_id long, score double"))
    order = Window.partitionBy("query_id").orderBy("score", "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "neighbour_id", "score")
