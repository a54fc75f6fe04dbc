"""Exact top-k search by inner product with two cover trees.

Queries and candidates are dealt into blocks; every block of queries meets
every block of candidates in a task of its own. There both are indexed by
cover trees: a node's children are centres no closer to each other than the
distance within which they cover all of its points. For two nodes the centres'
product and the covering radii bound every product of their points. A pair of
nodes is skipped when that bound is below the worst k-th score found so far in
the query node, so nothing that belongs to a result is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Candidates and queries of one block, centres chosen in a node, and points from which a node is split.
CANDIDATE_BLOCK, QUERY_BLOCK, CENTRES, LEAF = 16_384, 1_024, 8, 256


class CoverNode:
    """Points (by row number) within ``radius`` of ``centre``, and the nodes that cover them more closely."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf: int = LEAF):
        self.rows = rows
        own = points[rows]
        self.centre = own[0]
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius, self.length = float(away.max()), float(np.linalg.norm(self.centre))
        self.children: list[CoverNode] = []
        if len(rows) <= leaf or self.radius == 0:
            return
        # The farthest point becomes the next centre, so centres lie at least a covering distance apart.
        nearest = np.zeros(len(rows), np.int64)
        for centre in range(1, CENTRES):
            far = int(away.argmax())
            if away[far] == 0:
                break
            found = np.linalg.norm(own - own[far], axis=1)
            closer = found < away
            nearest[closer], away[closer] = centre, found[closer]
        for centre in np.unique(nearest):
            self.children.append(CoverNode(points, rows[nearest == centre], leaf))


class BlockSearch:
    """Best candidates of one block for every query of another."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        order = np.argsort(ids, kind="stable")
        self.query_ids, self.queries, self.ids, self.vectors, self.k = query_ids, queries, ids[order], vectors[order], k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        self._visit(CoverNode(queries, np.arange(len(queries)), LEAF // 4), CoverNode(self.vectors, np.arange(len(ids))))

    @staticmethod
    def _bound(q: CoverNode, x: CoverNode) -> float:
        most = q.centre @ x.centre + q.radius * x.length + x.radius * q.length + q.radius * x.radius
        return most + 1e-9 * abs(most) + 1e-3  # radii are rounded

    def _visit(self, q: CoverNode, x: CoverNode) -> None:
        if self._bound(q, x) < self.scores[q.rows, -1].min():
            return
        if not q.children and not x.children:
            self._compare(q.rows, x.rows)
        elif x.children and (not q.children or x.radius >= q.radius):
            for child in sorted(x.children, key=lambda c: -self._bound(q, c)):
                self._visit(q, child)
        else:
            for child in q.children:
                self._visit(child, x)

    def _compare(self, q: np.ndarray, x: np.ndarray) -> None:
        scores = self.queries[q] @ self.vectors[x].T
        scores[self.query_ids[q][:, None] == self.ids[x][None, :]] = -np.inf
        for row, line in zip(q, scores):
            better = np.flatnonzero((line >= self.scores[row, -1]) & (line > -np.inf))
            if len(better):
                all_scores = np.concatenate([self.scores[row], line[better]])
                all_ids = np.concatenate([self.found[row], self.ids[x[better]]])
                best = np.lexsort((all_ids, -all_scores))[:self.k]
                self.scores[row], self.found[row] = all_scores[best], all_ids[best]

    def rows(self) -> pd.DataFrame:
        query, place = np.nonzero(self.scores > -np.inf)
        return pd.DataFrame({"query_id": self.query_ids[query], "vec_id": self.found[query, place],
                             "score": self.scores[query, place].astype(np.int64)})


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows with a null id, a null or empty vector, or a component that is null
    or not finite are left out. Of rows that share an id one takes part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where("vec_id is not null and size(embedding) > 0").where(finite)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
            .dropDuplicates(["vec_id"]))


def top_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, ties to the smaller id.

    Both have ``vec_id`` and ``vector``, of whole numbers whose products stay
    below 2**53. A query never finds the candidate with its own id, nor
    vectors of another length. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; all candidates, if there are fewer than ``k``.
    """
    blocks = max(1, math.ceil(candidates.count() / CANDIDATE_BLOCK))
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("width")
    left = queries.select("vec_id", "vector", size, block(query_blocks).alias("q"), every(blocks).alias("c"))
    right = candidates.select("vec_id", "vector", size, block(blocks).alias("c"), every(query_blocks).alias("q"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)
        return BlockSearch(asked["vec_id"].to_numpy(), np.stack(asked["vector"]),
                           held["vec_id"].to_numpy(), np.stack(held["vector"]), k).rows()

    keys = ["width", "q", "c"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
