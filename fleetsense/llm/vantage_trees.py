"""Approximate nearest neighbours by cosine with vantage-point trees.

On unit vectors the straight-line distance orders pairs as the cosine does and obeys the
triangle inequality.  A tree splits its vectors at the median distance from a vantage point.  A
query skips a side when the inequality shows that nothing there is nearer than its kth result so
far.  ``relaxation`` scales that distance in the test: 1 keeps the search exact, less skips more.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.llm.vector_shards import search_shards, usable_vectors

LEAF_ROWS = 64


class VantageTree:
    """A tree over unit vectors that answers many queries at once."""

    def __init__(self, unit: np.ndarray) -> None:
        self.unit = unit
        self.root = self._build(np.arange(len(unit)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= LEAF_ROWS:
            return rows
        # The row farthest from the first one spreads the others well.
        first = self._distance(self.unit[rows], self.unit[rows[:1]])[:, 0]
        vantage = rows[int(np.argmax(first))]
        away = self._distance(self.unit[rows], self.unit[vantage:vantage + 1])[:, 0]
        middle = float(np.median(away))
        inner = away < middle
        if not inner.any():
            inner = np.arange(len(rows)) < len(rows) // 2
        return vantage, float(away[inner].max()), float(away[~inner].min()), self._build(rows[inner]), self._build(rows[~inner])

    @staticmethod
    def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, relaxation: float) -> np.ndarray:
        """Positions of each query's ``k`` nearest rows, -1 where there are fewer.

        ``own`` is the position of each query's own row, or -1.
        """
        self.queries, self.own, self.k, self.relaxation = queries, own, k, relaxation
        self.distance = np.full((len(queries), k), np.inf)
        self.found = np.full((len(queries), k), -1)
        self._visit(self.root, np.arange(len(queries)))
        return self.found

    def _visit(self, node, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if isinstance(node, np.ndarray):
            away = self._distance(self.queries[asking], self.unit[node])
            away[self.own[asking, None] == node[None, :]] = np.inf
            away = np.concatenate([self.distance[asking], away], axis=1)
            rows = np.concatenate([self.found[asking], np.broadcast_to(node, (len(asking), len(node)))], axis=1)
            # Equal vectors may differ in the last digits here; their order is by position.
            order = np.lexsort((rows, np.round(away, 9)), axis=1)[:, :self.k]
            self.distance[asking] = np.take_along_axis(away, order, 1)
            kept = np.take_along_axis(rows, order, 1)
            kept[np.isinf(self.distance[asking])] = -1
            self.found[asking] = kept
            return
        vantage, inner_edge, outer_edge, inner, outer = node
        away = self._distance(self.queries[asking], self.unit[vantage:vantage + 1])[:, 0]
        inside = away - inner_edge < outer_edge - away
        for first, second, edge_first, group in ((inner, outer, False, inside), (outer, inner, True, ~inside)):
            asked = asking[group]
            self._visit(first, asked)
            # Least distance from the query to anything on the other side.
            gap = away[group] - inner_edge if edge_first else outer_edge - away[group]
            self._visit(second, asked[gap <= self.relaxation * self.distance[asked, -1] + 1e-9])


def _search(relaxation: float):
    def search(ids, vectors, query_ids, queries, k):
        length, query_length = (np.sqrt((x * x).sum(axis=1)) for x in (vectors, queries))
        at = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
        own = np.where(ids[at] == query_ids, at, -1)
        tree = VantageTree(vectors / length[:, None])
        found = tree.search(queries / query_length[:, None], own, k, relaxation)
        q, column = np.nonzero(found >= 0)
        v = found[q, column]
        return q, v, (queries[q] * vectors[v]).sum(axis=1) / (query_length[q] * length[v])
    return search


def nearest_by_cosine(embeddings: DataFrame, queries: DataFrame | None = None, k: int = 5, relaxation: float = 0.8) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``embedding``; ``queries`` defaults to the rows whose id is
    divisible by 50.  A vector with a query's id is no result of that query; ties go to the smaller
    id.  Null and zero vectors and those with null or non-finite components take no part, a repeated id counts once, and
    a query without any candidate has no rows.  Other columns are ignored.
    """
    not_zero = F.exists("embedding", lambda x: x != 0)
    vectors = usable_vectors(embeddings, not_zero)
    asked = usable_vectors(queries, not_zero) if queries is not None else vectors.where("vec_id % 50 = 0")
    rows = embeddings.count()
    return search_shards(vectors, asked, k, _search(relaxation), "double", rows, queries.count() if queries is not None else rows // 50)
