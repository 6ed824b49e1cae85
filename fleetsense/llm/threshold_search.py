"""Exact best inner products with Fagin's threshold algorithm.

Each shard keeps one list per dimension, sorted by that component.  A query reads all lists from
the end that suits the sign of its own component, scores every vector it meets, and stops when
the score that a vector at the reached depth could have at most falls below its kth result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from fleetsense.llm.vector_shards import search_shards, usable_vectors

SCALE = 256
FIRST_DEPTH = 16


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(256 * x)`` of every component, kept within 64 bits."""
    return np.floor(SCALE * vectors).clip(-2.0 ** 62, 2.0 ** 62).astype(np.int64)


def best_products(vectors: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and scores of the ``k`` rows with the highest product, ties to the smaller position.

    ``lists`` holds, per dimension, the rows in ascending order of that component.
    """
    n = len(vectors)
    used = np.flatnonzero(query)
    best, scores = np.arange(0), np.zeros(0, np.int64)
    if not len(used):
        best = np.arange(min(n, k + 1))
        best = best[best != own][:k]
        return best, np.zeros(len(best), np.int64)
    met = np.zeros(n, bool)
    if own >= 0:
        met[own] = True
    falling = query[used] > 0
    done, depth = 0, FIRST_DEPTH
    while done < n:
        depth = min(depth, n)
        steps = np.arange(done, depth)[:, None]
        places = np.where(falling, n - 1 - steps, steps)
        reached = lists[places, used]
        fresh = np.zeros(n, bool)
        fresh[reached.ravel()] = True
        fresh = np.flatnonzero(fresh & ~met)
        met[fresh] = True
        best = np.concatenate([best, fresh])
        scores = np.concatenate([scores, vectors[fresh] @ query])
        order = np.lexsort((best, -scores))[:k]
        best, scores = best[order], scores[order]
        # Nothing unread can score more than the components at this depth allow.
        if len(best) == k and (vectors[reached[-1], used] * query[used]).sum() < scores[-1]:
            break
        done, depth = depth, 2 * depth
    return best, scores


def _search(ids, vectors, query_ids, queries, k):
    vectors, queries = to_integers(vectors), to_integers(queries)
    lists = np.argsort(vectors, axis=0, kind="stable")
    at = np.searchsorted(ids, query_ids).clip(max=len(ids) - 1)
    own = np.where(ids[at] == query_ids, at, -1)
    found = [best_products(vectors, lists, query, int(o), k) for query, o in zip(queries, own)]
    q = np.repeat(np.arange(len(queries)), [len(rows) for rows, _ in found])
    return q, np.concatenate([rows for rows, _ in found]), np.concatenate([scores for _, scores in found])


def best_inner_products(embeddings: DataFrame, queries: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Each query's ``k`` highest integer inner products: ``query_id, rank, vec_id, score``.

    Components count as ``floor(256 * x)``.  Both tables have ``vec_id`` and ``embedding``; ``queries``
    defaults to the rows whose id is divisible by 50.  A vector with a query's id is no result of that
    query; ties go to the smaller id.  Null vectors and those with null or non-finite components take
    no part, a repeated id counts once, and a query without any candidate has no rows.  Other columns
    are ignored.
    """
    vectors = usable_vectors(embeddings)
    asked = usable_vectors(queries) if queries is not None else vectors.where("vec_id % 50 = 0")
    rows = embeddings.count()
    return search_shards(vectors, asked, k, _search, "bigint", rows, queries.count() if queries is not None else rows // 50)
