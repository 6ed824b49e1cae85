"""Nearest-vector search in shards: every shard answers every query, the best answers stay."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 16_384
# (vector ids, vectors, query ids, queries, k) -> (query positions, vector positions, scores)
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(table: DataFrame, usable: Column | None = None) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles; rows without an id or a full finite vector are left out.

    A repeated id stands for one vector, the smallest of its own.
    """
    vectors = table.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    if usable is not None:
        vectors = vectors.where(usable)
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def search_shards(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score_type: str,
                  rows: int, query_rows: int) -> DataFrame:
    """Each query's ``k`` best vectors other than itself: ``query_id, rank, vec_id, score``.

    ``rows`` and ``query_rows`` are the sizes of both tables.  Vectors are dealt into shards of
    bounded size and queries into blocks of bounded size.  Of equal vectors only the ``k + 1``
    with the smallest ids can be among the best, so the others are left out before.  Vectors are
    compared with those of their own length only.
    """
    shards, blocks = max(1, -(-rows // SHARD_ROWS)), max(1, -(-query_rows // QUERY_ROWS))
    copies = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    candidates = (vectors.withColumn("_copy", copies).where(F.col("_copy") <= k + 1)
                  .select("vec_id", "embedding", F.size("embedding").alias("_size"), F.pmod(F.hash("vec_id"), F.lit(shards)).alias("_shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block")))
    asked = queries.select("vec_id", "embedding", F.size("embedding").alias("_size"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_shard"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("_block"))
    numbers = pa.int64() if score_type == "bigint" else pa.float64()

    def matrix(column: pa.ChunkedArray) -> np.ndarray:
        column = column.combine_chunks()
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    def answer(left: pa.Table, right: pa.Table) -> pa.Table:
        found = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], numbers)}
        if left.num_rows and right.num_rows:
            left, right = left.sort_by("vec_id"), right.sort_by("vec_id")
            ids, query_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            q, v, score = search(ids, matrix(left["embedding"]), query_ids, matrix(right["embedding"]), k)
            found = {"query_id": pa.array(query_ids[q]), "vec_id": pa.array(ids[v]), "score": pa.array(score, numbers)}
        return pa.table(found)

    found = (candidates.groupBy("_size", "_shard", "_block").cogroup(asked.groupBy("_size", "_shard", "_block"))
             .applyInArrow(answer, f"query_id bigint, vec_id bigint, score {score_type}"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
