"""Exact nearest neighbours by inner product, found with products of int8 tiles.

Queries and candidates are dealt into tiles of bounded size, and every pair of
tiles is multiplied by one task.  Vectors are first rounded to int8 with a
scale each; the length of the rounding error bounds how far a product of
rounded vectors can be from the true one.  Pairs whose best case lies below
the k-th best worst case of their query are dropped; the few survivors are
recomputed from the original vectors in double precision, a heap keeps the
best k of each query and tile, and the tiles' lists are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE = 1024
CANDIDATE_TILE = 16384
# Queries of a tile that are multiplied at once; bounds the size of the product.
STRIP = 64


def usable_vector(vector: Column) -> Column:
    """Whether a vector has only finite components and is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array([c.flatten() for c in column.chunks], column.type.value_type).to_numpy()
    return flat.astype(np.float64).reshape(len(column), -1)


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 components, their scale, and the lengths of the rounded vector and of its error."""
    scale = np.abs(x).max(1, keepdims=True) / 127
    small = np.rint(x / scale).astype(np.int8)
    near = small * scale
    return small, scale[:, 0], np.linalg.norm(near, axis=1), np.linalg.norm(x - near, axis=1)


def best_in_tile(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    """``(query id, id, inner product)`` of the k best candidates of each query other than itself."""
    small, scale, length, error = _rounded(vectors)
    small_q, scale_q, length_q, error_q = _rounded(queries)
    # Sums of int8 products are whole numbers that single precision holds exactly up to 2^24, about 1,000 components.
    exact = np.float32 if vectors.shape[1] <= 1000 else np.float64
    columns = small.T.astype(exact)
    found = []
    for a in range(0, len(queries), STRIP):
        strip = slice(a, a + STRIP)
        near = (small_q[strip].astype(exact) @ columns) * scale_q[strip, None] * scale
        slack = (length_q[strip, None] + error_q[strip, None]) * error + error_q[strip, None] * length
        slack = slack * (1 + 1e-6) + 1e-6 * np.abs(near)
        least = np.where(query_ids[strip, None] == ids, -np.inf, near - slack)
        kth = np.partition(least, -k, axis=1)[:, -k] if least.shape[1] > k else np.full(len(least), -np.inf)
        row, at = np.nonzero((near + slack >= kth[:, None]) & (query_ids[strip, None] != ids))
        bounds = np.searchsorted(row, np.arange(len(least) + 1))
        for i, (first, last) in enumerate(zip(bounds, bounds[1:])):
            own = at[first:last]
            scores = vectors[own] @ queries[a + i]
            best = heapq.nsmallest(k, zip((-scores).tolist(), ids[own].tolist()))
            found += [(int(query_ids[a + i]), other, -score) for score, other in best]
    return found


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The k nearest rows of every query row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    Nearness is the inner product; ties go to the smaller id.  A row is never
    its own neighbour.  Rows without an id, and vectors that are NULL, zero or
    hold NULL or non-finite components, take no part; vectors are compared
    only with others of their dimension.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & usable_vector(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.size(vector_col).alias("dim"),
        is_query.alias("is_query"),
    )
    rows, asked = usable.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    query_tiles, tiles = -(-asked // QUERY_TILE) or 1, -(-rows // CANDIDATE_TILE) or 1

    def tile(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = usable.where("is_query").select("id", "vector", "dim", tile(query_tiles).alias("q"), every(tiles).alias("c"))
    others = usable.select("id", "vector", "dim", tile(tiles).alias("c"), every(query_tiles).alias("q"))

    def multiply(asking: pa.Table, among: pa.Table) -> pa.Table:
        found = []
        if len(asking) and len(among):
            found = best_in_tile(
                asking["id"].to_numpy(), _matrix(asking["vector"]), among["id"].to_numpy(), _matrix(among["vector"]), k
            )
        names = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table([pa.array([f[i] for f in found], t) for i, t in enumerate(names.values())], list(names))

    best = queries.groupBy("q", "c", "dim").cogroup(others.groupBy("q", "c", "dim")).applyInArrow(
        multiply, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
