"""Exact top-k search by inner product, over integer vectors.

Vectors are visited in order of descending length, so a query can stop as soon as
its own length times the next vector's cannot reach its k-th best score.  Before
that, both are rotated by the singular vectors of the collection, which moves most
of a product into the first few components: the partial sum over those, plus the
product of the two remainders' lengths (the Cauchy-Schwarz inequality), bounds the
score.  Only products that may still count are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table
from clickpath.llm.vectors import dimensions, grid, merged_top, packed, to_matrix, unpacked, usable

PART_VECTORS = 16_384
PART_QUERIES = 4_096
STEP = 1_024


def rotation(rows: DataFrame, width: int) -> np.ndarray:
    """The collection's right singular vectors, strongest first, from the sum of its outer products."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = to_matrix(batch.column("vector"), width)
            total += x.T @ x
        yield pa.record_batch([pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))],
                              names=["row", "sums"])

    parts = rows.select("vector").mapInArrow(moments, "row int, sums array<double>")
    summed = parts.select("row", F.posexplode("sums").alias("col", "x")).groupBy("row", "col").agg(F.sum("x").alias("x")).toArrow()
    matrix = np.zeros((width, width))
    matrix[summed["row"].to_numpy(), summed["col"].to_numpy()] = summed["x"].to_numpy()
    return np.linalg.eigh(matrix)[1][:, ::-1]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, turn: np.ndarray, k: int):
    """Row, vector id and score of each query's k best; ties go to the smaller id, and its own id is left out."""
    head = max(1, turn.shape[0] // 2)
    order = np.lexsort((ids, -np.linalg.norm(vectors, axis=1)))
    vectors, ids = vectors[order], ids[order]
    turned_q, turned_v = queries @ turn, vectors @ turn
    lengths_q, lengths_v = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    rest_q, rest_v = np.linalg.norm(turned_q[:, head:], axis=1), np.linalg.norm(turned_v[:, head:], axis=1)
    best = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]  # query row, id, score
    worst = np.full(len(queries), -np.inf)
    slack = 1e-6 * (1 + lengths_q)  # rounding of the rotated sums, far below the scores' unit of 1
    for at in range(0, len(vectors), STEP):
        block = slice(at, at + STEP)
        alive = np.flatnonzero(lengths_q * lengths_v[at] + slack * lengths_v[at] >= worst)
        if not len(alive):
            break
        bound = turned_q[alive, :head] @ turned_v[block, :head].T + np.outer(rest_q[alive], rest_v[block])
        may = bound + np.outer(slack[alive], 1 + lengths_v[block]) >= worst[alive, None]
        may &= query_ids[alive, None] != ids[block]
        if may.mean() > 0.05:
            scores = queries[alive] @ vectors[block].T
            row, col = np.nonzero(may & (scores >= worst[alive, None]))
            score = scores[row, col]
        else:
            row, col = np.nonzero(may)
            score = np.einsum("ij,ij->i", queries[alive[row]], vectors[at + col])
        found = [np.concatenate(x) for x in zip(best, (alive[row], ids[at + col], score))]
        order = np.lexsort((found[1], -found[2], found[0]))
        found = [x[order] for x in found]
        place = np.arange(len(order)) - np.searchsorted(found[0], found[0])
        best = [x[place < k] for x in found]
        last = place == k - 1
        worst[found[0][last]] = found[2][last]
    return best


def exact_top_k(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of every query's k largest inner products.

    ``is_query`` is a condition on ``id``.  Components must be whole numbers whose
    products stay below 2**53, where doubles are exact.  Defined cases: rows with a
    null id or vector, or a null or non-finite component, take no part; shorter
    vectors are padded with zeros; rows that repeat an id are candidates of their own
    but never of that id's queries; a query finds fewer than k if there are no more.
    """
    rows = usable(vectors, id_col, vector_col)
    width, n, n_queries = dimensions(rows), rows.count(), rows.where(is_query).count()
    query_parts, vector_parts = -(-n_queries // PART_QUERIES) or 1, -(-n // PART_VECTORS) or 1
    turn = rotation(rows, width) if width else np.empty((0, 0))

    def scan(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        (query_ids, queries), (ids, matrix) = unpacked(q, width), unpacked(v, width)
        row, found, score = search(queries, query_ids, matrix, ids, turn, k) if len(ids) and len(query_ids) else ([], [], [])
        return pd.DataFrame({"query_id": query_ids[row] if len(row) else [], "vec_id": found, "score": score})

    left, right = grid(packed(rows.where(is_query), width, query_parts, PART_QUERIES),
                       packed(rows, width, vector_parts, STEP), query_parts, vector_parts)
    found = left.cogroup(right).applyInPandas(scan, "query_id long, vec_id long, score double")
    return merged_top(found, k)


def exact_search_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners of every twentieth embedding, by inner product of components in 64ths."""
    whole = F.transform(F.col("embedding"), lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = usable(read_table(spark, base, "embeddings"), "vec_id", "embedding").select(
        F.col("id").alias("vec_id"), F.col("vector").alias("embedding"))
    return exact_top_k(finite.withColumn("embedding", whole), F.col("id") % 20 == 0).withColumn("score", F.col("score").cast("long"))
