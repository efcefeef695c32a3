"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected onto random lines, and each line's values are sorted.  A
query opens a window around its own value on every line; a near vector lies in most
windows, a far one in fewer.  Vectors that collide often enough are verified with
their true score.  The windows of all lines widen together (virtual rehashing) until
the k-th best verified vector lies within the radius that the windows stand for, at
which point each nearer one had the stated chance to be verified.
"""

from __future__ import annotations

from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table
from clickpath.llm.vectors import dimensions, grid, merged_top, packed, unpacked, usable

PART_VECTORS = 16_384
PART_QUERIES = 4_096
LINES = 32
#: Half a window's width, in standard deviations of the projected difference at the radius.
REACH = 2.0
#: How many standard deviations below its mean a neighbour's number of collisions may fall.
TOLERANCE = 2.0
#: The first radius as a share of the longest vector's length, and by what it grows.
FIRST_RADIUS = 0.2
GROWTH = 2.4


class CollisionIndex:
    """Sorted projections of one part of the collection.

    Inner products are turned into distances by one more component, which brings
    every vector to the length of the longest (``reach``).
    """

    def __init__(self, vectors: np.ndarray, reach: float, seed: int = 11):
        lines = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, LINES))
        extra = np.sqrt(np.maximum(reach ** 2 - (vectors ** 2).sum(axis=1), 0))
        values = np.column_stack([vectors, extra]) @ lines
        self.lines, self.reach, self.vectors = lines[:-1], reach, vectors
        self.order = np.argsort(values, axis=0).T.copy()
        self.values = np.take_along_axis(values, self.order.T, axis=0).T.copy()

    def windows(self, centres: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query and line, where its window begins and ends in the sorted values."""
        low = np.stack([np.searchsorted(v, c - half) for v, c in zip(self.values, centres.T)], axis=1)
        return low, np.stack([np.searchsorted(v, c + half, "right") for v, c in zip(self.values, centres.T)], axis=1)

    def collisions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """In how many windows each vector lies; wide windows are counted by what lies outside."""
        n, ends = len(self.vectors), list(zip(self.order, low.tolist(), high.tolist()))
        if (high - low).sum() <= LINES * n // 2:
            return np.bincount(np.concatenate([o[a:b] for o, a, b in ends]), minlength=n)
        return LINES - np.bincount(np.concatenate([x for o, a, b in ends for x in (o[:a], o[b:])]), minlength=n)

    def search(self, queries: np.ndarray, skip: list[np.ndarray], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query, positions and inner products of the k nearest vectors found, ``skip`` apart."""
        lengths = np.linalg.norm(queries, axis=1)
        centres = queries / lengths[:, None] * self.reach @ self.lines  # products keep their order at any length
        chance = erf(REACH / sqrt(2))
        least = LINES * chance - TOLERANCE * sqrt(LINES * chance * (1 - chance))
        found = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        radius, widest = np.full(len(queries), FIRST_RADIUS * self.reach), 2 * self.reach
        active = np.arange(len(queries))
        while len(active):
            low, high = self.windows(centres[active], REACH * radius[active])
            again = []
            for i, a, b in zip(active.tolist(), low, high):
                all_in = radius[i] >= widest  # nothing lies beyond: verify all that is left
                enough = np.ones(len(self.vectors), bool) if all_in else self.collisions(a, b) >= least
                enough[skip[i]] = False
                hit = np.flatnonzero(enough)
                scores = self.vectors[hit] @ queries[i]
                if len(hit) > k:
                    kth = np.partition(scores, len(hit) - k)[len(hit) - k]
                    hit, scores = hit[scores >= kth], scores[scores >= kth]
                found[i] = hit, scores
                distance = widest if len(hit) < k else sqrt(
                    max(0.0, 2 * self.reach ** 2 - 2 * scores.min() * self.reach / lengths[i]))
                if not all_in and distance > radius[i] * (1 + 1e-9):
                    radius[i] = min(distance, radius[i] * GROWTH)
                    again.append(i)
            active = np.array(again, np.int64)
        return found


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score (inner product) of the k nearest found for every query.

    ``is_query`` is a condition on ``id``.  Every vector is indexed.  Defined
    cases: rows with a null id or vector, a null or non-finite component, or only
    zeros take no part; shorter vectors are padded with zeros; ties go to the
    smaller id; a query finds fewer than k only if there are no more vectors.
    """
    rows = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    width, n, n_queries = dimensions(rows), rows.count(), rows.where(is_query).count()
    query_parts, vector_parts = -(-n_queries // PART_QUERIES) or 1, -(-n // PART_VECTORS) or 1
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    reach = sqrt(rows.agg(F.max(square)).first()[0] or 0.0)

    def scan(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        (query_ids, queries), (ids, matrix) = unpacked(q, width), unpacked(v, width)
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(ids) and len(query_ids):
            order = np.argsort(ids, kind="stable")
            ids, matrix = ids[order], matrix[order]
            index = CollisionIndex(matrix, reach)
            own = [np.arange(a, b) for a, b in zip(np.searchsorted(ids, query_ids), np.searchsorted(ids, query_ids, "right"))]
            for query_id, (found, scores) in zip(query_ids, index.search(queries, own, k)):
                best = np.lexsort((ids[found], -scores))[:k]
                out["query_id"].append(np.full(len(best), query_id))
                out["vec_id"].append(ids[found[best]])
                out["score"].append(scores[best])
        return pd.DataFrame({c: np.concatenate(x) if x else [] for c, x in out.items()})

    left, right = grid(packed(rows.where(is_query), width, query_parts, PART_QUERIES),
                       packed(rows, width, vector_parts, 1024), query_parts, vector_parts)
    found = left.cogroup(right).applyInPandas(scan, "query_id long, vec_id long, score double")
    return merged_top(found, k)


def nearest_job(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    return nearest_vectors(read_table(spark, base, "embeddings"), F.col("id") % 20 == 0)
