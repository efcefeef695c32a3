"""Vectors as packed matrix blocks, the form in which searches move them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SCHEMA = "part int, ids binary, matrix binary"


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector (doubles) of every row whose id and vector are set, without null or non-finite components."""
    x = F.col(vector_col).cast("array<double>")
    fine = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    return vectors.select(F.col(id_col).cast("long").alias("id"), x.alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & fine)


def dimensions(rows: DataFrame) -> int:
    """The longest vector's length; shorter ones count as padded with zeros."""
    return rows.agg(F.max(F.size("vector"))).first()[0] or 0


def to_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """A row of doubles for each vector, padded with zeros to ``width``."""
    flat, ends = vectors.flatten().to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()
    lengths = np.diff(ends)
    if (lengths == width).all():
        return flat.reshape(len(lengths), width).astype(np.float64)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def packed(rows: DataFrame, width: int, parts: int, block_rows: int) -> DataFrame:
    """Deal the rows to ``parts`` by a hash of their id and pack them into matrices of ``block_rows`` at most."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, ids = batch.column("part").to_numpy(), batch.column("id").to_numpy()
            matrix = to_matrix(batch.column("vector"), width)
            for p in np.unique(part):
                rows_ = np.flatnonzero(part == p)
                for at in range(0, len(rows_), block_rows):
                    some = rows_[at:at + block_rows]
                    yield pa.record_batch([pa.array([p], pa.int32()), pa.array([ids[some].tobytes()], pa.binary()),
                                           pa.array([matrix[some].tobytes()], pa.binary())], names=["part", "ids", "matrix"])

    dealt = rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
    return dealt.select("part", "id", "vector").mapInArrow(pack, BLOCK_SCHEMA)


def unpacked(blocks, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of all given blocks."""
    ids = [np.frombuffer(b, np.int64) for b in blocks["ids"]]
    matrices = [np.frombuffer(b, np.float64).reshape(-1, width) for b in blocks["matrix"]]
    return (np.concatenate(ids), np.concatenate(matrices)) if ids else (np.empty(0, np.int64), np.empty((0, width)))


def merged_top(found: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score: each query's best over what every part found."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def grid(queries: DataFrame, vectors: DataFrame, query_parts: int, vector_parts: int):
    """Both sides' blocks keyed by every pair of parts, so that a task holds one part of either."""
    cell = lambda blocks, others, own, other: blocks.withColumnRenamed("part", own).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
    return (cell(queries, vector_parts, "q", "v").groupBy("q", "v"),
            cell(vectors, query_parts, "v", "q").groupBy("q", "v"))
