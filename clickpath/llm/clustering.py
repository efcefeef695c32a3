"""Cluster vectors around centroids, exactly, in whole numbers.

Components are floored to whole multiples of a step, so sums, means and distances
have no rounding and every run gives the same clusters.  To find the nearest
centroid, vectors and centroids go through a Walsh-Hadamard transform, whose rows
of plus and minus ones keep whole numbers whole and multiply every squared
distance by the width.  The squared differences of the first, coarse coefficients
already hold most of a distance.  A centroid is given up as soon as its sum so far
is beyond the full distance to another one; what is left is summed to the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpath.llm.frames import read_table, slices, stored
from clickpath.llm.vectors import to_matrix, usable

#: Whole numbers beyond this would take squared distances in the transform out of 64 bits.
LARGEST = 2**23


def walsh_hadamard(width: int) -> np.ndarray:
    """The transform's matrix for a power of two, its rows ordered from few to many changes of sign."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < width:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((rows[:, 1:] != rows[:, :-1]).sum(axis=1))]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of transformed points, the nearest transformed centroid (ties: the first) and its squared distance there."""
    width, known = points.shape[1], min(4, points.shape[1])
    so_far = np.square(points[:, None, :known] - centroids[None, :, :known]).sum(axis=2)
    reach = np.square(points - centroids[so_far.argmin(axis=1)]).sum(axis=1)
    open_ = so_far <= reach[:, None]
    while known < width:
        row, col = np.nonzero(open_)
        some = slice(known, 4 * known)
        so_far[row, col] += np.square(points[row, some] - centroids[col, some]).sum(axis=1)
        open_[row, col] = so_far[row, col] <= reach[row]
        known *= 4
    so_far[~open_] = np.iinfo(np.int64).max
    nearest = so_far.argmin(axis=1)
    return nearest, so_far[np.arange(len(points)), nearest]


def _coefficients(rows: DataFrame, step: float, width: int) -> DataFrame:
    """id and transformed whole-number vector."""
    turn = walsh_hadamard(width)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(to_matrix(batch.column("vector"), width) / step)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"vector components must stay within {LARGEST} steps of {step}")
            found = (whole.astype(np.int64) @ turn.T).astype(np.int32)
            ends = pa.array(np.arange(len(found) + 1, dtype=np.int32) * width)
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1)))],
                                  names=["id", "coefficients"])

    return rows.select("id", "vector").mapInArrow(transform, "id long, coefficients array<int>")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray):
    """ids, points, clusters and squared distances, a few vectors at a time."""
    for batch in slices(batches, max(1, 500_000 // max(1, len(centroids)))):
        points = batch.column("coefficients").flatten().to_numpy().reshape(batch.num_rows, -1).astype(np.int64)
        yield batch.column("id"), points, *nearest_centroids(points, centroids)


def cluster_vectors(vectors: DataFrame, k: int, rounds: int, step: float, width: int = 64, seed: int = 0,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Members (the id, cluster, distance) and centroids (cluster, centroid, members, inertia).

    Centroids start as the ``k`` vectors whose ids have the smallest SHA-256 of
    ``<seed>:<id>``.  A round assigns every vector to its nearest centroid and moves each
    centroid to the floored mean of its vectors; then vectors are assigned once more.
    Distances are squared and Euclidean, in squared steps.

    Defined cases: only vectors of exactly ``width`` components (a power of two), none null or
    non-finite, with an id take part; rows that repeat an id are members of their own, and
    start in the order of their transformed vectors; fewer
    vectors than ``k`` give fewer centroids; a centroid that no vector is nearest to stays
    where it is, with no members; no vectors give two empty tables.  Components beyond
    2**23 steps raise a ValueError.
    """
    spark, turn = vectors.sparkSession, walsh_hadamard(width)
    points = stored(_coefficients(usable(vectors, id_col, vector_col).where(F.size("vector") == width), step, width), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = points.orderBy(order, "coefficients").limit(k).collect()
    centres = np.array([r["coefficients"] for r in first], np.int64).reshape(-1, width) @ turn // width

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centres), np.zeros(len(centres), np.int64)
        for _, found, cluster, _ in _assigned(batches, centres @ turn.T):
            np.add.at(total, cluster, found)
            count += np.bincount(cluster, minlength=len(count))
        yield pa.record_batch([pa.array(np.arange(len(count), dtype=np.int32)), pa.array(count), pa.array(list(total), pa.list_(pa.int64()))],
                              names=["cluster", "n", "total"])

    for _ in range(rounds if len(centres) else 0):
        moved = (points.mapInArrow(sums, "cluster int, n long, total array<long>").groupBy("cluster")
                 .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
                 .where("n > 0").collect())
        centres = centres.copy()
        for row in moved:
            centres[row["cluster"]] = np.array(row["total"], np.int64) @ turn // width // row["n"]

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centres @ turn.T):
            yield pa.record_batch([ids, pa.array(cluster.astype(np.int32)), pa.array(distance // width)], names=[id_col, "cluster", "distance"])

    found = stored(points.mapInArrow(members, f"`{id_col}` long, cluster int, distance long"), "cluster-members")
    inertia = found.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("distance").alias("inertia"))
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centres)], "cluster int, centroid array<long>")
    return found, places.join(inertia, "cluster", "left").fillna(0, ["members", "inertia"])


def clustering_job(spark: SparkSession, base: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, in steps of 1/1024, with each cluster's inertia and centroid digest."""
    members, centroids = cluster_vectors(read_table(spark, base, "embeddings"), k=8, rounds=10, step=1 / 1024, seed=3)
    # One row for each of the eight centroids.
    digests = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
                               F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
    return members.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
