import hashlib

import numpy as np
import pytest

from clickpath.llm.clustering import cluster_vectors, nearest_centroids, walsh_hadamard


def by_hand(rows, k, rounds, step, seed):
    """The same clusters with Python's whole numbers, comparing every vector with every centroid."""
    kept = [(i, [int(np.floor(x / step)) for x in v]) for i, v in rows]
    turn = walsh_hadamard(64)  # rows with one id start in the order of their transformed vectors
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), (turn @ r[1]).tolist()))
    centres = [v for _, v in first[:k]]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            out.append((i, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        found = assign()
        for c in range(len(centres)):
            own = [v for (_, v), (_, cluster, _) in zip(kept, found) if cluster == c]
            if own:
                centres[c] = [sum(x) // len(own) for x in zip(*own)]
    return assign(), centres


@pytest.fixture(scope="module")
def points():
    """Made-up vectors in five clouds, with repeated ones and one id given twice."""
    rng = np.random.default_rng(5)
    clouds = rng.normal(size=(5, 64))
    rows = [(i, (clouds[i % 5] * (i % 3 + 1) / 4 + rng.normal(size=64) / 9).tolist()) for i in range(240)]
    return rows + [(1000 + i, rows[0][1]) for i in range(40)] + [(7, rows[9][1])]


def frame(spark, rows):
    odd = [(2001, None), (2002, [1.0] * 63), (2003, [1.0] * 65), (2004, [None] + [0.5] * 63), (2005, [float("nan")] * 64),
           (2006, [float("-inf")] * 64), (None, [0.5] * 64)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "1 AS cluster", "2 AS id").repartition(5)


@pytest.mark.parametrize("k, rounds", [(8, 10), (3, 1), (1, 2), (500, 2)])
def test_equals_comparing_all(spark, points, k, rounds):
    members, centroids = cluster_vectors(frame(spark, points), k, rounds, 1 / 1024, seed=3)
    want, centres = by_hand(points, k, rounds, 1 / 1024, 3)
    assert sorted(map(tuple, members.collect())) == sorted(want)
    rows = sorted(centroids.collect())
    assert [r.centroid for r in rows] == centres
    assert sum(r.inertia for r in rows) == sum(d for _, _, d in want) and sum(r.members for r in rows) == len(want)


def test_no_vectors(spark):
    members, centroids = cluster_vectors(frame(spark, []), 8, 10, 1 / 1024)
    assert members.count() == centroids.count() == 0


def test_transform_keeps_ties_for_the_first():
    turn = walsh_hadamard(64)
    assert (turn @ turn.T == 64 * np.eye(64)).all()
    point = np.zeros((1, 64), np.int64)
    near = np.eye(64, dtype=np.int64)[[3, 40, 3]]
    cluster, distance = nearest_centroids(point @ turn.T, near @ turn.T)
    assert (cluster[0], distance[0]) == (0, 64)
