import numpy as np
import pytest
from pyspark.sql import functions as F

from clickpath.llm.exact_search import exact_top_k
from clickpath.llm.nearest import nearest_vectors


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up whole-number vectors: unrelated ones, clusters, repeated ones, and rows that take no part."""
    rng = np.random.default_rng(8)
    centres = rng.integers(-60, 60, (12, 24))
    points = [*rng.integers(-60, 60, (900, 24)), *(centres[i % 12] + rng.integers(-3, 4, 24) for i in range(500)), *[centres[0]] * 60]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd = [(5000, None), (5020, [1.0, None]), (5040, [float("nan")] * 24), (5060, [float("inf")] * 24), (None, [1.0] * 24), (5080, [40.0] * 9)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)


def by_hand(vectors, k):
    rows = [(r.vec_id, np.pad(np.array(r.embedding, float), (0, 24 - len(r.embedding)))) for r in vectors.collect()
            if r.vec_id is not None and r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()]
    ids, m = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i in np.flatnonzero(ids % 20 == 0):
        score = m @ m[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), score[j]) for j in order]
    return out


def ranked(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_exact_search_equals_all_products(vectors):
    assert ranked(exact_top_k(vectors, F.col("id") % 20 == 0, k=20)) == by_hand(vectors, 20)


def test_nearest_recall_and_scores(vectors):
    found, true = ranked(nearest_vectors(vectors, F.col("id") % 20 == 0, k=20)), by_hand(vectors, 20)
    assert found.keys() == true.keys() and all(len(x) == 20 for x in found.values())
    hits = sum(score >= true[q][-1][1] for q, best in found.items() for _, score in best)
    assert hits / (20 * len(true)) >= 0.9


@pytest.mark.parametrize("search", [exact_top_k, nearest_vectors])
def test_few_or_no_vectors(spark, vectors, search):
    few = spark.createDataFrame([(20, [1.0, 2.0]), (1, [2.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<double>")
    assert ranked(search(few, F.col("id") % 20 == 0)) == {20: [(1, 6.0), (2, 6.0)]}
    assert search(vectors.limit(0), F.col("id") % 20 == 0).count() == 0
