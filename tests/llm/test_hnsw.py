"""Neighbour search against brute force, on vectors made up for the test."""

import numpy as np

from cellpulse.llm import hnsw


def test_recall_ties_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    x[200:600] = x[200]  # one vector that many ids share
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(2000, None), (2001, []), (2002, [0.0] * 16), (2003, [float("nan")] + [1.0] * 15), (2004, [None] + [1.0] * 15), (2005, [1.0])]
    vectors = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = {}
    for r in hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 1500, 20):
        scores = x @ x[query]
        best = sorted((i for i in range(1500) if i != query), key=lambda i: (-round(scores[i], 9), i))[:20]
        assert sorted(found[query]) == list(range(1, 21))
        hits += len({v for v, _ in found[query].values()} & set(best))
        assert all(abs(scores[v] - s) < 1e-9 and v != query for v, s in found[query].values())
    assert hits >= 0.95 * 75 * 20
    assert set(found) == set(range(0, 1500, 20))


def test_one_long_vector_does_not_hide_the_others(spark):
    x = np.random.default_rng(1).normal(size=(3000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[0] *= 100_000
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in hnsw.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 1"), k=20).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = sum(len(found[q] & set([i for i in np.argsort(-(x @ x[q])) if i != q][:20])) for q in range(1, 3000, 20))
    assert hits >= 0.95 * 150 * 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert hnsw.nearest_neighbours(none, none).count() == 0
