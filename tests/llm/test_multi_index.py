"""Neighbours found through the index against an exact search."""

import numpy as np

from pooltrace.llm import multi_index
from pooltrace.llm.multi_index import nearest

SCHEMA = "vec_id long, vector array<float>"


def _vectors(count, size=16, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, size))
    return (centres[rng.integers(0, 12, count)] + 0.6 * rng.normal(size=(count, size))).astype(np.float32)


def _search(vectors, queries, count, **options):
    asked = queries.withColumnRenamed("vec_id", "query_id")
    found = {}
    for r in sorted(nearest(vectors, asked, count, **options).collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def _exact(rows, query, count):
    vector = rows[query].astype(float)
    scores = {
        i: float((r.astype(float) * vector).sum() / np.linalg.norm(r.astype(float)) / np.linalg.norm(vector))
        for i, r in rows.items()
        if i != query
    }
    return sorted(scores, key=lambda i: (-round(scores[i], 12), i))[:count], scores


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "BLOCK", 100)
    rows = dict(enumerate(_vectors(3000)))
    table = spark.createDataFrame([(i, r.tolist()) for i, r in rows.items()], SCHEMA)
    found = _search(table, table.filter("vec_id % 50 = 0"), 5, centroids=12, min_share=0.24)
    hits = 0
    for query, neighbours in found.items():
        best, scores = _exact(rows, query, 5)
        hits += len(set(best) & {i for i, _ in neighbours})
        assert len(neighbours) == 5
        assert all(abs(score - scores[i]) < 1e-12 for i, score in neighbours)
    assert len(found) == 60 and hits >= 0.9 * 300


def test_copies_ties_and_broken_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 0.0, 0.0, 1.0]) for i in range(40)]
    rows += [(50, [1.0, 0.0, 0.0, 0.9]), (51, None), (52, [0.0] * 4), (53, [1.0, nan, 0.0, 0.0])]
    rows += [(54, [inf, 0.0, 0.0, 0.0]), (55, [1.0, None, 0.0, 0.0]), (None, [1.0, 0.0, 0.0, 1.0]), (56, [])]
    table = spark.createDataFrame(rows, SCHEMA)
    found = _search(table, table, 3)
    assert set(found) == {*range(40), 50}
    assert [i for i, _ in found[0]] == [1, 2, 3] and [i for i, _ in found[2]] == [0, 1, 3]
    assert [i for i, _ in found[50]] == [0, 1, 2]
    assert _search(table.limit(0), table, 3) == {}
    assert [i for i, _ in _search(table.filter("vec_id in (0, 50)"), table, 3)[0]] == [50]
