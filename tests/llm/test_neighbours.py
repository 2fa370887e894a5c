"""Neighbours found are scored exactly, and few are missed."""

from __future__ import annotations

import numpy as np

from starwright.llm import neighbours


def exact(vectors, query, k):
    scores = sorted((-float((vectors[query] * v).sum()), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_recall_order_and_ties(spark):
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((10, 32))
    data = (centres[rng.integers(0, 10, 3000)] + rng.standard_normal((3000, 32)) * 1.5).astype(np.float32)
    data[100:400] = data[100]  # one vector that is very common
    data /= np.linalg.norm(data, axis=1, keepdims=True)
    vectors = {i: v.astype(np.float64) for i, v in enumerate(data)}
    rows = [(i, v.tolist(), 0) for i, v in enumerate(data)]
    odd = [(5000, None, 0), (5001, [0.0] * 32, 0), (5002, [float("nan")] * 32, 0), (5003, [None] + [1.0] * 31, 0), (5004, [1.0], 0), (5005, [float("inf")] * 32, 0)]
    df = table(spark, rows + odd)
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    assert set(found) == set(range(0, 3000, 20))
    met = total = 0
    for q, got in found.items():
        want = exact(vectors, q, 20)
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        assert all(abs(s - float((vectors[q] * vectors[i]).sum())) < 1e-12 for i, s in got)
        met += len({i for i, _ in got} & {i for i, _ in want})
        total += 20
    assert met >= 0.9 * total
    assert [i for i, _ in found[200]] == list(range(100, 120))


def test_few_rows(spark):
    df = table(spark, [(0, [1.0, 0.0], 1), (1, [3.0, 4.0], 1), (2, [0.0, 2.0], 1)])
    rows = neighbours.nearest(df, df.where("vec_id = 0")).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in rows] == [(0, 1, 1, 3.0), (0, 2, 2, 0.0)]
    none = table(spark, [(1, None, 0)])
    assert neighbours.nearest(none, none).count() == 0


def test_one_far_longer_vector(spark):
    """The others then share few buckets, and every query still gets a full answer."""
    data = np.random.default_rng(5).standard_normal((300, 8)).astype(np.float32)
    data[7] *= 10_000
    df = table(spark, [(i, v.tolist(), 0) for i, v in enumerate(data)])
    found = neighbours.nearest(df, df.where("vec_id % 20 = 0")).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(0, 300, 20), 20)
