"""Clusters equal those of a plain integer search over all centroids."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from starwright.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster int"


def _plain(rows, clusters, rounds):
    """Plain Python: (cluster, distance) per kept vector, and the centroids."""
    kept = {
        i: [math.floor(1024 * x) for x in v]
        for i, v, _ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(kept, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())
    centres = [kept[i] for i in order[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = [[] for _ in centres]
        for v in kept.values():
            own[nearest(v)[1]].append(v)
        centres = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for c, vs in zip(centres, own)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centres


def _vectors(n, rng):
    """Made-up vectors around a few centres, with repeats, ties and unusable ones."""
    centres = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(5)]
    rows = [[x + rng.gauss(0, 0.3) for x in rng.choice(centres)] for _ in range(n)]
    rows += [rows[0]] * 20 + [[0.0] * 64, [1000.0] * 64, [-0.0005] * 64]
    rows += [None, [], [1.0] * 63, [1.0] * 65, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [None] + [0.0] * 63]
    return [(i, v, 9) for i, v in enumerate(rows)]


@pytest.mark.parametrize("n, clusters, rounds", [(300, 8, 10), (40, 8, 1), (0, 30, 10)])
def test_equal_to_a_plain_search(spark, n, clusters, rounds):
    rows = _vectors(n, random.Random(n)) if n else _vectors(3, random.Random(1))
    assigned, final = centroids.cluster(spark.createDataFrame(rows, SCHEMA), clusters, rounds)
    expected, centres = _plain(rows, clusters, rounds)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert final.tolist() == centres


def test_bounds_save_distances():
    rng = np.random.default_rng(2)
    centres = rng.integers(-4000, 4000, (8, 64))
    points = centres[rng.integers(0, 8, 1000)] + rng.integers(-50, 50, (1000, 64))
    _, _, computed = centroids.nearest(points, centroids._distances(points, centres), centres, centres)
    assert computed < 1.1 * len(points)


def test_no_usable_vector(spark):
    assigned, final = centroids.cluster(spark.createDataFrame([(1, None, 0), (None, [1.0], 0)], SCHEMA))
    assert assigned.isEmpty() and len(final) == 0


def test_registered_columns(spark, tmp_path):
    rows = _vectors(60, random.Random(4))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = centroids.clustered_embeddings(spark, str(tmp_path)).collect()
    expected, centres = _plain(rows, 8, 10)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == expected
    for r in found:
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centres[r.cluster])).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for c, d in expected.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in expected.values())
