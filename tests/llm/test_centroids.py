"""Clustering in whole numbers against a direct computation."""

from __future__ import annotations

import hashlib

import numpy as np

from barline.llm.centroids import CentroidSearch, cluster_vectors


def direct(rows: list[tuple[int, list[float]]], count: int, rounds: int, seed: int) -> dict:
    points = {i: [int(np.floor(256 * x)) for x in v] for i, v in rows}
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:count]
    centroids = [points[i] for i in first]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), k) for k, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for p in points.values():
            groups.setdefault(nearest(p)[1], []).append(p)
        for k, held in groups.items():
            centroids[k] = [sum(x) // len(held) for x in zip(*held)]
    found = {i: nearest(p) for i, p in points.items()}
    inertia = {k: sum(d for d, c in found.values() if c == k) for k in range(len(centroids))}
    return {i: (k, d, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest())
            for i, (d, k) in found.items()}


def test_search_equals_full_comparison():
    made = np.random.default_rng(1)
    for dimensions in (1, 3, 64):
        centroids = made.integers(-40, 40, (50, dimensions))
        centroids[10:14] = centroids[3]  # ties between equal centroids
        vectors = np.concatenate([made.integers(-60, 60, (400, dimensions)), centroids])
        apart = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
        found, distance = CentroidSearch(centroids).nearest(vectors)
        assert (found == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_clusters_equal_direct_computation(spark):
    made = np.random.default_rng(2)
    rows = [(i, (made.normal(size=4) / 2 + i % 5).tolist()) for i in range(300)] + [(i, [0.5, 0.25, 0.0, -1.0]) for i in range(300, 320)]
    odd = [(900, None), (901, []), (902, [1.0] * 3), (903, [1.0, None, 1.0, 1.0]), (904, [float("nan"), 1.0, 1.0, 1.0]),
           (905, [float("inf"), 1.0, 1.0, 1.0]), (906, [1e300, 1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(5)
    found = {r[0]: tuple(r)[1:] for r in cluster_vectors(vectors, centroids=12, rounds=3, dimensions=4).collect()}
    assert found == direct(rows, 12, 3, 2)


def test_few_none_and_repeated_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [5.0, 0.0]), (None, [4.0, 0.0])]
    found = sorted((tuple(r)[:3] for r in cluster_vectors(spark.createDataFrame(rows, schema), dimensions=2).collect()), key=str)
    by_id = {i: c for i, c, _ in found}
    assert len(found) == 4 and by_id[None] == by_id[2] != by_id[1]
