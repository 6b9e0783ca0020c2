"""Clustering in whole numbers, against plain Python on made-up vectors."""

import hashlib
import math

import numpy as np

from snapdiff.llm import clustering


def plain_clusters(rows, dimensions, clusters):
    """The same rounds with Python integers."""
    points = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest() if p[0] is not None else "~", p[1]))
    centroids = [p for _, p in first[:clusters]]
    far = lambda p, c: sum((a - b) ** 2 for a, b in zip(p, c, strict=True))
    place = lambda p: min(range(len(centroids)), key=lambda c: (far(p, centroids[c]), c))
    for _ in range(3):
        groups = [[] for _ in centroids]
        for _, p in points:
            groups[place(p)].append(p)
        centroids = [[sum(x) // len(g) for x in zip(*g, strict=True)] if g else c for g, c in zip(groups, centroids, strict=True)]
    return [(i, place(p), far(p, centroids[place(p)])) for i, p in points], centroids


def test_equals_plain_rounds(spark):
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((9, 8))
    rows = [(i, np.float32(centres[i % 9] + 0.3 * rng.standard_normal(8)).tolist()) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(90)] + [(5, rows[5][1]), (None, rows[9][1]), (900, [3.0e4] * 8), (901, [-0.0] * 8)]
    odd = [(902, None), (903, []), (904, [1.0] * 7), (905, [None] + [1.0] * 7), (906, [float("nan")] * 8), (907, [float("-inf")] + [0.0] * 7)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS cluster", "2 AS point").repartition(5)
    found = clustering.cluster_vectors(vectors, clusters=16, dimensions=8).collect()
    want, centroids = plain_clusters(rows + odd, 8, 16)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=repr) == sorted(want, key=repr)
    for r in found:
        assert r.centroid == centroids[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)


def test_few_huge_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1e300, -1e300])], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in clustering.cluster_vectors(few, dimensions=2).collect()}
    assert found[1].distance == found[2].distance == 0 and found[1].cluster != found[2].cluster
    assert clustering.cluster_vectors(few.limit(0), dimensions=2).count() == 0
