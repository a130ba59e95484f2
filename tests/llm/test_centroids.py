"""Clusters equal a plain computation, also where boxes rule centroids out."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from catalog_insights.llm import centroids


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [int(np.floor(256 * x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(str(r[0]).encode()).hexdigest(), r[1]))[:clusters]
    centres = [v for _, v in start]

    def assign():
        found = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            found.append((i, distances.index(min(distances)), min(distances)))
        return found

    for _ in range(rounds):
        groups = {}
        for (_, v), (_, k, _) in zip(kept, assign()):
            groups.setdefault(k, []).append(v)
        for k, members in groups.items():
            centres[k] = [sum(column) // len(members) for column in zip(*members)]
    inertia = {}
    found = assign()
    for _, k, d in found:
        inertia[k] = inertia.get(k, 0) + d
    total = sum(inertia.values())
    digest = lambda k: hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()
    return sorted(((i, k, d, inertia[k], total, digest(k)) for i, k, d in found), key=repr)


def check(spark, rows, clusters=7, rounds=3):
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, distance string")
    order = F.sha2(F.col("vec_id").cast("string").cast("binary"), 256)
    found = centroids.clustered(table, order, clusters=clusters, rounds=rounds)
    assert sorted(map(tuple, found.collect()), key=repr) == plain_clusters(rows, clusters, rounds)


def test_clusters_equal_a_plain_computation(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(9, 64))
    rows = [(i, (middles[i % 9] + rng.normal(size=64) * 0.05).tolist()) for i in range(700)]
    odd = [(900, None), (901, []), (902, [1.0] * 63), (903, [None] + [0.5] * 63), (904, [float("nan")] * 64), (905, [float("inf")] * 64),
           (5, rows[5][1]), (5, [0.0] * 64), (None, [0.25] * 64), (906, [-3000.0] * 64), (907, [1e5] * 64)]
    check(spark, rows + odd)


def test_few_equal_and_no_vectors(spark):
    check(spark, [(1, [0.1] * 64), (2, [0.1] * 64), (3, [0.1] * 64)])
    check(spark, [])


def test_boxes_rule_out_far_centroids_only():
    rng = np.random.default_rng(2)
    c = rng.integers(-500, 500, (30, 64))
    v = c[3] + rng.integers(-40, 40, (200, 64))
    able = centroids.candidates(v.min(axis=0), v.max(axis=0), c)
    assert 1 <= len(able) < 30
    best, _ = centroids.nearest(v, c)
    assert set(best) <= set(able)


def test_hilbert_neighbours_are_one_step_apart():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = centroids.hilbert_order(cells, 3)
    assert sorted(place) == list(range(512))
    walk = cells[np.argsort(place)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
