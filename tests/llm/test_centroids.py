"""Clustering in integer arithmetic, against a plain version."""

import hashlib
import math
import random

import numpy as np
import pytest

from gamepulse.llm.centroids import Simplex, cluster_vectors, possible_centroids, squared_distances


def made_up(seed, n, size, copies=0):
    """Vectors around a few centres, some of them equal."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.3) for _ in range(size)] for _ in range(6)]
    rows = [(i, [float(np.float32(x + rng.gauss(0, 0.1))) for x in rng.choice(centres)]) for i in range(n)]
    return rows + [(n + i, rows[3][1]) for i in range(copies)]


def expected(rows, clusters, rounds=3):
    whole = {i: tuple(math.floor(64 * x) for x in v) for i, v in rows}
    start = sorted(whole, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [whole[i] for i in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for v in whole.values():
            groups.setdefault(nearest(v)[1], []).append(v)
        for j, members in groups.items():
            centroids[j] = tuple(sum(x) // len(members) for x in zip(*members))
    final = {i: nearest(v) for i, v in whole.items()}
    total = {j: sum(d for d, k in final.values() if k == j) for j in range(len(centroids))}
    return {i: (j, d, total[j], sum(total.values()), list(centroids[j])) for i, (d, j) in final.items()}


@pytest.mark.parametrize(("size", "copies"), [(64, 0), (5, 200), (1, 3)])
def test_clusters_match_plain_version(spark, size, copies):
    rows = made_up(size, 500, size, copies)
    odd = [(9001, None), (9002, rows[0][1][:-1]), (9003, [*rows[0][1][:-1], None]), (9004, [*rows[0][1][:-1], math.nan]), (9005, [-math.inf] * size), (9006, [])]
    df = spark.createDataFrame([(i, v, "clash") for i, v in rows + odd], "vec_id long, embedding array<float>, cluster string").repartition(6)
    got = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df, dimensions=size).collect()}
    assert got == expected(rows, 16)


def test_few_and_equal_vectors_and_missing_keys(spark):
    schema = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([], schema), dimensions=2).count() == 0
    rows = [(None, [0.5, 0.5]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.5, 0.5])]
    got = cluster_vectors(spark.createDataFrame(rows, schema), dimensions=2).collect()
    assert {(r.cluster, r.distance, tuple(r.centroid)) for r in got} == {(0, 0, (32, 32))}
    assert len(got) == 4


def test_bounds_never_lose_the_nearest_centroid_and_rule_out_others():
    rng = np.random.default_rng(1)
    centres = rng.integers(-40, 40, (30, 64))
    vectors = centres[rng.integers(0, 30, 3000)] + rng.integers(-4, 5, (3000, 64))
    simplex = Simplex(centres[:12])
    possible = possible_centroids(simplex.apexes(vectors), simplex.apexes(centres))
    exact = squared_distances(vectors, centres)
    assert possible[exact == exact.min(axis=1, keepdims=True)].all()
    assert possible.mean() < 0.5
