"""Bit-plane clustering against plain integer arithmetic."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from sensorhouse.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster string, planes int"


def made_up(n=400, spread=1.0):
    """Made-up vectors with repeats, ties and unusable rows; the last columns clash with names used inside."""
    rng = random.Random(3)
    rows = [(i, [float(np.float32(rng.gauss(i % 7, spread))) for _ in range(64)], "c", 1) for i in range(n)]
    rows += [rows[5], (n, rows[5][1], None, None), (n + 1, [0.0] * 64, "c", 1), (n + 2, [-0.001] * 64, "c", 1)]
    odd = [None, [], [1.0] * 63, [1.0] * 65, [None] + [1.0] * 63, [math.nan] + [1.0] * 63, [math.inf] + [1.0] * 63]
    return rows + [(n + 10 + i, v, "c", 1) for i, v in enumerate(odd)]


def plain(rows, k, rounds):
    kept = [
        (i, [math.floor(x * 256) for x in v])
        for i, v, *_ in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    kept.sort(key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())
    centres = [list(v) for _, v in kept[:k]]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
            best = min(range(len(centres)), key=lambda j: (distances[j], j))
            out.append((i, v, best, distances[best]))
        return out

    for _ in range(rounds):
        assigned = assign()
        for j in range(len(centres)):
            members = [v for _, v, c, _ in assigned if c == j]
            if members:
                centres[j] = [sum(column) // len(members) for column in zip(*members)]
    assigned = assign()
    inertia = [sum(d for *_, c, d in assigned if c == j) for j in range(len(centres))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, _, c, d in assigned)


@pytest.mark.parametrize("k,rounds", [(9, 3), (1, 1), (3, 0), (1000, 1)])
def test_same_clusters_as_plain_arithmetic(spark, k, rounds):
    rows = made_up(60 if k == 1000 else 300)
    got = centroids.clustered_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), k=k, rounds=rounds)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, k, rounds)


def test_planes_are_exact():
    rng = np.random.default_rng(1)
    for bits in (0, 1, 8, 26):
        a, b = (rng.integers(-(1 << bits), 1 << bits, (50, 64)) for _ in range(2))
        planes = centroids.planes_for((1 << bits) - 1)
        pa, pb = centroids.pack(a, planes), centroids.pack(b, planes + 1)
        assert (centroids.unpack(pa) == a).all()
        assert (centroids.dot_products(pa, pb) == a @ b.T).all()
        assert (centroids.squared_norms(pa) == (a * a).sum(axis=1)).all()


def test_nothing_to_cluster(spark):
    for rows in ([], [(1, None, "c", 1), (2, [1.0], "c", 1)]):
        got = centroids.clustered_vectors(spark.createDataFrame(rows, SCHEMA))
        assert got.collect() == []
        assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]


def test_components_that_are_too_large(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        centroids.clustered_vectors(spark.createDataFrame([(1, [1e9] * 64, "c", 1)], SCHEMA))
