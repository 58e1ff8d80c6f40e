"""Clusters of vectors against Lloyd's algorithm on plain Python integers."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from corpuslens.llm import centroids

SCHEMA = "vec_id bigint, embedding array<double>, cluster string"


def plainly(rows: list[tuple], k: int, rounds: int, dimensions: int):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    means = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(means))

    for _ in range(rounds):
        members = [[] for _ in means]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        means = [[sum(c) // len(own) for c in zip(*own)] if own else m for own, m in zip(members, means)]
    return sorted((i, *nearest(v)[::-1]) for i, v in kept), means


@pytest.mark.parametrize("levels", [0, 3])
def test_clusters_equal_the_plain_version(spark, levels):
    rng = random.Random(levels)

    def component():
        return rng.choice([0.25, -0.5, 1.0]) if levels else rng.gauss(0, 1)

    rows = [(i, [component() for _ in range(8)]) for i in range(400)]
    rows += [(i, rows[5][1]) for i in range(400, 600)]  # a very common vector
    rows += [(600, None), (601, []), (602, [1.0] * 7), (603, [None] * 8), (604, [math.nan] * 8), (605, [math.inf] + [0.0] * 7),
             (606, [-100_000.0] * 8), (7, rows[7][1])]
    found = centroids.cluster_vectors(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA), 5, 4, dimensions=8)
    expected, means = plainly(rows, 5, 4, 8)
    assert sorted(map(tuple, found.assigned.collect())) == expected
    assert found.centroids == means
    assert found.inertia == [sum(d for _, c, d in expected if c == k) for k in range(5)]


def test_blocks_widen_where_subvectors_recur():
    rng = np.random.default_rng(0)
    coarse, fine = rng.integers(0, 2, (5000, 64)), rng.integers(0, 1000, (5000, 64))
    assert centroids.Chunk.of(coarse).width == 8
    assert centroids.Chunk.of(fine).width == 1


def test_few_or_no_vectors(spark):
    one = spark.createDataFrame([(1, [0.5] * 64, "x")], SCHEMA)
    found = centroids.cluster_vectors(one)
    assert found.centroids == [[512] * 64] and [tuple(r) for r in found.assigned.collect()] == [(1, 0, 0)]
    none = centroids.cluster_vectors(one.where("vec_id > 1"))
    assert none.assigned.collect() == [] and none.centroids == []
