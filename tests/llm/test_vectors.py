"""Clustering and whitening of vectors against plain versions of the same arithmetic."""

from __future__ import annotations

import hashlib
from math import inf, nan

import numpy as np
import pytest

from cohortlens.llm.centroid_clustering import cluster_vectors
from cohortlens.llm.whitening import refined_eigenvectors, whiten_vectors

_ROW = "vec_id bigint, embedding array<float>, label int, x string, cluster string"


def _table(spark, vectors):
    """Vectors with ids 0, 1, ... and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, None, "x", "c") for i, v in enumerate(vectors)], _ROW)


def _random(count, width, seed=0):
    draw = np.random.default_rng(seed)
    middle = draw.integers(0, 5, count)[:, None]
    return (draw.normal(size=(count, width)) + middle).astype(np.float32)


def _odd(width):
    """Vectors that must be left out."""
    return [None, [], [1.0] * (width + 1), [None] + [1.0] * (width - 1), [nan] + [0.0] * (width - 1),
            [inf] + [0.0] * (width - 1)]


def _plain_clusters(vectors, clusters, rounds, seed):
    """K-means with every distance computed from scratch."""
    x = {i: np.floor(64 * np.array(v, dtype=float)).astype(int) for i, v in vectors.items()}
    first = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [x[i] for i in first]
    for step in range(rounds + 1):
        near = {i: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centroids)) for i, v in x.items()}
        if step < rounds:
            for k in range(len(centroids)):
                mine = [x[i] for i in x if near[i][1] == k]
                if mine:
                    centroids[k] = sum(mine) // len(mine)
    return {i: (k, d) for i, (d, k) in near.items()}, centroids


@pytest.mark.parametrize("clusters,rounds", [(16, 3), (3, 1), (4, 30)])
def test_clusters_equal_plain_version(spark, clusters, rounds):
    vectors = _random(120, 8).tolist()
    vectors += vectors[:20] + _odd(8)
    found = cluster_vectors(_table(spark, vectors).repartition(5), clusters=clusters, rounds=rounds, width=8).collect()
    near, centroids = _plain_clusters(dict(enumerate(vectors[:140])), clusters, rounds, 1)
    assert {row["vec_id"]: (row["cluster"], row["distance"]) for row in found} == near
    assert {row["inertia"] for row in found} == {sum(d for _, d in near.values())}
    for row in found:
        assert row["cluster_inertia"] == sum(d for k, d in near.values() if k == row["cluster"])
        listed = ",".join(str(value) for value in centroids[row["cluster"]])
        assert row["centroid_sha256"] == hashlib.sha256(listed.encode()).hexdigest()


def test_clusters_of_few_and_no_vectors(spark):
    assert cluster_vectors(_table(spark, []), width=4).collect() == []
    assert cluster_vectors(_table(spark, _odd(4)), width=4).collect() == []
    same = cluster_vectors(_table(spark, [[1.0, 2.0, 3.0, 4.0]] * 3), width=4).collect()
    assert [(row["cluster"], row["distance"]) for row in same] == [(0, 0)] * 3


def test_clusters_refuse_entries_that_overflow(spark):
    with pytest.raises(Exception, match="scale the vectors down"):
        cluster_vectors(_table(spark, [[1e20, 0.0]]), width=2).collect()


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = _random(200, 20).tolist()
    rows = whiten_vectors(_table(spark, vectors + vectors[:50] + _odd(20)).repartition(7)).collect()
    assert len(rows) == 250 * 16
    x = np.floor(64 * np.array(vectors))
    values, components = np.linalg.eigh(np.cov(x.T, bias=True))
    white = np.zeros((250, 16))
    for row in rows:
        white[row["vec_id"], row["component"] - 1] = row["whitened"]
        assert row["explained"] == pytest.approx(values[-row["component"]] / values.sum(), rel=1e-12)
        assert row["identity_error"] < 1e-9 and row["n"] == 200
    expected = (x - x.mean(axis=0)) @ components[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    np.testing.assert_allclose(np.abs(white[:200]), np.abs(expected), atol=1e-9)
    np.testing.assert_array_equal(white[:50], white[200:])
    whole = x.astype(int)
    spread = ((200 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert {row["vec_id"]: int(row["deviation"]) for row in rows if row["vec_id"] < 200} == dict(enumerate(spread))


def test_whitening_without_variance(spark):
    rows = whiten_vectors(_table(spark, [[1.0, 2.0]] * 4 + [None])).collect()
    assert len(rows) == 8
    assert all(row["whitened"] is None and row["deviation"] == 0 and row["explained"] == 0 for row in rows)
    flat = whiten_vectors(_table(spark, [[1.0, 2.0], [3.0, 2.0]])).collect()
    assert sorted((row["component"], None if row["whitened"] is None else abs(row["whitened"])) for row in flat
                  if row["vec_id"] == 0) == [(1, 1.0), (2, None)]
    assert whiten_vectors(_table(spark, [])).collect() == []


@pytest.mark.parametrize("values", [
    [5, 3, 1, 0.5], [5, 5, 5, 1, 1, 0], [1, 1 + 1e-9, 1 + 2e-9, 7, 7 + 1e-6, 0.1], [1e-8, 1e-9, 1, 1000], [0, 0, 0], [2],
])
def test_refined_eigenvectors_of_clustered_values(values):
    draw = np.random.default_rng(3)
    turned = np.linalg.qr(draw.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    turned = turned @ (1.5 * np.eye(len(values)) - 0.5 * turned.T @ turned)
    matrix = turned @ np.diag(np.array(values, dtype=np.longdouble)) @ turned.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = refined_eigenvectors(matrix, np.linalg.eigh(matrix.astype(np.float32))[1])
    size = max(values) or 1
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-15
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-15 * size
    np.testing.assert_allclose(found.astype(float), sorted(values, reverse=True), atol=1e-15 * size)
