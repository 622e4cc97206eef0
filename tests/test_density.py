"""Grid DBSCAN against a brute-force all-pairs version on small inputs."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from cohortlens.operators.density import density_segments
from cohortlens.plans import segments as S
from cohortlens.plans.profiling import scale_features


def brute_dbscan(keys, x, eps, min_pts):
    n = len(x)
    d2 = ((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2)
    near = d2 <= eps * eps
    core = near.sum(axis=1) >= min_pts
    comp = -np.ones(n, dtype=int)
    groups = []
    for i in range(n):
        if core[i] and comp[i] < 0:
            stack, members = [i], []
            comp[i] = len(groups)
            while stack:
                j = stack.pop()
                members.append(j)
                for t in np.nonzero(near[j] & core & (comp < 0))[0]:
                    comp[t] = comp[i]
                    stack.append(t)
            groups.append(members)
    order = sorted(range(len(groups)), key=lambda g: min(keys[m] for m in groups[g]))
    number = {g: r for r, g in enumerate(order)}
    kind, cluster = [], []
    for i in range(n):
        if core[i]:
            kind.append("core")
            cluster.append(number[comp[i]])
        else:
            cands = [number[comp[j]] for j in np.nonzero(near[i] & core)[0]]
            kind.append("border" if cands else "noise")
            cluster.append(min(cands) if cands else -1)
    return pd.DataFrame({"key": keys, "kind": kind, "cluster": cluster})


def _compare(got: pd.DataFrame, want: pd.DataFrame):
    got = got.sort_values("key").reset_index(drop=True)
    want = want.sort_values("key").reset_index(drop=True)
    assert got["key"].tolist() == want["key"].tolist()
    assert got["kind"].tolist() == want["kind"].tolist()
    assert got["cluster"].tolist() == want["cluster"].tolist()


def test_matches_brute_force_on_scaled_features(spark, sf001):
    pdf = scale_features(spark, sf001).select(
        "customer_unique_id", *S.DENSITY_FEATURES).toPandas()
    want = brute_dbscan(pdf["customer_unique_id"].tolist(),
                        pdf[S.DENSITY_FEATURES].to_numpy(float), 0.3, 10)
    got = S.density_segments(spark, sf001).toPandas().rename(
        columns={"customer_unique_id": "key"})
    _compare(got, want)


def test_copies_chains_and_borders(spark):
    # Made-up points: a stack of copies, a chain that links two blobs
    # across cells, a border point and isolated noise.
    rng = np.random.default_rng(3)
    pts = [(0.0, 0.0)] * 12
    pts += [(0.05 * i, 0.0) for i in range(1, 40)]
    pts += list(map(tuple, rng.normal([3.0, 3.0], 0.05, size=(15, 2))))
    pts += [(2.0, 0.35), (9.0, 9.0), (-4.0, 1.0)]
    keys = [f"k{i:03d}" for i in range(len(pts))]
    x = np.array(pts, dtype=float)
    df = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in zip(keys, pts)],
                               "key string, a double, b double")
    for eps, min_pts in [(0.3, 5), (0.12, 4), (1.0, 20)]:
        got = density_segments(df, "key", ["a", "b"], eps, min_pts).toPandas()
        _compare(got, brute_dbscan(keys, x, eps, min_pts))


def _stored_bytes(spark) -> int:
    root = spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    return sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(root) for name in names)


def test_dense_points_do_not_store_their_pairs(spark):
    # Made-up points: two crowds that touch at one pair of points, and a third out of reach.
    rng = np.random.default_rng(4)
    left, right = (rng.uniform([a, 0.0], [a + 0.2, 0.2], (2000, 2)) for a in (0.0, 0.55))
    pts = np.concatenate([left, right, [[0.25, 0.1], [0.5499, 0.1]], right + [0.0, 1.0]])
    keys = [f"k{i:04d}" for i in range(len(pts))]
    df = spark.createDataFrame([(k, float(a), float(b)) for k, (a, b) in zip(keys, pts)],
                               "key string, a double, b double")
    before = _stored_bytes(spark)
    got = density_segments(df, "key", ["a", "b"], 0.3, 10).toPandas()
    assert _stored_bytes(spark) - before < 3_000_000
    _compare(got, brute_dbscan(keys, pts, 0.3, 10))
