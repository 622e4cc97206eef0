"""Segmentation jobs: k-means, the split tree and the scores, by their laws
and against brute-force NumPy versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import segments as K
from cohortlens.operators.hierarchy import hierarchical_labels, node_sizes
from cohortlens.plans import segments as S
from cohortlens.plans.profiling import scale_features

FEATS = ["a", "b"]


@pytest.fixture(scope="module")
def blobs(spark):
    # Made-up points: three blobs, with repeated points and one far outlier.
    rng = np.random.default_rng(11)
    parts = [rng.normal(c, 0.3, size=(40, 2)) for c in ([0, 0], [5, 0], [0, 5])]
    x = np.vstack(parts + [np.array([[0.0, 0.0]] * 5), np.array([[20.0, 20.0]])])
    rows = [(f"p{i:03d}", float(a), float(b), int(i // 40)) for i, (a, b) in enumerate(x)]
    return spark.createDataFrame(rows, "key string, a double, b double, truth int")


def test_kmeans_rows_are_nearest_their_centroid(spark, blobs):
    fit = K.fit_kmeans(blobs, FEATS, k=3, n_starts=5, key="key")
    pdf = blobs.toPandas()
    x = pdf[FEATS].to_numpy()
    d2 = ((x[:, None, :] - fit.centroids[None]) ** 2).sum(axis=2)
    lab = d2.argmin(axis=1)
    for j in range(3):
        assert np.allclose(x[lab == j].mean(axis=0), fit.centroids[j])
    assert fit.sizes.sum() == len(pdf)
    assert fit.inertia == pytest.approx(d2.min(axis=1).sum())
    assigned = K.assign_segments(blobs, FEATS, fit.centroids, keep=["key"]).toPandas()
    assert (assigned.sort_values("key")["cluster"].to_numpy()
            == lab[np.argsort(pdf["key"].to_numpy())]).all()


def test_split_tree_adds_up(spark, blobs):
    labels = hierarchical_labels(blobs, "key", FEATS, depth=3)
    nodes = node_sizes(labels).toPandas().set_index("node")
    assert nodes.loc["", "n_customers"] == blobs.count()
    for node, row in nodes.iterrows():
        kids = nodes[nodes["parent"] == node]
        if len(kids):
            assert kids["n_customers"].sum() == row["n_customers"]
            assert not row["leaf"]
        else:
            assert row["leaf"]
    assert labels.select("key").distinct().count() == blobs.count()


def test_scores_match_numpy(spark, blobs):
    pdf = blobs.toPandas()
    x, lab = pdf[FEATS].to_numpy(), pdf["truth"].to_numpy()
    labs = np.unique(lab)
    cents = np.array([x[lab == c].mean(axis=0) for c in labs])
    g = x.mean(axis=0)
    b = sum((lab == c).sum() * ((cents[i] - g) ** 2).sum() for i, c in enumerate(labs))
    w = sum(((x[lab == c] - cents[i]) ** 2).sum() for i, c in enumerate(labs))
    n, k = len(x), len(labs)
    ch = K.calinski_harabasz(blobs, "truth", FEATS).collect()[0]
    assert ch["score"] == pytest.approx((b / (k - 1)) / (w / (n - k)))
    s = np.array([np.sqrt(((x[lab == c] - cents[i]) ** 2).sum(axis=1)).mean()
                  for i, c in enumerate(labs)])
    worst = [max((s[i] + s[j]) / np.linalg.norm(cents[i] - cents[j])
                 for j in range(k) if j != i) for i in range(k)]
    db = K.davies_bouldin(blobs, "truth", FEATS).collect()[0]
    assert db["score"] == pytest.approx(np.mean(worst))
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    sil = []
    for i in range(n):
        own = lab == lab[i]
        a = d[i, own].sum() / max(own.sum() - 1, 1)
        bb = min(d[i, lab == c].mean() for c in labs if c != lab[i])
        sil.append(0.0 if own.sum() == 1 else (bb - a) / max(a, bb))
    got = K.silhouette_score(blobs, "key", "truth", FEATS).toPandas()
    assert got["mean_s"].iloc[0] == pytest.approx(np.mean(sil))


def test_mean_squared_silhouette_reads_all_rows(spark, blobs):
    want = K.silhouette_score(blobs, "key", "truth", FEATS).first()["mean_s_squared"]
    assert K.mean_squared_silhouette(blobs, "truth", FEATS) == pytest.approx(want)
    assert K.mean_squared_silhouette(blobs.where("truth = 0"), "truth", FEATS) is None


def test_adjusted_rand_index_matches_formula(spark, blobs):
    pdf = blobs.toPandas()
    other = (pdf["a"] > 2.5).astype(int) + 2 * (pdf["b"] > 2.5).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"x": pdf["truth"], "y": other}))
    cont = pd.crosstab(pdf["truth"], other).to_numpy()

    def c2(v):
        return (v * (v - 1) / 2).sum()
    idx, sa, sb = c2(cont), c2(cont.sum(axis=1)), c2(cont.sum(axis=0))
    exp = sa * sb / c2(np.array([cont.sum()]))
    want = (idx - exp) / ((sa + sb) / 2 - exp)
    assert K.adjusted_rand_index(df, "x", "y").collect()[0]["ari"] == pytest.approx(want)


def test_kmeans_job_labels_every_customer(spark, sf001):
    seg = S.kmeans_segments(spark, sf001)
    n = scale_features(spark, sf001).count()
    assert seg.count() == n
    assert set(r["cluster"] for r in seg.select("cluster").distinct().collect()) <= set(range(5))


def test_report_reads_the_features_once(spark, sf0001):
    """Each statistic reads stored rows, not the raw tables again."""
    files = S.cluster_report(spark, sf0001).inputFiles()
    assert files and not [f for f in files if sf0001 in f]


def test_compare_segmentations_shape(spark, sf001):
    out = S.compare_segmentations(spark, sf001).toPandas()
    assert len(out) == 5 and out["candidate"].is_unique
    assert (out["n_segments"] >= 1).all()


def test_labels_of_every_model_go_to_the_nearest_centroid(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", 5.0)], "id string, x double")
    models = [np.array([[1.0], [3.0]]), np.array([[9.0], [6.0], [0.0]])]
    got = K.label_by_models(df, ["x"], models).select("id", "clusters").collect()
    assert {r["id"]: r["clusters"] for r in got} == {"a": [0, 2], "b": [0, 2], "c": [1, 1]}
