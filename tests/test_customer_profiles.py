"""Profiles of customers and segments against pandas and NumPy over the same rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from cohortlens.operators import features as M
from cohortlens.operators.customers import FEATURES, KEY
from cohortlens.plans import customers, orders, segments
from cohortlens.plans import profiling as P


@pytest.fixture(scope="module")
def features(spark, sf0001):
    return customers.customer_features_as_of(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def scaled(spark, sf0001):
    return P.scale_features(spark, sf0001).toPandas()


@pytest.fixture(scope="module")
def labels(spark, sf0001):
    return segments.rfm_labels(spark, sf0001).toPandas()


def test_feature_histogram(spark, sf0001, scaled):
    found = P.feature_histogram(spark, sf0001, bins=7).toPandas()
    assert len(found) == 7 * 13
    for name, part in found.groupby("feature"):
        x, part = scaled[name].to_numpy(), part.sort_values("bin")
        width = np.ptp(x) / 7
        places = np.minimum((x - x.min()) // width, 6).astype(int) if width else np.zeros(len(x), int)
        assert part["count"].tolist() == np.bincount(places, minlength=7).tolist()
        assert part["lower"].iloc[0] == pytest.approx(x.min()) and part["upper"].iloc[-1] == pytest.approx(x.max())


@pytest.mark.parametrize("log_scale", [False, True])
def test_feature_histogram_2d(spark, sf0001, features, log_scale):
    found = P.feature_histogram_2d(spark, sf0001, bins=5, log_scale=log_scale).toPandas()
    both = features[["monetary_value_sum", "days_delivery_mean"]]
    x = (np.log10(both[(both > 0).all(axis=1)]) if log_scale else both).to_numpy()
    counts = np.zeros((5, 5))
    counts[found["bin_x"], found["bin_y"]] = found["count"]
    assert (counts == np.histogram2d(x[:, 0], x[:, 1], 5)[0]).all() and (found["count"] > 0).all()


def test_log_crosstab(spark, sf0001, features):
    found = P.log_crosstab(spark, sf0001, x="days_delivery_mean").toPandas()
    x, y = (np.ceil(features[c] - features[c].min()).astype(int) for c in ("days_delivery_mean", "review_score_mean"))
    assert len(found) == x.max() * y.max()
    for r in found.itertuples():
        n = int(((x == r.bin_x) & (y == r.bin_y)).sum())
        assert r.count == n if isinstance(r.count, int) else r[3] == n
        assert r.cell == pytest.approx(math.log(n + 1))


def test_pair_density(spark, sf0001, scaled):
    found = P.pair_density(spark, sf0001).toPandas()
    assert len(found) == 13 * 100 + 78 * 900
    n = len(scaled)
    a, b = "monetary_value_sum_pp", "days_delivery_mean_pp"
    x = scaled[a].to_numpy()
    h = x.std(ddof=1) * n ** -0.2
    one = found[(found["feature_x"] == a) & found["feature_y"].isna()]
    for r in one.sample(5, random_state=1).itertuples():
        assert r.density == pytest.approx(np.exp(-((r.gx - x) / h) ** 2 / 2).mean() / h / math.sqrt(2 * math.pi))
    xy = scaled[[a, b]].to_numpy()
    spread = np.cov(xy.T) * n ** (-1 / 3)
    two = found[(found["feature_x"] == a) & (found["feature_y"] == b)]
    for r in two.sample(5, random_state=1).itertuples():
        gap = np.array([r.gx, r.gy]) - xy
        kernel = np.exp(-np.einsum("ij,jk,ik->i", gap, np.linalg.inv(spread), gap) / 2)
        assert r.density == pytest.approx(kernel.mean() / (2 * math.pi * math.sqrt(np.linalg.det(spread))))


def test_correlation_matrix_and_pearson_pair(spark, sf0001, features):
    found = P.correlation_matrix(spark, sf0001).toPandas()
    assert len(found) == 78
    for r in found.itertuples():
        assert FEATURES.index(r.feature_x) > FEATURES.index(r.feature_y)
        x, y = features[r.feature_x], features[r.feature_y]
        if np.ptp(x) and np.ptp(y):
            assert r.corr == pytest.approx(np.corrcoef(x, y)[0, 1], abs=0.005 + 1e-9)
        else:
            assert pd.isna(r.corr)
    pair = P.pearson_pair(spark, sf0001).first()
    both = customers.customer_summary(spark, sf0001).select("days_delivery_mean", "review_score_mean").toPandas().dropna()
    assert (pair["n"], pair["pearson"]) == (len(both), pytest.approx(both.corr().iloc[0, 1], abs=0.0005 + 1e-9))


def _box(x: pd.Series, low: float, high: float) -> tuple[float, float]:
    return x[x >= low].min(), x[x <= high].max()


def test_category_box_stats(spark, sf0001):
    found = P.category_box_stats(spark, sf0001).toPandas().set_index("category")
    value = "days_between_purchase_and_delivery"
    rows = orders.order_summary(spark, sf0001).select("order_status", value).toPandas().dropna()
    groups = rows.groupby("order_status")[value]
    assert set(found.index) == set(groups.groups)
    between = sum(len(x) * (x.mean() - rows[value].mean()) ** 2 for _, x in groups)
    for name, x in groups:
        r, (q1, q3) = found.loc[name], x.quantile([0.25, 0.75])
        low, high = _box(x, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
        assert [r["n"], r["mean"], r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"]] == pytest.approx(
            [len(x), x.mean(), q1, x.median(), q3, low, high])
        assert r["n_outliers"] == ((x < low) | (x > high)).sum()
        assert r["eta_squared"] == pytest.approx(between / ((rows[value] - rows[value].mean()) ** 2).sum(), abs=0.0005 + 1e-9)


def test_cluster_profiles(spark, sf0001, features, labels):
    """Sizes, summary and box statistics, alone and in the report that joins them."""
    rows = features.merge(labels, on=KEY)
    sizes = segments.cluster_sizes(spark, sf0001).toPandas().set_index("label")
    assert sizes["n"].to_dict() == rows["label"].value_counts().to_dict()
    assert sizes["pct"].to_dict() == pytest.approx((100 * rows["label"].value_counts(normalize=True)).round(1).to_dict(), abs=0.1)
    keys = ["label", "feature"]
    report = segments.cluster_report(spark, sf0001).toPandas().set_index(keys)
    assert len(report) == 13 * len(sizes)
    for (label, name), r in report.iterrows():
        x = rows.loc[rows["label"] == label, name]
        quantiles = x.quantile([0.01, 0.25, 0.5, 0.75, 0.99]).tolist()
        expected = [len(x), sizes.loc[label, "pct"], x.mean(), x.std(), x.min(), x.max(), *quantiles,
                    *_box(x, quantiles[0], quantiles[-1])]
        assert r.tolist() == pytest.approx(expected, nan_ok=True)
    for part in (segments.cluster_summary(spark, sf0001), segments.cluster_box_stats(spark, sf0001)):
        part = part.toPandas().set_index(keys).sort_index()
        pd.testing.assert_frame_equal(part, report[part.columns].sort_index())


def test_cluster_projection(spark, sf0001, scaled, labels):
    found = segments.cluster_projection(spark, sf0001).toPandas()
    rows = scaled.merge(labels, on=KEY)
    points = found[found["kind"] == "row"].set_index("id").loc[rows[KEY], ["pc1", "pc2", "pc3"]].to_numpy()
    x = rows[M.SCALED_FEATURES].to_numpy() - scaled[M.SCALED_FEATURES].to_numpy().mean(axis=0)
    values = np.linalg.eigvalsh(x.T @ x / len(x))[::-1][:3]
    assert np.allclose(points.T @ points / len(x), np.diag(values), atol=1e-8)
    centroids = found[found["kind"] == "centroid"].set_index("label")
    for label, part in found[found["kind"] == "row"].groupby("label"):
        assert np.allclose(part[["pc1", "pc2", "pc3"]].astype(float).mean(), centroids.loc[label, ["pc1", "pc2", "pc3"]].astype(float))


def test_silhouette_sampled(spark, sf0001):
    """With every customer sampled, the estimate is the exact mean."""
    exact = segments.silhouette_score(spark, sf0001).first()["mean_s"]
    assert segments.silhouette_sampled(spark, sf0001).first()["mean_s_estimate"] == pytest.approx(exact)
    some = segments.silhouette_sampled(spark, sf0001, sample_rows=10).first()
    assert some["n_sampled"] == 10 and -1 <= some["mean_s_estimate"] <= 1


def test_hierarchical_segments(spark, sf0001, scaled):
    nodes = segments.hierarchical_segments(spark, sf0001, depth=2).toPandas().set_index("node")
    assert nodes.loc["", "n_customers"] == len(scaled)
    leaves = nodes[nodes["leaf"]]
    assert leaves["n_customers"].sum() == len(scaled) and leaves["depth"].max() <= 2
