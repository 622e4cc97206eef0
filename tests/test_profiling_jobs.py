"""PCA and scaling jobs against NumPy on the same scaled rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cohortlens.operators import features as M
from cohortlens.operators import profiling as O
from cohortlens.plans import profiling as P


def test_pca_matches_numpy(spark, sf001):
    scaled = P.scale_features(spark, sf001).toPandas()
    x = scaled[M.SCALED_FEATURES].to_numpy(float)
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False, bias=True))
    order = np.argsort(values)[::-1]
    comps = vectors[:, order].T
    comps *= np.sign(comps[np.arange(len(comps)), np.abs(comps).argmax(axis=1)])[:, None]
    share = 100 * values[order] / values.sum()

    var = P.pca_variance(spark, sf001).toPandas().sort_values("component")
    assert np.allclose(var["variance_pct"], share, atol=1e-6)
    assert np.allclose(var["cumulative_pct"], np.cumsum(share), atol=1e-6)

    got = P.pca_components(spark, sf001).toPandas()
    w = got.pivot(index="component", columns="feature", values="weight")[M.SCALED_FEATURES]
    distinct = np.r_[np.abs(np.diff(values[order])) > 1e-9, True]
    assert np.allclose(w.to_numpy()[distinct], comps[distinct], atol=1e-6)

    proj = P.pca_projection(spark, sf001, label=False).toPandas().sort_values(
        "customer_unique_id")
    ref = scaled.sort_values("customer_unique_id")
    want = (ref[M.SCALED_FEATURES].to_numpy(float) - x.mean(axis=0)) @ comps[:3].T
    if distinct[:3].all():
        assert np.allclose(proj[["pc1", "pc2", "pc3"]].to_numpy(), want, atol=1e-6)


def test_scaled_features_are_standardised(spark, sf001):
    scaled = P.scale_features(spark, sf001).toPandas()
    for f in ["monetary_value_sum_pp", "days_delivery_mean_pp", "review_score_mean_pp",
              "days_last_purchase_pp"]:
        col = scaled[f].to_numpy(float)
        assert abs(col.mean()) < 1e-9
        assert abs(col.std() - 1) < 1e-9 or col.std() == 0


def test_exact_percentiles_match_spark_percentile(spark):
    from pyspark.sql import functions as F

    from cohortlens.operators.profiling import exact_percentiles
    # Made-up rows: one hot group, a null group key, a single-row group, ties.
    rng = np.random.default_rng(1)
    rows = [("hot" if i % 3 else ("b" if i % 2 else None), float(rng.integers(0, 50)))
            for i in range(3000)] + [("solo", 7.0), ("b", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    got = {r["g"]: (r["n"], r["_q"]) for r in exact_percentiles(df, ["g"], "v", probs).collect()}
    want = {r["g"]: (r["n"], r["_q"]) for r in df.groupBy("g").agg(
        F.count("v").alias("n"), F.percentile("v", probs).alias("_q")).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and np.allclose(got[k][1], want[k][1])
    whole = exact_percentiles(df, [], "v", probs).collect()[0]
    assert np.allclose(whole["_q"], df.agg(F.percentile("v", probs)).collect()[0][0])


def test_tied_values_do_not_fill_one_partition(spark):
    """With 95 % equal values the percentiles hold and rank distinct values only."""
    from pyspark.sql import functions as F

    from cohortlens.operators.profiling import describe_features
    df = spark.range(20000).select(F.when(F.col("id") % 20 > 0, 1.0).otherwise(F.col("id") / 7.0).alias("v"))
    got = describe_features(df, ["v"]).first()
    v = df.toPandas()["v"]
    assert got["n"] == 20000 and got["max"] == v.max()
    assert np.allclose([got["p25"], got["p50"], got["p75"]], v.quantile([0.25, 0.5, 0.75]))


def test_box_stats_leave_a_large_category_spread_out(spark):
    """Rows of one category are not gathered in one task to be joined with their percentiles."""
    df = spark.range(40_000).select(F.when(F.col("id") % 100 > 0, "a").otherwise("b").alias("c"),
                                    (F.col("id") * 7919 % 10_007).cast("double").alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        out = O.category_box_stats(df, "c", "v")
        assert "SortMergeJoin" not in out._jdf.queryExecution().executedPlan().toString()
        assert {r["category"]: r["n"] for r in out.collect()} == {"a": 39_600, "b": 400}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
