"""Segmentation jobs: k-means segments, assignment, profiles and scores.

Profiles and scores take any label column; by default the label is the RFM
segment of each customer at the same date, which is deterministic.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import customers as C
from cohortlens.operators import features as M
from cohortlens.operators import segments as K
from cohortlens.operators.merge_tree import merge_tree
from cohortlens.plans.customers import (DEFAULT_AS_OF, customer_features_as_of,
                                        customer_summary)
from cohortlens.plans.profiling import _scaled
from cohortlens.session import checkpoint_root, stored

SECOND_DATE = "2017-08-30 00:00:00"


def rfm_labels(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """customer_unique_id and its RFM segment as ``label``."""
    return C.rfm_segments(customer_summary(spark, base_dir, as_of)).select(
        C.KEY, F.col("segment").alias("label"))


def _labelled_features(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customer_features_as_of(spark, base_dir, as_of).join(
        rfm_labels(spark, base_dir, as_of), C.KEY, "left")


def _labelled_scaled(spark, base_dir, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Scaled features with the RFM label, checkpointed: the scores read it
    several times (per label, per pair of labels, per block of rows)."""
    checkpoint_root(spark)
    return _scaled(spark, base_dir, as_of).join(rfm_labels(spark, base_dir, as_of),
                                                C.KEY, "left").checkpoint()


def fit_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, k: int = 5,
                 n_starts: int = 10):
    """Scaled rows at ``as_of`` and the best-of-``n_starts`` k-means fit."""
    checkpoint_root(spark)
    scaled = _scaled(spark, base_dir, as_of).checkpoint()
    return scaled, K.fit_kmeans(scaled, M.SCALED_FEATURES, k=k, n_starts=n_starts,
                                key=C.KEY)


def kmeans_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                    k: int = 5, n_starts: int = 10) -> DataFrame:
    """Five k-means segments of the scaled customers (best of ten starts):
    each customer's cluster and squared distance to its centroid."""
    scaled, fit = fit_segments(spark, base_dir, as_of, k, n_starts)
    return K.assign_segments(scaled, M.SCALED_FEATURES, fit.centroids, keep=[C.KEY])


def kmeans_model(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                 k: int = 5, n_starts: int = 10) -> DataFrame:
    """The centroid table (cluster, centroid, size, inertia) of the fit."""
    _, fit = fit_segments(spark, base_dir, as_of, k, n_starts)
    return K.centroid_table(spark, fit)


def assign_segments(spark: SparkSession, base_dir: str, model_as_of=DEFAULT_AS_OF,
                    as_of=SECOND_DATE, centroids: np.ndarray | None = None) -> DataFrame:
    """Customers at ``as_of`` (scaled with that date's own statistics) given
    the nearest centroid of the model fitted at ``model_as_of``."""
    if centroids is None:
        _, fit = fit_segments(spark, base_dir, model_as_of)
        centroids = fit.centroids
    return K.assign_segments(_scaled(spark, base_dir, as_of), M.SCALED_FEATURES,
                             centroids, keep=[C.KEY])


def cluster_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean, sample std, min and max of each feature per segment."""
    return K.cluster_summary(_labelled_features(spark, base_dir, as_of), "label", C.FEATURES)


def cluster_box_stats(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percentiles and 1st-99th percentile whiskers per segment and feature."""
    return K.cluster_box_stats(stored(_labelled_features(spark, base_dir, as_of)), "label",
                               C.FEATURES)


def cluster_sizes(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and percentage per segment."""
    return K.cluster_sizes(_labelled_features(spark, base_dir, as_of), "label")


def cluster_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Segment profile: sizes, summary and box statistics per feature."""
    # Stored, as the sizes and each statistic read these rows.
    return K.cluster_report(stored(_labelled_features(spark, base_dir, as_of)), "label", C.FEATURES)


def adjusted_rand_index(spark: SparkSession, base_dir: str, first=DEFAULT_AS_OF,
                        second=SECOND_DATE) -> DataFrame:
    """Agreement of the RFM segments of the same customers at two dates."""
    a = rfm_labels(spark, base_dir, first).withColumnRenamed("label", "_a")
    b = rfm_labels(spark, base_dir, second).withColumnRenamed("label", "_b")
    return K.adjusted_rand_index(a.join(b, C.KEY), "_a", "_b")


def silhouette_score(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact per-customer and mean silhouette of the RFM segments."""
    return K.silhouette_score(_labelled_scaled(spark, base_dir, as_of), C.KEY, "label",
                              M.SCALED_FEATURES)


def silhouette_sampled(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       sample_rows: int = 20000) -> DataFrame:
    """Mean silhouette estimated from a hash sample scored against all rows."""
    return K.silhouette_sampled(_labelled_scaled(spark, base_dir, as_of), C.KEY, "label",
                                M.SCALED_FEATURES, sample_rows)


def calinski_harabasz(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Calinski-Harabasz score of the RFM segments on the scaled features."""
    return K.calinski_harabasz(_labelled_scaled(spark, base_dir, as_of), "label",
                               M.SCALED_FEATURES)


def davies_bouldin(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Davies-Bouldin score of the RFM segments on the scaled features."""
    return K.davies_bouldin(_labelled_scaled(spark, base_dir, as_of), "label",
                            M.SCALED_FEATURES)


def cluster_projection(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers and segment centroids on the first three components."""
    labelled = _labelled_scaled(spark, base_dir, as_of).where(F.col("label").isNotNull())
    fit = M.fit_pca(_scaled(spark, base_dir, as_of), M.SCALED_FEATURES)
    comps = (1, 2, 3)
    rows = labelled.select(F.lit("row").alias("kind"), F.col(C.KEY).alias("id"), "label",
                           *fit.projection_columns(comps))
    cents = labelled.groupBy("label").agg(*[F.avg(f).alias(f) for f in M.SCALED_FEATURES])
    cent_rows = cents.select(F.lit("centroid").alias("kind"), F.col("label").alias("id"),
                             "label", *fit.projection_columns(comps))
    return rows.unionByName(cent_rows)


DENSITY_FEATURES = ["days_last_purchase_pp", "total_number_of_purchases_pp",
                    "monetary_value_sum_pp"]


def density_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     eps: float = 0.3, min_pts: int = 10) -> DataFrame:
    """DBSCAN segments on scaled recency, frequency and spend: each
    customer's kind (core, border, noise) and cluster (-1 for noise)."""
    from cohortlens.operators.density import density_segments as dbscan
    return dbscan(_scaled(spark, base_dir, as_of), C.KEY, DENSITY_FEATURES, eps, min_pts)


def hierarchical_segments(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                          depth: int = 3) -> DataFrame:
    """Tree of nested segments from repeated two-way splits of the scaled
    customers: (node, parent, depth, n_customers, leaf) per node."""
    from cohortlens.operators.hierarchy import hierarchical_labels, node_sizes
    labels = hierarchical_labels(_scaled(spark, base_dir, as_of), C.KEY,
                                 M.SCALED_FEATURES, depth)
    return node_sizes(labels)


def segment_merge_tree(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The tree of customers from the bottom up: each merge with its Ward
    distance and the number of customers under it.  A large step between the
    distances of the last merges shows how many segments there are."""
    return merge_tree(_scaled(spark, base_dir, as_of), C.KEY, M.SCALED_FEATURES)


def _candidate_labels(spark, base_dir, as_of):
    """(name, algorithm, feature set, features, labelled rows) per candidate."""
    from cohortlens.operators.density import density_segments as dbscan
    from cohortlens.operators.hierarchy import hierarchical_labels
    checkpoint_root(spark)
    scaled = _scaled(spark, base_dir, as_of).checkpoint()
    rfm = DENSITY_FEATURES
    out = []
    for feats, tag in [(M.SCALED_FEATURES, "all_13"), (rfm, "rfm_3")]:
        fit = K.fit_kmeans(scaled, feats, k=5, n_starts=10, key=C.KEY)
        lab = K.assign_segments(scaled, feats, fit.centroids, keep=[C.KEY]) \
            .select(C.KEY, F.col("cluster").cast("string").alias("label"))
        out.append((f"kmeans_5_{tag}", "kmeans", tag, feats, lab))
    tree = hierarchical_labels(scaled, C.KEY, M.SCALED_FEATURES, depth=3) \
        .select(C.KEY, F.col("node").alias("label"))
    out.append(("hierarchical_8_all_13", "hierarchical", "all_13", M.SCALED_FEATURES, tree))
    out.append(("rfm_quintiles_all_13", "rfm", "all_13", M.SCALED_FEATURES,
                rfm_labels(spark, base_dir, as_of)))
    dens = dbscan(scaled, C.KEY, rfm).select(
        C.KEY, F.when(F.col("cluster") >= 0, F.col("cluster").cast("string")).alias("label"))
    out.append(("density_rfm_3", "density", "rfm_3", rfm, dens))
    return scaled, out


def compare_segmentations(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Several segmentations scored side by side on their own feature sets:
    silhouette with squared distances over all rows, Calinski-Harabasz and Davies-Bouldin (density noise
    is left unlabelled and out of the scores)."""
    scaled, cands = _candidate_labels(spark, base_dir, as_of)
    rows = None
    for name, algo, tag, feats, lab in cands:
        # Stored, as each score reads the labels and some take long to compute.
        df = stored(scaled.join(lab, C.KEY, "left"))
        sil = K.mean_squared_silhouette(df, "label", feats)
        ch = K.calinski_harabasz(df, "label", feats).select(
            F.col("n").alias("n_labelled"), F.col("k").alias("n_segments"),
            F.col("score").alias("calinski_harabasz"))
        db = K.davies_bouldin(df, "label", feats).select(F.col("score").alias("davies_bouldin"))
        # Each side is a single row.
        one = (ch.crossJoin(db)
               .select(F.lit(name).alias("candidate"), F.lit(algo).alias("algorithm"),
                       F.lit(tag).alias("feature_set"), "n_labelled", "n_segments",
                       F.lit(sil).cast("double").alias("silhouette"), "calinski_harabasz", "davies_bouldin"))
        rows = one if rows is None else rows.unionByName(one)
    return rows
