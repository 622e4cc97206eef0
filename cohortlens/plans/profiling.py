"""Profiling and statistics jobs over the raw tables and customer features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import customers as C
from cohortlens.operators import features as M
from cohortlens.operators import profiling as P
from cohortlens.operators import relational as R
from cohortlens.operators.correlations import correlation_pairs
from cohortlens.plans.customers import (DEFAULT_AS_OF, customer_features_as_of,
                                        customer_summary)
from cohortlens.plans.orders import order_summary
from cohortlens.session import checkpoint_root
from cohortlens.sources import tables as src


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape and duplicate-row count of each raw table."""
    return P.dataset_summary(src.read_tables(spark, base_dir, src.MARKETPLACE_TABLES))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, null count and null share of every column of every raw table."""
    return P.null_profile(src.read_tables(spark, base_dir, src.MARKETPLACE_TABLES))


def distinct_levels(spark: SparkSession, base_dir: str, table: str = "products",
                    column: str = "product_category_name") -> DataFrame:
    """Sorted distinct values of one column with their counts."""
    return R.distinct_levels(src.read_table(spark, base_dir, table), column)


def audited_join(spark: SparkSession, base_dir: str, left: str = "purchase_items",
                 right: str = "products", on="product_id", how: str = "left",
                 joined_path: str | None = None) -> DataFrame:
    """Audit of a join of two raw tables (shapes and non-null shares).  The
    joined rows themselves are written to ``joined_path`` when it is given."""
    joined, audit = R.audited_join(src.read_table(spark, base_dir, left),
                                   src.read_table(spark, base_dir, right), on, how)
    if joined_path:
        joined.write.parquet(joined_path)
    return audit


def join_cardinality_check(spark: SparkSession, base_dir: str, left: str = "purchases",
                           right: str = "purchase_items", keys=("order_id",),
                           validate: str = "1:m", strict: bool = False) -> DataFrame:
    """Keys repeated on a side promised to hold each key once."""
    return R.join_cardinality(src.read_table(spark, base_dir, left),
                              src.read_table(spark, base_dir, right), list(keys),
                              validate, strict)


def one_hot_encoding(spark: SparkSession, base_dir: str, columns=("order_status",),
                     drop: str | None = None, levels_path: str | None = None) -> DataFrame:
    """Indicator columns for the levels of order header columns.  The fitted
    levels (column_name, position, level) are written to ``levels_path`` when
    it is given, so that new data can be encoded alike."""
    purchases = src.read_table(spark, base_dir, "purchases").dropDuplicates()
    encoded, fitted = M.one_hot(purchases, list(columns), drop)
    if levels_path:
        spark.createDataFrame([(c, i, v) for c, levels in fitted.levels.items() for i, v in enumerate(levels, 1)],
                              "column_name string, position int, level string").write.parquet(levels_path)
    return encoded.drop("customer_id", "order_purchase_timestamp", "order_approved_at",
                        "order_delivered_carrier_date", "order_delivered_customer_date",
                        "order_estimated_delivery_date")


def scale_features(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   excluded_path: str | None = None) -> DataFrame:
    """The 13 scaled clustering features of one snapshot.  Customers left out,
    whose features have no logarithm, are written with these features to
    ``excluded_path`` when it is given.

    The feature table (one row per customer) is checkpointed first: the scaling
    statistics and the scaled rows both read it, and it is far smaller than the
    orders behind it."""
    checkpoint_root(spark)
    features = customer_features_as_of(spark, base_dir, as_of).checkpoint()
    scaled, excluded = M.scale_features(features)
    if excluded_path:
        excluded.write.parquet(excluded_path)
    return scaled


_scaled = scale_features


def feature_histogram(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      bins: int = 100) -> DataFrame:
    """Equal-width bin counts of each scaled feature."""
    return P.feature_histogram(_scaled(spark, base_dir, as_of), M.SCALED_FEATURES, bins)


def feature_histogram_2d(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         x: str = "monetary_value_sum", y: str = "days_delivery_mean",
                         bins: int = 30, log_scale: bool = False) -> DataFrame:
    """Joint bin counts of two customer features."""
    return P.feature_histogram_2d(customer_features_as_of(spark, base_dir, as_of),
                                  x, y, bins, log_scale)


def log_crosstab(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                 x: str = "total_number_of_purchases",
                 y: str = "review_score_mean") -> DataFrame:
    """Unit-bin cross-tabulation of two features on a log(count + 1) scale."""
    return P.log_crosstab(customer_features_as_of(spark, base_dir, as_of), x, y)


def pair_density(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Kernel densities of each scaled feature and each pair of features."""
    return P.pair_density(_scaled(spark, base_dir, as_of), M.SCALED_FEATURES)


def correlation_matrix(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       features=None) -> DataFrame:
    """Pearson correlations below the diagonal, two places."""
    return P.correlation_matrix(customer_features_as_of(spark, base_dir, as_of),
                                list(features or C.FEATURES))


def customer_summary_correlations(spark: SparkSession, base_dir: str,
                                  as_of=DEFAULT_AS_OF) -> DataFrame:
    """Correlations between all numeric columns of the full customer table:
    which measures repeat each other."""
    checkpoint_root(spark)
    return correlation_pairs(customer_summary(spark, base_dir, as_of).checkpoint())


def pearson_pair(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                 x: str = "days_delivery_mean", y: str = "review_score_mean") -> DataFrame:
    """Pearson correlation of two customer summary columns, three places."""
    return P.pearson_pair(customer_summary(spark, base_dir, as_of), x, y)


def eta_squared(spark: SparkSession, base_dir: str, category: str = "order_status",
                value: str = "review_score") -> DataFrame:
    """Share of an order column's variance explained by a categorical column."""
    return P.eta_squared(order_summary(spark, base_dir), category, value)


def category_box_stats(spark: SparkSession, base_dir: str, category: str = "order_status",
                       value: str = "days_between_purchase_and_delivery") -> DataFrame:
    """Box statistics of an order column per category, with eta squared."""
    return P.category_box_stats(order_summary(spark, base_dir), category, value)


def _pca(spark, base_dir, as_of=DEFAULT_AS_OF):
    """Scaled rows, checkpointed so the fit and the projection read the
    same materialised rows, and the PCA fitted on them."""
    checkpoint_root(spark)
    scaled = _scaled(spark, base_dir, as_of).checkpoint()
    return scaled, M.fit_pca(scaled, M.SCALED_FEATURES)


def pca_variance(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent and cumulative percent of variance per principal component."""
    _, fit = _pca(spark, base_dir, as_of)
    return M.pca_variance(fit, spark)


def pca_components(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weight of each scaled feature on each principal component."""
    _, fit = _pca(spark, base_dir, as_of)
    return M.pca_components(fit, spark)


def pca_projection(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   components=(1, 2, 3), label: bool = True) -> DataFrame:
    """Customer coordinates on principal components, with the RFM segment."""
    scaled, fit = _pca(spark, base_dir, as_of)
    proj = M.pca_projection(scaled, fit, components, keep=[C.KEY])
    if label:
        seg = C.rfm_segments(customer_summary(spark, base_dir, as_of)).select(
            C.KEY, F.col("segment").alias("label"))
        proj = proj.join(seg, C.KEY, "left")
    else:
        proj = proj.withColumn("label", F.lit(None).cast("string"))
    return proj.select(C.KEY, "label", *[f"pc{k}" for k in components])
