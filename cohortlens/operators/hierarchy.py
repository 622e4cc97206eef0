"""Top-down hierarchical segments: repeated two-way k-means splits.

Every node at one depth is split together: one grouped k-means fit (k = 2)
per depth, each node fitted on its own rows, then every row moves to the
nearer child centroid through a broadcast join with the centroid table
(two centroids per node, so its size is bounded by the number of nodes, not
by the rows).  A node is named by its path from the root ("" for the root,
then "0", "1", "00", ...); nodes with fewer than ``min_split`` rows are not
split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.segments import fit_kmeans_grouped, nearest_of_array
from cohortlens.session import checkpoint_root


def hierarchical_labels(df: DataFrame, key: str, features: Sequence[str], depth: int = 3,
                        min_split: int = 2, n_starts: int = 3) -> DataFrame:
    """(key, features..., node): each row's leaf node after ``depth`` levels."""
    spark = df.sparkSession
    checkpoint_root(spark)
    features = list(features)
    rows = df.select(key, *[F.col(f).cast("double").alias(f) for f in features]) \
        .na.drop().withColumn("node", F.lit("")).checkpoint()
    for _ in range(depth):
        sizes = rows.groupBy("node").count()
        splittable = sizes.where(F.col("count") >= min_split).select("node")
        to_split = rows.join(F.broadcast(splittable), "node", "left_semi") \
            if splittable.limit(1).count() else None
        if to_split is None:
            break
        fits = fit_kmeans_grouped(to_split, "node", features, k=2, n_starts=n_starts, key=key)
        table = spark.createDataFrame(
            [(node, [[float(v) for v in c] for c in fit.centroids])
             for node, fit in fits.items()],
            "node string, _cents array<array<double>>")
        # One row per split node: bounded by 2^depth.
        moved = rows.join(F.broadcast(table), "node", "left")
        child = nearest_of_array(features, F.col("_cents"))["cluster"]
        rows = moved.select(key, *features, F.when(F.col("_cents").isNull(), F.col("node"))
                            .otherwise(F.concat(F.col("node"), child.cast("string")))
                            .alias("node")).checkpoint()
    return rows


def node_sizes(labels: DataFrame, node: str = "node") -> DataFrame:
    """(node, parent, depth, n_customers, leaf) for every node of the tree:
    each row counts under its leaf and every ancestor of it."""
    path = F.col(node)
    prefixes = F.transform(F.sequence(F.lit(0), F.length(path)),
                           lambda i: F.substring(path, 1, i))
    counted = (labels.select(F.explode(prefixes).alias("node_id"), path.alias("_leaf"))
               .groupBy("node_id").agg(F.count(F.lit(1)).alias("n_customers"),
                                        F.max((F.col("_leaf") == F.col("node_id"))
                                              .cast("int")).alias("_is_leaf")))
    d = F.length("node_id")
    return counted.select(
        F.col("node_id").alias("node"),
        F.when(d > 0, F.substring("node_id", 1, d - 1)).alias("parent"),
        d.cast("int").alias("depth"), F.col("n_customers").cast("bigint").alias("n_customers"),
        (F.col("_is_leaf") == 1).alias("leaf"))
