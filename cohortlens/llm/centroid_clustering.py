"""K-means over integer vectors with a distance matrix that is updated, not recomputed.

Each vector keeps its exact dot product with every centroid.  When the centroids move,
only their components that changed are multiplied again, and the nearest centroid
follows from |c|^2 - 2 x.c.  All sums are integers, so the result does not depend on how
the rows are partitioned.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import settled
from cohortlens.llm.vectors import integer_vectors, list_array, matrix_of
from cohortlens.session import ship_package


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ``seed:id`` has the smallest SHA-256, in hash order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(drawn, "x").limit(clusters).collect()
    return np.array([row["x"] for row in rows], dtype=np.int64)


def _with_products(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Adds ``products``: the dot product of each vector with each centroid."""
    def run(batches):
        for batch in batches:
            x = matrix_of(batch.column("x"), centroids.shape[1]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(x @ centroids.T)],
                                             [*batch.schema.names, "products"])
    return vectors.mapInArrow(run, f"{_ddl(vectors)}, products array<bigint>")


def _moved(state: DataFrame, change: np.ndarray) -> DataFrame:
    """The state after the centroids moved by ``change``: only nonzero changes are multiplied."""
    steps = [(number, np.flatnonzero(row), row[row != 0]) for number, row in enumerate(change) if row.any()]

    def run(batches):
        for batch in batches:
            x = matrix_of(batch.column("x"), change.shape[1])
            products = matrix_of(batch.column("products"), len(change)).copy()
            for number, places, by in steps:
                products[:, number] += x[:, places].astype(np.int64) @ by
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("x"), list_array(products)],
                                             ["id", "x", "products"])
    return state.mapInArrow(run, _ddl(state))


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in df.schema)


def _nearest(products: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row, the smaller number at ties, and |c|^2 - 2 x.c."""
    gaps = norms - 2 * products
    cluster = gaps.argmin(axis=1)
    return cluster, gaps[np.arange(len(gaps)), cluster]


def _cluster_means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floor of the mean vector of each cluster; an empty cluster keeps its centroid.

    Every partition sends one row per cluster and component, whatever its size.
    """
    clusters, width = centroids.shape
    norms = (centroids ** 2).sum(axis=1)

    def run(batches):
        sums = np.zeros((clusters, width + 1), dtype=np.int64)
        for batch in batches:
            x = matrix_of(batch.column("x"), width).astype(np.int64)
            cluster, _ = _nearest(matrix_of(batch.column("products"), clusters), norms)
            for number in np.unique(cluster):
                mine = x[cluster == number]
                sums[number, :width] += mine.sum(axis=0)
                sums[number, width] += len(mine)
        number, place = np.indices(sums.shape)
        filled = sums[:, width][number.ravel()] > 0
        yield pa.RecordBatch.from_arrays([pa.array(part.ravel()[filled]) for part in (number, place, sums)],
                                         ["cluster", "place", "total"])

    totals = (state.select("x", "products").mapInArrow(run, "cluster bigint, place bigint, total bigint")
              .groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))).collect()
    found = {(row["cluster"], row["place"]): int(row["total"]) for row in totals}
    means = centroids.copy()
    for (number, place), total in found.items():
        if place < width:
            means[number, place] = total // found[number, width]
    return means


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    clusters: int = 16, rounds: int = 3, width: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """``id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of each vector.

    Entries become integers, floor(scale * c).  The first centroids are drawn by a hash of
    the id.  Each round assigns every vector to the nearest centroid (squared Euclidean
    distance, the smaller number at ties) and moves the centroids to the floor of their
    vectors' means; then vectors are assigned once more.  ``distance`` is squared.

    Vectors that are null, of another length or with null or non-finite entries get no
    row.  Repeated rows and a null id are rows like others; with fewer vectors than
    ``clusters`` each starts one, and an empty table gives no rows.  Other columns of the
    table are not read.
    """
    ship_package(vectors.sparkSession)
    kept = integer_vectors(vectors, id_column, vector_column, width, scale, isqrt(2 ** 61 // width) // 2)
    centroids = first_centroids(kept, clusters, seed)
    if not len(centroids):
        return _assigned(_with_products(kept, np.zeros((1, width), np.int64)),
                         np.zeros((1, width), np.int64), {}, id_column)
    state = settled(_with_products(kept, centroids))
    for _ in range(rounds):
        means = _cluster_means(state, centroids)
        if (means == centroids).all():
            break
        state = settled(_moved(state, means - centroids))
        centroids = means
    spread = _distances(state, centroids).groupBy("cluster").agg(F.sum("distance").alias("total")).collect()
    return _assigned(state, centroids, {row["cluster"]: row["total"] for row in spread}, id_column)


def _distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id, cluster, distance`` for each vector of the state."""
    clusters, width = centroids.shape
    norms = (centroids ** 2).sum(axis=1)

    def run(batches):
        for batch in batches:
            x = matrix_of(batch.column("x"), width).astype(np.int64)
            cluster, gap = _nearest(matrix_of(batch.column("products"), clusters), norms)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array((x ** 2).sum(axis=1) + gap)],
                ["id", "cluster", "distance"])
    return state.mapInArrow(run, f"id {state.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def _assigned(state: DataFrame, centroids: np.ndarray, inertia: dict[int, int], id_column: str) -> DataFrame:
    """The final assignment, with what is known of each cluster beside it."""
    def of_cluster(values):
        return F.element_at(F.array(*[F.lit(value) for value in values]), F.col("cluster") + 1)

    names = [hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest() for row in centroids]
    return _distances(state, centroids).select(
        F.col("id").alias(id_column), "cluster", "distance",
        of_cluster([inertia.get(number, 0) for number in range(len(centroids))]).cast("long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(names).alias("centroid_sha256"))
