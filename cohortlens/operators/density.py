"""Density-based segments (DBSCAN) for a few dimensions, as Spark joins.

A point is *core* when at least ``min_pts`` points, itself included, lie
within Euclidean distance ``eps``; core points within ``eps`` of each other
are connected, and each connected group is a cluster.  A non-core point
within ``eps`` of a core point is *border* and joins the smallest such
cluster number; the rest are *noise* (cluster -1).  Clusters are numbered
from 0 by the smallest key among their core points.

Plan:

* Identical points are collapsed to one *location* with a weight, so a hot
  group of copies costs one row.  A location is named by the smallest key
  among its points.
* Space is cut into cells of side ``eps / sqrt(d)``: any two points of one
  cell are within ``eps``.  A cell of ``min_pts`` points has core points only.
  The few points of any other cell are compared with the cells nearby, which
  gives a count for each, never a table of pairs.
* The core points of a cell belong together, so clusters are connected groups of
  cells.  Cells are cut into boxes with one point each to stand for the rest.
  Where these points are within ``eps``, their cells are connected.  Other cells
  are compared point by point, and only the boxes within reach, if nothing else
  connects them yet.
* Connected groups are found by propagating the smallest name along the
  links until nothing changes; each round is stored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.relational import with_global_position
from cohortlens.session import checkpoint_root, stored

#: Boxes along each side of a cell.
_BOXES = 4


def _offsets(d: int) -> list[tuple[int, ...]]:
    """Cell offsets whose boxes may hold a point within eps of a point of
    the centre cell (cells of side eps / sqrt(d)), the centre excluded."""
    r = 1 + math.isqrt(d)
    out = []
    for o in itertools.product(range(-r, r + 1), repeat=d):
        gap = sum(max(abs(v) - 1, 0) ** 2 for v in o)
        if any(o) and gap <= d:
            out.append(o)
    return out


def _dist2(prefix_a: str, prefix_b: str, d: int) -> Column:
    return sum(((F.col(f"{prefix_a}{i}") - F.col(f"{prefix_b}{i}")) ** 2 for i in range(d)),
               F.lit(0.0))


def _nearby(rows: DataFrame, d: int) -> DataFrame:
    """The rows once per cell (``near``) that may hold a point within eps of them."""
    offsets = F.array(*[F.array(*[F.lit(v).cast("long") for v in o]) for o in _offsets(d)])
    # The planner takes the result for as small as ``rows``; the hint keeps it from being broadcast.
    return (rows.withColumn("_offset", F.explode(offsets))
            .withColumn("near", F.zip_with("cell", "_offset", lambda a, b: a + b))
            .drop("_offset").hint("merge"))


def _renamed(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}{c}" for c in df.columns])


def _connected(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``head, label`` with the smallest label that each head reaches over the
    links (``a_head, b_head``)."""
    links = stored(links.unionByName(links.select(F.col("b_head").alias("a_head"), F.col("a_head").alias("b_head")))
                   .distinct())
    while True:
        best = (links.join(labels, F.col("a_head") == F.col("head"))
                .groupBy(F.col("b_head").alias("head")).agg(F.min("label").alias("offer")))
        step = stored(labels.join(best, "head", "left").select(
            "head", F.least("label", "offer").alias("label"), (F.col("offer") < F.col("label")).alias("_moved")))
        labels = step.drop("_moved")
        if step.where("_moved").isEmpty():
            return labels


def _cell_clusters(cores: DataFrame, d: int, side: float, eps2: float) -> DataFrame:
    """``cell, label``: the smallest core location of the cluster of each cell with core locations."""
    heads = cores.groupBy("cell").agg(F.min("loc").alias("head"))
    coords = [f"x{i}" for i in range(d)]
    boxed = cores.withColumn("box", F.array(*[F.floor(F.col(c) / F.lit(side / _BOXES)) for c in coords]))
    boxes = stored(boxed.groupBy("cell", "box").agg(
        F.min(F.struct(*coords)).alias("one"), *[F.min(c).alias(f"low{i}") for i, c in enumerate(coords)],
        *[F.max(c).alias(f"high{i}") for i, c in enumerate(coords)])
        .join(heads, "cell").select("*", "one.*").drop("one"))
    pairs = (_renamed(_nearby(boxes, d), "a_").where("a_cell < a_near")
             .join(_renamed(boxes, "b_"), F.col("a_near") == F.col("b_cell")))
    close = stored(pairs.where(_dist2("a_x", "b_x", d) <= F.lit(eps2)).select("a_head", "b_head").distinct())
    labels = _connected(heads.select("head", F.col("head").alias("label")), close)

    gap = sum((F.greatest(F.col(f"a_low{i}") - F.col(f"b_high{i}"), F.col(f"b_low{i}") - F.col(f"a_high{i}"),
                          F.lit(0.0)) ** 2 for i in range(d)), F.lit(0.0))
    apart = (pairs.where(gap <= F.lit(eps2))
             .join(_renamed(labels, "a_"), "a_head").join(_renamed(labels, "b_"), "b_head")
             .where("a_label <> b_label").select("a_head", "b_head", "a_cell", "a_box", "b_cell", "b_box"))
    points = boxed.select("cell", "box", *coords)
    found = (stored(apart).join(_renamed(points, "a_"), ["a_cell", "a_box"])
             .join(_renamed(points, "b_"), ["b_cell", "b_box"])
             .where(_dist2("a_x", "b_x", d) <= F.lit(eps2)).select("a_head", "b_head").distinct())
    return heads.join(_connected(labels, close.unionByName(found)), "head").select("cell", "label")


def density_segments(df: DataFrame, key: str, features: Sequence[str], eps: float = 0.3,
                     min_pts: int = 10) -> DataFrame:
    """(key, kind, cluster) for every row of ``df`` with all features set."""
    checkpoint_root(df.sparkSession)
    features = list(features)
    d = len(features)
    side = eps / math.sqrt(d) * (1.0 - 1e-12)
    eps2 = eps * eps
    pts = stored(df.select(F.col(key).cast("string").alias("_key"),
                           *[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)])
                 .na.drop())
    coords = [f"x{i}" for i in range(d)]
    cell = F.array(*[F.floor(F.col(c) / F.lit(side)).cast("long") for c in coords])
    locs = stored(pts.groupBy(*coords).agg(F.min("_key").alias("loc"), F.count(F.lit(1)).alias("w"))
                  .withColumn("cell", cell))

    def near(some: DataFrame, others: DataFrame) -> DataFrame:
        """Pairs within eps of locations in different cells."""
        return (_renamed(_nearby(some, d), "a_").join(_renamed(others, "b_"), F.col("a_near") == F.col("b_cell"))
                .where(_dist2("a_x", "b_x", d) <= F.lit(eps2)))

    sized = locs.join(locs.groupBy("cell").agg(F.sum("w").alias("cell_w")), "cell")
    thin = stored(sized.where(F.col("cell_w") < min_pts))
    far_w = near(thin, locs).groupBy(F.col("a_loc").alias("loc")).agg(F.sum("b_w").alias("far_w"))
    status = stored(sized.join(far_w, "loc", "left").select(
        "loc", "cell", *coords,
        (F.col("cell_w") + F.coalesce(F.col("far_w"), F.lit(0)) >= F.lit(min_pts)).alias("core")))
    cores = status.where("core").drop("core")
    labels = stored(_cell_clusters(cores, d, side, eps2))
    numbers = with_global_position(labels.select("label").distinct(), "label", "_pos") \
        .select("label", (F.col("_pos") - 1).cast("int").alias("cluster"))
    clusters = labels.join(numbers, "label").select("cell", "cluster")

    # Border: the smallest cluster number among core locations in the same cell or within eps.
    others = status.where(~F.col("core")).drop("core")
    linked = (near(others, cores.join(clusters, "cell"))
              .groupBy(F.col("a_loc").alias("loc")).agg(F.min("b_cluster").alias("link_cluster")))
    border = (others.join(clusters.withColumnRenamed("cluster", "cell_cluster"), "cell", "left")
              .join(linked, "loc", "left")
              .select(*coords, F.least("cell_cluster", "link_cluster").alias("cluster")))
    per_loc = cores.join(clusters, "cell").select(*coords, F.lit("core").alias("kind"), "cluster").unionByName(
        border.select(*coords,
                      F.when(F.col("cluster").isNull(), F.lit("noise")).otherwise(F.lit("border")).alias("kind"),
                      F.coalesce(F.col("cluster"), F.lit(-1)).alias("cluster")))
    return pts.join(per_loc, coords).select(F.col("_key").alias(key), "kind",
                                            F.col("cluster").cast("int").alias("cluster"))
