"""Segmentation: k-means fits, nearest-centroid assignment, segment profiles
and agreement / quality scores.

Model parameters (centroids, a few numbers per segment) are the only values
that reach the driver.  Assignment is a projection: the centroid set (k
vectors) is a literal array, and each row's nearest centroid is the minimum
of an array of (squared distance, cluster) structs, so ties go to the lower
cluster number without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import expressions as X
from cohortlens.operators.blocks import (BLOCK_ROWS, compare_blocks, pack, squared_distances,
                                         squared_distances_by_product)
from cohortlens.operators.profiling import box_stats, unpivot_features
from cohortlens.session import ship_package


# --- assignment ---------------------------------------------------------------

def squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    expr = None
    for f, c in zip(features, centroid):
        d = F.col(f) - F.lit(float(c))
        expr = d * d if expr is None else expr + d * d
    return expr


def nearest_centroid(features: Sequence[str], centroids: np.ndarray) -> Column:
    """Struct (d, cluster) of the nearest centroid; ties to the lower number."""
    cands = [F.struct(squared_distance(features, c).alias("d"),
                      F.lit(j).cast("int").alias("cluster"))
             for j, c in enumerate(centroids)]
    return F.array_min(F.array(*cands))


def assign_segments(df: DataFrame, features: Sequence[str], centroids: np.ndarray,
                    keep: Sequence[str] = ()) -> DataFrame:
    """Each row's nearest centroid (cluster) and its squared distance."""
    best = nearest_centroid(features, centroids)
    return df.select(*keep, best["cluster"].alias("cluster"),
                     best["d"].alias("dist_sq"))


def nearest_of_array(features: Sequence[str], centroids: Column) -> Column:
    """Struct (d, cluster) of the nearest of the centroids held in an
    ``array<array<double>>`` column (coordinates in ``features`` order);
    ties go to the lower index.  Lets rows of many snapshots be labelled by
    their own model in one projection after a broadcast join."""
    features = list(features)

    def dist(c):
        expr = None
        for i, f in enumerate(features):
            d = F.col(f) - c[i]
            expr = d * d if expr is None else expr + d * d
        return expr

    cands = F.transform(centroids, lambda c, j: F.struct(dist(c).alias("d"),
                                                          j.cast("int").alias("cluster")))
    return F.array_min(cands)


def label_by_models(df: DataFrame, features: Sequence[str], models: Sequence[np.ndarray]) -> DataFrame:
    """``df`` with ``clusters array<int>``: each row's nearest centroid in every one of
    ``models``; ties go to the lower number.  Rows stream through NumPy in batches."""
    ship_package(df.sparkSession)
    features = list(features)

    def run(batches):
        for batch in batches:
            x = np.column_stack([batch.column(f).to_numpy(zero_copy_only=False) for f in features])
            labels = np.column_stack([squared_distances(x, m).argmin(axis=1) for m in models]).astype(np.int32)
            starts = np.arange(0, labels.size + 1, len(models), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(pa.array(starts), pa.array(labels.ravel()))],
                [*batch.schema.names, "clusters"])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("clusters", T.ArrayType(T.IntegerType()))]))


# --- k-means ------------------------------------------------------------------

@dataclass
class KMeansFit:
    """Centroids numbered by ascending coordinates (compared in feature
    order), member counts and the inertia (sum of squared distances)."""
    features: list[str]
    centroids: np.ndarray
    sizes: np.ndarray
    inertia: float


_U53 = float(2 ** 53)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-mixed 64-bit value from a 64-bit input."""
    x = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(h: np.ndarray, start: int, step: int) -> np.ndarray:
    """Deterministic uniform (0, 1) per row, start and step, from a row hash."""
    with np.errstate(over="ignore"):
        offset = np.array([start * 1024 + step + 1], dtype=np.uint64) * _GOLDEN
        x = h + offset[0]
        return ((_mix64(x) >> np.uint64(11)).astype(np.float64) + 0.5) / _U53


def _nearest(x: np.ndarray, cents: np.ndarray):
    """Squared distances of rows ``x`` (n, d) to centres (S, c, d): the
    nearest index and its distance per start, both of shape (n, S)."""
    d2 = ((x[:, None, None, :] - cents[None, :, :, :]) ** 2).sum(axis=3)
    idx = d2.argmin(axis=2)
    return idx, np.take_along_axis(d2, idx[:, :, None], axis=2)[:, :, 0]


def _assigned_with_gaps(x: np.ndarray, cents: np.ndarray):
    """``_nearest`` by one matrix product, with results of shape (S, n), and how much
    further away the second nearest centre is.  Rows that lie as near to two centres,
    to rounding, are settled by ``_nearest`` itself."""
    starts, k, d = cents.shape
    middle = cents.mean(axis=(0, 1))
    near, c = x - middle, (cents - middle).transpose(1, 0, 2).reshape(k * starts, d)
    size, reach = (near ** 2).sum(axis=1), (c ** 2).sum(axis=1)
    d2 = (reach[:, None] - 2 * (c @ near.T) + size).reshape(k, starts, len(x))
    best, idx = d2[0].copy(), np.zeros((starts, len(x)), dtype=np.int64)
    second = np.full_like(best, np.inf)
    for j in range(1, k):
        np.minimum(second, np.maximum(best, d2[j]), out=second)
        np.copyto(idx, j, where=d2[j] < best)
        np.minimum(best, d2[j], out=best)
    tied = (second <= best + 1e-12 * (size + reach.max())).any(axis=0)
    if tied.any():
        exact_idx, exact = _nearest(x[tied], cents)
        idx[:, tied], best[:, tied] = exact_idx.T, exact.T
    np.maximum(best, 0.0, out=best)
    return idx, best, np.sqrt(np.maximum(second, best)) - np.sqrt(best)


def _assigned(x: np.ndarray, cents: np.ndarray):
    """Nearest centre of each row and start, and its squared distance."""
    return _assigned_with_gaps(x, cents)[:2]


#: Rows of one packed block.
_PACKED_ROWS = 2048


def _packed(features):
    """Rows of each group as matrices, so that later passes need not convert them."""
    def run(batches):
        for pdf in batches:
            for g, part in pdf.groupby("_g"):
                for at in range(0, len(part), _PACKED_ROWS):
                    block = part.iloc[at:at + _PACKED_ROWS]
                    yield pd.DataFrame({"_g": [int(g)], "_h": [block["_h"].to_numpy(np.int64).tobytes()],
                                        "_x": [block[features].to_numpy(dtype=float).tobytes()]})
    return run


def _blocks(batches, d):
    """The packed blocks as group, row hashes and matrix."""
    for pdf in batches:
        for g, h, x in zip(pdf["_g"], pdf["_h"], pdf["_x"]):
            yield int(g), np.frombuffer(h, np.uint64), np.frombuffer(x, float).reshape(-1, d)


_SEED_SCHEMA = "_g int, _s int, _race double, _x array<double>"
#: Centres that move by no more than this, relative to their size, have settled.
_SETTLED = 1e-9
_STEP_SCHEMA = "_g int, _s int, _c int, _n long, _sx array<double>, _sd double, _gap double, _near binary"
#: Rows near a border between clusters that the driver gets in one pass, for all groups and starts.
_BORDER_ROWS = 400_000


def _seed_step(d, centers, n_starts, step):
    """One k-means++ step for every (group, start): each partition proposes,
    per (group, start), its row with the smallest race key -ln(u) / D^2; the
    overall minimum is a row drawn with probability proportional to D^2."""
    def run(batches):
        best = {}
        for g, h, x in _blocks(batches, d):
            if g in centers:
                _, d2 = _nearest(x, centers[g])
            else:
                d2 = np.ones((len(x), n_starts))
            for s in range(n_starts):
                with np.errstate(divide="ignore"):
                    race = -np.log(_uniform(h, s, step)) / d2[:, s]
                j = int(np.argmin(race))
                if np.isfinite(race[j]) and \
                        ((g, s) not in best or race[j] < best[(g, s)][0]):
                    best[(g, s)] = (float(race[j]), x[j].tolist())
        rows = [(int(g), int(s), r, xv) for (g, s), (r, xv) in best.items()]
        yield pd.DataFrame(rows, columns=["_g", "_s", "_race", "_x"])
    return run


class _Border:
    """The rows of one group and start that lie nearest to a border between
    clusters, at most ``most``; all others are at least ``gap`` away from one."""

    def __init__(self, d: int, most: int):
        self.most, self.gap = most, np.inf
        self.gaps, self.clusters, self.rows = np.zeros(0), np.zeros(0, dtype=np.int64), np.zeros((0, d))

    def add(self, gaps, clusters, x):
        new = gaps < self.gap
        if new.any():
            self.gaps = np.concatenate([self.gaps, gaps[new]])
            self.clusters = np.concatenate([self.clusters, clusters[new]])
            self.rows = np.concatenate([self.rows, x[new]])
            if len(self.gaps) > 2 * self.most:
                self.trim(self.most)

    def trim(self, most: int):
        if len(self.gaps) > most:
            order = np.argpartition(self.gaps, most)
            self.gap = self.gaps[order[most]]
            kept = order[:most]
            self.gaps, self.clusters, self.rows = self.gaps[kept], self.clusters[kept], self.rows[kept]


def _lloyd_partials(d, moving, k, border_rows):
    """Per partition and (group, start, cluster): member count, coordinate
    sums and the sum of squared distances to the current centres, with the
    members nearest to a border.  ``moving`` maps a group to its unsettled starts
    and their centres.  Of a group's rows, a tenth at most is returned for a start."""
    def run(batches):
        acc, borders = {}, {}
        for g, _, x in _blocks(batches, d):
            if g not in moving:
                continue
            idx, d2, gaps = _assigned_with_gaps(x, moving[g][1])
            member = (idx == np.arange(k)[:, None, None]).astype(float)
            new = (member.sum(axis=2), member @ x, np.einsum("csn,sn->cs", member, d2))
            acc[g] = tuple(a + b for a, b in zip(acc[g], new)) if g in acc else new
            for i, border in enumerate(borders.setdefault(g, [_Border(d, border_rows) for _ in moving[g][0]])):
                border.add(gaps[i], idx[i], x)
        rows = []
        for g, (n, sx, sd) in acc.items():
            for i, (s, border) in enumerate(zip(moving[g][0], borders[g])):
                border.trim(min(border_rows, int(n[:, i].sum()) // 10))
                rows += [(g, int(s), c, int(n[c, i]), sx[c, i].tolist(), float(sd[c, i]), float(border.gap),
                          border.rows[border.clusters == c].tobytes()) for c in range(k)]
        yield pd.DataFrame(rows, columns=["_g", "_s", "_c", "_n", "_sx", "_sd", "_gap", "_near"])
    return run


def _means(centers, n, sx):
    """The members' mean for each centre; a centre without members stays."""
    return np.where(n[:, None] > 0, sx / np.maximum(n, 1)[:, None], centers)


def _advanced(centers, n, sx, near, gap, limit):
    """The centres after as many Lloyd iterations as the border rows can decide.

    ``n`` and ``sx`` are the counts and sums of all members of ``centers``, and ``near``
    the border rows of each cluster.  Any other row is ``gap`` further from the second
    nearest centre than from its own, so it keeps its cluster until two centres have
    together moved that far."""
    k = len(centers)
    far_n = n - np.array([len(rows) for rows in near])
    far_sx = sx - np.array([rows.sum(axis=0) for rows in near])
    rows = np.concatenate(near)
    now = _means(centers, n, sx)
    while np.sort(np.sqrt(((now - centers) ** 2).sum(axis=1)))[-2:].sum() < gap:
        member = (_assigned(rows, now[None])[0] == np.arange(k)[:, None]).astype(float)
        then = _means(now, far_n + member.sum(axis=1), far_sx + member @ rows)
        if np.abs(then - now).max() <= limit:
            break
        now = then
    return now


def fit_kmeans_grouped(df: DataFrame, group_col: str | None, features: Sequence[str],
                       k: int = 5, n_starts: int = 10, seed: int = 0,
                       key: str | None = None) -> dict[object, KMeansFit]:
    """Independent k-means fits, one per value of ``group_col`` (a single fit
    when it is None), each the best of ``n_starts`` k-means++ starts by
    inertia.

    All groups and starts advance together: every k-means++ step and every
    round of Lloyd iterations is one pass over the persisted rows in which each
    partition reduces its rows to per-(group, start, cluster) sums with NumPy;
    a grouped sum combines the partitions.  Besides those sums, a bounded number of
    rows near the borders between clusters reaches the driver: while the centres move
    little, only such rows can change their cluster, so one pass serves many iterations.
    A start settles once a pass over all rows finds its centres and their members' means
    equal to nine places; it then takes no part in later passes, which end when all
    starts have settled.  Sizes and inertia belong to the returned centroids.  Starts are
    seeded from a hash of ``key`` (or of the feature values), so results do
    not depend on partitioning.  Clusters are numbered by ascending centroid
    coordinates compared in feature order.
    """
    features = list(features)
    ship_package(df.sparkSession)
    gcol = F.col(group_col) if group_col else F.lit(0)
    hkey = F.col(key).cast("string") if key else F.to_json(F.struct(*features))
    base = (df.select(gcol.alias("_gv"), F.xxhash64(hkey, F.lit(seed)).alias("_h"),
                      *[F.col(f).cast("double").alias(f) for f in features])
            .na.drop(subset=features)
            .persist(StorageLevel.MEMORY_AND_DISK))
    groups = [r["_gv"] for r in base.select("_gv").distinct().orderBy("_gv").collect()]
    case = F.lit(None).cast("int")
    for i, g in enumerate(groups):
        case = F.when(F.col("_gv").eqNullSafe(F.lit(g)), F.lit(i)).otherwise(case)
    # A column of its own per feature would be converted for Python again in every pass.
    pts = (base.select(case.alias("_g"), "_h", *features)
           .mapInPandas(_packed(features), "_g int, _h binary, _x binary")
           .persist(StorageLevel.MEMORY_AND_DISK))
    d = len(features)
    try:
        centers: dict[int, np.ndarray] = {}
        for step in range(k):
            picked = (pts.mapInPandas(_seed_step(d, centers, n_starts, step),
                                      _SEED_SCHEMA)
                      .groupBy("_g", "_s").agg(F.min_by("_x", "_race").alias("_x"))
                      .collect())
            chosen = {(r["_g"], r["_s"]): np.array(r["_x"], dtype=float) for r in picked}
            new_centers = {}
            for g in range(len(groups)):
                per_start = []
                for s in range(n_starts):
                    prev = centers[g][s] if g in centers else np.zeros((0, d))
                    nxt = chosen.get((g, s))
                    if nxt is None:
                        # Fewer distinct rows than k: repeat the last centre.
                        nxt = prev[-1] if len(prev) else np.zeros(d)
                    per_start.append(np.vstack([prev, nxt[None, :]]))
                new_centers[g] = np.stack(per_start)
            centers = new_centers
            base.unpersist()  # the first step has packed all rows
        inertia = {g: np.full(n_starts, np.inf) for g in centers}
        sizes = {g: np.zeros((n_starts, k), dtype=np.int64) for g in centers}
        moving = {g: np.arange(n_starts) for g in centers}
        partitions = pts.rdd.getNumPartitions()
        while moving:
            now = {g: (starts, centers[g][starts]) for g, starts in moving.items()}
            border_rows = _BORDER_ROWS // (partitions * sum(len(starts) for starts in moving.values()))
            parts = (pts.mapInPandas(_lloyd_partials(d, now, k, border_rows), _STEP_SCHEMA)
                     .groupBy("_g", "_s", "_c")
                     .agg(F.sum("_n").alias("_n"), F.sum("_sd").alias("_sd"),
                          F.array(*[F.sum(F.col("_sx")[i]) for i in range(d)]).alias("_sx"),
                          F.min("_gap").alias("_gap"), F.collect_list("_near").alias("_near"))
                     .collect())
            found = {(r["_g"], r["_s"], r["_c"]): r for r in parts}
            for g, starts in list(moving.items()):
                limit = _SETTLED * max(1.0, float(np.abs(centers[g]).max()))
                far = []
                for s in starts:
                    own = [found[g, s, c] for c in range(k)]
                    sizes[g][s] = [r["_n"] for r in own]
                    inertia[g][s] = sum(r["_sd"] for r in own)
                    sums = np.array([r["_sx"] for r in own], dtype=float)
                    if np.abs(_means(centers[g][s], sizes[g][s], sums) - centers[g][s]).max() > limit:
                        near = [np.frombuffer(b"".join(r["_near"]), float).reshape(-1, d) for r in own]
                        centers[g][s] = _advanced(centers[g][s], sizes[g][s], sums, near, own[0]["_gap"], limit)
                        far.append(s)
                moving[g] = np.array(far, dtype=np.int64)
                if not far:
                    del moving[g]
    finally:
        base.unpersist()
        pts.unpersist()
    fits = {}
    for g, value in enumerate(groups):
        full = [s for s in range(n_starts) if (sizes[g][s] > 0).all()]
        s = min(full or range(n_starts), key=lambda t: inertia[g][t])
        order = sorted(range(k), key=lambda j: tuple(centers[g][s][j]))
        fits[value] = KMeansFit(features, centers[g][s][order], sizes[g][s][order],
                                float(inertia[g][s]))
    return fits


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int = 5, n_starts: int = 10,
               seed: int = 0, key: str | None = None) -> KMeansFit:
    """One k-means fit, the best of ``n_starts`` k-means++ starts (see
    ``fit_kmeans_grouped``)."""
    return next(iter(fit_kmeans_grouped(df, None, features, k, n_starts, seed,
                                        key).values()))


def centroid_table(spark, fit: KMeansFit, model_as_of=None) -> DataFrame:
    """The fitted model as a table: cluster, centroid array, size, inertia
    (and model_as_of when given)."""
    rows = [(int(j), [float(v) for v in c], int(fit.sizes[j]), float(fit.inertia))
            for j, c in enumerate(fit.centroids)]
    df = spark.createDataFrame(rows, "cluster int, centroid array<double>, size bigint, "
                                     "inertia double")
    if model_as_of is not None:
        df = df.select(F.lit(model_as_of).cast("timestamp_ntz").alias("model_as_of"), "*")
    return df


def centroids_from_table(df: DataFrame) -> np.ndarray:
    """Centroid matrix (cluster order) from a table with cluster and centroid."""
    rows = df.select("cluster", "centroid").orderBy("cluster").collect()
    return np.array([r["centroid"] for r in rows], dtype=float)


# --- agreement ------------------------------------------------------------------

def _pairs(x: Column) -> Column:
    x = x.cast("double")
    return x * (x - 1) / 2


def adjusted_rand_index(df: DataFrame, a: str, b: str, keys: Sequence[str] = ()) -> DataFrame:
    """Adjusted Rand index of two label columns (per ``keys`` group) from the
    contingency table; 1 when the denominator is 0.  Pair counts are
    doubles, so they cannot overflow."""
    keys = list(keys) or ["_all"]
    base = df if keys != ["_all"] else df.withColumn("_all", F.lit(0))
    cont = base.where(F.col(a).isNotNull() & F.col(b).isNotNull()) \
        .groupBy(*keys, a, b).agg(F.count(F.lit(1)).alias("_nij"))
    idx = cont.groupBy(*keys).agg(F.sum("_nij").alias("n"),
                                  F.sum(_pairs(F.col("_nij"))).alias("_index"))
    sa = (cont.groupBy(*keys, a).agg(F.sum("_nij").alias("_ai"))
          .groupBy(*keys).agg(F.sum(_pairs(F.col("_ai"))).alias("_sa")))
    sb = (cont.groupBy(*keys, b).agg(F.sum("_nij").alias("_bj"))
          .groupBy(*keys).agg(F.sum(_pairs(F.col("_bj"))).alias("_sb")))
    j = idx.join(sa, keys).join(sb, keys)
    pairs = _pairs(F.col("n"))
    expected = F.when(pairs > 0, F.col("_sa") * F.col("_sb") / F.nullif(pairs, F.lit(0.0)))
    mx = (F.col("_sa") + F.col("_sb")) / 2
    den = mx - expected
    ari = F.when((den == 0) | den.isNull(), F.lit(1.0)) \
        .otherwise((F.col("_index") - expected) / den)
    out = j.select(*keys, F.col("n").cast("bigint").alias("n"), ari.alias("ari"))
    if keys != ["_all"]:
        return out
    # Without a common row there is still one answer: no rows, full agreement.
    return out.agg(F.coalesce(F.first("n"), F.lit(0)).cast("bigint").alias("n"),
                   F.coalesce(F.first("ari"), F.lit(1.0)).alias("ari"))


# --- segment profiles ------------------------------------------------------------

def cluster_sizes(df: DataFrame, label: str) -> DataFrame:
    """Rows and percentage (1 place, half-even) per label present."""
    counts = df.where(F.col(label).isNotNull()).groupBy(
        F.col(label).cast("string").alias("label")).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "label", "n", X.round_half_even(F.lit(100.0) * F.col("n") / F.col("_t"), 1).alias("pct"))


def cluster_summary(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Mean, sample std, min and max of each feature per label."""
    kept = df.where(F.col(label).isNotNull()).withColumn(
        "label", F.col(label).cast("string"))
    long = unpivot_features(kept, features, ["label"])
    return long.groupBy("label", "feature").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def cluster_box_stats(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Percentiles 1, 25, 50, 75, 99 per label and feature, with whiskers at
    the furthest actual values inside [p01, p99]."""
    kept = df.where(F.col(label).isNotNull()).withColumn(
        "label", F.col(label).cast("string"))
    long = unpivot_features(kept, features, ["label"])
    st = box_stats(long, ["label", "feature"], "value",
                   (0.01, 0.25, 0.5, 0.75, 0.99), "p01_p99")
    return st.select("label", "feature", "p01", "q1", "median", "q3", "p99",
                     "whisker_low", "whisker_high")


def cluster_report(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Sizes, summary statistics and box statistics per label and feature."""
    return (cluster_sizes(df, label)
            .join(cluster_summary(df, label, features), "label")
            .join(cluster_box_stats(df, label, features), ["label", "feature"])
            .select("label", "feature", "n", "pct", "mean", "std", "min", "max", "p01",
                    "q1", "median", "q3", "p99", "whisker_low", "whisker_high"))


# --- quality scores ---------------------------------------------------------------

def _label_stats(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    kept = df.where(F.col(label).isNotNull())
    return kept.groupBy(F.col(label).cast("string").alias("label")).agg(
        F.count(F.lit(1)).alias("n_c"),
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.var_pop(f).alias(f"v_{i}") for i, f in enumerate(features)])


def calinski_harabasz(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """(B / (k - 1)) / (W / (n - k)) from per-label counts, means and
    variances; null when k < 2 or n = k, +infinity when W = 0 < B."""
    features = list(features)
    st = _label_stats(df, label, features)
    d = len(features)
    glob = st.agg(F.sum("n_c").alias("n"), F.count(F.lit(1)).alias("k"),
                  *[(F.sum(F.col("n_c") * F.col(f"m_{i}")) / F.sum("n_c")).alias(f"g_{i}")
                    for i in range(d)])
    j = st.crossJoin(F.broadcast(glob))
    b = sum((F.col("n_c") * (F.col(f"m_{i}") - F.col(f"g_{i}")) ** 2 for i in range(d)),
            F.lit(0.0))
    w = sum((F.col("n_c") * F.col(f"v_{i}") for i in range(d)), F.lit(0.0))
    agg = j.groupBy("n", "k").agg(F.sum(b).alias("B"), F.sum(w).alias("W"))
    n, k = F.col("n"), F.col("k")
    score = (F.when((k < 2) | (n == k), F.lit(None).cast("double"))
             .when(F.col("W") == 0, F.when(F.col("B") > 0, F.lit(float("inf"))))
             .otherwise((F.col("B") / (k - 1)) / (F.col("W") / (n - k))))
    return agg.select(n.cast("bigint").alias("n"), k.cast("bigint").alias("k"),
                      score.alias("score"))


def davies_bouldin(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Mean over labels of the worst (s_i + s_j) / |c_i - c_j|, s being the
    mean Euclidean distance of a label's rows to its centroid."""
    features = list(features)
    d = len(features)
    kept = df.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("string"))
    cents = kept.groupBy("label").agg(*[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)])
    dist = F.sqrt(sum(((F.col(f) - F.col(f"m_{i}")) ** 2 for i, f in enumerate(features)),
                      F.lit(0.0)))
    scatter = kept.join(cents, "label").groupBy("label").agg(F.avg(dist).alias("s"))
    c = cents.join(scatter, "label")
    left = c.select(*[F.col(x).alias(f"a_{x}") for x in c.columns])
    right = c.select(*[F.col(x).alias(f"b_{x}") for x in c.columns])
    sep = F.sqrt(sum(((F.col(f"a_m_{i}") - F.col(f"b_m_{i}")) ** 2 for i in range(d)),
                     F.lit(0.0)))
    ratio = F.when(sep == 0, F.lit(float("inf"))).otherwise(
        (F.col("a_s") + F.col("b_s")) / sep)
    worst = (left.join(right, F.col("a_label") != F.col("b_label"))
             .groupBy("a_label").agg(F.max(ratio).alias("_w")))
    k = cents.agg(F.count(F.lit(1)).alias("k"))
    score = worst.agg(F.avg("_w").alias("_score"))
    return k.crossJoin(score).select(
        F.col("k").cast("bigint").alias("k"),
        F.when(F.col("k") >= 2, F.col("_score")).alias("score"))


def mean_squared_silhouette(df: DataFrame, label: str, features: Sequence[str]) -> float | None:
    """Mean silhouette of all labelled rows with squared Euclidean distances;
    None with fewer than two labels.  It needs each label's moments only, so
    the rows are read once and never compared with each other."""
    rows = VectorAssembler(inputCols=list(features), outputCol="_x").transform(
        df.where(F.col(label).isNotNull()).select(F.col(label).cast("string").alias("_l"), *features))
    index = StringIndexer(inputCol="_l", outputCol="_c").fit(rows)
    if len(index.labels) < 2:
        return None
    return ClusteringEvaluator(predictionCol="_c", featuresCol="_x").evaluate(index.transform(rows))


#: Distances are taken in tiles of this many probes and points, which stay in a core's cache.
_TILE = (128, 1024)


def _label_sums(ids, probes, blocks):
    """Per probe and label of the points: the sums of the distances and of their
    squares, and the number of points.  The first entry of a place is its label."""
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for _, points in blocks:
        for label in np.unique(points[:, 0]).astype(int).tolist():
            members = points[points[:, 0] == label, 1:]
            total = sums.setdefault(label, np.zeros((2, len(ids))))
            counts[label] = counts.get(label, 0) + len(members)
            for j in range(0, len(members), _TILE[1]):
                for i in range(0, len(ids), _TILE[0]):
                    squares = squared_distances_by_product(probes[i:i + _TILE[0], 1:], members[j:j + _TILE[1]])
                    one = np.ones(squares.shape[1])
                    total[1, i:i + _TILE[0]] += squares @ one
                    total[0, i:i + _TILE[0]] += np.sqrt(squares, out=squares) @ one
    labels = np.array(list(sums), dtype=np.int32)
    both = np.concatenate(list(sums.values()), axis=1)
    return (np.tile(ids, len(labels)), np.tile(probes[:, 0].astype(np.int32), len(labels)),
            np.repeat(labels, len(ids)), both[0], both[1], np.repeat(np.array(list(counts.values())), len(ids)))


def silhouette(df: DataFrame, key: str, label: str, features: Sequence[str],
               probes: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Silhouette of each probe row against all rows, with Euclidean (s) and
    squared Euclidean (s_squared) distances.

    Exact work is quadratic.  Rows are packed into blocks of at most
    ``block_rows``; a task compares a block of probes with many blocks of rows
    and returns only per-probe, per-label sums, so no pair of rows is ever
    materialised.  ``probes`` defaults to all rows; pass a sample to estimate
    the mean.  Labels are few, and only they reach the driver.
    """
    name = F.col(label).cast("string")
    labels = [r[0] for r in df.where(F.col(label).isNotNull()).select(name).distinct().orderBy(name).collect()]
    if not labels:
        return df.sparkSession.createDataFrame([], f"{key} string, label string, s double, s_squared double")
    code = F.array_position(F.array(*[F.lit(v) for v in labels]), name)

    def packed(rows):
        place = F.array(code.cast("double"), *[F.col(f).cast("double") for f in features])
        return pack(rows.where(F.col(label).isNotNull()).select(F.col(key).cast("string").alias("id"),
                                                                place.alias("place")), block_rows)

    points = packed(df)
    sums = (compare_blocks(points if probes is None else packed(probes), points, _label_sums,
                           "_pk string, _pl int, _ql int, _sd double, _sd2 double, _cnt bigint")
            .groupBy("_pk", "_pl", "_ql")
            .agg(F.sum("_sd").alias("_sd"), F.sum("_sd2").alias("_sd2"), F.sum("_cnt").alias("_cnt")))
    own = F.col("_ql") == F.col("_pl")
    per = sums.groupBy("_pk", "_pl").agg(
        F.sum(F.when(own, F.col("_sd"))).alias("_a_sum"),
        F.sum(F.when(own, F.col("_sd2"))).alias("_a2_sum"),
        F.sum(F.when(own, F.col("_cnt"))).alias("_own"),
        F.min(F.when(~own, F.col("_sd") / F.col("_cnt"))).alias("_b"),
        F.min(F.when(~own, F.col("_sd2") / F.col("_cnt"))).alias("_b2"))

    def s_of(a_sum: str, b: str) -> Column:
        a = F.col(a_sum) / (F.col("_own") - 1)
        bb = F.col(b)
        return (F.when(F.col("_own") <= 1, F.lit(0.0))
                .when(F.greatest(a, bb) == 0, F.lit(0.0))
                .otherwise((bb - a) / F.greatest(a, bb)))

    return per.select(F.col("_pk").alias(key), F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("_pl")).alias("label"),
                      F.when(F.col("_b").isNotNull(), s_of("_a_sum", "_b")).alias("s"),
                      F.when(F.col("_b2").isNotNull(), s_of("_a2_sum", "_b2"))
                      .alias("s_squared"))


def silhouette_score(df: DataFrame, key: str, label: str, features: Sequence[str]
                     ) -> DataFrame:
    """Per-row silhouette and the means over all rows (repeated per row);
    all null when fewer than two labels exist."""
    per = silhouette(df, key, label, features)
    means = per.agg(F.avg("s").alias("mean_s"), F.avg("s_squared").alias("mean_s_squared"))
    return per.crossJoin(F.broadcast(means)).select(
        key, "label", "s", "s_squared", "mean_s", "mean_s_squared")


def silhouette_sampled(df: DataFrame, key: str, label: str, features: Sequence[str],
                       sample_rows: int = 20000, seed: int = 7) -> DataFrame:
    """Mean silhouette estimated on a sample of ``sample_rows`` rows chosen by
    a seeded hash of the key (independent of the values); each sampled row is
    scored exactly against all rows.  With every row sampled it is exact."""
    kept = df.where(F.col(label).isNotNull())
    sample = (kept.withColumn("_h", F.xxhash64(F.col(key).cast("string"), F.lit(seed)))
              .orderBy("_h", key).limit(sample_rows).drop("_h"))
    per = silhouette(kept, key, label, features, probes=sample)
    n = kept.agg(F.count(F.lit(1)).alias("n"))
    est = per.agg(F.count(F.lit(1)).alias("n_sampled"), F.avg("s").alias("mean_s_estimate"))
    return n.crossJoin(est).select(F.col("n").cast("bigint").alias("n"),
                                   F.col("n_sampled").cast("bigint").alias("n_sampled"),
                                   "mean_s_estimate")
