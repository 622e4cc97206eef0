"""Data profiling and descriptive statistics as aggregate jobs.

Each statistic is one or two aggregate passes; wide inputs are unpivoted to
(feature, value) rows so every feature is handled by the same grouped
aggregate.  Small parameter tables (per-feature minima and maxima, bin grids)
are bounded by the number of features and bins and are broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import expressions as X
from cohortlens.session import ship_package, stored


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def dataset_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: column names, row count, column count and the number of
    rows that repeat an earlier row in every column (nulls equal nulls)."""
    parts = []
    for name, df in tables.items():
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(grouped.agg(
            F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint")
            .alias("n_duplicate_rows"))
            .select(F.lit(name).alias("table_name"),
                    F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
                    "n_rows", F.lit(len(df.columns)).alias("n_columns"),
                    "n_duplicate_rows"))
    return _union_all(parts)


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type, null count, null percentage and
    non-null share, in one aggregate pass per table."""
    parts = []
    for name, df in tables.items():
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}")
                       for i, c in enumerate(df.columns)])
        stack = ", ".join(f"'{c}', '{df.schema[c].dataType.simpleString()}', _n{i}"
                          for i, c in enumerate(df.columns))
        long = agg.selectExpr(
            f"stack({len(df.columns)}, {stack}) AS (column_name, data_type, null_count)",
            "_rows")
        parts.append(long.select(
            F.lit(name).alias("table_name"), "column_name", "data_type",
            F.col("null_count").cast("bigint").alias("null_count"),
            F.when(F.col("_rows") > 0, 100.0 * F.col("null_count") / F.col("_rows"))
            .alias("null_pct"),
            F.when(F.col("_rows") > 0, 1.0 - F.col("null_count") / F.col("_rows"))
            .alias("non_null_share")))
    return _union_all(parts)


def unpivot_features(df: DataFrame, features: Sequence[str],
                     keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., feature, value) rows, one per input row and feature."""
    return _unpivot(df, features, keys)


def _unpivot(df: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    cast = df.select(*keys, *[F.col(f).cast("double").alias(f) for f in features])
    return cast.unpivot(list(keys), list(features), "feature", "value")


def describe_features(df: DataFrame, features: Sequence[str],
                      keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, feature): n, mean, sample std, min, exact interpolated
    quartiles and max, over non-null values."""
    keys = list(keys)
    long = _unpivot(df, features, keys).where(F.col("value").isNotNull())
    groups = [*keys, "feature"]
    stats = long.groupBy(*groups).agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.to_json(F.struct(*groups)).alias("_id"))
    quartiles = exact_percentiles(long, groups, "value", (0.25, 0.5, 0.75)).select(
        F.to_json(F.struct(*groups)).alias("_id"), "n", "_q")
    return stats.join(quartiles, "_id").select(
        *groups, "n", "mean", "std", "min", F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max")


def approx_feature_quantiles(df: DataFrame, features: Sequence[str],
                             keys: Sequence[str] = (),
                             probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles per (keys, feature, p) with the Greenwald-Khanna
    sketch of ``percentile_approx`` (rank error about 1/accuracy); values are
    actual values of the column and n is exact."""
    keys = list(keys)
    probs = [float(p) for p in probabilities]
    long = _unpivot(df, features, keys).where(F.col("value").isNotNull())
    agg = long.groupBy(*keys, "feature").agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"),
                         F.col("_v").alias("value"))
    return (agg.select(*keys, "feature", "n", F.explode(pairs).alias("_pv"))
            .select(*keys, "feature", F.col("_pv.p").alias("p"),
                    F.col("_pv.value").alias("value"), "n"))


def _bin_of(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    width = (hi - lo) / F.lit(bins)
    raw = F.floor((x - lo) / width)
    return (F.when(hi == lo, F.lit(0))
            .otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)))
            .cast("int"))


def feature_histogram(df: DataFrame, features: Sequence[str], bins: int = 100) -> DataFrame:
    """Equal-width bin counts per feature between its own min and max; the
    maximum falls in the last bin and every bin appears, empty ones with 0."""
    long = _unpivot(df, features, []).where(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"),
                                         F.max("value").alias("hi"))
    # One row per feature: bounded by the number of features.
    binned = long.join(F.broadcast(ranges), "feature").select(
        "feature", _bin_of(F.col("value"), F.col("lo"), F.col("hi"), bins).alias("bin"))
    counts = binned.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("feature", "lo", "hi",
                         F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    return (grid.join(counts, ["feature", "bin"], "left")
            .select("feature", F.col("bin").cast("int").alias("bin"),
                    (F.col("lo") + F.col("bin") * width).alias("lower"),
                    (F.col("lo") + F.col("bin") * width + width).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def feature_histogram_2d(df: DataFrame, x: str, y: str, bins: int = 30,
                         log_scale: bool = False) -> DataFrame:
    """Joint bin counts of two columns (non-empty cells only).  With
    ``log_scale`` rows with a value <= 0 are dropped and the bins are
    equal-width in log10."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    kept = df.where(xs.isNotNull() & ys.isNotNull())
    if log_scale:
        kept = kept.where((xs > 0) & (ys > 0))
        xs, ys = F.log10(xs), F.log10(ys)
    pts = kept.select(xs.alias("_x"), ys.alias("_y"))
    ranges = pts.agg(F.min("_x").alias("xlo"), F.max("_x").alias("xhi"),
                     F.min("_y").alias("ylo"), F.max("_y").alias("yhi"))
    # A single row of ranges.
    binned = pts.crossJoin(F.broadcast(ranges)).select(
        _bin_of(F.col("_x"), F.col("xlo"), F.col("xhi"), bins).alias("bin_x"),
        _bin_of(F.col("_y"), F.col("ylo"), F.col("yhi"), bins).alias("bin_y"))
    return binned.groupBy("bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))


def log_crosstab(df: DataFrame, x: str, y: str) -> DataFrame:
    """Unit-width, right-closed bins from each column's minimum (the minimum
    itself is left out), over the full grid, with cell = ln(count + 1)."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    pts = df.where(xs.isNotNull() & ys.isNotNull()).select(xs.alias("_x"), ys.alias("_y"))
    ranges = pts.agg(F.min("_x").alias("xlo"), F.max("_x").alias("xhi"),
                     F.min("_y").alias("ylo"), F.max("_y").alias("yhi"))
    binned = (pts.crossJoin(F.broadcast(ranges))
              .select(F.ceil(F.col("_x") - F.col("xlo")).cast("int").alias("bin_x"),
                      F.ceil(F.col("_y") - F.col("ylo")).cast("int").alias("bin_y"))
              .where((F.col("bin_x") > 0) & (F.col("bin_y") > 0)))
    counts = binned.groupBy("bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count"))
    nx = F.ceil(F.col("xhi") - F.col("xlo")).cast("int")
    ny = F.ceil(F.col("yhi") - F.col("ylo")).cast("int")
    grid = (ranges.select(F.explode(F.sequence(F.lit(1), F.greatest(nx, F.lit(1))))
                          .alias("bin_x"), nx.alias("_nx"), ny.alias("_ny"))
            .where(F.col("bin_x") <= F.col("_nx"))
            .select("bin_x", F.explode(F.sequence(F.lit(1), F.greatest(F.col("_ny"), F.lit(1))))
                    .alias("bin_y"), "_ny")
            .where(F.col("bin_y") <= F.col("_ny"))
            .select("bin_x", "bin_y"))
    return (grid.join(counts, ["bin_x", "bin_y"], "left")
            .select("bin_x", "bin_y",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
                    F.log(F.coalesce(F.col("count"), F.lit(0)) + 1.0).alias("cell")))


def _pearson(x: Column, y: Column) -> Column:
    sx, sy = F.stddev_samp(x), F.stddev_samp(y)
    return F.when((sx > 0) & (sy > 0), F.covar_samp(x, y) / (sx * sy))


def pearson_pair(df: DataFrame, x: str, y: str, places: int = 3) -> DataFrame:
    """Pearson coefficient of two columns over rows where both are finite,
    rounded half-even; null for fewer than two rows or a constant column."""
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    kept = df.where(finite(xs) & finite(ys)).select(xs.alias("_x"), ys.alias("_y"))
    return kept.agg(F.count(F.lit(1)).alias("n"),
                    _pearson(F.col("_x"), F.col("_y")).alias("_r")).select(
        F.lit(x).alias("x"), F.lit(y).alias("y"), "n",
        F.when(F.col("n") >= 2, X.round_half_even(F.col("_r"), places)).alias("pearson"))


class NullValuesError(ValueError):
    """A column that must be complete holds nulls."""


def correlation_matrix(df: DataFrame, features: Sequence[str], places: int = 2) -> DataFrame:
    """Pearson correlation of every pair strictly below the diagonal, in one
    aggregate pass; fails if any chosen column holds a null."""
    features = list(features)
    cols = {f: F.col(f).cast("double") for f in features}
    pairs = [(features[i], features[j]) for i in range(len(features)) for j in range(i)]
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "feature_x string, feature_y string, corr double")
    # Null counts ride in the same aggregation, so the rows are read once.
    agg = df.agg(F.count_if(F.greatest(*[F.col(f).isNull() for f in features])
                            if len(features) > 1 else F.col(features[0]).isNull())
                 .alias("_nulls"),
                 *[_pearson(cols[a], cols[b]).alias(f"_c{k}")
                   for k, (a, b) in enumerate(pairs)])
    stack = ", ".join(f"'{a}', '{b}', _c{k}" for k, (a, b) in enumerate(pairs))
    long = agg.selectExpr("_nulls",
                          f"stack({len(pairs)}, {stack}) AS (feature_x, feature_y, _r)")
    fail = F.raise_error(F.lit(f"correlation needs complete columns; nulls in {features}"))
    corr = F.when(F.col("_nulls") > 0, fail.cast("double")) \
        .otherwise(X.round_half_even(F.col("_r"), places))
    return long.select("feature_x", "feature_y", corr.alias("corr"))


def eta_squared(df: DataFrame, category: str, value: str, places: int | None = 2) -> DataFrame:
    """Between-group over total sum of squares of ``value`` grouped by
    ``category`` (rows with a null in either are dropped).  Per-group counts,
    means and sums of squares are aggregated first and then combined, so the
    result needs no second pass over the rows.  Null when all values are equal
    or there are none."""
    kept = df.where(F.col(category).isNotNull() & F.col(value).isNotNull()) \
        .select(F.col(category).alias("_c"), F.col(value).cast("double").alias("_v"))
    groups = kept.groupBy("_c").agg(F.count(F.lit(1)).alias("_n"),
                                    F.avg("_v").alias("_m"),
                                    F.var_pop("_v").alias("_var"),
                                    F.min("_v").alias("_low"), F.max("_v").alias("_high"))
    total = groups.agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("n_groups"),
                       (F.sum(F.col("_n") * F.col("_m")) / F.sum("_n")).alias("_gm"))
    combined = groups.crossJoin(F.broadcast(total)).agg(
        F.coalesce(F.first("n"), F.lit(0)).alias("n"),
        F.coalesce(F.first("n_groups"), F.lit(0)).alias("n_groups"),
        (F.min("_low") < F.max("_high")).alias("_varies"),
        F.sum(F.col("_n") * (F.col("_m") - F.col("_gm")) ** 2).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_var") + F.col("_n") * (F.col("_m") - F.col("_gm")) ** 2)
        .alias("_sst"))
    eta = F.when(F.col("_varies") & (F.col("_sst") > 0), F.col("_ssb") / F.col("_sst"))
    if places is not None:
        eta = X.round_half_even(eta, places)
    out = combined.select(F.col("n").cast("bigint").alias("n"),
                          F.col("n_groups").cast("bigint").alias("n_groups"),
                          eta.alias("eta_squared"))
    return out


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value: str,
                      probs: Sequence[float]) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated linearly between
    closest ranks (position p * (n - 1) among the sorted non-null values):
    columns ``group_cols``, ``n`` and ``_q`` (array in ``probs`` order).  A
    null group key is a group of its own, as in ``groupBy``.

    Equal values of a group are counted first, so ties shrink to one row.  The
    distinct values are range-partitioned and sorted on (group, value), which
    spreads a large group over many partitions; running totals give the ranks
    each value covers, and the values at the wanted ranks are picked out.
    """
    from cohortlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    g = list(group_cols)
    # One non-null join token per group (null keys included).
    token = F.to_json(F.struct(*[F.col(c) for c in g])) if g else F.lit("")
    kept = df.where(F.col(value).isNotNull()).select(
        token.alias("_gk"), *g, F.col(value).cast("double").alias("_v"))
    tagged = (kept.groupBy("_gk", *g, "_v").agg(F.count(F.lit(1)).alias("_times"))
              .repartitionByRange(F.col("_gk"), F.col("_v"))
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    # One row per partition.
    offsets = tagged.groupBy("_pid").agg(F.sum("_times").alias("_cnt")).select(
        "_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    so_far = F.sum("_times").over(Window.partitionBy("_pid").orderBy("_gk", "_v"))
    ranked = (tagged.withColumn("_to", so_far).join(F.broadcast(offsets), "_pid")
              .select("_gk", *g, "_v", (F.col("_off") + F.col("_to") - F.col("_times")).alias("_from"),
                      (F.col("_off") + F.col("_to")).alias("_to")))
    sizes = ranked.groupBy("_gk", *g).agg(
        (F.max("_to") - F.min("_from")).alias("n"), F.min("_from").alias("_start"))
    wanted = (sizes.select("_gk", *g, "n", "_start", F.posexplode(F.array(
        *[F.lit(float(p)) for p in probs])).alias("_k", "_p"))
        .withColumn("_h", F.col("_p") * (F.col("n") - 1))
        .withColumn("_lo", F.col("_start") + F.floor("_h"))
        .withColumn("_hi", F.col("_start") + F.ceil("_h")))
    # One value covers both ranks around a percentile, or two neighbours do.
    low, high = F.min("_v"), F.max("_v")
    q = (ranked.select("_gk", "_v", "_from", "_to").join(wanted, "_gk")
         .where((F.col("_lo") < F.col("_to")) & (F.col("_hi") >= F.col("_from")))
         .groupBy("_gk", *g, "n", "_k", "_h").agg(low.alias("_low"), high.alias("_high"))
         .select("_gk", *g, "n", "_k", (F.col("_low") + (F.col("_h") - F.floor("_h"))
                                        * (F.col("_high") - F.col("_low"))).alias("_q")))
    # At most len(probs) values per group.
    return (q.groupBy("_gk", *g, "n")
            .agg(F.array_sort(F.collect_list(F.struct("_k", "_q"))).alias("_s"))
            .select(*g, "n", F.col("_s._q").alias("_q")))


def box_stats(df: DataFrame, group_cols: Sequence[str], value: str,
              probs: Sequence[float], whisker: str) -> DataFrame:
    """Grouped exact percentiles with whiskers.

    ``whisker='iqr'``: whiskers are the furthest values inside
    [q1 - 1.5 IQR, q3 + 1.5 IQR], with an outlier count; ``probs`` must be
    (0.25, 0.5, 0.75).  ``whisker='p01_p99'``: whiskers are the furthest values
    inside [p01, p99]; ``probs`` must be (0.01, 0.25, 0.5, 0.75, 0.99).
    The per-group percentiles are joined back to the rows on the group keys.  They are
    stored first: Spark then knows that they are few and leaves the rows where they
    are, while a join by group would bring a large group into one task.
    """
    g = list(group_cols)
    kept = df.where(F.col(value).isNotNull())
    means = kept.groupBy(*g).agg(F.avg(value).alias("mean"))
    stats = exact_percentiles(kept, g, value, probs).join(means, g) \
        .select(*g, "n", "mean", "_q")
    if whisker == "iqr":
        stats = stats.select(*g, "n", "mean", F.col("_q")[0].alias("q1"),
                             F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
        iqr = F.col("q3") - F.col("q1")
        lo_lim, hi_lim = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    else:
        stats = stats.select(*g, "n", "mean", F.col("_q")[0].alias("p01"),
                             F.col("_q")[1].alias("q1"), F.col("_q")[2].alias("median"),
                             F.col("_q")[3].alias("q3"), F.col("_q")[4].alias("p99"))
        lo_lim, hi_lim = F.col("p01"), F.col("p99")
    v = F.col(value)
    stats = stored(stats)
    # A value is outside a whisker when it is outside the limit that the whisker keeps.
    whiskers = kept.select(*g, value).join(stats, g).groupBy(*g).agg(
        F.min(F.when(v >= lo_lim, v)).alias("whisker_low"), F.max(F.when(v <= hi_lim, v)).alias("whisker_high"),
        F.count_if(v < lo_lim).alias("_below"), F.count_if(v > hi_lim).alias("_above"))
    out = stats.join(whiskers, g)
    if whisker == "iqr":
        out = out.withColumn("n_outliers", F.when(F.col("whisker_low").isNotNull(), F.col("_below")).otherwise(0)
                             + F.when(F.col("whisker_high").isNotNull(), F.col("_above")).otherwise(0))
    return out.drop("_below", "_above")


def category_box_stats(df: DataFrame, category: str, value: str) -> DataFrame:
    """Per category: n, mean, quartiles, 1.5-IQR whiskers, outlier count and
    eta squared (3 places) over rows with both columns present."""
    # Stored, as every statistic reads the two columns.
    kept = stored(df.where(F.col(category).isNotNull() & F.col(value).isNotNull())
                  .select(F.col(category).cast("string").alias("category"),
                          F.col(value).cast("double").alias("_v")))
    stats = box_stats(kept, ["category"], "_v", (0.25, 0.5, 0.75), "iqr")
    eta = eta_squared(kept, "category", "_v", places=3).select("eta_squared")
    return stats.crossJoin(F.broadcast(eta)).select(
        "category", F.col("n").cast("bigint").alias("n"), "mean", "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint").alias("n_outliers"),
        "eta_squared")


# --- Gaussian kernel densities -------------------------------------------------

_DENSITY_SCHEMA = T.StructType([
    T.StructField("_gid", T.IntegerType()), T.StructField("_sum", T.DoubleType())])


def _kernel_partials(grid: pd.DataFrame, features: list[str]):
    """Per-partition sums of kernel values at every grid point.

    ``grid`` holds one row per grid point with the feature indices, the
    evaluation point and the kernel's (inverse) bandwidth parameters; it is
    bounded by the number of features and grid sizes and is shipped with the
    function."""
    gid = grid["_gid"].to_numpy()
    single = grid["kind"].to_numpy() == 1
    ix = grid["ix"].to_numpy()
    iy = grid["iy"].to_numpy()
    gx = grid["gx"].to_numpy()
    gy = grid["gy"].to_numpy()
    a, b, c, norm = (grid[k].to_numpy() for k in ("ia", "ib", "ic", "norm"))

    step = max(1, 2_000_000 // max(1, len(grid)))

    def run(batches):
        acc = np.zeros(len(grid))
        for pdf in batches:
            pts = pdf[features].to_numpy(dtype=float)
            for s in range(0, len(pts), step):
                chunk = pts[s:s + step]
                dx = (gx[:, None] - chunk[:, ix].T)
                dy = np.where(single[:, None], 0.0, gy[:, None] - chunk[:, iy].T)
                q = a[:, None] * dx * dx + 2 * b[:, None] * dx * dy + c[:, None] * dy * dy
                acc += (norm[:, None] * np.exp(-0.5 * q)).sum(axis=1)
        yield pd.DataFrame({"_gid": gid.astype("int32"), "_sum": acc})
    return run


def pair_density(df: DataFrame, features: Sequence[str], grid_single: int = 100,
                 grid_pair: int = 30) -> DataFrame:
    """Gaussian kernel density of each feature (Scott bandwidth s * n^(-1/5))
    and of each feature pair (covariance n^(-1/3) times the pair's sample
    covariance) on fixed grids spanning each feature's range.

    One aggregate pass gives the ranges and covariances; the grid (bounded
    by features and grid sizes) travels with a vectorised function that adds
    up kernel values per partition; a grouped sum divides by n.
    """
    features = list(features)
    spark = df.sparkSession
    pts = df.select(*[F.col(f).cast("double").alias(f) for f in features]).na.drop()
    k = len(features)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.min(f).alias(f"lo{i}") for i, f in enumerate(features)]
    aggs += [F.max(f).alias(f"hi{i}") for i, f in enumerate(features)]
    aggs += [F.covar_samp(features[i], features[j]).alias(f"c{i}_{j}")
             for i in range(k) for j in range(i, k)]
    st = pts.agg(*aggs).first()
    n = st["n"]
    rows = []
    meta = []
    gid = 0
    if n and n > 0:
        for i in range(k):
            var = st[f"c{i}_{i}"]
            s = math.sqrt(var) if var is not None and var > 0 else 0.0
            h = s * n ** (-0.2)
            grid = np.linspace(st[f"lo{i}"], st[f"hi{i}"], grid_single)
            for gi, g in enumerate(grid):
                ok = h > 0
                rows.append((gid, 1, i, i, float(g), 0.0, 1.0 / h ** 2 if ok else 0.0, 0.0, 0.0,
                             1.0 / (h * math.sqrt(2 * math.pi)) if ok else 0.0))
                meta.append((gid, features[i], None, gi, None, float(g), None, ok))
                gid += 1
        for i in range(k):
            for j in range(i + 1, k):
                fac = n ** (-1.0 / 3.0)
                sxx, syy, sxy = (st[f"c{i}_{i}"] or 0.0) * fac, \
                    (st[f"c{j}_{j}"] or 0.0) * fac, (st[f"c{i}_{j}"] or 0.0) * fac
                det = sxx * syy - sxy * sxy
                ok = sxx > 0 and syy > 0 and det > 0
                ia, ib, ic = (syy / det, -sxy / det, sxx / det) if ok else (0.0, 0.0, 0.0)
                norm = 1.0 / (2 * math.pi * math.sqrt(det)) if ok else 0.0
                gxs = np.linspace(st[f"lo{i}"], st[f"hi{i}"], grid_pair)
                gys = np.linspace(st[f"lo{j}"], st[f"hi{j}"], grid_pair)
                for xi, gxv in enumerate(gxs):
                    for yi, gyv in enumerate(gys):
                        rows.append((gid, 2, i, j, float(gxv), float(gyv), ia, ib, ic, norm))
                        meta.append((gid, features[i], features[j], xi, yi, float(gxv),
                                     float(gyv), ok))
                        gid += 1
    grid_pdf = pd.DataFrame(rows, columns=["_gid", "kind", "ix", "iy", "gx", "gy",
                                           "ia", "ib", "ic", "norm"])
    meta_df = spark.createDataFrame(
        meta, "_gid int, feature_x string, feature_y string, grid_x int, grid_y int, "
              "gx double, gy double, _ok boolean")
    if not rows:
        return meta_df.select("feature_x", "feature_y", "grid_x", "grid_y", "gx", "gy",
                              F.lit(None).cast("double").alias("density"))
    ship_package(spark)
    sums = (pts.mapInPandas(_kernel_partials(grid_pdf, features), _DENSITY_SCHEMA)
            .groupBy("_gid").agg(F.sum("_sum").alias("_s")))
    return (meta_df.join(sums, "_gid", "left")
            .select("feature_x", "feature_y", "grid_x", "grid_y", "gx", "gy",
                    F.when(F.col("_ok"), F.col("_s") / F.lit(float(n))).alias("density")))
