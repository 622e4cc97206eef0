"""Feature preparation: per-snapshot scaling, one-hot encoding and PCA.

Scaling statistics are aggregated per snapshot (extra grouping keys such as
``as_of``) and joined back; the statistics table has one row per snapshot.
PCA is fitted from one aggregation of means and covariances across the
cluster; only the small feature-by-feature matrix reaches the driver, and
projections are plain column arithmetic, so they stay in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.customers import FEATURES, KEY

LOG_THEN_SCALE = ["monetary_value_sum", "days_delivery_mean"]
LOG_ONLY = ["total_number_of_purchases", "value_ratio_p2_p1"]
SCALE_ONLY = ["days_last_purchase", "review_score_mean"]
PASSTHROUGH = [f for f in FEATURES if f not in LOG_THEN_SCALE + LOG_ONLY + SCALE_ONLY]
SCALED_ORDER = LOG_THEN_SCALE + LOG_ONLY + SCALE_ONLY + PASSTHROUGH
SCALED_FEATURES = [f"{f}_pp" for f in SCALED_ORDER]


def _join_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    # The statistics table has one row per snapshot (per key value).
    if keys:
        return df.join(F.broadcast(stats), keys)
    return df.crossJoin(F.broadcast(stats))


def scale_features(features: DataFrame, keys: Sequence[str] = ()
                   ) -> tuple[DataFrame, DataFrame]:
    """Scale the 13 clustering features of each snapshot.

    log1p then z-score: spend and delivery days; log1p only: order count and
    spend ratio; z-score only: recency and review score; the seven shares
    pass through.  z = (v - mean) / population std over the snapshot's rows
    (a constant column gives 0).  Rows where a logged feature is <= -1 are
    left out of the output and of the statistics and returned apart.

    Returns ``(scaled, rejected)``: ``scaled`` has keys, customer_unique_id
    and the 13 ``*_pp`` columns in the order of ``SCALED_FEATURES``.
    """
    keys = list(keys)
    logged = LOG_THEN_SCALE + LOG_ONLY
    bad = None
    for f in logged:
        cond = F.col(f) <= -1
        bad = cond if bad is None else bad | cond
    bad = F.coalesce(bad, F.lit(False))
    rejected = features.where(bad)
    kept = features.where(~bad)
    staged = kept.select(
        *keys, KEY,
        *[F.log1p(F.col(f)).alias(f) for f in LOG_THEN_SCALE],
        *[F.log1p(F.col(f)).alias(f) for f in LOG_ONLY],
        *[F.col(f).alias(f) for f in SCALE_ONLY],
        *[F.col(f).alias(f) for f in PASSTHROUGH])
    z_cols = LOG_THEN_SCALE + SCALE_ONLY
    stats = staged.groupBy(*keys).agg(
        *[F.avg(f).alias(f"_m_{f}") for f in z_cols],
        *[F.stddev_pop(f).alias(f"_s_{f}") for f in z_cols])
    joined = _join_stats(staged, stats, keys)

    def z(f):
        s = F.col(f"_s_{f}")
        return F.when(s > 0, (F.col(f) - F.col(f"_m_{f}")) / s).otherwise(F.lit(0.0))

    out = joined.select(*keys, KEY, *[
        (z(f) if f in z_cols else F.col(f)).alias(f"{f}_pp") for f in SCALED_ORDER])
    return out, rejected


#: More indicator columns than this are taken for a mistake in the choice of column.
MAX_LEVELS = 1000


@dataclass
class OneHotLevels:
    """Fitted levels per column, so new data can be encoded alike."""
    levels: dict[str, list[str]]
    drop_first: bool = False

    def transform(self, df: DataFrame) -> DataFrame:
        cols = []
        for c, values in self.levels.items():
            kept = values[1:] if self.drop_first else values
            for v in kept:
                cols.append(F.coalesce(F.col(c) == F.lit(v), F.lit(False))
                            .cast("double").alias(f"{c}_{v}"))
        return df.select("*", *cols)


def fit_one_hot(df: DataFrame, columns: Sequence[str], drop: str | None = None
                ) -> OneHotLevels:
    """Find the distinct non-null levels of each column (ascending binary
    order).  Levels are a model parameter, and only they reach the driver.  A
    column with more than ``MAX_LEVELS`` of them raises, as each becomes a column."""
    levels = {}
    for c in columns:
        rows = (df.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("v"))
                .distinct().orderBy("v").limit(MAX_LEVELS + 1).collect())
        if len(rows) > MAX_LEVELS:
            raise ValueError(f"{c} has more than {MAX_LEVELS} levels, too many to be columns")
        levels[c] = [r["v"] for r in rows]
    return OneHotLevels(levels, drop_first=(drop == "first"))


def one_hot(df: DataFrame, columns: Sequence[str], drop: str | None = None
            ) -> tuple[DataFrame, OneHotLevels]:
    """Append 0/1 indicator columns ``<col>_<level>`` and keep the originals."""
    model = fit_one_hot(df, columns, drop)
    return model.transform(df), model


@dataclass
class PCAFit:
    """A fitted PCA: feature names, column means, components (rows, unit
    length, sign-fixed) and explained variance ratios."""
    features: list[str]
    means: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def projection_columns(self, components: Sequence[int]) -> list:
        """Column expressions pc<k> = sum((x - mean) * weight_k)."""
        cols = []
        for k in components:
            w = self.components[k - 1]
            expr = None
            for f, m, wk in zip(self.features, self.means, w):
                term = (F.col(f) - F.lit(float(m))) * F.lit(float(wk))
                expr = term if expr is None else expr + term
            cols.append(expr.alias(f"pc{k}"))
        return cols

    def project_points(self, points: np.ndarray, components: Sequence[int]) -> np.ndarray:
        idx = [k - 1 for k in components]
        return (points - self.means) @ self.components[idx].T


def fit_pca(df: DataFrame, features: Sequence[str]) -> PCAFit:
    """Fit a full PCA on complete rows of ``features``.

    One aggregation gives the means and the covariance of every pair of
    features (merged map-side); the ``d x d`` eigendecomposition runs on the
    driver, so only O(d^2) numbers leave the executors.  Components are
    ordered by decreasing eigenvalue and each is oriented so that its entry
    of largest absolute value is positive.
    """
    from cohortlens.operators.regression import collect_moments
    features = list(features)
    rows = df.select(*[F.col(f).cast("double").alias(f) for f in features]).na.drop()
    m = collect_moments(rows, features)[None]
    if m.n == 0:
        raise ValueError("no complete rows to fit a PCA on")
    values, vectors = np.linalg.eigh(m.comoment / m.n)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    comps = vectors[:, order].T.copy()
    for i, row in enumerate(comps):
        j = int(np.argmax(np.abs(row)))
        if row[j] < 0:
            comps[i] = -row
    total = values.sum()
    explained = values / total if total > 0 else np.zeros_like(values)
    return PCAFit(features, m.mean, comps, explained)


def pca_variance(fit: PCAFit, spark) -> DataFrame:
    """Share and cumulative share (percent) of variance per component."""
    pct = 100.0 * fit.explained / fit.explained.sum()
    cum = np.cumsum(pct)
    rows = [(i + 1, float(p), float(c)) for i, (p, c) in enumerate(zip(pct, cum))]
    return spark.createDataFrame(rows, "component int, variance_pct double, "
                                       "cumulative_pct double")


def pca_components(fit: PCAFit, spark) -> DataFrame:
    """Weight of each feature on each component, as a long table."""
    rows = [(i + 1, f, float(fit.components[i, j]))
            for i in range(len(fit.features)) for j, f in enumerate(fit.features)]
    return spark.createDataFrame(rows, "component int, feature string, weight double")


def pca_projection(df: DataFrame, fit: PCAFit, components: Sequence[int] = (1, 2, 3),
                   keep: Sequence[str] = ()) -> DataFrame:
    """Coordinates of every row on ``components`` (centred by the fitted means)."""
    return df.select(*keep, *fit.projection_columns(components))
