"""Snapshot jobs: customer features at a series of dates, written once and
reused by counts, growth, feature statistics, per-date models and the
segment-stability backtest.

All dates of a series are computed in one pass: each order is matched to the
dates it is visible at through a broadcast range join with the (small) date
table, so the order table is scanned once however many dates there are.
Per-date models are fitted together (one pass over the persisted scaled rows
per Lloyd iteration for all dates); labelling later snapshots with earlier
models is one pass that gives each row its label in every model; the model
table holds ``dates x k`` centroids only.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cohortlens.functions import expressions as X
from cohortlens.operators import customers as C
from cohortlens.operators import features as M
from cohortlens.operators import profiling as P
from cohortlens.operators import segments as K
from cohortlens.operators.cohorts import segment_outcomes as outcomes
from cohortlens.operators.hindsight import compare_with_hindsight, features_as_known
from cohortlens.plans.customers import DEFAULT_AS_OF
from cohortlens.plans.orders import order_summary
from cohortlens.session import checkpoint_root, path_join, stored
from cohortlens.sources import snapshots as store
from cohortlens.sources.order_summary import SavedSummary
from cohortlens.sources.tables import ORDER_TABLES, read_table, table_path

PERIODS = 10
STEP_DAYS = 10
BACKTEST_FROM = 5  # the backtest scores the 5th to the last date of the series


def series_dates(start=DEFAULT_AS_OF, periods: int = PERIODS,
                 step_days: int = STEP_DAYS) -> list[_dt.datetime]:
    """start + k * step for k = 0..periods-1."""
    first = X.to_datetime(start)
    return [first + _dt.timedelta(days=step_days * k) for k in range(periods)]


def input_version(spark: SparkSession, base_dir: str) -> str:
    """A hash of the names, sizes and times of the files of the order tables or
    the saved summary.  Only the file listing is read."""
    paths = base_dir if isinstance(base_dir, SavedSummary) else [table_path(base_dir, t) for t in ORDER_TABLES]
    files = spark.read.format("binaryFile").load(paths)
    version = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]
    return version.lower()


def snapshot_root(spark: SparkSession, base_dir: str, root: str | None = None) -> str:
    """Snapshot folder for the present state of one input folder.

    It lies in ``root``, by default under the session's shared checkpoint
    folder, so a restarted backfill finds what it wrote.  When the tables
    change, so does the folder: snapshots and models of older rows are never
    taken for those of the new ones.
    """
    if root is None:
        token = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:16]
        root = path_join(checkpoint_root(spark), "customer_snapshots", token)
    return path_join(root, f"input-{input_version(spark, base_dir)}")


def _dates_table(spark: SparkSession, dates: list[_dt.datetime]) -> DataFrame:
    return spark.createDataFrame([(d,) for d in dates], "as_of timestamp_ntz")


def customer_snapshot_backfill(spark: SparkSession, base_dir: str, root: str | None = None,
                               start=DEFAULT_AS_OF, periods: int = PERIODS,
                               step_days: int = STEP_DAYS, refresh: bool = False) -> DataFrame:
    """Write the clustering features at every date of the series, one folder
    per date, and return all rows of the series read back from storage.

    Dates already recorded as complete for the present tables are skipped,
    unless ``refresh`` asks for all to be written again; every other date of the
    series (never written, or left partial by a stopped run) is computed and
    its folder replaced.
    """
    root = snapshot_root(spark, base_dir, root)
    dates = series_dates(start, periods, step_days)
    done = set() if refresh else store.completed_dates(spark, root)
    todo = [d for d in dates if d not in done]
    if todo:
        rows = C.customer_features_series(order_summary(spark, base_dir),
                                          _dates_table(spark, todo))
        store.write_snapshots(rows, root, todo)
    wanted = F.col("as_of").isin([F.lit(d).cast("timestamp_ntz") for d in dates])
    return store.read_snapshots(spark, root).where(wanted)


def snapshot_readback(spark: SparkSession, base_dir: str, root: str | None = None
                      ) -> DataFrame:
    """All customer snapshots under the snapshot folder as one table (the
    default series is written first when missing)."""
    customer_snapshot_backfill(spark, base_dir, root)
    return store.read_snapshots(spark, snapshot_root(spark, base_dir, root))


def snapshot_hindsight(spark: SparkSession, base_dir: str, root: str | None = None,
                       start=DEFAULT_AS_OF, periods: int = PERIODS,
                       step_days: int = STEP_DAYS) -> DataFrame:
    """How far later deliveries and reviews have changed the snapshots of the series.

    Writes the snapshots as they were known at each date, in a folder of their own
    beside the usual ones, and compares the two.  ``base_dir`` must hold the raw tables: a
    saved order summary doesn't say when reviews were answered.
    """
    dates = series_dates(start, periods, step_days)
    table = _dates_table(spark, dates)
    hindsight = customer_snapshot_backfill(spark, base_dir, root, start, periods, step_days)
    known_root = f"{snapshot_root(spark, base_dir, root)}-as-known"
    store.write_snapshots(features_as_known(order_summary(spark, base_dir),
                                            read_table(spark, base_dir, "purchase_reviews"), table),
                          known_root, dates)
    return compare_with_hindsight(store.read_snapshots(spark, known_root), hindsight, table)


def _snapshots(spark, base_dir, start=DEFAULT_AS_OF, periods=PERIODS,
               step_days=STEP_DAYS) -> DataFrame:
    return customer_snapshot_backfill(spark, base_dir, None, start, periods, step_days)


def customer_counts(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                    periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Customers with complete features at each date of the series (0 when
    a date has none)."""
    dates = _dates_table(spark, series_dates(start, periods, step_days))
    counts = _snapshots(spark, base_dir, start, periods, step_days) \
        .groupBy("as_of").agg(F.count(F.lit(1)).alias("_n"))
    return dates.join(counts, "as_of", "left").select(
        "as_of", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("n_customers"))


def customer_growth(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                    periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Change in the customer count from the previous date and its mean."""
    counts = customer_counts(spark, base_dir, start, periods, step_days)
    # One row per date of the series: a single ordered window is cheap here.
    ordered = Window.orderBy("as_of")
    change = F.col("n_customers") - F.lag("n_customers").over(ordered)
    with_change = counts.withColumn("change", change.cast("bigint"))
    return with_change.withColumn(
        "mean_change", F.avg("change").over(Window.partitionBy(F.lit(0))).cast("double"))


def growth_since_snapshot(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                          periods: int = PERIODS, step_days: int = STEP_DAYS
                          ) -> DataFrame:
    """New customers per 10 days between the last snapshot date and the
    latest purchase of all orders."""
    last = series_dates(start, periods, step_days)[-1]
    totals = order_summary(spark, base_dir).agg(
        F.count_distinct(C.KEY).cast("bigint").alias("n_all"),
        F.max("purchase_time").alias("_latest"))
    # Each date is computed by itself, so the last one needs no other snapshot.
    n_last = customer_counts(spark, base_dir, last, 1).select(F.col("n_customers").alias("n_last"))
    last_col = F.lit(last).cast("timestamp_ntz")
    days = F.floor(X.micros_between(last_col, F.col("_latest"))
                   / F.lit(X.MICROS_PER_DAY)).cast("int")
    out = totals.crossJoin(n_last).select(
        "n_all", "n_last", last_col.alias("last_as_of"), days.alias("days"))
    growth = F.when(F.col("days") > 0, (F.col("n_all") - F.col("n_last")) * 10.0
                    / F.col("days"))
    return out.withColumn("growth_per_10_days", growth.cast("double"))


def _latest_purchase(spark, base_dir, dates: list[_dt.datetime]) -> DataFrame:
    """Latest purchase_time visible at each date (orders up to one whole day
    before it); one row per date."""
    times = order_summary(spark, base_dir).select("purchase_time")
    d = F.broadcast(_dates_table(spark, dates))
    return (times.join(d, F.col("purchase_time")
                       <= F.col("as_of") - F.expr("INTERVAL 1 DAY"))
            .groupBy("as_of").agg(F.max("purchase_time").alias("latest_purchase_time")))


def describe_features(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                      periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every feature in
    every snapshot, with the latest purchase visible at that date."""
    stats = P.describe_features(_snapshots(spark, base_dir, start, periods, step_days),
                                C.FEATURES, keys=["as_of"])
    latest = _latest_purchase(spark, base_dir, series_dates(start, periods, step_days))
    return stats.join(F.broadcast(latest), "as_of", "left")


def approx_feature_quantiles(spark: SparkSession, base_dir: str,
                             probabilities=(0.01, 0.25, 0.5, 0.75, 0.99),
                             start=DEFAULT_AS_OF, periods: int = PERIODS,
                             step_days: int = STEP_DAYS) -> DataFrame:
    """Sketch-based percentiles of every feature in every snapshot."""
    return P.approx_feature_quantiles(
        _snapshots(spark, base_dir, start, periods, step_days), C.FEATURES,
        keys=["as_of"], probabilities=probabilities)


# --- per-snapshot models ---------------------------------------------------------

def scaled_snapshots(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                     periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Scaled features of every snapshot, each with its own statistics,
    checkpointed once so every fit and every labelling reads the same rows."""
    checkpoint_root(spark)
    scaled, _ = M.scale_features(_snapshots(spark, base_dir, start, periods, step_days),
                                 keys=["as_of"])
    return scaled.checkpoint()


def _model_path(spark, base_dir, start, periods, step_days, k, n_starts) -> str:
    tag = f"k{k}_s{n_starts}_{X.to_datetime(start):%Y%m%dT%H%M%S}_{periods}x{step_days}"
    return path_join(snapshot_root(spark, base_dir), "_models", tag)


def snapshot_models(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                    periods: int = PERIODS, step_days: int = STEP_DAYS, k: int = 5,
                    n_starts: int = 10) -> DataFrame:
    """One k-means model per snapshot date, fitted on that date's scaled
    rows; the model table (model_as_of, cluster, centroid, size, inertia) is
    written beside the snapshots and read back."""
    path = _model_path(spark, base_dir, start, periods, step_days, k, n_starts)
    try:
        table = spark.read.schema(_MODEL_SCHEMA).parquet(path)
        if not table.isEmpty():  # a stopped write leaves a folder without rows
            return table
    except AnalysisException:
        pass
    scaled = scaled_snapshots(spark, base_dir, start, periods, step_days)
    fits = K.fit_kmeans_grouped(scaled, "as_of", M.SCALED_FEATURES, k=k,
                                n_starts=n_starts, key=C.KEY)
    rows = [(d, int(j), [float(v) for v in fit.centroids[j]], int(fit.sizes[j]),
             float(fit.inertia))
            for d, fit in sorted(fits.items()) for j in range(len(fit.centroids))]
    table = spark.createDataFrame(rows, _MODEL_SCHEMA)
    table.coalesce(1).write.mode("append").parquet(path)
    return spark.read.schema(_MODEL_SCHEMA).parquet(path)


_MODEL_SCHEMA = ("model_as_of timestamp_ntz, cluster int, centroid array<double>, "
                 "size bigint, inertia double")


def _centroid_lists(models: DataFrame) -> DataFrame:
    """One row per model date: centroids as an array in cluster order."""
    return models.groupBy("model_as_of").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_cs")
    ).select("model_as_of", F.col("_cs.centroid").alias("centroids"))


def _labelled(scaled: DataFrame, models: DataFrame) -> tuple[DataFrame, Column]:
    """The rows with ``clusters``, their label in each model, and the dates of these models in the same order."""
    centroids = {}
    for row in models.orderBy("model_as_of", "cluster").collect():
        centroids.setdefault(row["model_as_of"], []).append(row["centroid"])
    dates = F.array(*[F.lit(d) for d in centroids]).cast("array<timestamp_ntz>")
    return K.label_by_models(scaled, M.SCALED_FEATURES, [np.array(c) for c in centroids.values()]), dates


def backtest_labels(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                    periods: int = PERIODS, step_days: int = STEP_DAYS,
                    from_index: int = BACKTEST_FROM) -> DataFrame:
    """Long label table (as_of, model_as_of, customer, cluster, own_cluster):
    every customer of each backtested snapshot labelled by every model fitted
    at or before it, next to the label of the snapshot's own model."""
    dates = series_dates(start, periods, step_days)
    tested = [F.lit(d).cast("timestamp_ntz") for d in dates[from_index - 1:]]
    labelled, made = _labelled(scaled_snapshots(spark, base_dir, start, periods, step_days)
                               .where(F.col("as_of").isin(tested)),
                               snapshot_models(spark, base_dir, start, periods, step_days))
    own = F.get("clusters", F.array_position(made, F.col("as_of")) - 1)
    return (labelled.select("as_of", C.KEY, own.alias("own_cluster"), F.posexplode("clusters").alias("_i", "cluster"))
            .select("as_of", made[F.col("_i")].alias("model_as_of"), C.KEY, "cluster", "own_cluster")
            .where("model_as_of <= as_of"))


def segment_stability_backtest(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                               periods: int = PERIODS, step_days: int = STEP_DAYS,
                               from_index: int = BACKTEST_FROM) -> DataFrame:
    """Adjusted Rand index between each earlier model's labels and the
    snapshot's own model labels, per (as_of, model_as_of).  The label table is
    kept until the application ends."""
    labels = stored(backtest_labels(spark, base_dir, start, periods, step_days, from_index))
    return K.adjusted_rand_index(labels, "cluster", "own_cluster",
                                 keys=["as_of", "model_as_of"])


def centroid_trajectories(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                          periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Every model's centroids on the first four principal components of the
    last snapshot's scaled features (centred by that snapshot's means)."""
    last = series_dates(start, periods, step_days)[-1]
    scaled_last = scaled_snapshots(spark, base_dir, start, periods, step_days) \
        .where(F.col("as_of") == F.lit(last).cast("timestamp_ntz"))
    fit = M.fit_pca(scaled_last, M.SCALED_FEATURES)
    models = snapshot_models(spark, base_dir, start, periods, step_days)
    coords = models.select("model_as_of", "cluster", *[
        F.col("centroid")[i].alias(f) for i, f in enumerate(M.SCALED_FEATURES)])
    return coords.select("model_as_of", "cluster",
                         *fit.projection_columns((1, 2, 3, 4)))


def refit_interval(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                   start=DEFAULT_AS_OF, periods: int = PERIODS,
                   step_days: int = STEP_DAYS) -> DataFrame:
    """Mean agreement per model age and the first age whose mean falls below
    ``threshold`` (null when none does)."""
    rows = segment_stability_backtest(spark, base_dir, start, periods, step_days)
    age = X.whole_days(F.col("model_as_of"), F.col("as_of")).cast("int")
    by_age = rows.groupBy(age.alias("age_days")).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("ari").alias("mean_ari"))
    # One row per model age: the whole-table window is over a handful of rows.
    first_low = F.min(F.when(F.col("mean_ari") < F.lit(threshold), F.col("age_days"))) \
        .over(Window.partitionBy(F.lit(0)))
    return by_age.withColumn("refit_after_days", first_low.cast("int"))


def segment_transitions(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                        periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Customers per pair of segments of two consecutive dates: each customer
    of the later date labelled by the earlier date's model and by its own,
    pairs of segments without customers included."""
    dates = series_dates(start, periods, step_days)
    steps = spark.createDataFrame(list(zip(dates, dates[1:])),
                                  "from_as_of timestamp_ntz, to_as_of timestamp_ntz")
    table = snapshot_models(spark, base_dir, start, periods, step_days)
    models = _centroid_lists(table)
    steps = (steps.join(models.toDF("from_as_of", "from_centroids"), "from_as_of")
             .join(models.toDF("to_as_of", "to_centroids"), "to_as_of"))
    labelled, made = _labelled(scaled_snapshots(spark, base_dir, start, periods, step_days), table)
    key = ["from_as_of", "to_as_of", "from_cluster", "to_cluster"]
    moves = (labelled.join(F.broadcast(steps.select("from_as_of", "to_as_of")), F.col("as_of") == F.col("to_as_of"))
             .select("from_as_of", "to_as_of", *[
                 F.get("clusters", F.array_position(made, F.col(f"{side}_as_of")) - 1).alias(f"{side}_cluster")
                 for side in ("from", "to")])
             .groupBy(*key).agg(F.count(F.lit(1)).alias("_n")))
    grid = (steps.select("*", F.posexplode("from_centroids").alias("from_cluster", "_f"))
            .select("*", F.posexplode("to_centroids").alias("to_cluster", "_t")).select(*key))
    return grid.join(moves, key, "left").select(
        *key, F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_customers"))


def segment_drift_by_feature(spark: SparkSession, base_dir: str, start=DEFAULT_AS_OF,
                             periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """How far each segment's mean of each feature has moved at every date
    since its model was fitted; ``feature_shift`` is the mean distance over the
    segments that have customers, so its largest value names the feature that
    ages the model."""
    features = M.SCALED_FEATURES
    table = snapshot_models(spark, base_dir, start, periods, step_days)
    models = _centroid_lists(table)
    dates = _dates_table(spark, series_dates(start, periods, step_days))
    # A few centroids per pair of dates of the series.
    pairs = models.join(dates, F.col("model_as_of") <= F.col("as_of"))
    key = ["model_as_of", "as_of", "cluster"]
    labelled, made = _labelled(scaled_snapshots(spark, base_dir, start, periods, step_days), table)
    means = (labelled.select("as_of", *features, F.posexplode("clusters").alias("_i", "cluster"))
             .withColumn("model_as_of", made[F.col("_i")]).where("model_as_of <= as_of")
             .groupBy(*key).agg(F.count(F.lit(1)).alias("_n"),
                                F.array(*[F.avg(f) for f in features]).alias("_means")))
    names = F.array(*[F.lit(f) for f in features])
    shift = F.col("mean_now") - F.col("mean_at_model")
    over_segments = Window.partitionBy("model_as_of", "as_of", "feature")
    return (pairs.select("model_as_of", "as_of", F.posexplode("centroids").alias("cluster", "_at"))
            .join(means, key, "left")
            .select("*", F.posexplode(names).alias("_i", "feature"))
            .select(*key, "feature", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_customers"),
                    F.col("_at")[F.col("_i")].alias("mean_at_model"),
                    F.col("_means")[F.col("_i")].alias("mean_now"))
            .withColumn("shift", shift)
            .withColumn("feature_shift", F.avg(F.abs("shift")).over(over_segments)))


def segment_outcomes(spark: SparkSession, base_dir: str, horizon_days: int = 90, start=DEFAULT_AS_OF,
                     periods: int = PERIODS, step_days: int = STEP_DAYS) -> DataFrame:
    """Whether RFM segments foretell behaviour: who of each segment ordered
    again in the months after each date of the series, and what they spent."""
    return outcomes(order_summary(spark, base_dir), _dates_table(spark, series_dates(start, periods, step_days)),
                    horizon_days)
