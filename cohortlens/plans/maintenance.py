"""A customer segmentation kept in service from date to date."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.operators import features as M
from cohortlens.operators.customers import KEY
from cohortlens.operators.maintenance import decide_service, service_labels
from cohortlens.plans import snapshots as S
from cohortlens.session import scratch_path
from cohortlens.sources.snapshots import FOLDER_FORMAT, PY_FOLDER_FORMAT


def segment_maintenance(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                        start=S.DEFAULT_AS_OF, periods: int = S.PERIODS,
                        step_days: int = S.STEP_DAYS, labels_path: str | None = None) -> DataFrame:
    """Label every customer at each date of the series with the model in
    service, and replace that model by the date's own once the two agree less
    than ``threshold`` (adjusted Rand index).

    The label table (as_of, customer_unique_id, cluster, model_as_of) is
    written to ``labels_path``, by default a new folder in the shared
    checkpoint folder.  Returns one row per date: customers labelled, those
    never labelled before, the agreement found and the model in service.
    """
    dates = S.series_dates(start, periods, step_days)
    models: dict = {}
    # A few centroids per date.
    for row in S.snapshot_models(spark, base_dir, start, periods, step_days) \
            .orderBy("model_as_of", "cluster").collect():
        models.setdefault(row["model_as_of"], []).append(row["centroid"])
    models = {date: np.array(centroids) for date, centroids in models.items()}

    # One folder per date, so that each decision reads its own date only.
    scaled, _ = M.scale_features(S.customer_snapshot_backfill(
        spark, base_dir, None, start, periods, step_days), keys=["as_of"])
    scaled = scaled.withColumn("_date", F.date_format("as_of", FOLDER_FORMAT))
    path = scratch_path(spark, "scaled_snapshots")
    scaled.write.partitionBy("_date").parquet(path)
    rows = spark.read.schema(scaled.schema).parquet(path)
    decided = decide_service(lambda date: rows.where(F.col("_date") == date.strftime(PY_FOLDER_FORMAT)),
                             models, dates, M.SCALED_FEATURES, threshold)

    labels_path = labels_path or scratch_path(spark, "segment_labels")
    table = service_labels(rows, models, decided, M.SCALED_FEATURES, KEY)
    table.write.mode("overwrite").parquet(labels_path)
    labels = spark.read.schema(table.schema).parquet(labels_path)
    counts = labels.groupBy("as_of").agg(F.count(F.lit(1)).alias("_n"))
    new = (labels.groupBy(KEY).agg(F.min("as_of").alias("as_of"))
           .groupBy("as_of").agg(F.count(F.lit(1)).alias("_new")))
    steps = spark.createDataFrame([(s.as_of, s.ari, s.model_as_of) for s in decided],
                                  "as_of timestamp_ntz, ari double, model_as_of timestamp_ntz")
    return steps.join(counts, "as_of", "left").join(new, "as_of", "left").select(
        "as_of", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_customers"),
        F.coalesce("_new", F.lit(0)).cast("bigint").alias("n_new_customers"), "ari", "model_as_of")
