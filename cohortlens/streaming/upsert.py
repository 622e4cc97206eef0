"""Incremental upkeep of per-order tables from batches of raw rows.

A *store* under one root folder keeps:

* ``raw/<table>/batch=<tag>/[bucket=<b>/]``: every raw row received, one
  folder per batch (order-keyed tables are also split by ``bucket``, a hash
  of ``order_id``).  Writing a batch replaces its own folder, so replaying a
  batch never duplicates it.
* ``result/bucket=<b>/``: the per-order result table (order summary,
  reconciliation, ...), split by the same buckets.
* ``_batches/``: the tags of batches whose merge completed.

Merging a batch appends its raw rows, finds the orders it touches (orders in
the batch, plus orders of customers or products whose dimension rows
arrived), recomputes those orders' buckets from all raw rows received so far
and overwrites only those buckets (dynamic partition overwrite).  The
result is a deterministic function of the rows received, and every job it
uses removes exact copies, so merging the same batch twice changes nothing,
and a merge stopped half-way is repaired by merging that batch again.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cohortlens.session import path_join
from cohortlens.sources.tables import SCHEMAS

N_BUCKETS = 64
ORDER_KEYED = ("purchases", "purchase_items", "purchase_payments", "purchase_reviews")
BATCH_SCHEMA = T.StructType([T.StructField("tag", T.StringType()),
                             T.StructField("merged_at", T.TimestampNTZType())])


def bucket_of(order_id) -> "F.Column":
    return F.pmod(F.xxhash64(F.col(order_id) if isinstance(order_id, str) else order_id),
                  F.lit(N_BUCKETS)).cast("int")


def _raw_path(root: str, table: str) -> str:
    return path_join(root, "raw", table)


def read_raw(spark: SparkSession, root: str, table: str,
             buckets: list[int] | None = None) -> DataFrame:
    """All raw rows received for ``table`` (only ``buckets`` when given),
    with the table's declared columns."""
    schema = SCHEMAS[table]
    fields = list(schema.fields) + [T.StructField("batch", T.StringType())]
    if table in ORDER_KEYED:
        fields.append(T.StructField("bucket", T.IntegerType()))
    try:
        df = spark.read.schema(T.StructType(fields)).option("basePath", _raw_path(root, table)) \
            .parquet(_raw_path(root, table))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if buckets is not None and table in ORDER_KEYED:
        df = df.where(F.col("bucket").isin(buckets))
    return df.select(*schema.fieldNames())


def _append_raw(root: str, table: str, rows: DataFrame, tag: str) -> None:
    out = rows.select(*SCHEMAS[table].fieldNames())
    path = path_join(_raw_path(root, table), f"batch={tag}")
    if table in ORDER_KEYED:
        out.withColumn("bucket", bucket_of("order_id")).write.mode("overwrite") \
            .partitionBy("bucket").parquet(path)
    else:
        out.write.mode("overwrite").parquet(path)


def _stored_batch(spark: SparkSession, root: str, table: str, tag: str) -> DataFrame:
    """The rows of one batch as ``_append_raw`` wrote them."""
    return spark.read.schema(SCHEMAS[table]).parquet(path_join(_raw_path(root, table), f"batch={tag}"))


def _touched_buckets(spark: SparkSession, root: str, batch: dict[str, DataFrame]) -> list[int]:
    parts = [df.select(bucket_of("order_id").alias("bucket"))
             for t, df in batch.items() if t in ORDER_KEYED]
    if "buyers" in batch and "purchases" in SCHEMAS:
        custs = batch["buyers"].select("customer_id").distinct()
        parts.append(read_raw(spark, root, "purchases").join(custs, "customer_id", "left_semi")
                     .select(bucket_of("order_id").alias("bucket")))
    if "products" in batch:
        prods = batch["products"].select("product_id").distinct()
        parts.append(read_raw(spark, root, "purchase_items").join(prods, "product_id", "left_semi")
                     .select(bucket_of("order_id").alias("bucket")))
    if not parts:
        return []
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    # At most N_BUCKETS values.
    return sorted(r["bucket"] for r in union.distinct().collect())


def merged_batches(spark: SparkSession, root: str) -> set[str]:
    try:
        return {r["tag"] for r in
                spark.read.schema(BATCH_SCHEMA).parquet(path_join(root, "_batches"))
                .select("tag").distinct().collect()}
    except AnalysisException:
        return set()


def merge_batch(spark: SparkSession, root: str, batch: dict[str, DataFrame], tag: str,
                compute: Callable[[dict[str, DataFrame]], DataFrame],
                tables: tuple[str, ...]) -> None:
    """Merge one batch of raw rows (table name -> rows) into the store's
    result table, recomputing the touched buckets with ``compute``."""
    batch = {t: df for t, df in batch.items() if t in tables}
    for t, df in batch.items():
        _append_raw(root, t, df, tag)
    # What follows reads the written rows: a batch can be the result of costly joins.
    batch = {t: _stored_batch(spark, root, t, tag) for t in batch}
    buckets = _touched_buckets(spark, root, batch)
    if buckets:
        inputs = {t: read_raw(spark, root, t, buckets if t in ORDER_KEYED else None)
                  for t in tables}
        fresh = compute(inputs).withColumn("bucket", bucket_of("order_id"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path_join(root, "result")))
    stamp = _dt.datetime.now().replace(microsecond=0)
    spark.createDataFrame([(tag, stamp)], BATCH_SCHEMA).coalesce(1).write.mode("append") \
        .parquet(path_join(root, "_batches"))


def read_result(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The store's result table with its declared columns (empty before the
    first merge)."""
    try:
        return spark.read.schema(schema).parquet(path_join(root, "result")) \
            .select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)
