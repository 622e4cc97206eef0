"""Order summary and payment check kept current from streams of raw rows.

Each raw table is read with Structured Streaming as a file stream with its
declared schema.  The streams are wrapped in one envelope (``table_name``
and one typed struct column per table) and unioned into one query, so one
checkpoint tracks the progress of all tables and each micro-batch is merged in one step
(``foreachBatch`` into an upsert store keyed by ``order_id``).  A restart
resumes from the checkpoint; a micro-batch replayed after a stop rewrites
its own raw folder and recomputes the same buckets, so nothing is lost or
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators import orders as O
from cohortlens.session import path_join
from cohortlens.sources.order_summary import ORDER_SUMMARY_SCHEMA
from cohortlens.sources.tables import ORDER_TABLES, SCHEMAS
from cohortlens.streaming import upsert as U

RECONCILIATION_TABLES = ("purchases", "purchase_items", "purchase_payments")
RECONCILIATION_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("total_price", T.DecimalType(18, 2)),
    T.StructField("total_payment", T.DecimalType(18, 2)),
    T.StructField("payment_matches", T.BooleanType()),
    T.StructField("payment_mismatch", T.BooleanType())])


def summary_of(tables: dict[str, DataFrame]) -> DataFrame:
    return O.order_summary(tables)


def reconciliation_of(tables: dict[str, DataFrame]) -> DataFrame:
    return O.order_reconciliation(tables["purchases"], tables["purchase_items"],
                                  tables["purchase_payments"]).select(
        *RECONCILIATION_SCHEMA.fieldNames())


def _envelope_stream(spark: SparkSession, sources: dict[str, str],
                     max_files_per_trigger: int | None) -> DataFrame:
    """One stream of (table_name, <one struct column per table>), the
    struct of the row's own table set and the others null."""
    names = list(sources)
    streams = []
    for table, path in sources.items():
        reader = spark.readStream.schema(SCHEMAS[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        s = reader.parquet(path)
        cols = [F.struct(*SCHEMAS[table].fieldNames()).alias(t) if t == table
                else F.lit(None).cast(SCHEMAS[t]).alias(t) for t in names]
        streams.append(s.select(F.lit(table).alias("table_name"), *cols))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out


def _split(batch: DataFrame, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    return {t: batch.where(F.col("table_name") == t).select(f"{t}.*") for t in tables}


def run_stream(spark: SparkSession, sources: dict[str, str], root: str, compute,
               tables: tuple[str, ...], max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Start (or resume) the streaming upsert of ``sources`` (table name ->
    folder or file pattern) into the store at ``root``; with
    ``available_now`` it processes everything present and stops."""
    stream = _envelope_stream(spark, {t: p for t, p in sources.items() if t in tables},
                              max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            U.merge_batch(kept.sparkSession, root, _split(kept, tables),
                          f"s{batch_id:09d}", compute, tables)
        finally:
            kept.unpersist()

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", path_join(root, "_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def order_summary_stream(spark: SparkSession, sources: dict[str, str], root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available raw rows of the six order tables into the order
    summary store at ``root`` and return the summary table."""
    run_stream(spark, sources, root, summary_of, ORDER_TABLES, max_files_per_trigger)
    return U.read_result(spark, root, ORDER_SUMMARY_SCHEMA)


def reconciliation_stream(spark: SparkSession, sources: dict[str, str], root: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available purchases, item and payment rows into the
    payment-check store at ``root`` and return its table."""
    run_stream(spark, sources, root, reconciliation_of, RECONCILIATION_TABLES,
               max_files_per_trigger)
    return U.read_result(spark, root, RECONCILIATION_SCHEMA)


def order_summary_upsert(spark: SparkSession, root: str, batch: dict[str, DataFrame],
                         tag: str) -> DataFrame:
    """Merge one batch of raw order rows into the order summary store at
    ``root``, rewriting only the buckets of the orders it touches."""
    U.merge_batch(spark, root, batch, tag, summary_of, ORDER_TABLES)
    return U.read_result(spark, root, ORDER_SUMMARY_SCHEMA)
