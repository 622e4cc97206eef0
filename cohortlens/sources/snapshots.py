"""Customer snapshot store: one Parquet folder per as-of date.

Layout under a root folder::

    <root>/as_of=20170601T000000/part-*.parquet   one folder per snapshot
    <root>/_manifest/                            dates whose write completed

A date is written by a Spark job with dynamic partition overwrite, so
rerunning a date replaces its folder and never appends.  After the job has
committed, the date is added to the manifest; a restarted backfill skips the
dates listed there and rewrites any other date (a folder left by a stopped
job is replaced).  Folders and files starting with ``_`` or ``.`` are never
read as snapshots.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from cohortlens.operators.customers import FEATURES, KEY
from cohortlens.session import path_join

PARTITION = "as_of"
FOLDER_FORMAT = "yyyyMMdd'T'HHmmss"
PY_FOLDER_FORMAT = "%Y%m%dT%H%M%S"

SNAPSHOT_FILE_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + [T.StructField(f, T.DoubleType()) for f in FEATURES])
MANIFEST_SCHEMA = T.StructType([
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType())])


def folder_name(as_of: _dt.datetime) -> str:
    return f"{PARTITION}={as_of.strftime(PY_FOLDER_FORMAT)}"


def completed_dates(spark: SparkSession, root: str) -> set[_dt.datetime]:
    """Dates whose snapshot write has committed (empty for a new root)."""
    try:
        rows = spark.read.schema(MANIFEST_SCHEMA).parquet(
            path_join(root, "_manifest")).select("as_of").distinct().collect()
    except AnalysisException:
        return set()
    return {r["as_of"] for r in rows}


def write_snapshots(rows: DataFrame, root: str, dates: list[_dt.datetime]) -> None:
    """Write snapshot rows (columns as_of, key, 13 features) for ``dates``,
    replacing those dates' folders, then record them in the manifest."""
    spark = rows.sparkSession
    out = rows.select(F.date_format(F.col("as_of"), FOLDER_FORMAT).alias(PARTITION),
                      KEY, *FEATURES)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION).parquet(root))
    counts = {r[0]: r[1] for r in
              read_snapshots(spark, root).groupBy("as_of").count().collect()}
    now = _dt.datetime.now().replace(microsecond=0)
    manifest = spark.createDataFrame(
        [(d, int(counts.get(d, 0)), now) for d in dates], MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(path_join(root, "_manifest"))


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """All snapshots under ``root`` as one table; ``as_of`` is parsed from
    each file's folder name and files outside snapshot folders are ignored."""
    pattern = path_join(root, f"{PARTITION}=*", "*.parquet")
    try:
        files = spark.read.schema(SNAPSHOT_FILE_SCHEMA).parquet(pattern)
    except AnalysisException:
        return spark.createDataFrame(
            [], T.StructType([T.StructField("as_of", T.TimestampNTZType())]
                             + SNAPSHOT_FILE_SCHEMA.fields))
    folder = F.regexp_extract(F.col("_metadata.file_path"),
                              rf"/{PARTITION}=(\d{{8}}T\d{{6}})/[^/]+$", 1)
    stamp = F.to_timestamp_ntz(folder, F.lit(FOLDER_FORMAT))
    return (files.select(stamp.alias("as_of"), *SNAPSHOT_FILE_SCHEMA.fieldNames())
            .where(F.col("as_of").isNotNull()))
