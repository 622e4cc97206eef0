"""Storage of the order summary table: Parquet, and CSV for exchange.

A saved summary can stand in for the raw tables: pass ``SavedSummary(path)``
to a job in place of the folder of raw tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.operators.orders import ORDER_SUMMARY_COLUMNS, SPEND_COLUMNS

_MONEY = T.DecimalType(18, 2)

ORDER_SUMMARY_SCHEMA = T.StructType(
    [T.StructField("order_id", T.StringType()),
     T.StructField("customer_unique_id", T.StringType()),
     T.StructField("order_status", T.StringType()),
     T.StructField("binary_order_status", T.StringType()),
     T.StructField("purchase_time", T.TimestampNTZType()),
     T.StructField("delivery_time", T.TimestampNTZType()),
     T.StructField("n_items", T.IntegerType()),
     T.StructField("order_cost", _MONEY),
     T.StructField("order_cost_minus_payment", _MONEY),
     T.StructField("review_score", T.DoubleType()),
     T.StructField("payment_installments", T.IntegerType()),
     T.StructField("days_between_purchase_and_delivery", T.IntegerType()),
     T.StructField("hour_of_purchase", T.IntegerType()),
     T.StructField("weekday_of_purchase", T.IntegerType())]
    + [T.StructField(c, _MONEY) for c in SPEND_COLUMNS])

assert [f.name for f in ORDER_SUMMARY_SCHEMA.fields] == ORDER_SUMMARY_COLUMNS


class DuplicateKeyError(ValueError):
    """A table meant to hold each key once repeats a key."""


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys occurring more than once, with their counts."""
    return df.groupBy(key).count().where(F.col("count") > 1)


def write_order_summary(summary: DataFrame, path: str) -> None:
    """Write the summary as Parquet (replacing ``path``) and check that the
    stored table holds each order_id once."""
    summary.select(*ORDER_SUMMARY_COLUMNS).write.mode("overwrite").parquet(path)
    stored = summary.sparkSession.read.schema(ORDER_SUMMARY_SCHEMA).parquet(path)
    dup = repeated_keys(stored, "order_id").limit(1).collect()
    if dup:
        raise DuplicateKeyError(
            f"order summary at {path} repeats order_id {dup[0]['order_id']!r}")


def read_order_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored order summary with its declared schema."""
    return spark.read.schema(ORDER_SUMMARY_SCHEMA).parquet(path)


class SavedSummary(str):
    """Path of a saved order summary, Parquet or CSV, which customer, segment,
    snapshot and regression jobs take in place of a folder of raw tables."""


def load_saved_summary(spark: SparkSession, path: str) -> DataFrame:
    """The saved order summary at ``path``: CSV where the path or the files in
    it end in .csv or .csv.gz, otherwise Parquet."""
    files = [path] if _is_csv(path) else spark.read.format("binaryFile").load(path).inputFiles()
    return read_order_summary_csv(spark, path) if any(map(_is_csv, files)) else read_order_summary(spark, path)


def _is_csv(name: str) -> bool:
    return name.lower().endswith((".csv", ".csv.gz"))


#: Fields are quoted as in RFC 4180, blanks around them belong to them, and every
#: record ends in a line feed.
_CSV = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_order_summary_csv(summary: DataFrame, path: str) -> None:
    """Write the summary as gzip-compressed CSV with a header line, replacing
    ``path``.  A null is an empty field and an empty text a quoted one; times
    keep their microseconds."""
    (summary.select(*[F.col(c).cast("string").alias(c) for c in ORDER_SUMMARY_COLUMNS])
     .write.mode("overwrite").options(**_CSV, nullValue="", emptyValue='""', compression="gzip").csv(path))


def _typed(name: str, kind: T.DataType) -> Column:
    """The text column ``name`` as ``kind``; a value that does not fit raises."""
    text = F.col(name)
    if isinstance(kind, T.StringType):
        return text
    value = text.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(kind, T.DecimalType):
        # A cast would round digits beyond the scale away.
        fits = fits & (text.try_cast(T.DecimalType(38, 18)) == value)
    error = F.raise_error(F.concat(F.lit(f"{name} is not {kind.simpleString()}: "), text))
    return F.when(text.isNull(), F.lit(None).cast(kind)).when(fits, value).otherwise(error.cast(kind))


def read_order_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order summary saved as CSV with a header line, plain or gzip.

    Columns are found by their header names, in any order; others are left
    out.  A missing column, a row of another length or a value that does not
    fit its column's type raises an error and never becomes null.
    """
    # An unquoted empty field is null.  The reader marks it by a text, so that text
    # must be one that no field can hold.
    mark = uuid.uuid4().hex
    lines = spark.read.options(**_CSV, nullValue=mark, emptyValue="", multiLine=True, mode="FAILFAST",
                               enforceSchema=False).csv(path)
    missing = [c for c in ORDER_SUMMARY_COLUMNS if c not in lines.columns]
    if missing:
        raise ValueError(f"the order summary at {path} lacks the columns {', '.join(missing)}")
    return lines.select(*[_typed(f.name, f.dataType).alias(f.name) for f in ORDER_SUMMARY_SCHEMA.fields])
