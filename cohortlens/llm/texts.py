"""Small helpers that the text operators share: reading tables, words, Arrow rows.

Workers handle texts as UTF-8 bytes.  ``bytes.split()`` splits exactly at the
ASCII white space U+0020 and U+0009 to U+000D, which is the word rule used here.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.session import path_join, scratch_path, ship_package

#: A run of characters that are not ASCII white space, as a Java pattern.
WORD = r"[^\x20\x09-\x0D]+"

#: Maps bytes A-Z to a-z and leaves all others.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``base_dir``."""
    return spark.read.parquet(path_join(base_dir, f"{name}.parquet"))


def settled(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and written to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation, and the
    planner knows their size.  The files go when the Spark application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "step")
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "binary": pa.binary(), "boolean": pa.bool_(), "array<long>": pa.list_(pa.int64()),
          "array<double>": pa.list_(pa.float64()), "array<string>": pa.list_(pa.string()), "array<boolean>": pa.list_(pa.bool_())}


def _rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    columns = []
    for column in batch.columns:
        if pa.types.is_string(column.type):
            columns.append(column.cast(pa.binary()).to_pylist())
        else:
            columns.append(column.to_pylist())
    return zip(*columns, strict=True)


def map_rows(df: DataFrame, columns: list[str],
             function: Callable[[Iterator[tuple]], Iterable[tuple]],
             fields: dict[str, str], batch_rows: int = 10_000) -> DataFrame:
    """``function`` applied on the workers to the rows of each partition.

    It gets an iterator over tuples of the named columns, with strings as UTF-8
    bytes, and gives tuples of ``fields`` (names and
    Spark types).  Rows stream through in Arrow batches, so memory stays bounded.
    """
    ship_package(df.sparkSession)
    schema = pa.schema([(name, _ARROW[kind]) for name, kind in fields.items()])

    def run(batches):
        made = iter(function(row for batch in batches for row in _rows_of(batch)))
        while rows := list(islice(made, batch_rows)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type)
                 for column, field in zip(zip(*rows, strict=True), schema, strict=True)],
                schema=schema)

    return df.select(*columns).mapInArrow(
        run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def lower_ascii(column):
    """A-Z in lower case, other letters as they are."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
