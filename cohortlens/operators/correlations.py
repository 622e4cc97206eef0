"""Pearson correlations of many columns at once.

An aggregate per pair does not fit one plan for thousands of pairs.  Here each
partition reduces its rows to one matrix of products, the matrices are added
up across partitions, and only one number per pair reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.operators.relational import select_features
from cohortlens.session import ship_package


def _matrices(batches):
    """The complete rows of each batch; a null arrives as not-a-number."""
    for batch in batches:
        x = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
        x = x[np.isfinite(x).all(axis=1)]
        if len(x):
            yield x


def _column_sums(batches):
    """Per column of the partition: rows, sum, smallest and largest value."""
    n, total, low, high = 0, 0.0, np.inf, -np.inf
    for x in _matrices(batches):
        n, total = n + len(x), total + x.sum(axis=0)
        low, high = np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0))
    if n:
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array(np.full(len(total), n)), pa.array(total), pa.array(low),
             pa.array(high)], ["i", "n", "total", "low", "high"])


def _products(middle: np.ndarray, spread: np.ndarray):
    """Per pair of columns of the partition: the sum of their products, centred
    and scaled to at most 1.  Column 0 is constantly 1, so its products are sums."""
    def run(batches):
        size = len(middle) + 1
        total = np.zeros((size, size))
        for x in _matrices(batches):
            x = np.column_stack([np.ones(len(x)), (x - middle) / spread])
            total += x.T @ x
        i, j = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "total"])
    return run


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None, places: int = 2) -> DataFrame:
    """(feature_x, feature_y, corr) for every pair where feature_x comes later
    in the column order than feature_y.

    ``columns`` defaults to all numeric ones.  Rows with a null, infinite or
    not-a-number value in any of them are left out.  ``corr`` is rounded half
    to even, and null where a column holds one value throughout or no row
    remains.  The rows are read twice, so a costly input should be stored
    before.
    """
    ship_package(df.sparkSession)
    columns = list(columns) if columns is not None else select_features(df, numeric=True).columns
    pairs = [(i, j) for i in range(len(columns)) for j in range(i)]
    schema = "feature_x string, feature_y string, corr double"
    if not pairs:
        return df.sparkSession.createDataFrame([], schema)
    rows = df.select(*[F.col(f"`{c}`").cast("double").alias(f"x{i}") for i, c in enumerate(columns)])
    stats = {r["i"]: r for r in rows.mapInArrow(
        _column_sums, "i bigint, n bigint, total double, low double, high double")
        .groupBy("i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                          F.min("low").alias("low"), F.max("high").alias("high")).collect()}
    varied = {i for i, r in stats.items() if r["low"] < r["high"]}
    corr = {}
    if varied:
        n = stats[0]["n"]
        middle = np.array([stats[i]["total"] / n for i in range(len(columns))])
        spread = np.array([max(stats[i]["high"] - middle[i], middle[i] - stats[i]["low"]) if i in varied else 1.0
                           for i in range(len(columns))])
        sums = {(r["i"], r["j"]): r["total"] for r in rows.mapInArrow(
            _products(middle, spread), "i bigint, j bigint, total double")
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()}

        def moment(i, j):
            # The means are rounded, so a little of them is left to take off.
            return sums[j + 1, i + 1] - sums[0, i + 1] * sums[0, j + 1] / n

        for i, j in pairs:
            if i in varied and j in varied:
                r = moment(i, j) / np.sqrt(moment(i, i) * moment(j, j))
                corr[i, j] = float(np.rint(r * 10 ** places) / 10 ** places)
    return df.sparkSession.createDataFrame(
        [(columns[i], columns[j], corr.get((i, j))) for i, j in pairs], schema)
