"""Embedding vectors as integer matrices: the exact arithmetic that vector operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector that is not null or empty and whose entries are all finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    rows, columns = matrix.shape
    offsets = np.arange(rows + 1, dtype=np.int32) * columns
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.ascontiguousarray(matrix).ravel()))


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow array of lists of ``width`` entries as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, width: int,
                    scale: int, limit: int) -> DataFrame:
    """``id, x``: the usable vectors of ``width`` entries, each entry c as floor(scale * c).

    An entry beyond ``limit`` raises, since sums of products would not fit in 64 bits.
    """
    vector = F.col(vector_column)
    kept = (vectors.select(F.col(id_column).alias("id"), vector.cast("array<double>").alias("x"))
            .where((F.size("x") == width) & usable(F.col("x"))))

    def run(batches):
        for batch in batches:
            x = np.floor(scale * matrix_of(batch.column(1), width))
            if np.abs(x).max(initial=0) > limit:
                raise OverflowError(f"a vector entry times {scale} is beyond {limit}; scale the vectors down")
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(x.astype(np.int32))], ["id", "x"])

    return kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, x array<int>")
