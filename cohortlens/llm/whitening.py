"""Whitening of embedding vectors: principal components scaled to unit variance.

The covariance comes from exact integer sums over the distinct vectors.  Its
eigenvectors are found in single precision and then corrected in extended precision by
matrix products (Ogita and Aishima, 2018); eigenvalues too close to be told apart that
way get a small eigenproblem of their own (Ogita and Aishima, 2019).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.texts import settled
from cohortlens.llm.vectors import integer_vectors, list_array, matrix_of, usable
from cohortlens.session import ship_package

#: Entries stay below this, so that products of two are exact in a double.
_LIMIT = 2 ** 25


def _near_groups(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Places of values that lie within ``gap`` of a neighbour, group by group."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [group for group in np.split(order, cuts) if len(group) > 1]


def refined_eigenvectors(matrix: np.ndarray, vectors: np.ndarray, steps: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    ``vectors`` are approximate eigenvectors, for instance of single precision.
    """
    a = matrix.astype(np.longdouble)
    x = vectors.astype(np.longdouble)
    size = np.linalg.norm(matrix.astype(float)) or 1.0
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        r = one - x.T @ x
        s = x.T @ a @ x
        # Rounding must not make them lopsided, or close eigenvectors lose their right angle.
        r, s = (r + r.T) / 2, (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        off = np.linalg.norm((s - np.diag(values)).astype(float))
        bound = 2 * (off + size * np.linalg.norm(r.astype(float)))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > bound
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gaps, 1), r / 2)
        x = x + x @ change
        for group in _near_groups(values.astype(float), bound):
            part = x[:, group]
            middle = values[group].mean()
            # Shifted by the group's middle, so that the small differences keep their digits.
            inner = part.T @ (a @ part - middle * part)
            turned = np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1]
            x[:, group] = part @ turned
    x = x / np.sqrt((x * x).sum(axis=0))
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order], x[:, order]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.

    ``pivot`` is the floor of the mean and ``rest`` what ``count`` times it lacks of the
    sums, so that x - mean = (x - pivot) - rest / count keeps all its digits.
    ``weights`` project on the components and scale them to unit variance.
    """

    count: int
    pivot: np.ndarray
    rest: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    @property
    def weights(self) -> np.ndarray:
        """One column per component; not-a-number where a component has no variance."""
        some = self.values > 1e-15 * self.trace * len(self.values)
        return self.vectors / np.sqrt(np.where(some, self.values, np.nan))

    def project(self, x: np.ndarray, components: int) -> np.ndarray:
        return ((x - self.pivot) - self.rest / self.count) @ self.weights[:, :components].astype(float)


def _summed(parts: DataFrame) -> dict[tuple[int, int], int]:
    """Totals of partial matrices given as ``i, j, total`` rows."""
    rows = parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return {(row["i"], row["j"]): row["total"] for row in rows}


def _cells(matrix: np.ndarray, kind: pa.DataType) -> pa.RecordBatch:
    i, j = np.triu_indices(len(matrix), m=matrix.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(matrix[i, j]).cast(kind)], ["i", "j", "total"])


def _comoments(distinct: DataFrame, pivot: np.ndarray) -> dict[tuple[int, int], int]:
    """Exact sums of products of the centred entries, over all vectors."""
    width = len(pivot)

    def run(batches):
        total = np.zeros((width, width), dtype=object)
        for batch in batches:
            y = (matrix_of(batch.column("x"), width) - pivot).astype(float)
            # A double holds these sums exactly as long as they stay below 2 ** 53.
            rows = max(1, int(2 ** 53 // max(1, np.abs(y).max(initial=0)) ** 2))
            for at in range(0, len(y), rows):
                part = y[at:at + rows]
                total = total + (part.T @ part).astype(np.int64)
        i, j = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i), pa.array(j), pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))],
            ["i", "j", "total"])

    return _summed(distinct.mapInArrow(run, "i bigint, j bigint, total decimal(38,0)"))


def fit_whitening(distinct: DataFrame, width: int) -> Whitening | None:
    """The whitening of integer vectors ``x``, which the table holds once each; None if empty."""
    sums = (distinct.select(F.posexplode("x").alias("i", "value"))
            .groupBy("i").agg(F.count("*").alias("n"), F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).collect())
    if not sums:
        return None
    count = sums[0]["n"]
    totals = {row["i"]: int(row["total"]) for row in sums}
    pivot = [totals[i] // count for i in range(width)]
    rest = [totals[i] - count * pivot[i] for i in range(width)]
    products = _comoments(distinct, np.array(pivot))
    covariance = np.zeros((width, width), dtype=np.longdouble)
    for (i, j), total in products.items():
        # Numerator and denominator are integers of any length; one division rounds.
        exact = int(total) * count - rest[i] * rest[j]
        covariance[i, j] = covariance[j, i] = np.longdouble(str(exact)) / np.longdouble(str(count * count))
    rough = np.linalg.eigh(covariance.astype(np.float32))[1]
    values, vectors = refined_eigenvectors(covariance, rough)
    return Whitening(count, np.array(pivot), np.array(rest), values, vectors, float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening, components: int) -> float:
    """Largest entry of the whitened vectors' covariance minus the identity, to 12 places.

    Measured over the table; components without variance are left out.
    """
    some = np.flatnonzero(~np.isnan(model.weights[0, :components].astype(float)))
    width = len(model.pivot)

    def run(batches):
        total = np.zeros((len(some) + 1, len(some) + 1))
        for batch in batches:
            white = model.project(matrix_of(batch.column("x"), width), components)[:, some]
            white = np.column_stack([np.ones(len(white)), white])
            total += white.T @ white
        yield _cells(total, pa.float64())

    sums = _summed(distinct.mapInArrow(run, "i bigint, j bigint, total double"))
    n = model.count
    errors = [abs(total / n - (sums[0, i] / n) * (sums[0, j] / n) - (i == j)) for (i, j), total in sums.items() if i > 0]
    return round(max(errors, default=0.0), 12)


def _common_width(vectors: DataFrame, vector_column: str) -> int:
    """The length that most usable vectors have, the longer one at ties; 1 without any."""
    vector = F.col(vector_column)
    first = (vectors.where(usable(vector)).groupBy(F.size(vector).alias("width")).count()
             .orderBy(F.desc("count"), F.desc("width")).first())
    return first["width"] if first else 1


_FIELDS = "n bigint, deviation decimal(38,0), whitened array<double>"


def whiten_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   components: int = 16, scale: int = 64) -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error`` per vector and component.

    Entries become integers x = floor(scale * c); a constant added to all of them would
    change nothing here.  Mean and covariance (divisor n) cover each distinct vector once;
    n is their number.  Components are numbered from 1 by
    falling variance.  ``whitened`` is the centred vector's place on the component in
    standard deviations, ``deviation`` the sum over entries of (n x - sum)^2, ``explained``
    the component's share of the variance.

    Vectors that are null, empty or hold null or non-finite entries get no row, nor do those
    of another length than most have.  Repeated rows and a null id are rows like others.  A
    component without variance (all vectors equal, say) has a null ``whitened``.  An empty
    table gives no rows.  Other columns of the table are not read.
    """
    ship_package(vectors.sparkSession)
    width = _common_width(vectors, vector_column)
    kept = integer_vectors(vectors, id_column, vector_column, width, scale, _LIMIT)
    distinct = settled(kept.select("x").distinct())
    model = fit_whitening(distinct, width)
    shown = min(components, width)
    error = identity_error(distinct, model, shown) if model else 0.0
    shares = (model.values[:shown].astype(float) / (model.trace or 1.0)).tolist() if model else []

    def run(batches):
        for batch in batches:
            x = matrix_of(batch.column("x"), width)
            far = model.count * (x - model.pivot) - model.rest
            if float(np.abs(far).max(initial=0)) ** 2 * width >= 2 ** 62:
                far = far.astype(object)
            spread = pa.array([Decimal(int(value)) for value in (far * far).sum(axis=1)], pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(x), model.count)), spread, list_array(model.project(x, shown))],
                ["id", "n", "deviation", "whitened"])

    rows = kept.mapInArrow(run, f"id {kept.schema['id'].dataType.simpleString()}, {_FIELDS}")
    share = F.element_at(F.array(*[F.lit(value) for value in shares or [0.0]]), F.col("place") + 1)
    return (rows.select("id", "n", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), "n", "deviation",
                    F.nanvl("whitened", F.lit(None).cast("double")).alias("whitened"),
                    share.alias("explained"), F.lit(error).alias("identity_error")))
