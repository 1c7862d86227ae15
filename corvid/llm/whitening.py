"""Whitening of embedding vectors: uncorrelated components of unit variance.

Entries are first put on an integer grid, so that sums over any number of vectors are
exact.  Spark adds up the sums and the centred products; the driver only sees a
matrix of the vectors' dimension, whose components are then applied to every vector in one
pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from corvid.llm.batches import slices
from corvid.llm.spectral import eigenvectors

#: The grid of a vector's entries: steps per unit, and the place of zero.  Entries beyond LARGEST count as LARGEST.
STEPS, ZERO, LARGEST = 64, 1_000_000, 1e9
#: Components with a smaller share of the variance than this are rounding errors and are left out.
LEAST_SHARE = 1e-13
_DECIMAL = pa.decimal128(38, 0)


def on_grid(entries: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(entries.astype(np.float64), -LARGEST, LARGEST) * STEPS).astype(np.int64) + ZERO


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: number of vectors, exact sums per dimension, and a column of ``weights`` per component."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    #: Every component's share of the variance.
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.weights

    def deviations(self, x: np.ndarray) -> pa.Array:
        """The exact sum over dimensions of ``(n * x - sums) ** 2``."""
        apart = self.n * x - self.sums
        if apart.size and int(np.abs(apart).max()) ** 2 * apart.shape[1] >= 1 << 63:
            return pa.array([Decimal(d) for d in (apart.astype(object) ** 2).sum(1)], _DECIMAL)
        return pa.array((apart**2).sum(1)).cast(_DECIMAL)


def _grid_rows(vectors: pa.Array, size: int) -> np.ndarray:
    return on_grid(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size))


def _finite(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(vector, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) != float("inf")))


def usable_vectors(vectors: DataFrame, vector_column: str = "embedding") -> tuple[DataFrame, int]:
    """The vectors without null or non-finite entries, of the most frequent length (the longer one on ties), and that length."""
    finite = vectors.where(_finite(F.col(vector_column)))
    size = F.size(vector_column)
    first = finite.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = first["size"] if first else 0
    return finite.where(size == length), length


def _summed(vectors: DataFrame, vector_column: str, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``part`` makes of some of them; tasks send one array each."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [0]
        for batch in slices(batches):
            parts = [parts[0] + part(_grid_rows(batch.column(0), size)).ravel()]
        if np.ndim(parts[0]):
            yield pa.record_batch([np.arange(len(parts[0])), parts[0]], ["place", "total"])

    partial = vectors.select(vector_column).mapInArrow(add, f"place long, total {kind}")
    rows = partial.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows)])


def fit_whitening(usable: DataFrame, size: int, vector_column: str = "embedding", components: int = 32) -> Whitening:
    """The whitening of all given vectors, of the same ``size``; without components if there are no vectors."""
    totals = _summed(usable, vector_column, size, lambda x: np.append(len(x), x.sum(0)), "long")
    if not len(totals):
        return Whitening(0, np.zeros(size, np.int64), np.zeros((size, 0)), np.zeros(0))
    n, sums = int(totals[0]), totals[1:]
    plain = Whitening(n, sums, np.eye(size), np.ones(size))

    def products(x: np.ndarray) -> np.ndarray:
        apart = plain.centred(x)
        return apart.T @ apart

    covariance = _summed(usable, vector_column, size, products, "double").reshape(size, size) / n
    values, vectors = eigenvectors(covariance)
    kept = np.flatnonzero(values[:components] > LEAST_SHARE * np.trace(covariance))
    return Whitening(n, sums, vectors[:, kept] / np.sqrt(values[kept]), values[kept] / np.trace(covariance))


def identity_error(usable: DataFrame, model: Whitening, vector_column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity matrix, at its worst entry."""
    size, k = len(model.sums), len(model.explained)

    def products(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return np.concatenate([white.sum(0)[None], white.T @ white])

    if not k:
        return 0.0
    sums = _summed(usable, vector_column, size, products, "double").reshape(k + 1, k) / model.n
    return float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(k)).max())


def whiten(usable: DataFrame, model: Whitening, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per vector: its id, ``whitened`` (its components by falling variance) and ``deviation``.

    ``deviation`` is the squared distance from the mean on the integer grid, times ``n * n``, as an
    exact whole number.  Other columns are left out.
    """
    schema = StructType([usable.schema[id_column], *StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            x = _grid_rows(batch.column(1), len(model.sums))
            white = pa.array(list(model.apply(x)), pa.list_(pa.float64()))
            yield pa.record_batch([batch.column(0), white, model.deviations(x)], schema.names)

    return usable.select(id_column, vector_column).mapInArrow(apply, schema)


def whitened_components(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", components: int = 32
) -> DataFrame:
    """One row per vector and component: ``component`` (from 1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null or empty or hold null or non-finite entries are dropped, and so are those of another
    length than the most frequent one.  Repeated rows each count.  Components without variance
    have no rows, so equal vectors or an empty table give an empty result.
    """
    usable, size = usable_vectors(vectors, vector_column)
    model = fit_whitening(usable, size, vector_column, components)
    error = identity_error(usable, model, vector_column)
    shares = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    white = whiten(usable, model, id_column, vector_column)
    return white.select(id_column, "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        id_column,
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
