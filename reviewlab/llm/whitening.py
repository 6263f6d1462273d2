"""Whitening of embedding vectors: uncorrelated components of unit variance.

Tasks add up the centred scatter of all distinct vectors. Its pivoted Cholesky factor is
triangular, and a one-sided Jacobi iteration turns the columns of that factor until they are
orthogonal: their squared norms are the eigenvalues and their directions the components. The
scatter itself is never diagonalized, so small eigenvalues keep their precision. Only this last
part, on a matrix of dimensions by dimensions, runs outside Spark's tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from reviewlab.llm.schemas import schema_with
from reviewlab.llm.storage import stored

COMPONENTS = 16


@dataclass(frozen=True)
class Moments:
    """Count, sums and centred scatter of a set of vectors. Sums of whole numbers are exact."""

    n: int
    sums: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n


@dataclass(frozen=True)
class Whitening:
    """``components`` holds unit columns by falling ``variances``; ``explained`` is their share of
    the total variance. ``fit`` are the moments of the distinct vectors. ``identity_error`` is the
    largest absolute entry of the covariance of those vectors, once whitened, minus the identity."""

    fit: Moments
    components: np.ndarray
    variances: np.ndarray
    identity_error: float = 0.0

    @property
    def explained(self) -> np.ndarray:
        return self.variances / max(np.trace(self.fit.covariance), np.finfo(float).tiny)


def is_complete(vector: str) -> Column:
    """Whether an array column holds at least one entry and no null, NaN or infinite one."""
    def finite(c: Column) -> Column:
        return c.isNotNull() & (F.abs(c.cast("double")) < float("inf"))

    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def moments(vectors: DataFrame, column: str, size: int) -> Moments:
    """The moments of an array column whose arrays all have ``size`` entries, in two passes: the
    second centres every vector before it multiplies."""
    whole = vectors.schema[column].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    number = "long" if whole else "double"

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, dtype=np.int64 if whole else np.float64)
        for batch in batches:
            if batch.num_rows:
                total[:size] += _matrix(batch.column(0)).sum(axis=0, dtype=total.dtype)
                total[size] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), pa.array(total)], ["cell", "part"])

    def added(parts: DataFrame) -> np.ndarray:
        found = parts.groupBy("cell").agg(F.sum("part").alias("total")).orderBy("cell").toArrow()
        return found.column("total").to_numpy()

    picked = vectors.select(column)
    totals = added(picked.mapInArrow(sums, f"cell long, part {number}"))
    n = int(totals[size])
    mean = totals[:size] / n

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                centred = _matrix(batch.column(0)) - mean
                total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["cell", "part"])

    products = added(picked.mapInArrow(scatter, "cell long, part double"))
    return Moments(n, totals[:size], products.reshape(size, size))


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Columns ``factor`` with ``factor @ factor.T == matrix``, as many as its numerical rank.

    Each step takes the largest diagonal entry left, so with its rows in the order of the pivots
    the factor is lower triangular.
    """
    left = matrix.astype(float).copy()
    diagonal = left.diagonal().copy()
    limit = len(matrix) * np.finfo(float).eps * max(diagonal.max(initial=0.0), 0.0)
    columns = []
    while len(columns) < len(matrix) and diagonal.max() > limit:
        pivot = int(diagonal.argmax())
        column = left[:, pivot] / np.sqrt(left[pivot, pivot])
        left -= np.outer(column, column)
        columns.append(column)
        left[pivot, :] = left[:, pivot] = 0.0
        diagonal = left.diagonal().copy()
    return np.stack(columns, axis=1) if columns else np.zeros((len(matrix), 0))


def _rounds(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of ``n`` columns once, as rounds of pairs without a common column."""
    ring = np.arange(n + n % 2)
    for _ in range(len(ring) - 1):
        a, b = ring[: len(ring) // 2], ring[len(ring) // 2 :][::-1]
        real = (a < n) & (b < n)
        yield a[real], b[real]
        ring = np.concatenate([ring[:1], ring[-1:], ring[1:-1]])


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal to double precision, the
    longest first."""
    columns = factor.copy()
    tolerance = np.finfo(float).eps * len(factor)
    for _ in range(sweeps):
        turned = False
        for a, b in _rounds(columns.shape[1]):
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            skew = np.abs(xy) > tolerance * np.sqrt(xx * yy)
            if not skew.any():
                continue
            turned = True
            slope = (yy - xx) / (2 * np.where(skew, xy, 1.0))
            tangent = np.where(skew, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (y + tangent * x)
        if not turned:
            break
    return columns[:, np.argsort(-(columns * columns).sum(0), kind="stable")]


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns up to ``components`` components from every distinct vector of ``vectors`` once.

    Incomplete vectors (``is_complete``) are left out, and so are those of another length than
    most distinct ones have (of equally common lengths, the greatest counts). There are fewer
    components if the vectors span fewer dimensions, and none if all are equal. None without any
    vector.
    """
    distinct = stored(vectors.filter(is_complete(column)).select(column).distinct())
    lengths = distinct.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    commonest = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if commonest is None:
        return None
    fit = moments(distinct.filter(F.size(column) == commonest["size"]), column, commonest["size"])
    columns = orthogonal_columns(pivoted_cholesky(fit.scatter))[:, :components]
    norms = np.sqrt((columns * columns).sum(0))
    model = Whitening(fit, columns / norms, norms**2 / fit.n)
    if not len(norms):
        return model
    white = moments(whiten(distinct, model, column), "whitened", len(norms))
    return replace(model, identity_error=float(np.abs(white.covariance - np.eye(len(norms))).max()))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` whose vector is complete and of the fitted length, with the array
    ``whitened``: one value per component. A column of that name is replaced."""
    size = len(model.fit.sums)
    mean, weights = model.fit.sums / model.fit.n, model.components / np.sqrt(model.variances)
    kept = vectors.filter(is_complete(column) & (F.size(column) == size)).drop("whitened")
    at, width = kept.columns.index(column), weights.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (_matrix(batch.column(at)) - mean) @ weights if batch.num_rows else np.zeros((0, width))
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * width)
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "whitened"])

    return kept.mapInArrow(run, schema_with(kept, whitened=ArrayType(DoubleType())))

