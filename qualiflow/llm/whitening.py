"""Whitening of embeddings by shifted Cholesky QR.

The rows of the fit, centred, are made orthogonal in distributed passes. Each pass sums the
products of all pairs of dimensions, factors the sum on the Spark driver, where it has a row
per dimension, and the next pass solves the rows by the triangular factor. A small shift keeps
the first factor possible where dimensions almost depend on each other; the passes after it
mend what the shift and rounding left. The singular values and vectors of the composed factor
are those of the rows, without their squares ever being decomposed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import kept

PASSES = 3
#: Rows that a task turns into matrices at a time.
ROWS = 4_096
LARGEST = 2**62


@dataclass(frozen=True)
class Whitening:
    """What a fit found: ``axes`` has a unit vector per column, by falling ``variance``."""

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variance: np.ndarray
    explained: np.ndarray
    identity_error: float


def whole_steps(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """A vector as whole numbers of steps of 1/``steps``, moved by ``offset``.

    NULL for a vector that is NULL or has NULL or non-finite entries. Entries beyond the
    range of a long count as its ends.
    """
    vector = vector.cast("array<double>")
    odd = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    whole = F.transform(vector, lambda c: F.greatest(F.least(F.floor(c * steps), F.lit(LARGEST)), F.lit(-LARGEST)) + F.lit(offset))
    return F.when(~odd, whole)


def _matrices(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _summed(fit: DataFrame, dims: int, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of an array that ``values`` makes of some of them.

    Each task adds up its own rows; Spark adds up the tasks', cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                total = total + values(_matrices(batch.column("x").slice(at, ROWS), dims))
        if not np.isscalar(total):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int64)), pa.array(total)], names=["cell", "value"])

    cells = fit.select("x").mapInArrow(run, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.orderBy("cell").toArrow()  # a row for each pair of dimensions at most
    return found.column("value").to_numpy()


def _centred(x: np.ndarray, rows: int, sums: tuple[int, ...]) -> tuple[np.ndarray, bool]:
    """``rows * x - sums``, in whole numbers if they fit in a long, and whether they do."""
    most = max(map(abs, sums), default=0) + rows * int(np.abs(x).max(initial=0))
    if most < 2**63:
        return rows * x - np.array(sums, np.int64), True
    return rows * x.astype(np.float64) - np.array(sums, np.float64), False


def _solved(x: np.ndarray, rows: int, sums: tuple[int, ...], factors: list[np.ndarray]) -> np.ndarray:
    """Centred rows, solved by each upper triangular factor in turn."""
    out = _centred(x, rows, sums)[0] / rows
    for factor in factors:
        out = np.linalg.solve(factor.T, out.T).T
    return out


def _triangle(products: np.ndarray, dims: int) -> np.ndarray:
    out = np.zeros((dims, dims))
    out[np.triu_indices(dims)] = products
    return out + np.triu(out, 1).T


def _factor(products: np.ndarray) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted no more than it takes."""
    dims = len(products)
    shift = dims * np.finfo(float).eps * max(float(np.trace(products)), np.finfo(float).tiny)
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(dims)).T
        except np.linalg.LinAlgError:
            shift *= 10


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn at most ``components`` axes from a table with a column ``x`` of whole numbers.

    Every different vector counts once. Vectors must be of one length. Axes along which the
    vectors don't differ are left out, so equal vectors, or none, have no axes.
    """
    fit = kept(vectors.select("x").distinct(), "fit")
    rows, dims = fit.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not rows or not dims:
        return Whitening(rows, (), np.zeros((dims, 0)), np.zeros(0), np.zeros(0), 0.0)
    # Longs are summed in two halves, so that no sum leaves the range of a long.
    halves = _summed(fit, dims, lambda x: np.concatenate([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)]), "bigint")
    sums = tuple((int(high) << 32) + int(low) for high, low in zip(halves[:dims], halves[dims:], strict=True))
    upper = np.triu_indices(dims)

    def products(project: Callable[[np.ndarray], np.ndarray]) -> Callable[[np.ndarray], np.ndarray]:
        def gram(x: np.ndarray) -> np.ndarray:
            q = project(x)
            return (q.T @ q)[np.triu_indices(q.shape[1])]

        return gram

    factors: list[np.ndarray] = []
    total = 0.0
    for _ in range(PASSES):
        gram = _summed(fit, dims, products(lambda x: _solved(x, rows, sums, factors)), "double")
        if not factors:
            total = float(gram[upper[0] == upper[1]].sum())
            if total == 0:
                return Whitening(rows, sums, np.zeros((dims, 0)), np.zeros(0), np.zeros(0), 0.0)
        factors.append(_factor(_triangle(gram, dims)))
    composed = np.linalg.multi_dot(factors[::-1])
    _, sizes, axes = np.linalg.svd(composed)
    count = min(components, int((sizes > sizes[0] * dims * 1e-14).sum()))
    axes, variance = axes[:count].T, np.square(sizes[:count]) / rows
    whitened = products(lambda x: _solved(x, rows, sums, []) @ axes / np.sqrt(variance))
    covariance = _triangle(_summed(fit, dims, whitened, "double"), count) / rows
    return Whitening(rows, sums, axes, variance, variance * rows / total, float(np.abs(covariance - np.eye(count)).max()))


def whiten(vectors: DataFrame, fit: Whitening, id_col: str) -> DataFrame:
    """Each vector ``x`` along each axis of a fit, in units of its standard deviation.

    Returns ``id_col``, component (from 1), deviation and whitened, a row per vector and axis.
    ``deviation`` is the sum over dimensions of (rows * x - sums)^2, exactly, or NULL where
    that exceeds a long. Repeated vectors are each kept.
    """
    rows, sums, count = fit.rows, fit.sums, len(fit.variance)
    axes = fit.axes / np.sqrt(fit.variance) / max(rows, 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows if count else 0, ROWS):
                part = batch.slice(at, ROWS)
                centred, whole = _centred(_matrices(part.column("x"), len(sums)), rows, sums)
                about = np.square(centred.astype(np.float64)).sum(axis=1)
                fits = (about < 0.99 * 2**63) & whole
                exact = np.square(np.where(fits[:, None], centred, 0).astype(np.int64)).sum(axis=1)
                each = np.repeat(np.arange(part.num_rows), count)
                yield pa.record_batch(
                    [
                        part.column(id_col).take(pa.array(each)),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), part.num_rows)),
                        pa.array(exact[each], mask=~fits[each]),
                        pa.array((centred @ axes).ravel()),
                    ],
                    names=[id_col, "component", "deviation", "whitened"],
                )

    kind = dict(vectors.dtypes)[id_col]
    return vectors.select(id_col, "x").mapInArrow(run, f"`{id_col}` {kind}, component int, deviation bigint, whitened double")


def whitened_embeddings(rows: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Embeddings in whole steps of 1/64, whitened along their main axes.

    Returns id_col, component, n (different vectors, which the fit counts once), deviation and
    whitened (see :func:`whiten`), explained (the axis' share of all variance) and
    identity_error (how far the whitened fit's covariance is from the identity at most).

    Vectors that are NULL or have NULL or non-finite entries are left out. A shorter vector
    counts as padded with zeros. Repeated rows, and rows without an id, are kept; other
    columns are not carried. Vectors that are all equal have no axes, so no rows.
    """
    offset = 1_000_000
    x = rows.select(F.col(id_col).alias("id"), whole_steps(F.col(vector_col), offset=offset).alias("x")).where("x IS NOT NULL")
    dims = x.agg(F.coalesce(F.max(F.size("x")), F.lit(0))).first()[0]
    padded = x.withColumn("x", F.concat("x", F.array_repeat(F.lit(offset).cast("bigint"), F.lit(dims) - F.size("x"))))
    fit = fit_whitening(padded, components)
    shares = F.element_at(F.array(*[F.lit(float(e)) for e in fit.explained]).cast("array<double>"), F.col("component"))
    return whiten(padded, fit, "id").select(
        F.col("id").alias(id_col),
        "component",
        F.lit(fit.rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        shares.alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )
