"""Whitening of embedding vectors along their leading directions of variance.

The covariance is built once over the distinct vectors, in exact whole numbers. Its
leading eigenvalues are found by spectrum slicing: the signs of the pivots of an
LDL^T factorisation of the covariance, shifted by s, count the eigenvalues above s
(Sylvester's law of inertia). Halving intervals by these counts isolates every
eigenvalue, Rayleigh quotient iteration then converges cubically to it, and two more
counts certify that it has the intended number. Only sums of the size of the
covariance reach the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgeloom.session import materialize, release

COMPONENTS = 16
FIRST_HALVINGS = 20
MOST_HALVINGS = 70
RAYLEIGH_STEPS = 12


@dataclass
class Whitening:
    """What ``fit`` learns: ``n`` distinct vectors with their exact ``sums``, and the scaled directions."""

    n: int = 0
    sums: list[int] = field(default_factory=list)
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: list[float] = field(default_factory=list)
    identity_error: float = 0.0

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole-number vectors, one row each."""
        near = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return ((rows - near) - rest) @ self.directions.T

    def deviation(self, vector: Column) -> Column:
        """Sum of (n * x - S)^2 over the dimensions, exact; null if it exceeds 64 bits."""
        sums = F.array(*[F.lit(s) for s in self.sums]).cast("array<long>")
        off = F.zip_with(vector, sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(self.n)), s))
        return F.aggregate(off, F.lit(0).cast("long"), lambda total, y: F.try_add(total, F.try_multiply(y, y)))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for i in range(len(a) - 2):
        x = a[i + 1 :, i].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x *= np.sqrt(2) / length
            a[i + 1 :] -= np.outer(x, x @ a[i + 1 :])
            a[:, i + 1 :] -= np.outer(a[:, i + 1 :] @ x, x)
    return a.diagonal().copy(), a.diagonal(1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Number of eigenvalues above every shift: the positive pivots of LDL^T of the shifted matrix."""
    least = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, b in zip(diagonal[1:], beside):
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        pivot = d - shifts - b * b / pivot
        above += pivot > 0
    return above


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, orthogonal to those ``found``."""
    eye = np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    value, best = shift, np.inf
    for step in range(RAYLEIGH_STEPS):
        try:
            grown = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            grown = np.linalg.solve(matrix - (value + scale * 1e-15) * eye, vector)
        for _ in range(2):
            grown = grown - found.T @ (found @ grown)
            grown /= np.linalg.norm(grown)
        quotient = grown @ matrix @ grown
        rest = np.linalg.norm(matrix @ grown - quotient * grown)
        if step > 2 and rest >= best:
            break
        vector, best = grown, min(best, rest)
        value = quotient if step else shift  # the first solve only turns the start towards the interval
    return vector @ matrix @ vector, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, with unit eigenvectors as rows.

    Eigenvalues that rounding can't tell from zero are left out. Equal eigenvalues get
    orthogonal vectors of their common space.
    """
    size = len(matrix)
    diagonal, beside = tridiagonal(matrix)
    scale = float(np.abs(matrix).sum(1).max()) if size else 0.0
    count = min(count, size)
    wanted = np.arange(1, count + 1)
    low, high = np.full(count, -scale), np.full(count, scale * (1 + 1e-12))
    slack = size * np.finfo(float).eps * scale

    def halve(times: int) -> None:
        for _ in range(times):
            middle = (low + high) / 2
            inside = count_above(diagonal, beside, middle) >= wanted
            low[:], high[:] = np.where(inside, middle, low), np.where(inside, high, middle)

    if scale:
        halve(FIRST_HALVINGS)
    values, vectors = np.zeros(0), np.zeros((0, size))
    halvings = FIRST_HALVINGS
    while len(values) < count and scale and high[len(values)] > slack:
        k = len(values)
        value, vector = _rayleigh(matrix, (low[k] + high[k]) / 2, vectors, scale)
        over, under = count_above(diagonal, beside, np.array([value + slack, value - slack]))
        if not over <= k < under and halvings < MOST_HALVINGS:  # another eigenvalue's number: a narrower interval
            halve(5)
            halvings += 5
            continue
        if value <= slack:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def _matrix(rows: pa.Array) -> np.ndarray:
    return np.asarray(rows.flatten()).reshape(len(rows), -1)


def _products(vectors: DataFrame, columns: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sums over all vectors of the products of any two of their ``columns``, with a column of ones at the end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = columns(_matrix(batch.column(0))).astype(float)
                own = np.hstack([own, np.ones((len(own), 1))])
                total = own.T @ own + (0 if total is None else total)
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total.ravel())], ["i", "j", "value"]
            )

    parts = vectors.select("vector").mapInArrow(run, "i int, j int, value double")
    sums = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    i, j = np.asarray(sums["i"]), np.asarray(sums["j"])
    out = np.zeros((i.max() + 1, j.max() + 1))
    out[i, j] = np.asarray(sums["value"])
    return out


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learn up to ``components`` directions from the distinct ``vector`` arrays (whole numbers).

    Null vectors are left out, as are those whose length is not the most common one
    (of equally common ones, the greatest). Without vectors, or if all are equal, there are no components. Sums
    stay exact while the vectors' squared distances from each other add up to less than 2^53.
    """
    distinct = materialize(vectors.where("size(vector) > 0").select("vector").distinct(), "distinct-vectors")
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    if lengths is None:
        release(distinct)
        return Whitening()
    chosen = distinct.where(F.size("vector") == lengths["length"])
    near = np.array(chosen.head()["vector"], np.int64)  # any centre close to the vectors gives the same exact result
    total = np.vectorize(int, otypes=[object])(_products(chosen, lambda rows: rows - near))
    n, off, squares = total[-1, -1], total[-1, :-1], total[:-1, :-1]
    covariance = ((n * squares - np.outer(off, off)) / (n * n)).astype(float)
    values, directions = leading_eigenpairs(covariance, components)
    model = Whitening(
        n,
        [int(n * c + r) for c, r in zip(near.tolist(), off)],
        directions / np.sqrt(values)[:, None],
        (values / max(np.trace(covariance), np.finfo(float).tiny)).tolist(),
    )
    if len(values):
        white = _products(chosen, model.project) / n
        spread = white[:-1, :-1] - np.outer(white[-1, :-1], white[-1, :-1])
        model.identity_error = float(np.abs(spread - np.eye(len(values))).max())
    release(distinct)
    return model


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``vector`` and ``whitened``, the coordinates along the components, for every vector of the model's length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                white = model.project(_matrix(batch.column(1)))
                places = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(places, pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["key", "vector", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    rows = vectors.select(F.col(key).alias("key"), "vector").where(F.size("vector") == (len(model.sums) or None))
    return rows.mapInArrow(run, f"key {kind}, vector array<long>, whitened array<double>").withColumnRenamed("key", key)
