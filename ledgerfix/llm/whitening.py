"""Whitening of embeddings by the principal components of their covariance.

Entries become integers, so that sums and products over all vectors are exact
and don't depend on how Spark splits the rows. The covariance, as large as the
number of dimensions squared, is collected and decomposed in single precision.
Matrix multiplications in higher precision then correct the eigenvectors
(Ogita and Aishima's iterations); where eigenvalues are too close together for
a correction, a small problem over their own eigenvectors tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
OFFSET = 100_000
COMPONENTS = 8
# Entries of this size or more are no embedding's; below it, sums over a batch fit a long.
LIMIT = float(1 << 36)


# How many times the error eigenvalues must be apart for a correction of their vectors to be small.
APART = 1000


@dataclass
class Whitening:
    """A fitted whitening: the mean is sums / n, components are the columns of `vectors` by falling eigenvalue."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float


def refine(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of a symmetric matrix in its own precision, from approximate eigenvectors.

    The error shrinks to about its square in each round, until rounding keeps it from falling further.
    """
    x, one = vectors.astype(matrix.dtype), np.eye(len(matrix), dtype=matrix.dtype)
    before, error = np.inf, np.finfo(float).max
    while error < before / 2:
        before, rest, turned = error, one - x.T @ x, x.T @ matrix @ x
        # Rounding leaves them a little uneven, which small gaps would blow up.
        rest, turned = (rest + rest.T) / 2, (turned + turned.T) / 2
        values = np.diag(turned) / (1 - np.diag(rest))
        error = np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(matrix) * np.linalg.norm(rest)
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > APART * error
        step = np.where(apart, (turned + values[None, :] * rest) / np.where(apart, gaps, 1), rest / 2)
        x = x + x @ step
        order = np.argsort(values)
        for close in np.split(order, np.flatnonzero(np.diff(values[order]) > APART * error) + 1):
            if len(close) > 1:
                own = x[:, close]
                small = own.T @ matrix @ own
                small -= np.diag(small).mean() * np.eye(len(close), dtype=matrix.dtype)
                size = np.abs(small).max()
                if size:
                    own = own @ np.linalg.eigh((small / size).astype(np.float64))[1].astype(matrix.dtype)
                    x[:, close] = own + own @ (one[: len(close), : len(close)] - own.T @ own) / 2
    return values, x


def decompose(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, the largest entry of each being positive."""
    scale = np.abs(covariance).max(initial=0) or 1
    start = np.linalg.eigh((covariance / scale).astype(np.float32))[1]
    values, vectors = refine(covariance / scale, start)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return (values[order] * scale).clip(0).astype(float), (vectors * signs).astype(float)


def _usable(embedding: Column) -> Column:
    """Whether all entries are known, finite and in range; false for null and empty vectors."""
    return F.coalesce((F.size(embedding) > 0) & F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c) < LIMIT)), F.lit(False))


def _integers(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    """The entries of a batch's vectors as whole numbers, a row each."""
    entries = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    return np.floor(SCALE * entries).astype(np.int64) + OFFSET


def _products(rows: np.ndarray) -> np.ndarray:
    """rows' x rows as exact Python integers."""
    if float(np.abs(rows).max(initial=0)) ** 2 * len(rows) < 1 << 53:
        floats = rows.astype(float)
        return (floats.T @ floats).astype(np.int64).astype(object)
    rows = rows.astype(object)
    return rows.T @ rows


def _summed(parts: DataFrame, keys: list[str]) -> list:
    return parts.groupBy(*keys).agg(F.sum("total").alias("total")).collect()


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the rows that can take part, all of one length.

    Left out are vectors that are null, empty or hold an entry that is null, not
    finite or 2^36 or more in size, and those of other lengths than the most
    frequent one (of equally frequent lengths the largest counts).
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(_usable(F.col("embedding")))
    most = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("embedding") == (most.size if most else 0))


def fit_whitening(rows: DataFrame) -> Whitening:
    """Fits a whitening on usable vectors (without any: one of no dimensions). Collects dimensions x dimensions sums."""
    first = rows.select(F.size("embedding").alias("size")).first()
    if first is None:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    size = first.size

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, n = np.zeros(size, object), 0
        for batch in batches:
            sums, n = sums + _integers(batch, size).sum(axis=0).astype(object), n + batch.num_rows
        if n:
            yield pa.RecordBatch.from_pydict(
                {"at": range(size + 1), "total": [Decimal(int(x)) for x in [*sums, n]]},
                pa.schema([("at", pa.int32()), ("total", pa.decimal128(38, 0))]))

    totals = {r["at"]: int(r.total) for r in _summed(rows.mapInArrow(add_up, "at int, total decimal(38,0)"), ["at"])}
    n, sums = totals[size], [totals[i] for i in range(size)]
    middle = np.array([x // n for x in sums], np.int64)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size), object)
        for batch in batches:
            found = found + _products(_integers(batch, size) - middle)
        if found.any():
            yield pa.RecordBatch.from_pydict(
                {"one": upper[0], "other": upper[1], "total": [Decimal(int(x)) for x in found[upper]]},
                pa.schema([("one", pa.int32()), ("other", pa.int32()), ("total", pa.decimal128(38, 0))]))

    # The exact covariance times n squared: products around `middle`, less what the mean differs from it.
    exact, rest = np.zeros((size, size), object), np.array([x - n * int(m) for x, m in zip(sums, middle, strict=True)], object)
    for r in _summed(rows.mapInArrow(multiply, "one int, other int, total decimal(38,0)"), ["one", "other"]):
        exact[r.one, r.other] = exact[r.other, r.one] = n * int(r.total)
    exact = exact - np.outer(rest, rest)
    # A long double takes the leading digits first and then what they leave over.
    leading = exact.astype(float)
    left = (exact - np.vectorize(int, otypes=[object])(leading)).astype(float)
    covariance = (leading.astype(np.longdouble) + left) / np.longdouble(n) / n
    values, components = decompose(covariance)
    return Whitening(n, sums, values, components, float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, deviation, whitened) for usable vectors.

    `deviation` is the exact sum over dimensions of (n * x - sum)^2 for the integer
    entries x (null from 10^38), `whitened` has the first components at unit
    variance. A component without variance gives 0.
    """
    size = len(model.sums)
    middle = np.array([x // model.n for x in model.sums], np.int64)
    rest = np.array([x - model.n * int(m) for x, m in zip(model.sums, middle, strict=True)], object)
    mean, squares = (rest / model.n).astype(float), int((rest * rest).sum())
    spread = np.sqrt(model.values[:components])
    varied = model.values[:components] > 1e-24 * max(model.trace, 1e-300)
    turn = np.where(varied, model.vectors[:, :components] / np.where(varied, spread, 1), 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _integers(batch, size) - middle
            most = int(np.abs(entries).max(initial=0))
            if most * max(model.n, most) * size >= 1 << 62:
                entries = entries.astype(object)
            own = (entries * entries).sum(axis=1).astype(object)
            crossed = (entries @ rest.astype(entries.dtype)).astype(object)
            deviation = model.n**2 * own - 2 * model.n * crossed + squares
            whitened = (entries.astype(float) - mean) @ turn
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([Decimal(int(x)) if x < 10**38 else None for x in deviation], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel()),
            ], ["vec_id", "deviation", "whitened"])

    return rows.mapInArrow(apply, "vec_id long, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, over components with variance."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: np.ndarray | float = 0.0
        for batch in batches:
            if batch.num_rows:
                values = batch.column("whitened").flatten().to_numpy().reshape(batch.num_rows, -1)
                total = total + values.T @ values
        if isinstance(total, np.ndarray):
            one, other = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({"one": one, "other": other, "total": total.ravel()})

    # Whitened values are centred already: the exact mean was taken off before the projection.
    found = _summed(whitened.select("whitened").mapInArrow(multiply, "one long, other long, total double"), ["one", "other"])
    empty = {r.one for r in found if r.one == r.other and not r.total}
    return max((abs(r.total / model.n - (r.one == r.other)) for r in found if r.one not in empty and r.other not in empty), default=0.0)
