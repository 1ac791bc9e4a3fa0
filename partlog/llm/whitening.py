"""Whitening of vectors by shifted CholeskyQR.

The principal directions of a table of vectors come from the triangular factor R of its centred rows X = QR, which is small
however many rows there are.  A pass over the rows adds up their Gram matrix; its Cholesky factor turns the rows, by triangular
solves, into nearly orthogonal ones, and further passes repeat this until they are orthogonal to rounding.  A small shift of the
first matrix keeps the factor defined for nearly dependent dimensions.  The product of all factors is R, and its singular
values and vectors are those of X without X^T X ever being decomposed.

Vectors are whole numbers, so that sums and differences from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers below this can be added and subtracted in 64 bits.
_ROOM = 1 << 61


def whole_vectors(rows: DataFrame, vector: str = "embedding", scale: int = 256, name: str = "x") -> DataFrame:
    """Adds ``name``: the vector's numbers times ``scale``, rounded down.

    Left out are rows whose vector is null or empty, holds nulls or non-finite numbers, or differs in length from most.
    """
    finite = rows.where(F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < float("inf"))))
    length = finite.select(F.mode(F.size(vector), deterministic=True)).first()[0] or 0
    return finite.where((F.size(vector) == length) & (F.size(vector) > 0)).withColumn(
        name, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.int64).reshape(len(column), -1)


def _wide(x: np.ndarray, factor: int) -> np.ndarray:
    """``x`` itself, or as integers of any size if ``factor`` times its numbers could leave 64 bits."""
    return x if not x.size or factor * max(abs(int(x.max())), abs(int(x.min()))) < _ROOM else x.astype(object)


def solve(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(rows.shape[1]):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


@dataclass
class Whitening:
    """How many vectors were learned from, their sums, and the components found (rows of ``directions``)."""

    n: int
    sums: list[int]
    directions: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    variances: np.ndarray = field(default_factory=lambda: np.zeros(0))
    explained: np.ndarray = field(default_factory=lambda: np.zeros(0))
    identity_error: float = 0.0

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exactly."""
        wide = _wide(x, self.n)
        return self.n * wide - np.array(self.sums, wide.dtype)

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.offsets(x) / self.n).astype(np.float64)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions.T / np.sqrt(self.variances)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """How many vectors there are, and the exact sum of each dimension."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                sums = [str(s) for s in _wide(x, len(x)).sum(axis=0)]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sums), pa.array([len(x)] * len(sums))], names=["i", "s", "n"])

    parts = vectors.mapInArrow(run, "i int, s string, n long")
    rows = parts.groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s"), F.sum("n").alias("n")).orderBy("i").collect()
    return (rows[0]["n"] if rows else 0), [int(r["s"]) for r in rows]


def gram(vectors: DataFrame, change: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The Gram matrix of all vectors after ``change``.  Each task sends its own matrix, and rows of it are added up apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                x = change(_matrix(batch.column(0)))
                total = x.T @ x if total is None else total + x.T @ x
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total], pa.binary())], names=["i", "row"])

    def add(table: pa.Table) -> pa.Table:
        row = sum(np.frombuffer(r, np.float64) for r in table.column("row").to_pylist())
        return pa.table({"i": table.column("i")[:1], "row": pa.array([row.tobytes()], pa.binary())})

    schema = "i int, row binary"
    rows = vectors.mapInArrow(run, schema).groupBy("i").applyInArrow(add, schema).collect()
    return np.array([np.frombuffer(r["row"], np.float64) for r in sorted(rows, key=lambda r: r["i"])])


def triangular_factor(vectors: DataFrame, model: Whitening, passes: int = 3) -> np.ndarray:
    """R of the centred vectors: the product of the factors of ``passes`` Gram matrices.

    Where dimensions depend on each other, a later matrix has no Cholesky factor either; it is shifted too, and the last one
    is replaced by its root, so that the product still has the singular values of the vectors.
    """
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = model.centred(x)
        for factor in factors:
            rows = solve(rows, factor)
        return rows

    whole = np.eye(len(model.sums))
    for i in range(passes):
        g = gram(vectors, orthogonal)
        size = len(g)
        shift = 11 * (model.n * size + size * (size + 1)) * np.finfo(float).eps / 2 * np.linalg.norm(g, 2)
        if shift == 0:
            return np.zeros_like(g)
        try:
            factor = np.linalg.cholesky(g + (shift * np.eye(size) if i == 0 else 0)).T
        except np.linalg.LinAlgError:
            if i == passes - 1:
                values, turned = np.linalg.eigh(g)
                return np.sqrt(np.maximum(values, 0))[:, None] * turned.T @ whole
            factor = np.linalg.cholesky(g + shift * np.eye(size)).T
        factors.append(factor)
        whole = factor @ whole
    return whole


def learn(vectors: DataFrame, components: int = 4) -> Whitening:
    """The first ``components`` principal components of a table with one column of whole vectors of one length.

    Every row counts once; the table is read five times, so store it first if it is costly to make.  Directions in which the
    vectors do not differ are no components, so there may be fewer, or none.
    """
    model = Whitening(*_sums(vectors))
    if not model.n:
        return model
    values, directions = np.linalg.svd(triangular_factor(vectors, model))[1:]
    found = min(components, int((values > values[:1] * len(values) * 1e-15).sum()))
    variances = values**2 / model.n
    model.directions, model.variances = directions[:found], variances[:found]
    model.explained = variances[:found] / variances.sum() if found else variances[:0]
    if found:
        # A last column of ones adds up the means, which are taken out of the products.
        g = gram(vectors, lambda x: np.column_stack([model.whiten(x), np.ones(len(x))])) / model.n
        model.identity_error = float(np.abs(g[:-1, :-1] - np.outer(g[-1, :-1], g[-1, :-1]) - np.eye(found)).max())
    return model


def whiten(rows: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "x") -> DataFrame:
    """``key``, ``component`` (from 1), ``deviation`` and ``whitened``: one row for each vector and component.

    ``deviation`` is the sum of (n * x - sums)^2 over all dimensions, exactly; it is null where it does not fit a long.
    Repeated rows are whitened each.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)
    kind = rows.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        found = len(known.variances)
        for batch in batches:
            if not batch.num_rows or not found:
                continue
            x = _matrix(batch.column(1))
            offsets = known.offsets(x)
            reach = max(abs(int(offsets.max())), abs(int(offsets.min())))
            if reach * reach * x.shape[1] >= _ROOM:
                offsets = offsets.astype(object)
            squares = [int(s) if s < 1 << 63 else None for s in (offsets * offsets).sum(axis=1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array([s for s in squares for _ in range(found)], pa.int64()),
                pa.array(known.whiten(x).ravel())], names=[key, "component", "deviation", "whitened"])

    return rows.select(key, vector).mapInArrow(run, f"`{key}` {kind}, component int, deviation long, whitened double")
