"""Approximate nearest neighbours by inner product, from randomly rotated one-bit codes.

A vector is turned by a fixed random rotation, and only the sign of each component is kept: one bit per dimension.  Its
length and the agreement between the vector and its own code are kept beside the bits, which makes the inner product
with any query an unbiased estimate with a known error.  Only vectors whose estimate plus error can still reach a
query's nearest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Errors that are allowed for, in standard deviations: more finds more neighbours and compares more vectors in full.
ERRORS = 2.4
#: Queries sent to the tasks at once; more queries take one more pass over the codes for each such block.
QUERY_BLOCK = 20_000
ROWS_AT_ONCE, PAIRS_AT_ONCE = 1024, 1 << 17


def rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def usable(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that can be compared.

    Left out are vectors that are null, zero or empty, hold nulls or non-finite numbers, or differ in length from most.
    """
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("embedding")).where("vec_id IS NOT NULL")
    finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity')) AND exists(embedding, x -> x != 0)"
    rows = rows.where(finite)
    return rows.where(F.size("embedding") == (rows.select(F.mode(F.size("embedding"))).first()[0] or 0))


def encode(vectors: DataFrame) -> DataFrame:
    """Adds to usable vectors their ``code`` (packed bits), ``length`` and ``agreement`` (cosine with the code, above 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("embedding"))
                length = np.sqrt((x * x).sum(axis=1))
                turned = x @ rotation(x.shape[1]).T
                agreement = np.abs(turned).sum(axis=1) / (length * x.shape[1] ** 0.5)
                code = [row.tobytes() for row in np.packbits(turned > 0, axis=1)]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(code, pa.binary()), pa.array(length), pa.array(agreement)], names=[*batch.schema.names, "code", "length", "agreement"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(run, f"vec_id long, embedding {kind}, code binary, length double, agreement double")


class _Search:
    """The nearest found so far of one block of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        size = queries.shape[1]
        self.turned = (queries @ rotation(size).T).astype(np.float32).T / size**0.5
        self.reach = (np.sqrt((queries**2).sum(axis=1)) * ERRORS / max(1, size - 1) ** 0.5).astype(np.float32)
        self.found = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.worst = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, length: np.ndarray, agreement: np.ndarray) -> None:
        signs = np.unpackbits(codes, axis=1)[:, : vectors.shape[1]].astype(np.float32) * 2 - 1
        guess = (signs @ self.turned) * (length / agreement)[:, None].astype(np.float32)
        error = (length * np.sqrt(np.maximum(0, 1 - agreement**2)) / agreement)[:, None].astype(np.float32) * self.reach + 1e-5 * length.max()
        least = self.worst
        if len(ids) > self.k:  # one more, since a query's own row does not count
            least = np.maximum(least, np.partition(guess - error, -self.k - 1, axis=0)[-self.k - 1])
        row, query = np.nonzero(guess + error >= least)
        other = ids[row] != self.ids[query]
        row, query = row[other], query[other]
        parts = [slice(i, i + PAIRS_AT_ONCE) for i in range(0, len(row), PAIRS_AT_ONCE)]
        exact = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", vectors[row[p]], self.queries[query[p]]) for p in parts)])
        q, v, s = (np.concatenate(x) for x in zip(self.found, (query, ids[row], exact)))
        order = np.lexsort((v, -s, q))
        q, v, s = q[order], v[order], s[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.worst[q[rank == self.k - 1]] = s[rank == self.k - 1]
        self.found = tuple(x[rank < self.k] for x in (q, v, s))


def search(index: DataFrame, queries: DataFrame, k: int = 20, block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: each query's ``k`` nearest rows of the index, nearest first.

    A query's own id is no neighbour; equal scores rank by the smaller id, and repeated rows of the index are each
    a neighbour; a repeated query is answered once.  The score is the exact inner product.  Queries are read in blocks of bounded size, which are sent to all
    tasks; each task keeps ``k`` rows per query.
    """
    found = []
    schema = "query_id long, vec_id long, score double"

    def run_block(ids: list[int], rows: list[list[float]]) -> DataFrame:
        shared = index.sparkSession.sparkContext.broadcast((np.array(ids, np.int64), np.array(rows, np.float64)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nearest = _Search(*shared.value, k)
            for whole in batches:
                for i in range(0, whole.num_rows, ROWS_AT_ONCE):
                    batch = whole.slice(i, ROWS_AT_ONCE)
                    codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
                    numbers = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "agreement"))
                    nearest.add(batch.column("vec_id").to_numpy(zero_copy_only=False), _matrix(batch.column("embedding")), codes, *numbers)
            q, v, s = nearest.found
            yield pa.RecordBatch.from_arrays([pa.array(nearest.ids[q]), pa.array(v), pa.array(s)], names=["query_id", "vec_id", "score"])

        return index.mapInArrow(run, schema)

    ids, rows = [], []
    for row in queries.select("vec_id", "embedding").dropDuplicates(["vec_id"]).toLocalIterator():
        ids.append(row[0])
        rows.append(row[1])
        if len(ids) == block:
            found.append(run_block(ids, rows))
            ids, rows = [], []
    if ids:
        found.append(run_block(ids, rows))
    near = reduce(DataFrame.unionByName, found) if found else index.sparkSession.createDataFrame([], schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
