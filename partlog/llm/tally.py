"""Counting keys over a whole corpus and telling each part of it the totals of its own keys.

Documents are dealt into parts by a hash of their id.  Each part sends the keys it has, once each and with its own counts,
to the bucket that owns them; the bucket adds up and sends totals back in the same order.  Keys travel as packed numbers, many
to a row, and a key that is in every document is still sent only once by each part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers compressed: all lowest bytes first, then all next ones, up to the highest byte that any number needs."""
    numbers = numbers.astype(np.uint64, copy=False)
    if not len(numbers):
        return b""
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    body = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()
    return np.array([len(numbers), width], np.int64).tobytes() + pa.compress(body, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    if not data:
        return np.zeros(0, np.uint64)
    count, width = (int(x) for x in np.frombuffer(data, np.int64, 2))
    out = np.zeros((count, 8), np.uint8)
    body = pa.decompress(data[16:], decompressed_size=count * width, codec="zstd")
    out[:, :width] = np.frombuffer(body, np.uint8).reshape(width, count).T
    return out.view(np.uint64).ravel()


def pack_sorted(numbers: np.ndarray) -> bytes:
    """Rising numbers by their steps, which are smaller."""
    return pack(np.diff(numbers, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted keys pass from one bucket to the next, as ``buckets`` + 1 offsets; each bucket owns a range of equal size."""
    edges = [np.uint64(b * (1 << 64) // buckets) for b in range(1, buckets)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(edges, np.uint64)), [len(keys)]])


def parts_of(docs: DataFrame) -> int:
    """Parts and buckets: one for each shuffle partition, so that their size follows the session's setting."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def part(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
