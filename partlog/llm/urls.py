"""URL filter: the character statistics of accepted URLs against those of rejected ones.

Two Markov models of variable order say how likely each character is after up to three others, one learned from
accepted URLs and one from rejected URLs.  A URL's score is the mean log-ratio of the two over its characters, and
the threshold is set on labelled URLs that neither model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlog.llm.words import text_bytes

#: Letters of either case, one symbol for all digits, punctuation, one for all else; 0 stands before the first character.
PUNCTUATION = "./-_?=&%:#"
SYMBOLS = 1 + 26 + 1 + len(PUNCTUATION) + 1
_SYMBOL = np.full(256, SYMBOLS - 1, np.int64)
_SYMBOL[0x61:0x7B] = _SYMBOL[0x41:0x5B] = np.arange(1, 27)
_SYMBOL[0x30:0x3A] = 27
_SYMBOL[list(PUNCTUATION.encode())] = 28 + np.arange(len(PUNCTUATION))

#: One labelled URL in so many is kept back to set the threshold, and scores are counted in steps of 1 / BINS.
KEPT_BACK, BINS, LIMIT = 5, 32, 8


def _contexts(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the three before it as one number, and the offsets of the URLs."""
    data, offsets = text_bytes(urls)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    symbol = _SYMBOL[data]
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    code = symbol.copy()
    for back in (1, 2, 3):
        earlier = np.zeros_like(symbol)
        earlier[back:] = symbol[:-back] if len(symbol) > back else 0
        code += np.where(place >= back, earlier, 0) * SYMBOLS**back
    return code, offsets


def _log_probability(counts: np.ndarray) -> np.ndarray:
    """Of each symbol after three others; each order leans on the next shorter one by its number of distinct successors."""
    known = np.full(SYMBOLS, 1 / (SYMBOLS - 1))
    for order in range(4):
        n = counts.sum(axis=tuple(range(3 - order))) if order < 3 else counts
        kinds, total = (n > 0).sum(axis=-1, keepdims=True), n.sum(axis=-1, keepdims=True)
        known = np.where(total > 0, (n + kinds * known) / np.maximum(total + kinds, 1), known)
    return np.log(known)


@dataclass
class UrlModel:
    ratio: np.ndarray
    threshold: float = 0.0

    def score(self, urls: pa.Array) -> np.ndarray:
        code, offsets = _contexts(urls)
        sums = np.concatenate([[0.0], np.cumsum(self.ratio[code], dtype=np.float64)])
        return (sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(np.diff(offsets), 1)


def url_score(model: UrlModel, url: str) -> Column:
    """Mean log-ratio per character, above zero for URLs like the accepted ones; 0 for null and empty URLs."""

    @F.pandas_udf("double")
    def score(urls: pd.Series) -> pd.Series:
        return pd.Series(model.score(pa.array(urls, pa.string(), from_pandas=True)))

    return score(F.col(url))


def learn(labelled: DataFrame, url: str = "url", accepted: str = "accepted") -> UrlModel:
    """Learns from every URL with a label; rows without a label or URL are passed over.

    Counts are summed on the executors.  What reaches the driver has at most one row per symbol, three symbols before it
    and label.  Without URLs of both kinds nothing can be told apart, and every URL scores 0, which is accepted.
    """
    rows = labelled.select(F.col(url).alias("url"), F.col(accepted).alias("accepted")).where("url IS NOT NULL AND accepted IS NOT NULL")
    kept_back = F.pmod(F.xxhash64("url"), F.lit(KEPT_BACK)) == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code, offsets = _contexts(batch.column("url"))
            label = np.repeat(np.asarray(batch.column("accepted").to_pylist(), dtype=np.int64), np.diff(offsets))
            seen, times = np.unique(label * SYMBOLS**4 + code, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(times)], names=["code", "n"])

    totals = rows.where(~kept_back).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(2 * SYMBOLS**4)
    counts[totals["code"].to_numpy(np.int64)] = totals["n"].to_numpy()
    rejected, taken = counts.reshape(2, *[SYMBOLS] * 4)
    if not rejected.any() or not taken.any():
        return UrlModel(np.zeros(SYMBOLS**4, np.float32))
    model = UrlModel((_log_probability(taken) - _log_probability(rejected)).astype(np.float32).ravel())
    step = F.greatest(F.lit(-LIMIT * BINS), F.least(F.lit(LIMIT * BINS), F.round(F.col("score") * BINS).cast("int")))
    held = rows.where(kept_back).withColumn("score", url_score(model, "url")).groupBy("accepted", step.alias("step")).count().toPandas()
    below = np.zeros((2, 2 * LIMIT * BINS + 2))
    np.add.at(below, (held["accepted"].to_numpy(np.int64), held["step"].to_numpy(np.int64) + LIMIT * BINS + 1), held["count"].to_numpy())
    below = below.cumsum(axis=1)
    right = below[0] / max(1, below[0, -1]) + 1 - below[1] / max(1, below[1, -1])
    best = np.flatnonzero(right == right.max())
    model.threshold = (float(best[len(best) // 2]) - LIMIT * BINS - 0.5) / BINS if held["accepted"].nunique() == 2 else 0.0
    return model
