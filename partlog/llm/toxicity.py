"""Toxicity by compression distance: which of two dictionaries shortens the windows of a text more.

One zstandard dictionary is trained on toxic text and one on ordinary text.  Each holds the passages that are typical of its
own class, after common ground that both share, so a window without such passages is equally long with either.  Texts are cut
into small overlapping windows that cover all of them; how much shorter the toxic dictionary makes the windows, on the
whole and at best, gives one probability, calibrated on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

#: Bytes of a window, and from one window's start to the next.
WINDOW, STRIDE = 64, 48
#: Bytes of the trained dictionaries: of what both classes share, and of what is typical of one.
COMMON, OWN = 16384, 2048
#: Bytes of the pieces that are counted to find typical passages.
PIECE = 6
#: Bytes that the toxic dictionary has to save before a window counts as suspicious.
SAVED = 2

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def plain(text: str | None) -> bytes:
    """Letters A-Z as a-z, and one space before, between and after words."""
    return b" " + b" ".join((text or "").encode().translate(_FOLD).split()) + b" "


def windows(text: bytes) -> Iterator[bytes]:
    for i in range(0, max(1, len(text) - (WINDOW - STRIDE)), STRIDE):
        yield text[i : i + WINDOW]


def _pieces(text: bytes) -> np.ndarray:
    """The ``PIECE`` bytes from each position on, as one number each."""
    data = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = max(0, len(data) - PIECE + 1)
    out = np.zeros(count, np.uint64)
    for j in range(PIECE):
        out |= data[j : j + count] << np.uint64(8 * j)
    return out


def _texts_with(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every piece, and in how many texts it is."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(_pieces(t)) for t in texts)]), return_counts=True)


def typical(texts: list[bytes], others: list[bytes]) -> list[bytes]:
    """The passages of each text whose pieces are in clearly more of ``texts`` than chance allows, compared with ``others``."""
    if not texts or not others:
        return []
    (keys, mine), (known, theirs) = _texts_with(texts), _texts_with(others)
    at = np.minimum(np.searchsorted(known, keys), max(0, len(known) - 1))
    ratio = len(texts) / len(others)
    expected = np.where(known[at] == keys, theirs[at], 0) * ratio if len(known) else np.zeros(len(keys))
    # Few texts can't show large deviations, and have few pieces that deviate by chance.
    deviations = 2.5 + 2.5 * min(1.0, len(texts) / 750)
    telling = keys[mine - expected >= deviations * np.sqrt(mine + expected * ratio + 1)]
    found = []
    for text in texts:
        hit = np.zeros(len(text) + 2, np.int64)
        starts = np.flatnonzero(np.isin(_pieces(text), telling))
        np.add.at(hit, starts + 1, 1)
        np.add.at(hit, starts + 1 + PIECE, -1)
        edges = np.flatnonzero(np.diff(np.cumsum(hit) > 0))
        found.append(b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2])))
    return [f for f in found if f]


def dictionary(samples: list[bytes], size: int) -> bytes:
    """The text of a zstandard dictionary trained on the samples; too few to train on are taken as they are.

    A trained dictionary begins with tables, which take less than a quarter of these sizes.
    """
    long = [s[i : i + 4096] for s in samples for i in range(0, len(s), 4096) if len(s) - i >= 8]
    try:
        return zstandard.train_dictionary(size, long, k=12, d=6).as_bytes()[-size * 3 // 4 :] if len(long) > 8 else b"".join(samples)[-size:]
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


class Comparison:
    """Two dictionaries and the calibration of what they save."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.dictionaries = toxic, ordinary
        self.centre, self.scale, self.weights, self.bias = np.zeros(4), np.ones(4), np.zeros(4), 0.0

    @cached_property
    def _compress(self) -> list:
        shape = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=WINDOW, dict_size=COMMON, min_match=5, write_content_size=False, write_dict_id=False, write_checksum=False)
        kinds = [zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT) for d in self.dictionaries]
        return [zstandard.ZstdCompressor(dict_data=k, compression_params=shape).compress for k in kinds]

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_compress"}

    def measure(self, text: str | None) -> list[float]:
        """Bytes saved by the toxic dictionary per window: on average, at best, beyond ``SAVED``, and the share of such windows."""
        toxic, ordinary = self._compress
        saved = [len(ordinary(w)) - len(toxic(w)) for w in windows(plain(text))]
        beyond = [s - SAVED for s in saved if s > SAVED]
        return [sum(saved) / len(saved), max(saved), sum(beyond) / len(saved), len(beyond) / len(saved)]

    def calibrate(self, texts: list[str], labels: list[int], odds: float) -> None:
        """Fits the probability to labelled texts (1: toxic) by logistic regression, at the given odds of toxic text."""
        x, y = np.array([self.measure(t) for t in texts]), np.asarray(labels, float)
        self.centre, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-9
        x = np.column_stack([(x - self.centre) / self.scale, np.ones(len(x))])
        share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
        w, ridge = np.zeros(5), np.diag([1.0] * 4 + [1e-6])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w -= np.linalg.solve((x.T * (share * p * (1 - p))) @ x + ridge, x.T @ (share * (p - y)) + ridge @ w)
        self.weights, self.bias = w[:4], float(w[4] + np.log(odds))

    def score(self, text: str | None) -> float:
        x = (np.array(self.measure(text)) - self.centre) / self.scale if self.weights.any() else np.zeros(4)
        return float(1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30))))


def fit(texts: list[str], labels: list[int], odds: float) -> Comparison:
    """Trains the dictionaries on three of every four texts of each class, and calibrates on the fourth (with few texts, on all)."""
    classes = [[t for t, y in zip(texts, labels) if y == value] for value in (0, 1)]
    seen = [[plain(t) for i, t in enumerate(c) if i % 4 or len(c) < 100] for c in classes]
    common = dictionary(seen[0], COMMON)
    model = Comparison(dictionary(typical(seen[1], seen[0]), OWN) + common, dictionary(typical(seen[0], seen[1]), OWN) + common)
    kept = [[t for i, t in enumerate(c) if i % 4 == 0 or len(c) < 100] for c in classes]
    model.calibrate(kept[0] + kept[1], [0] * len(kept[0]) + [1] * len(kept[1]), odds)
    return model


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = 1000, longest: int = 32768) -> Comparison:
    """Fits a comparison to at most ``per_class`` whole texts of each label, those with the smallest hash of their key.

    Texts of more than ``longest`` bytes are not learned from, so the sample is bounded.  Rows without key, text or label
    are passed over.  Toxic text is rare, and missing it costs more than a false alarm, so its odds are taken to be the square
    root of those among all labels.  With one class only, every text gets that class's share as its probability.
    """
    known = labels.select(key, F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & F.col(key).isNotNull())
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    some = [known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(per_class) for value in (0, 1)]
    short = docs.select(key, text).where(F.octet_length(text) <= longest)
    rows = short.join(F.broadcast(some[0].union(some[1])), key).select(F.xxhash64(key), text, "label").collect()
    rows.sort(key=tuple)
    odds = (totals.get(1, 0) + 1) / (totals.get(0, 0) + 1)
    if len({row["label"] for row in rows}) < 2:
        model = Comparison(b"", b"")
        model.bias = float(np.log(odds))
        return model
    return fit([row[1] for row in rows], [row["label"] for row in rows], odds**0.5)


def score(docs: DataFrame, model: Comparison, text: str = "text", name: str = "toxicity_score") -> DataFrame:
    """Adds the probability of toxic text to every row, repeated rows included; a column of that name is replaced.

    Null and empty texts are one window without words.
    """
    kept = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch.column(text)], pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), scores], names=[*kept, name])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in kept), StructField(name, DoubleType())]))
