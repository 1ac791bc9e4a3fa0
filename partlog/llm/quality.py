"""Quality classifier: a small convolutional network over the bytes of whole texts.

A text is cut into overlapping chunks that cover all of it.  Learned filters slide over each chunk, and the strongest
answer of each filter describes the chunk; a hidden layer reads these, and the largest and mean hidden values over all
chunks give one probability.  Chunks are the same size everywhere, so memory does not depend on a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from partlog.llm.words import text_bytes

CHUNK, STRIDE = 256, 192
WIDTH, BYTE_SIZE, FILTERS, HIDDEN = 5, 6, 24, 24
CHUNKS_AT_ONCE = 128


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes followed by one chunk of zeros, the first byte of each chunk with its end, and the chunks of each text (n + 1 offsets)."""
    data, offsets = text_bytes(texts)
    data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
    sizes = np.diff(offsets)
    each = np.maximum(1, -(-(sizes - (CHUNK - STRIDE)) // STRIDE))
    ends = np.concatenate([[0], np.cumsum(each)])
    inner = np.arange(ends[-1]) - np.repeat(ends[:-1], each)
    start = np.repeat(offsets[:-1], each) + inner * STRIDE
    return np.concatenate([data, np.zeros(CHUNK, np.uint8)]), np.stack([start, np.repeat(offsets[1:], each)], 1), ends


class Network:
    """Weights, scoring and gradients."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        shapes = {"byte": (256, BYTE_SIZE), "filter": (WIDTH * BYTE_SIZE, FILTERS), "bias": (FILTERS,), "hide": (FILTERS, HIDDEN), "hide_bias": (HIDDEN,), "out": (2 * HIDDEN,), "out_bias": (1,)}
        self.w = {k: (r.standard_normal(s) * (1 if k == "byte" else (2 / s[0]) ** 0.5)).astype(np.float32) for k, s in shapes.items()}
        for k in ("bias", "hide_bias", "out_bias"):
            self.w[k][:] = 0
        self.shift = 0.0

    def _pooled(self, data: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = spans[:, :1] + np.arange(CHUNK)
        part = np.where(at < spans[:, 1:], data[np.minimum(at, len(data) - 1)], 0)
        seen = sliding_window_view(self.w["byte"][part].reshape(len(part), -1), WIDTH * BYTE_SIZE, axis=1)[:, ::BYTE_SIZE]
        answer = np.ascontiguousarray(seen).reshape(-1, WIDTH * BYTE_SIZE) @ self.w["filter"]
        answer = answer.reshape(len(part), -1, FILTERS)
        best = answer.max(axis=1) + self.w["bias"]
        return part, answer, np.maximum(best, 0)

    def _hidden(self, pooled: np.ndarray) -> np.ndarray:
        return np.maximum(pooled @ self.w["hide"] + self.w["hide_bias"], 0)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of good quality; an empty text is one chunk of zeros."""
        if not len(texts):
            return np.zeros(0)
        data, spans, ends = chunks(texts)
        hidden = np.concatenate([self._hidden(self._pooled(data, spans[i : i + CHUNKS_AT_ONCE])[2]) for i in range(0, len(spans), CHUNKS_AT_ONCE)])
        return 1 / (1 + np.exp(-(self._logit(hidden, ends)[0] + self.shift).astype(np.float64)))

    def _logit(self, hidden: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = np.add.reduceat(hidden, ends[:-1]) / np.diff(ends)[:, None]
        read = np.concatenate([np.maximum.reduceat(hidden, ends[:-1]), mean], axis=1)
        return read @ self.w["out"] + self.w["out_bias"], read

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> dict[str, np.ndarray]:
        data, spans, ends = chunks(texts)
        part, answer, pooled = self._pooled(data, spans)
        place = answer.argmax(axis=1)
        hidden = self._hidden(pooled)
        logit, read = self._logit(hidden, ends)
        off = ((1 / (1 + np.exp(-logit)) - labels) / len(labels)).astype(np.float32)
        g = {"out": off @ read, "out_bias": off.sum(keepdims=True)}
        back, count = off[:, None] * self.w["out"], np.diff(ends)
        text = np.repeat(np.arange(len(labels)), count)
        to_hidden = back[text, HIDDEN:] / count[text, None] + np.where(hidden == read[text, :HIDDEN], back[text, :HIDDEN], 0)
        to_hidden *= hidden > 0
        g |= {"hide": pooled.T @ to_hidden, "hide_bias": to_hidden.sum(axis=0)}
        to_pooled = (to_hidden @ self.w["hide"].T) * (pooled > 0)
        g["bias"] = to_pooled.sum(axis=0)
        seen = part[np.arange(len(part))[:, None, None], place[:, :, None] + np.arange(WIDTH)]
        g["filter"] = np.einsum("cf,cfi->if", to_pooled, self.w["byte"][seen].reshape(len(part), FILTERS, -1))
        to_byte = to_pooled[:, :, None, None] * self.w["filter"].T.reshape(FILTERS, WIDTH, BYTE_SIZE)
        g["byte"] = np.stack([np.bincount(seen.ravel(), to_byte[..., e].ravel(), 256) for e in range(BYTE_SIZE)], 1)
        return g


def fit(texts: list[str], labels: list[int], epochs: int = 10, batch: int = 32, rate: float = 0.01) -> Network:
    """A network fitted to labelled texts (1: good) with Adam, in an order that is the same every time."""
    net, r = Network(), np.random.default_rng(11)
    column, target = pa.array(texts, pa.string()), np.asarray(labels, np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in net.w.items()} for _ in range(2))
    step = 0
    rounds = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = r.permutation(len(texts))
        for i in range(0, len(order), batch):
            some, step = order[i : i + batch], step + 1
            for k, g in net.gradients(column.take(pa.array(some)), target[some]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                pace = rate * (1 - step / (rounds + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                net.w[k] -= (pace * first[k] / (np.sqrt(second[k]) + 1e-7)).astype(np.float32)
    return net


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = 1000, longest: int = 65536) -> Network:
    """Fits a network to at most ``per_class`` whole texts of each label, those with the smallest hash of their key.

    Texts of more than ``longest`` bytes are not learned from, so the sample is bounded.  Both classes weigh the same while
    fitting, and the odds are then set to those of all labels.  Rows without key, text or label are passed over.  With
    one class only, every text gets that class's share as its probability.
    """
    known = labels.select(key, F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & F.col(key).isNotNull())
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    short = docs.select(key, text).where(F.octet_length(text) <= longest)
    rows = []
    for value in (0, 1):
        some = known.where(F.col("label") == value).orderBy(F.xxhash64(key), key).limit(per_class)
        rows += short.join(F.broadcast(some), key).select(F.xxhash64(key).alias("h"), text, "label").collect()
    rows.sort(key=lambda row: (row[0], row[1]))
    counts = [sum(row["label"] == value for row in rows) for value in (0, 1)]
    good, bad = totals.get(1, 0) + 1, totals.get(0, 0) + 1
    if not all(counts):
        net = Network()
        net.w["out"][:] = 0
        net.shift = float(np.log(good / bad))
        return net
    net = fit([row[1] for row in rows], [row["label"] for row in rows])
    net.shift = float(np.log(good / bad) - np.log(counts[1] / counts[0]))
    return net


def score(docs: DataFrame, network: Network, text: str = "text", name: str = "quality_score") -> DataFrame:
    """Adds the probability of good quality to every row, repeated rows included; a column of that name is replaced."""
    kept = [c for c in docs.columns if c != name]
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(batch.column(text).slice(i, 256)) for i in range(0, batch.num_rows, 256)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(np.concatenate([*scores, []]))], names=[*kept, name])

    return docs.mapInArrow(run, StructType([*(docs.schema[c] for c in kept), StructField(name, DoubleType())]))
