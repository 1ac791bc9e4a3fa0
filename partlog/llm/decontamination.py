"""Benchmark decontamination by winnowing.

A shared span of 13 words is found in two steps.  Winnowing keeps, of every 7 neighbouring 7-word hashes, the smallest,
so each span of 13 words leaves at least one fingerprint, the same one in a document as in a benchmark item.  Where a
document's fingerprint is also a benchmark's, the spans around it are compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from partlog.llm.words import ALPHANUMERIC, hashed_words, joined, runs

SPAN = 13
#: Benchmark text sent to the tasks at once, in bytes; a larger benchmark takes one more pass for each such block.
BLOCK_BYTES = 32 << 20

FOUND = [
    StructField("n_words", LongType()), StructField("n_hit", LongType()),
    StructField("hit_spans", ArrayType(ArrayType(LongType()))), StructField("item_ids", ArrayType(StringType())),
]


def _reach(span: int) -> tuple[int, int]:
    """Words in a fingerprint, and neighbouring fingerprints of which one is kept, so that no span has none."""
    k = (span + 1) // 2
    return k, span - k + 1


def _kept(grams: np.ndarray, w: int) -> np.ndarray:
    """Positions that hold the smallest of some ``w`` neighbours."""
    if len(grams) < w:
        return np.zeros(0, np.int64)
    least = sliding_window_view(grams, w).min(axis=1)
    edge = np.zeros(w - 1, np.uint64)
    return np.flatnonzero(grams == sliding_window_view(np.concatenate([edge, least, edge]), w).max(axis=1))


def _within(sorted_values: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``x`` are among the sorted values, and where."""
    at = np.minimum(np.searchsorted(sorted_values, x), len(sorted_values) - 1)
    return sorted_values[at] == x, at


class Index:
    """The spans of some benchmark items: for each span length, its fingerprints, and its spans with their items."""

    def __init__(self, ids: list[str], texts: list[str]):
        words, ends = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.ids = np.array(ids, dtype=object)
        owners: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        marks: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            if end > start:
                span = int(min(SPAN, end - start))
                k, w = _reach(span)
                grams = runs(words[start:end], k)
                marks[span].append(grams[_kept(grams, w)])
                spans = np.unique(runs(words[start:end], span))
                owners[span].append((spans, np.full(len(spans), item)))
        self.levels = {}
        for span, parts in owners.items():
            spans, items = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(spans, kind="stable")
            distinct, first = np.unique(spans[order], return_index=True)
            self.levels[span] = np.unique(np.concatenate(marks[span])), distinct, np.append(first, len(order)), items[order]

    def search(self, words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie inside a benchmark span, and the items found in each text."""
        change = np.zeros(len(words) + 1, np.int64)
        found: dict[int, set[str]] = defaultdict(set)
        for span, (marks, spans, first, items) in self.levels.items():
            k, w = _reach(span)
            grams = runs(words, k)
            kept = _kept(grams, w)
            if not len(kept):
                continue
            hits = kept[_within(marks, grams[kept])[0]]
            starts = np.unique(hits[:, None] - np.arange(w))
            starts = starts[(starts >= 0) & (starts + span <= len(words))]
            text = np.searchsorted(ends, starts, "right") - 1
            inside = starts + span <= ends[text + 1]
            starts, text = starts[inside], text[inside]
            if not len(starts):
                continue
            whole, at = _within(spans, joined([words[starts + j] for j in range(span)]))
            starts, text, at = starts[whole], text[whole], at[whole]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + span, -1)
            for t, s in np.unique(np.stack([text, at], 1), axis=0):
                found[int(t)].update(self.ids[items[first[s] : first[s + 1]]])
        return np.cumsum(change[:-1]) > 0, found


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> Iterator[tuple[list[str], list[str]]]:
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item).cast("string"), F.col(text)).toLocalIterator():
        if row[1]:
            if ids and size + len(row[1]) > block_bytes:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(str(row[0]))
            texts.append(row[1])
            size += len(row[1])
    yield ids, texts


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Adds to every document what it shares with the benchmark.

    ``n_words``; ``n_hit``, words inside any occurrence of 13 consecutive words of an item (an item with fewer words
    counts as a whole); ``hit_spans``, those words as [start, end) pairs; ``item_ids``, the items found, sorted as text.
    Columns of these names are replaced.  Null and empty texts have no words, and items without words are never found;
    repeated documents and items are each treated like any other row.

    The benchmark is read in blocks of bounded size that are sent to all tasks; documents are never shuffled.
    """
    names = [f.name for f in FOUND]
    kept = [c for c in docs.columns if c not in names]
    schema = StructType([docs.schema[c] for c in kept] + FOUND)
    empty = [F.lit(None).cast(f.dataType).alias(f.name) for f in FOUND]
    marked = docs.select(*(F.col(f"`{c}`") for c in kept), *empty)
    for n, (ids, texts) in enumerate(_blocks(benchmark, item, item_text, block_bytes)):
        index = docs.sparkSession.sparkContext.broadcast(Index(ids, texts))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, ends = hashed_words(batch.column(text), ALPHANUMERIC)
                hit, found = index.value.search(words, ends)
                spans, items = batch.column("hit_spans").to_pylist(), batch.column("item_ids").to_pylist()
                for t, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                    now = hit[start:end]
                    for s, e in spans[t] or []:
                        now[s:e] = True
                    edges = np.flatnonzero(np.diff(now, prepend=False, append=False)) if now.any() else np.zeros(0, np.int64)
                    spans[t] = edges.reshape(-1, 2).tolist()
                    items[t] = sorted({*(items[t] or []), *found.get(t, ())})
                counts = [pa.array(np.diff(ends)), pa.array([sum(e - s for s, e in x) for x in spans], pa.int64())]
                lists = [pa.array(x, batch.schema.field(name).type) for name, x in (("hit_spans", spans), ("item_ids", items))]
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *counts, *lists], names=[*kept, *names])

        marked = (marked.checkpoint() if n else marked).mapInArrow(search, schema)
    return marked
