"""Periodic runs of words in whole texts, found with grammars made by recompression.

A run is a stretch in which words a fixed distance apart are identical, such as a passage that repeats over and over.  Two
positions of one grid, a period apart, lie in every run of that period, so it is enough to ask, for each period, how far
the words from neighbouring grid positions agree in both directions.

A grammar answers that in a few steps per level.  It is made by turns: first each block of one repeated symbol becomes a new
symbol, then the symbols are split into a left and a right half, and each left one followed by a right one becomes a new
symbol.  Equal passages get equal symbols but for their edges, so comparisons climb to long symbols and descend at the first
that differ.  Many texts share one grammar, in which unique marks keep them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlog.llm.words import mixed

#: Shortest run in words, and how often its period must fit.
SHORTEST, REPEATS = 12, 2
#: Words that are gathered from short texts before a grammar is made, and grid positions that are looked at together.
WORDS_AT_ONCE, PLACES_AT_ONCE = 1 << 18, 1 << 21

RUN = "struct<start: bigint, length: bigint, period: bigint>"


class Level(NamedTuple):
    """One string of symbols, the symbol of the next level that each belongs to, and where those begin (one more than there are)."""

    symbols: np.ndarray
    parent: np.ndarray
    start: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        last = len(self.start) - 2
        return Level(self.symbols[::-1], last - self.parent[::-1], len(self.symbols) - self.start[::-1], self.blocks)


def _named(first: np.ndarray, second: np.ndarray, names: int) -> tuple[np.ndarray, int]:
    """One new symbol for each distinct pair of numbers, counted on from ``names``."""
    distinct, place = np.unique(first << 32 | second, return_inverse=True)
    return names + place, names + len(distinct)


def recompress(symbols: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """The levels of a grammar, and its last string.  Negative symbols must be unique; they stay single."""
    levels, now, names, turn = [], symbols.astype(np.int64), int(symbols.max(initial=0)) + 1, 0
    marks = int((symbols < 0).sum())
    # Until each text is one symbol between its marks.
    while len(now) > max(1, 2 * marks):
        turn += 1
        lead = np.ones(len(now), bool)
        lead[1:] = now[1:] != now[:-1]
        if not lead.all():
            start = np.append(np.flatnonzero(lead), len(now))
            levels.append(Level(now, np.cumsum(lead) - 1, start, True))
            count, now = np.diff(start), now[start[:-1]]
            long = count > 1
            now[long], names = _named(now[long], count[long], names)
        left = mixed(now.astype(np.uint64) + np.uint64(turn << 40)) & np.uint64(1) == 0
        word = now >= 0
        both = word[:-1] & word[1:] & (left[:-1] != left[1:])
        pair = both & left[:-1]
        if 2 * pair.sum() < both.sum():
            pair = both & ~left[:-1]
        if pair.any():
            lead = np.append(True, ~pair)
            start = np.append(np.flatnonzero(lead), len(now))
            levels.append(Level(now, np.cumsum(lead) - 1, start, False))
            at = np.flatnonzero(pair)
            made, names = _named(now[at], now[at + 1], names)
            above = now[start[:-1]]
            above[levels[-1].parent[at]] = made
            now = above
    return levels, now


def agreement(levels: list[Level], top: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from each ``i`` on equal those from ``j`` on.  A unique mark must follow in the string."""
    asked, a, b = np.arange(len(i)), i, j
    parted = []
    for level in levels:
        same = level.symbols[a] == level.symbols[b]
        found = [(asked[~same], a[~same], b[~same])]
        asked, a, b = asked[same], a[same], b[same]
        above, beside = level.parent[a], level.parent[b]
        inside = (level.start[above] != a) | (level.start[beside] != b)
        rest, other = level.start[above + 1] - a, level.start[beside + 1] - b
        step = np.where(inside, np.minimum(rest, other), 0)
        a, b = a + step, b + step
        uneven = inside & (rest != other)
        found.append((asked[uneven], a[uneven], b[uneven]))
        parted.append(found)
        even = ~uneven
        asked, a, b = asked[even], level.parent[a[even]], level.parent[b[even]]
    last = []
    while len(asked):
        same = top[a] == top[b]
        last.append((asked[~same], a[~same], b[~same]))
        asked, a, b = asked[same], a[same] + 1, b[same] + 1
    asked, a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*last)) if last else (asked, a, b)
    for level, found in zip(reversed(levels), reversed(parted)):
        size, other = level.start[a + 1] - level.start[a], level.start[b + 1] - level.start[b]
        a, b = level.start[a], level.start[b]
        step = np.where(level.symbols[a] == level.symbols[b], np.minimum(size, other) if level.blocks else 1, 0)
        asked, a, b = (np.concatenate(x) for x in zip((asked, a + step, b + step), *found))
    out = np.empty(len(i), np.int64)
    out[asked] = a - i[asked]
    return out


def _grid(starts: np.ndarray, sizes: np.ndarray, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods from ``shortest`` to less than twice that: for each period that fits a text twice, its whole grid."""
    fits = sizes >= 2 * shortest
    starts, sizes = starts[fits], sizes[fits]
    each = np.minimum(2 * shortest - 1, sizes // 2) - shortest + 1
    text = np.repeat(np.arange(len(sizes)), each)
    period = shortest + np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    places = (sizes[text] - 1) // period
    upto = np.cumsum(places)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(upto, upto[i] - places[i] + PLACES_AT_ONCE, "right")))
        count, p = places[i:j], period[i:j]
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        long = np.repeat(p, count)
        yield np.repeat(starts[text[i:j]], count) + step * long, long
        i = j


def find_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Start, end and smallest period of every run, by start and end.

    ``words`` are the numbered words of texts with ``sizes`` words each; before every text and after the last, it has a
    negative mark that nothing else equals.
    """
    starts = np.cumsum(sizes + 1) - sizes
    levels, top = recompress(words)
    back = [level.mirrored() for level in levels]
    last = len(words) - 1
    runs = np.zeros((0, 3), np.int64)
    run_at = np.full(len(words), -1)
    shortest = 1
    while 2 * shortest <= sizes.max(initial=0):
        found = [runs]
        for place, period in _grid(starts, sizes, shortest):
            hit = words[place] == words[place + period]
            place, period = place[hit], period[hit]
            # Both positions in a run whose period divides this one: that run is all there is to find.
            known = run_at[place]
            new = (known < 0) | (known != run_at[place + period])
            new[~new] = period[~new] % runs[known[~new], 2] != 0
            place, period = place[new], period[new]
            end = place + period + agreement(levels, top, place, place + period)
            start = place + 1 - agreement(back, top[::-1], last - place, last - place - period)
            long = end - start >= np.maximum(SHORTEST, REPEATS * period)
            found.append(np.column_stack([start, end, period])[long])
        runs = np.concatenate(found)
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        fresh = np.ones(len(runs), bool)
        fresh[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
        runs = runs[fresh]
        run_at[:] = -1
        for k in np.flatnonzero(runs[:, 1] - runs[:, 0] >= 4 * shortest):
            run_at[runs[k, 0] : runs[k, 1]] = k
        shortest *= 2
    return runs


def _read(texts: list[str | None]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and its words without repeats."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    words = np.empty(int(sizes.sum()) + len(split) + 1, np.int64)
    mark = np.zeros(len(words), bool)
    mark[np.append(starts - 1, len(words) - 1)] = True
    words[mark] = -1 - np.arange(mark.sum())
    words[~mark] = pa.array([w for s in split for w in s], pa.binary()).dictionary_encode().indices.to_numpy()
    runs = find_runs(words, sizes)
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
    np.add.at(dropped, runs[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    of_text: list[list[dict]] = [[] for _ in texts]
    for text, start, length, period in zip(owner.tolist(), (runs[:, 0] - starts[owner]).tolist(), (runs[:, 1] - runs[:, 0]).tolist(), runs[:, 2].tolist()):
        of_text[text].append({"start": start, "length": length, "period": period})
    left = [b" ".join(compress(s, kept[a : a + len(s)].tolist()) if r else s).decode() for s, a, r in zip(split, starts.tolist(), of_text)]
    return of_text, left


def collapse_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``runs`` (by start and length) and ``collapsed``: the words, joined by spaces, with one period of each run.

    Words are parted by ASCII white space, and case matters.  A run has at least 12 words, repeats its smallest period at least
    once, and cannot be longer with that period; its start counts words from 0.  A word goes if any run has it after
    its first period.  Null and empty texts have no runs and collapse to an empty text; repeated rows are read each.
    """
    kind = docs.schema[key].dataType.simpleString()
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bytes_upto = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            i = 0
            while i < batch.num_rows:
                # About six bytes a word; a longer text is read by itself.
                before = bytes_upto[i - 1] if i else 0
                j = max(i + 1, int(np.searchsorted(bytes_upto, before + 6 * WORDS_AT_ONCE, "right")))
                runs, left = _read(batch.column(1)[i:j].to_pylist())
                yield pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(runs, run_type), pa.array(left, pa.string())], names=[key, "runs", "collapsed"])
                i = j

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, f"`{key}` {kind}, runs array<{RUN}>, collapsed string")
