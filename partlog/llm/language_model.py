"""Katz backoff language model over words, and the log-probability of whole texts under it.

Words are counted with the history before them.  Good-Turing discounts take a little from every n-gram seen up to five
times, and each history's backoff weight hands exactly that much to the words never seen after it, in proportion to
their probability after the next shorter history.  All words that training texts lack count as one unknown word, so the
probabilities after any history add up to 1.

Texts are turned into numbers once, in blocks.  Each block first asks for the counts of its words, then sends its distinct
n-grams to buckets by the last word of their history.  All shorter n-grams that end alike meet there too, so that a bucket
finds the probabilities of every length by itself.  N-grams after a word with more than a bucket's share of the corpus are
spread over several buckets, which add up what they have in common before they answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlog.llm.tally import cuts, pack, pack_sorted, unpack, unpack_sorted
from partlog.llm.words import SPACED, hashed_words, joined, mixed

END = np.uint64(0x5851F42D4C957F2D)
#: The numbers of a text's beginning and of all words that training texts lack.
START, UNKNOWN = 0, 1
#: N-grams seen up to so many times are discounted.
DISCOUNTED = 5
#: Discounts are rounded to steps of 1/4096.
STEPS = 4096
#: Bytes of text, about, that one task holds at a time.
PART_BYTES = 8 << 20
_WORDS = "bucket int, part long, names binary, times binary"
_GRAMS = "bucket int, part long, names binary, counts binary, last binary, others binary, times binary, statistics binary"
_ANSWER = "part long, step int, bucket int, places binary, values binary, statistics binary"
_SHARED = "owner int, bucket int, step int, keys binary, values binary"


def discounts(kinds: np.ndarray) -> np.ndarray:
    """What is kept of counts 1 to 5, from the numbers of n-grams seen 1 to 6 times.

    Where Good-Turing gives no share between 0 and 1, as in small corpora, half an occurrence is taken.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.maximum(kinds[: DISCOUNTED + 1].astype(float), 1e-9)
    common = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
    kept = ((r + 1) * n[1:] / (r * n[:-1]) - common) / (1 - common) if common != 1 else np.zeros(DISCOUNTED)
    kept = np.round(kept * STEPS) / STEPS
    return np.where((kept > 0) & (kept < 1) & (kinds[:DISCOUNTED] > 0) & (kinds[1:] > 0) & (common < 1), kept, np.round((1 - 0.5 / r) * STEPS) / STEPS)


def kept_of(statistics: np.ndarray) -> np.ndarray:
    """What is kept of one occurrence, for n-grams seen 0 to 5 times and more often."""
    return np.concatenate([[0.0], discounts(statistics), [1.0]])


def shares(totals: np.ndarray, lost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What histories divide discounted counts by, and what they leave for unseen words.

    A history whose words were all seen often leaves one part of its total + 1.
    """
    totals = np.maximum(totals, 1)
    whole = lost <= 0
    return np.where(whole, totals + 1, totals), np.where(whole, 1 / (totals + 1), lost / totals)


def _kinds(counts: np.ndarray) -> np.ndarray:
    """How many n-grams occur once, twice and so on, up to six times."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2]


def _capped(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, DISCOUNTED + 1)


def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal values get equal numbers from 0 on, in the order in which they first appear; and how many there are."""
    coded = pa.array(values).dictionary_encode()
    return coded.indices.to_numpy(), len(coded.dictionary)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in rising order, and each value's place among them; sorts only what is distinct."""
    coded = pa.array(values).dictionary_encode()
    found = coded.dictionary.to_numpy()
    order = np.argsort(found)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return found[order], rank[coded.indices.to_numpy()]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array([r[i] for r in rows], types[k]) for i, k in enumerate(kinds)], names=list(names))


def _block(part: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Texts as one row: their distinct words, and for every token the place of its word among them."""
    words, ends = hashed_words(batch.column("text"), SPACED)
    ends = ends + np.arange(len(ends))
    tokens, inner = np.full(ends[-1], END), np.ones(ends[-1], bool)
    inner[ends[1:] - 1] = False
    tokens[inner] = words
    names, places = _distinct(tokens)
    whole = pa.array([0, batch.num_rows], pa.int32())
    columns = [pa.array([part]), *(pa.ListArray.from_arrays(whole, batch.column(c)) for c in ("id", "train"))]
    columns += [pa.array([x], pa.binary()) for x in (pack(np.diff(ends)), pack_sorted(names), pack(places))]
    return pa.RecordBatch.from_arrays(columns, names=["part", "ids", "train", "lengths", "names", "words"])


def _ask_words(block: pa.Table, buckets: int) -> pa.Table:
    """A block's words and how often its training texts have them, for the buckets that count words."""
    row = {c: block.column(c)[0].as_py() for c in ("part", "train", "lengths", "names", "words")}
    names = unpack_sorted(row["names"])
    train = np.repeat(np.array(row["train"], bool), unpack(row["lengths"]).astype(np.int64))
    times = np.bincount(unpack(row["words"]).astype(np.int64)[train], minlength=len(names))
    at = cuts(names, buckets)
    return _table([(b, row["part"], pack_sorted(names[i:j]), pack(times[i:j])) for b, (i, j) in enumerate(zip(at[:-1], at[1:]))], _WORDS)


def _count_words(table: pa.Table, buckets: int) -> pa.Table:
    """Adds up the counts of one bucket's words and numbers them, frequent ones first."""
    asked = table.to_pylist()
    names = [unpack_sorted(a["names"]) for a in asked]
    distinct, place = _distinct(np.concatenate(names))
    counts = np.bincount(place, np.concatenate([unpack(a["times"]) for a in asked]), len(distinct)).astype(np.int64)
    numbers = np.empty(len(distinct), np.int64)
    numbers[np.argsort(-counts, kind="stable")] = np.arange(len(distinct)) * buckets + asked[0]["bucket"] + UNKNOWN + 1
    numbers[counts == 0] = UNKNOWN
    statistics = np.array([counts.sum(), (counts > 0).sum(), *_kinds(counts)], np.int64).tobytes()
    rows, i = [], 0
    for a, own in zip(asked, names):
        x = place[i : i + len(own)]
        i += len(own)
        rows.append((a["part"], 0, a["bucket"], pack(numbers[x]), pack(counts[x]), statistics))
    return _table(rows, _ANSWER)


class _Part:
    """The tokens of one block with the numbers and counts of their words, and its distinct n-grams in the order of buckets.

    An n-gram's columns are the words before its last one, nearest first, and then that last one.
    """

    def __init__(self, block: pa.Table, answers: list[dict], buckets: int, order: int):
        row = {c: block.column(c)[0].as_py() for c in ("part", "train", "lengths", "words")}
        lengths = unpack(row["lengths"]).astype(np.int64)
        self.part, self.buckets, self.starts = row["part"], buckets, np.cumsum(lengths) - lengths
        self.statistics = sum(np.frombuffer(a["statistics"], np.int64) for a in answers)
        self.size = int(self.statistics[0])
        places = unpack(row["words"]).astype(np.int64)
        counts = np.concatenate([unpack(a["values"]) for a in answers]).astype(np.int64)
        numbers = np.concatenate([unpack(a["places"]) for a in answers]).astype(np.int64)
        self.names, place = np.unique(np.concatenate([[START], numbers]), return_inverse=True)
        self.counts = np.zeros(len(self.names), np.int64)
        # As many histories begin a text as words end one.
        self.counts[place] = np.concatenate([[counts[places[lengths[0] - 1]]], counts])
        self.words = place[1:][places]
        if order > 1:
            self.gather(np.repeat(np.array(row["train"], bool), lengths), order)

    def gather(self, train: np.ndarray, order: int) -> None:
        before = [self.words]
        for _ in range(order - 1):
            before.append(np.concatenate([[0], before[-1][:-1]]))
            before[-1][self.starts] = 0
        columns, size = [*before[1:], self.words], len(self.names)
        key, most = columns[0], size
        for column in columns[1:]:
            if most * size >= 1 << 63:
                found, key = _distinct(key)
                most = len(found)
            key, most = key * size + column, most * size
        grams, self.gram = _distinct(key)
        one = np.empty(len(grams), np.int64)
        one[self.gram] = np.arange(len(self.gram))
        self.columns = [c[one] for c in columns]
        self.times = np.bincount(self.gram, train, len(grams)).astype(np.int64)
        last = self.columns[0]
        bucket = (mixed(self.names.astype(np.uint64)) % np.uint64(self.buckets)).astype(np.int64)[last]
        # Nothing has been counted after unknown words, so that any bucket can answer for them.
        split = np.where(self.names == UNKNOWN, self.buckets, 1 + self.counts * self.buckets // max(1, self.size))[last]
        wide = np.flatnonzero(split > 1)
        spread = joined([self.names[c[wide]].astype(np.uint64) for c in self.columns]) % split[wide].astype(np.uint64)
        bucket[wide] = (bucket[wide] + spread.astype(np.int64)) % self.buckets
        self.sent = np.argsort(bucket.astype(np.min_scalar_type(self.buckets)), kind="stable")
        self.cut = np.concatenate([[0], np.cumsum(np.bincount(bucket, minlength=self.buckets))])

    def ask(self) -> pa.Table:
        rows = []
        for b, (i, j) in enumerate(zip(self.cut[:-1], self.cut[1:])):
            if i < j:
                x = self.sent[i:j]
                found, place = _distinct(np.concatenate([c[x] for c in self.columns]))
                rows.append((b, self.part, pack_sorted(self.names[found].astype(np.uint64)), pack(self.counts[found]), pack_sorted(place[: j - i].astype(np.uint64)),
                             pack(place[j - i :]), pack(self.times[x]), self.statistics.tobytes()))
        return _table(rows, _GRAMS)

    def chances(self, answers: list[dict]) -> np.ndarray:
        """The logarithm of every token's probability."""
        if not answers:
            kept, divisor, left = _single(self.statistics)
            return np.log10(_single_chances(self.counts, kept, divisor, left))[self.words]
        found = np.empty(len(self.sent))
        found[self.sent] = np.concatenate([unpack(a["values"]).view(np.float64)[unpack(a["places"]).astype(np.int64)] for a in answers])
        return found[self.gram]


def _single(statistics: np.ndarray) -> tuple[np.ndarray, float, float]:
    """Discounts of single words, what their discounted counts are divided by, and what is left for the unknown word."""
    kept, few = kept_of(statistics[2:]), statistics[2 : DISCOUNTED + 2]
    lost = ((1 - kept[1:-1]) * np.arange(1, DISCOUNTED + 1) * few).sum()
    divisor, left = shares(statistics[0], lost)
    return kept, float(divisor), float(left) if statistics[0] else 1.0


def _single_chances(counts: np.ndarray, kept: np.ndarray, divisor: float, left: float) -> np.ndarray:
    return np.where(counts > 0, kept[_capped(counts)] * counts / divisor, left)


class _Shared:
    """Sums over all buckets, by key."""

    def __init__(self, answers: list[dict], width: int):
        answers = sorted(answers, key=lambda a: a["owner"])
        self.keys = np.concatenate([np.zeros(0, np.uint64), *(unpack_sorted(a["keys"]) for a in answers)])
        self.values = np.concatenate([np.zeros((0, width), np.int64), *(unpack(a["values"]).astype(np.int64).reshape(width, -1).T for a in answers)])

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.values[np.searchsorted(self.keys, keys)]


def _share(keys: np.ndarray, values: np.ndarray, bucket: int, buckets: int, step: int) -> pa.Table:
    """One bucket's part of sums that several buckets make together, for the owners of the keys."""
    order = np.argsort(keys)
    keys, values = keys[order], values[order]
    at = cuts(keys, buckets)
    return _table([(o, bucket, step, pack_sorted(keys[i:j]), pack(values[i:j].T.ravel())) for o, (i, j) in enumerate(zip(at[:-1], at[1:])) if i < j], _SHARED)


def _add(table: pa.Table) -> pa.Table:
    """Adds up one owner's keys; the last value of each key goes to the first bucket that has it, and to no other."""
    asked = sorted(table.to_pylist(), key=lambda a: a["bucket"])
    keys = [unpack_sorted(a["keys"]) for a in asked]
    values = np.concatenate([unpack(a["values"]).astype(np.int64).reshape(-1, len(k)).T for a, k in zip(asked, keys)])
    distinct, place = _distinct(np.concatenate(keys))
    sums = np.stack([np.bincount(place, v, len(distinct)).astype(np.int64) for v in values.T], axis=1)[place]
    first = np.full(len(distinct), len(place))
    np.minimum.at(first, place, np.arange(len(place)))
    sums[:, -1] = first[place] == np.arange(len(place))
    rows, i = [], 0
    for a, k in zip(asked, keys):
        rows.append((a["owner"], a["bucket"], a["step"], a["keys"], pack(sums[i : i + len(k)].T.ravel())))
        i += len(k)
    return _table(rows, _SHARED)


#: Of a history: all occurrences, words seen 1 to 5 times after it, and the same of these words after the next shorter history.
_FACTS = 2 * DISCOUNTED + 2


class _Bucket:
    """All n-grams whose histories end in the words of one bucket, from all parts."""

    def __init__(self, table: pa.Table, order: int, buckets: int):
        self.asked = sorted(table.to_pylist(), key=lambda a: a["part"])
        self.order, self.buckets, self.bucket = order, buckets, self.asked[0]["bucket"]
        self.statistics = np.frombuffer(self.asked[0]["statistics"], np.int64)
        names = [unpack_sorted(a["names"]) for a in self.asked]
        self.names, self.place = _distinct(np.concatenate(names))
        self.starts = np.cumsum([0, *map(len, names)])
        self.counts = np.zeros(len(self.names), np.int64)
        self.counts[self.place] = np.concatenate([unpack(a["counts"]) for a in self.asked]).astype(np.int64)
        #: Words whose n-grams are spread over several buckets.
        self.wide = self.counts * buckets >= max(1, self.statistics[0])

    def read(self) -> None:
        columns: list[list[np.ndarray]] = [[] for _ in range(self.order)]
        for a, start in zip(self.asked, self.starts):
            last = unpack_sorted(a["last"])
            for column, x in zip(columns, [last, *unpack(a["others"]).reshape(self.order - 1, -1)]):
                column.append(self.place[start + x.astype(np.int64)])
        self.columns = [np.concatenate(c) for c in columns]
        times = [unpack(a["times"]) for a in self.asked]
        self.sizes, self.times = [len(t) for t in times], np.concatenate(times).astype(np.int64)
        self.spread = self.wide[self.columns[0]]

    def keys(self, columns: list[np.ndarray], at: np.ndarray) -> np.ndarray:
        return joined([self.names[c[at]] for c in columns])

    def levels(self, shared: _Shared | None) -> Iterator[tuple]:
        """For each length from 2 on: every n-gram's history and number, and of the distinct ones a sample, the count and whether it is counted here.

        Without ``shared``, counts are those of this bucket alone.
        """
        size, word = len(self.names), self.columns[-1]
        history, histories = self.columns[0], size
        for n in range(2, self.order + 1):
            if n > 2:
                history, histories = _numbered(history.astype(np.int64) * size + self.columns[n - 2])
            gram, grams = _numbered(history.astype(np.int64) * size + word)
            one = np.empty(grams, np.int64)
            one[gram] = np.arange(len(gram))
            count, here = np.bincount(gram, self.times, grams).astype(np.int64), np.ones(grams, bool)
            if shared and n < self.order:
                wide = np.flatnonzero(self.spread[one])
                count[wide], here[wide] = shared.of(self.keys([*self.columns[: n - 1], word], one[wide])).T
            yield n, history, histories, gram, one, count, here

    def share_counts(self) -> pa.Table:
        """Counts of shorter n-grams that other buckets may have too."""
        if self.order < 3 or not self.wide.any():
            return _table([], _SHARED)
        self.read()
        keys, counts = [], []
        for n, _, _, _, one, count, _ in self.levels(None):
            if n < self.order:
                wide = np.flatnonzero(self.spread[one])
                keys.append(self.keys([*self.columns[: n - 1], self.columns[-1]], one[wide]))
                counts.append(count[wide])
        counts = np.concatenate(counts)
        return _share(np.concatenate(keys), np.stack([counts, np.zeros_like(counts)], axis=1), self.bucket, self.buckets, 1)

    def share_facts(self, shared: _Shared) -> pa.Table:
        """How many n-grams of each length occur once, twice and so on, and what histories have in this bucket that others may have too."""
        self.read()
        keys, facts, below = [], [], self.counts[self.columns[-1]]
        for n, history, histories, gram, one, count, here in self.levels(shared):
            keys.append(np.array([n], np.uint64))
            facts.append(np.pad(_kinds(count[here]), (0, _FACTS + 1 - DISCOUNTED - 1))[None])
            wide = one[self.spread[one]]
            if len(wide):
                c, lower = (count * here)[gram[wide]], below[wide]
                of, found = _numbered(history[wide])
                sample = np.empty(found, np.int64)
                sample[of] = wide
                more = np.where((c > 0) & (lower > DISCOUNTED), lower, 0)
                sums = [np.bincount(of, c, found), *(np.bincount(of[c == r], minlength=found) for r in range(1, DISCOUNTED + 1)),
                        *(np.bincount(of[(c > 0) & (lower == r)], minlength=found) for r in range(1, DISCOUNTED + 1)), np.bincount(of, more, found), np.zeros(found)]
                keys.append(self.keys(self.columns[: n - 1], sample))
                facts.append(np.stack(sums, axis=1).astype(np.int64))
            below = count[gram]
        return _share(np.concatenate(keys), np.concatenate(facts), self.bucket, self.buckets, 2)

    def answer(self, shared: _Shared, facts: _Shared) -> pa.Table:
        """The logarithm of every n-gram's probability, for the parts that have it."""
        self.read()
        kept, divisor, left = _single(self.statistics)
        below = self.counts[self.columns[-1]]
        chance, base = _single_chances(below, kept, divisor, left), np.full(len(below), divisor)
        steps = np.arange(1, DISCOUNTED + 1)
        for n, history, histories, gram, one, count, _ in self.levels(shared):
            lower, kept = kept, kept_of(facts.of(np.array([n], np.uint64))[0, : DISCOUNTED + 1])
            of, under = history[one], below[one]
            total = np.bincount(of, count, histories)
            lost = np.bincount(of, (1 - kept[_capped(count)]) * count, histories)
            seen = np.bincount(of, np.where(count > 0, lower[_capped(under)] * under, 0), histories)
            sample = np.zeros(histories, np.int64)
            sample[history] = np.arange(len(history))
            wide = np.unique(history[self.spread])
            if len(wide):
                told = facts.of(self.keys(self.columns[: n - 1], sample[wide]))
                total[wide], lost[wide] = told[:, 0], told[:, 1 : DISCOUNTED + 1] @ ((1 - kept[1:-1]) * steps)
                seen[wide] = told[:, DISCOUNTED + 1 : _FACTS - 1] @ (lower[1:-1] * steps) + told[:, _FACTS - 1]
            divisor, left = shares(total, lost)
            back = left / np.maximum(1 - seen / base[sample], 1e-300)
            below = count[gram]
            here = np.where(below > 0, kept[_capped(below)] * below / divisor[history], back[history] * chance)
            chance, base = np.where(total[history] == 0, chance, here), divisor[history]
        rows, i = [], 0
        chance = np.log10(chance)
        for a, size in zip(self.asked, self.sizes):
            values, places = _distinct(chance[i : i + size])
            i += size
            rows.append((a["part"], 1, self.bucket, pack(places), pack(values.view(np.uint64)), b""))
        return _table(rows, _ANSWER)


def score_texts(docs: DataFrame, train: str, key: str = "doc_id", text: str = "text", order: int = 2) -> DataFrame:
    """Scores every text with a model of ``order`` words learned from the rows whose column ``train`` is true.

    Returns ``id``, ``train``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training texts have), ``train_tokens``,
    ``base_score`` (each token by itself, counts plus one) and ``score`` (this model), both as log10 of the probability.  Null and
    empty texts are an end alone; a null ``train`` counts as false; repeated rows are counted and scored each.  With no
    training text, everything is the unknown word, whose probability is 1.

    The texts' total size, read first in a small job, sets the number of buckets.  Texts are cut into blocks as they are read, so
    ``docs`` must give the same rows in the same order when Spark reads it again after a failure, as a stored table does.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    part_bytes = PART_BYTES
    buckets = 1 + size // part_bytes
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"), F.spark_partition_id().alias("task"))
    kind = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = 0
        for batch in batches:
            reach = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
            pieces = 1 + int(reach[-1]) // part_bytes if len(reach) else 0
            edges = np.unique([0, *np.searchsorted(reach, np.arange(1, pieces) * (reach[-1] / pieces)), len(reach)]) if pieces else []
            for i, j in zip(edges[:-1], edges[1:]):
                yield _block((batch.column("task")[0].as_py() << 32) + blocks, batch.slice(i, j - i))
                blocks += 1

    def known(block: pa.Table, answers: pa.Table) -> tuple[_Part, list[dict]]:
        told = sorted(answers.to_pylist(), key=lambda a: (a["step"], a["bucket"]))
        return _Part(block, [a for a in told if a["step"] == 0], buckets, order), [a for a in told if a["step"] == 1]

    def shared(table: pa.Table) -> tuple[_Shared, _Shared]:
        told = table.to_pylist()
        return _Shared([a for a in told if a["step"] == 1], 2), _Shared([a for a in told if a["step"] == 2], _FACTS + 1)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        part, told = known(block, answers)
        counts = part.counts[part.words]
        base = np.log10((counts + 1) / (part.size + int(part.statistics[1]) + 1))
        sums = [np.add.reduceat(x, part.starts) for x in (counts > 0, base, part.chances(told))]
        return pa.table({
            "id": block.column("ids").combine_chunks().flatten(), "train": block.column("train").combine_chunks().flatten(),
            "n_tokens": np.diff(part.starts, append=len(counts)), "n_known": sums[0].astype(np.int64),
            "train_tokens": np.full(len(part.starts), part.size), "base_score": sums[1], "score": sums[2]})

    # Blocks and answers are shuffled once, to where later steps read them again.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = rows.mapInArrow(encode, f"part long, ids array<{kind}>, train array<boolean>, lengths binary, names binary, words binary").repartition(tasks, "part")
    asked = blocks.groupBy("part").applyInArrow(lambda block: _ask_words(block, buckets), _WORDS)
    answers = [asked.groupBy("bucket").applyInArrow(lambda table: _count_words(table, buckets), _ANSWER).repartition(tasks, "part")]
    if order > 1:
        grams = blocks.groupBy("part").cogroup(answers[0].groupBy("part")).applyInArrow(lambda block, told: known(block, told)[0].ask(), _GRAMS)
        grams = grams.repartition(tasks, "bucket")
        owned = grams.groupBy("bucket").applyInArrow(lambda table: _Bucket(table, order, buckets).share_counts(), _SHARED)
        counts = owned.groupBy("owner").applyInArrow(_add, _SHARED).repartition(tasks, "bucket")
        owned = grams.groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(
            lambda table, told: _Bucket(table, order, buckets).share_facts(shared(told)[0]), _SHARED)
        facts = owned.groupBy("owner").applyInArrow(_add, _SHARED).repartition(tasks, "bucket")
        found = grams.groupBy("bucket").cogroup(counts.union(facts).groupBy("bucket")).applyInArrow(
            lambda table, told: _Bucket(table, order, buckets).answer(*shared(told)), _ANSWER)
        answers.append(found.repartition(tasks, "part"))
    schema = f"id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("part").cogroup(reduce(DataFrame.union, answers).groupBy("part")).applyInArrow(score, schema)
