"""Set-similarity join of documents with adaptive multi-match prefixes.

A document is the set of its word shingles, and two documents link when their Jaccard similarity reaches a threshold.
Shingles are ordered from rare to frequent.  Two sets that overlap enough must share a shingle among the first few of each,
their prefixes, and must share at least m when both prefixes are m - 1 longer.  Each document picks the m for which its
prefix is expected to cost least: one with rare shingles keeps a short prefix, and one whose prefix is full of frequent
shingles takes a longer one and asks for more matches before sets are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlog.llm.components import connected
from partlog.llm.tally import cuts, pack, pack_sorted, part, parts_of, unpack, unpack_sorted
from partlog.llm.words import SPACED, hashed_words, joined, runs

SHINGLE, PERCENT = 5, 80
#: Most matches a document may ask for, and how many entries of a shingle's list cost as much as one comparison of sets.
MOST_MATCHES, COMPARISON = 24, 16


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles in rising order, and their n + 1 offsets.

    A text with fewer words has one shingle of all of them, and one without words has none.
    """
    words, ends = hashed_words(texts, SPACED)
    count = np.diff(ends)
    each = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    start = np.concatenate([[0], np.cumsum(each)])
    long = np.repeat(count >= size, each)
    hashes = np.empty(start[-1], np.uint64)
    hashes[long] = runs(words, size)[(np.repeat(ends[:-1] - start[:-1], each) + np.arange(start[-1]))[long]]
    for m in range(1, size):
        some = np.flatnonzero(count == m)
        hashes[start[some]] = joined([words[ends[some] + j] for j in range(m)])
    for a, b in zip(start[:-1], start[1:]):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[start[:-1][each > 0]] = True
    return hashes[fresh], np.concatenate([[0], np.cumsum(fresh)])[start]


def choose_prefix(frequency: np.ndarray, percent: int = PERCENT) -> tuple[int, int]:
    """(matches to ask for, length of the prefix) for a set whose shingles, from rare to frequent, are in so many documents.

    A length of 0 says that no other document can be similar enough: too many shingles are nowhere else.
    """
    n = len(frequency)
    least = -(-percent * n // 100)
    if n == 0 or frequency[n - least] == 1:
        return 1, 0
    matches = np.arange(1, min(MOST_MATCHES, least) + 1)
    others = np.cumsum(frequency - 1)[n - least + matches - 1]
    best = int(np.argmin(others * (1 + COMPARISON / matches)))
    return best + 1, n - least + best + 1


def prefixes(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n`` (shingles) of every document; for those that may have a partner also ``same`` (a digest of the set),
    ``matches``, ``common`` (how
    widespread its shingles are), ``prefix`` (its first shingles, but for those in no other document) and ``shingles``."""
    parts = parts_of(docs)
    dealt = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), part(key, parts).alias("part"))

    def ask(table: pa.Table) -> pa.Table:
        keys, times = np.unique(shingle_sets(table.column("text"), size)[0], return_counts=True)
        at = cuts(keys, parts)
        rows = [(b, pack_sorted(keys[i:j]), pack(times[i:j])) for b, (i, j) in enumerate(zip(at[:-1], at[1:])) if j > i]
        return pa.table({
            "bucket": pa.array([r[0] for r in rows], pa.int32()), "part": pa.array([table.column("part")[0].as_py()] * len(rows), pa.int32()),
            "keys": pa.array([r[1] for r in rows], pa.binary()), "times": pa.array([r[2] for r in rows], pa.binary())})

    def add_up(table: pa.Table) -> pa.Table:
        sent = [unpack_sorted(k) for k in table.column("keys").to_pylist()]
        keys, place = np.unique(np.concatenate(sent), return_inverse=True)
        times = np.concatenate([unpack(t) for t in table.column("times").to_pylist()])
        total = np.bincount(place, times).astype(np.uint64)[place]
        answers = np.split(total, np.cumsum([len(s) for s in sent])[:-1])
        return pa.table({"part": table.column("part"), "bucket": table.column("bucket"), "total": pa.array([pack(a) for a in answers], pa.binary())})

    def choose(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets, ends = shingle_sets(table.column("text"), size)
        keys, place = np.unique(sets, return_inverse=True)
        total = np.concatenate([np.zeros(0, np.uint64), *(unpack(t) for t in answers.sort_by("bucket").column("total").to_pylist())]).astype(np.int64)
        frequency = total[place] if len(keys) else total
        out = []
        for doc, a, b in zip(table.column("id").to_pylist(), ends[:-1], ends[1:]):
            order = np.argsort(frequency[a:b], kind="stable")
            often = frequency[a:b][order]
            matches, length = choose_prefix(often, percent)
            if not length or doc is None:
                out.append((doc, b - a, None, None, None, None, None))
            else:
                data = sets[a:b].tobytes()
                out.append((doc, b - a, blake2b(data, digest_size=16).digest(), matches, float(often.mean()), sets[a:b][order][:length][often[:length] > 1].view(np.int64), data))
        kinds = {"id": table.schema.field("id").type, "n": pa.int64(), "same": pa.binary(), "matches": pa.int32(), "common": pa.float64(), "prefix": pa.list_(pa.int64()), "shingles": pa.binary()}
        return pa.table({name: pa.array([r[i] for r in out], kind) for i, (name, kind) in enumerate(kinds.items())})

    asked = dealt.groupBy("part").applyInArrow(ask, "bucket int, part int, keys binary, times binary")
    answers = asked.groupBy("bucket").applyInArrow(add_up, "part int, bucket int, total binary")
    kind = dealt.schema["id"].dataType.simpleString()
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(
        choose, f"id {kind}, n long, same binary, matches int, common double, prefix array<bigint>, shingles binary")


def _numbers(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, np.uint64), *rows]), np.repeat(np.arange(len(rows)), [len(r) for r in rows])


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    (a, row), (b, column) = _numbers(left), _numbers(right)
    shared = np.intersect1d(a, b)
    out = np.zeros((len(left), len(right)), np.float32)
    for i in range(0, len(shared), 4096):
        some = shared[i : i + 4096]
        sides = []
        for keys, owner, count in ((a, row, len(left)), (b, column, len(right))):
            at = np.minimum(np.searchsorted(some, keys), len(some) - 1)
            hit = some[at] == keys
            side = np.zeros((count, len(some)), np.float32)
            side[owner[hit], at[hit]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out.astype(np.int64)


def similar(shared: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (left + right - shared)


def find_links(sets: DataFrame, store: Callable[[DataFrame], DataFrame], percent: int = PERCENT, block: int = 512) -> DataFrame:
    """``a``, ``b``: links that join up all documents that similar pairs join up.

    ``sets`` has one row per distinct set, as ``prefixes`` gives them.  Documents that share a prefix shingle meet at that
    shingle's hub, the one among them whose shingles are most common.  Most near copies are similar to their hub, and are
    then joined already.  Only those that are not are compared with the others of the same hub, block by block, and each
    pair of blocks returns no more links than it has documents, so a group of many near copies never becomes all its pairs.
    """
    entries = sets.select("id", "common", F.explode("prefix").alias("shingle"))
    hubs = entries.groupBy("shingle").agg(F.max(F.struct("common", "id")).alias("hub"), F.count(F.lit(1)).alias("size")).where("size > 1")
    met = store(entries.join(hubs, "shingle").select("id", F.col("hub.id").alias("hub")).distinct())
    kept = ["hub", "blocks", "block", "id", "matches", "prefix", "shingles"]
    hub_sets = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles"))
    sizes = met.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = met.join(sizes, "hub").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    members = dealt.join(sets, "id").join(hub_sets, "hub").select(*kept, "hub_shingles")
    kind = sets.schema["id"].dataType.simpleString()

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("shingles"), batch.column("hub_shingles"))
            found = []
            for one, other in pairs:
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (one, other))
                found.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y), percent)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(found, pa.bool_())], names=[*kept, "near"])

    judged = store(members.mapInArrow(near, f"hub {kind}, blocks long, block long, id {kind}, matches int, prefix array<bigint>, shingles binary, near boolean"))
    row = F.struct("id", "matches", "prefix", "shingles")
    # Blocks, not hubs, are what tasks get, so that a hub of very many documents is spread over many tasks.
    every_block = F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block")
    open_hubs = judged.groupBy("hub", "blocks").agg(F.bool_and("near").alias("done")).where("NOT done")
    spread = judged.join(open_hubs.select("hub", every_block), ["hub", "block"])
    others = spread.groupBy("hub", "block").agg(F.collect_list(row).alias("others"))
    far = spread.where("NOT near").groupBy("hub", "block", "blocks").agg(F.collect_list(row).alias("far")).select("hub", "far", every_block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(c)[i].values for c in ("far", "others")]
                ids = [s.field("id").to_pylist() for s in sides]
                ask = [s.field("matches").to_numpy() for s in sides]
                shared = overlaps(*([np.asarray(p.values).view(np.uint64) for p in s.field("prefix")] for s in sides))
                enough = shared >= np.minimum(ask[0][:, None], ask[1])
                rows, columns = np.flatnonzero(enough.any(axis=1)), np.flatnonzero(enough.any(axis=0))
                whole = [[np.frombuffer(s.field("shingles")[int(j)].as_buffer(), np.uint64) for j in some] for s, some in zip(sides, (rows, columns))]
                sizes = [np.array([len(w) for w in side], np.int64) for side in whole]
                linked = similar(overlaps(*whole), sizes[0][:, None], sizes[1], percent) if len(rows) else np.zeros((0, 0), bool)
                links = _spanning([ids[0][j] for j in rows], [ids[1][j] for j in columns], *np.nonzero(linked))
                kinds = [s.field("id").type for s in sides]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], kinds[k]) for k in (0, 1)], names=["a", "b"])

    more = far.join(others, ["hub", "block"]).select("far", "others").mapInArrow(compare, f"a {kind}, b {kind}")
    return judged.where("near").select(F.col("id").alias("a"), F.col("hub").alias("b")).union(more)


def _spanning(left: list, right: list, rows: np.ndarray, columns: np.ndarray) -> list[tuple]:
    """As few of the links as join up the same ids."""
    parent: dict = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for i, j in zip(rows.tolist(), columns.tolist()):
        a, b = top(left[i]), top(right[j])
        if a != b:
            parent[a] = b
            kept.append((left[i], right[j]))
    return kept


def similar_groups(docs: DataFrame, store: Callable[[DataFrame], DataFrame], key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles``, ``component``: the smallest id that links of similar documents lead to, for every row.

    Equal sets are one node, however many documents have them.  Texts without words link with nothing.  Rows that share an
    id are one document whose texts all link; a null id links with nothing and has a null component.
    """
    every = store(prefixes(docs, key, text, size, percent))
    some = every.where("same IS NOT NULL")
    first = some.groupBy("same").agg(F.min("id").alias("id"))
    sets = store(some.join(first, ["same", "id"]).dropDuplicates(["same"]))
    component = connected(find_links(sets, store, percent), store)
    nodes = sets.select("same", "id").join(component, "id", "left").select("same", F.coalesce("component", "id").alias("component"))
    alone = every.where("same IS NULL").select("id", F.col("n").alias("n_shingles"), F.col("id").alias("component"))
    return alone.union(some.join(nodes, "same").select("id", F.col("n").alias("n_shingles"), "component"))
