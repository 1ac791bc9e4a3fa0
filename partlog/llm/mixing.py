"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

The corpus is cut into successive stretches, each with its part of every source by the weights.  A source's
weight gives each of its documents a release time and a deadline, and the schedule of a stretch takes, at each step, the
released document with the earliest deadline.  Each source then stays within a few documents of its exact share, however large the corpus is.
When a source runs out, the others share its part by their weights, so every document is placed and none is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlog.llm.ranks import number_rows, same

#: Documents of a stretch, about, and ranks that are listed together.
STRETCH = 512
LISTED = 4096


def natural_weights(docs: DataFrame, source: str = "source", exponent: float = 0.5) -> DataFrame:
    """``source``, ``weight``: rows to the power ``exponent``, which tempers sources that dominate the corpus."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(exponent)).alias("weight"))


def schedule(docs: DataFrame, weights: DataFrame, source: str = "source", stretch: int = STRETCH) -> DataFrame:
    """``source``, ``rank`` (0, 1, 2, ... in the source), ``block`` (its stretch) and ``position``: one row for each document.

    Only one stretch is scheduled at a time, so no row or task grows with the corpus.  Sources are few next to documents.
    A source without a positive weight gets its share of rows.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = docs.groupBy(F.col(source).alias("source")).agg(F.count(F.lit(1)).alias("rows"))
    given = weights.groupBy("source").agg(F.max("weight").cast("double").alias("weight"))
    given = given.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    known = counts.join(given, same(counts, given, ["source"]), "left").select(counts["source"], "rows", "weight")
    whole = known.agg(F.sort_array(F.collect_list(F.struct("source", "rows", "weight"))).alias("all"))
    whole = whole.select("all", F.expr("aggregate(all, 0L, (a, x) -> a + x.rows)").alias("total"), F.expr("aggregate(all, 0D, (a, x) -> a + coalesce(x.weight, 0D))").alias("weights"))
    shares = whole.select(F.expr("transform(all, x -> named_struct('source', x.source, 'rows', x.rows, 'w', coalesce(x.weight / weights, x.rows / total)))").alias("shares"))
    listed = shares.select("shares", F.explode("shares").alias("s")).select("shares", "s.*")
    listed = listed.withColumn("from", F.explode(F.expr(f"sequence(0L, rows - 1, {LISTED}L)"))).repartition(parts)
    ranks = listed.withColumn("rank", F.explode(F.expr(f"sequence(from, least(rows, from + {LISTED}) - 1)")))
    # Documents taken in all when each source has had its weight for a time u, or has run out: the exact shares to follow.
    taken = "aggregate(shares, 0D, (a, x) -> a + least(x.w * (({u}) / w), cast(x.rows AS double)))"
    timed = ranks.select(
        "source", "rank", F.floor(F.expr(taken.format(u="rank + 0.5D")) / stretch).alias("block"),
        F.floor(F.expr(taken.format(u="rank")) + 1e-6).alias("release"), F.ceil(F.expr(taken.format(u="rank + 1")) - 1e-6).alias("deadline"))
    due = F.sort_array(F.collect_list(F.struct("rank", "release", "deadline")))
    pieces = timed.groupBy("source", "block").agg(due.alias("due"), F.count(F.lit(1)).alias("n"))
    stretches = pieces.repartition(parts, "block").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("source", "n", "due"))).alias("sources"), F.sum("n").alias("total"))
    turns = stretches.withColumn("start", F.col("block") * stretch).withColumn("turns", F.expr("""
        aggregate(
            sequence(0L, total - 1),
            named_struct('next', transform(sources, x -> 0), 'turns', cast(array() AS array<struct<i: int, j: int>>)),
            (state, now) -> transform(
                array(array_min(transform(sources, (s, i) -> IF(state.next[i] < s.n, named_struct(
                    'early', s.due[state.next[i]].release > now + start, 'deadline', s.due[state.next[i]].deadline, 'i', i), NULL))).i),
                i -> named_struct(
                    'next', transform(state.next, (n, k) -> IF(k = i, n + 1, n)),
                    'turns', array_append(state.turns, named_struct('i', i, 'j', state.next[i]))))[0]).turns"""))
    starts = pieces.groupBy(F.col("block").alias("__block")).agg(F.sum("n").alias("n")).select("__block", F.expr("sum(n) OVER (ORDER BY __block) - n").alias("start"))
    placed = turns.select("block", "sources", F.posexplode("turns").alias("place", "turn")).select(
        F.expr("sources[turn.i].source").alias("source"), F.expr("sources[turn.i].due[turn.j].rank").alias("rank"), "block", "place")
    return placed.join(starts, F.col("block") == F.col("__block")).select("source", "rank", "block", (F.col("start") + F.col("place")).alias("position"))


def mix(docs: DataFrame, schedule: DataFrame, source: str = "source", key: str = "doc_id", block: str = "block", position: str = "position") -> DataFrame:
    """Adds ``block`` and ``position`` (0, 1, 2, ... over the whole mixture); columns of these names are replaced.

    A source's documents are taken in a shuffled order that their keys decide.  A null source is a source of its own.
    ``schedule`` must have been made from the same rows.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    spread = docs.withColumn("__bucket", F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int"))
    ranked = number_rows(spread, source, "__bucket", [F.xxhash64(key, F.lit(1)), F.col(key)], "__rank")
    plan = schedule.select(F.col("source").alias("__source"), F.col("rank").alias("__place"), F.col("block").alias("__block"), F.col("position").alias("__position"))
    hit = ranked[source].eqNullSafe(plan["__source"]) & (ranked["__rank"] == plan["__place"])
    kept = [ranked[c] for c in docs.columns if c not in (block, position)]
    return ranked.join(plan, hit).select(*kept, plan["__block"].alias(block), plan["__position"].alias(position))
