"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``id``, ``component`` (the smallest id that links lead to) for every id in ``links`` (columns ``a``, ``b``).

    In each round a row takes the smallest label among its own and its neighbours', and then its label's own label, so
    even long chains close in few rounds.  Rounds pass through ``store``, which writes a table and reads it back.
    """
    ends = store(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = store(ends.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("a")).alias("label")))
    while True:
        around = ends.join(labels, ends["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("low"))
        lower = labels.join(around, labels["id"] == around["a"]).select("id", "label", F.least("label", "low").alias("next"))
        step = labels.select(F.col("id").alias("via"), F.col("label").alias("beyond"))
        moved = lower.join(step, lower["next"] == step["via"]).select("id", F.col("label").alias("was"), F.least("next", "beyond").alias("label"))
        labels = store(moved)
        if labels.where("was <> label").isEmpty():
            return labels.select("id", F.col("label").alias("component"))
