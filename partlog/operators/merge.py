"""Keyed merge (upsert) of a batch into a table, as DataFrame operations.

Matching rows are replaced by the incoming ones and new keys are added;
nothing is deleted.  Re-applying the same batch gives the same table, and
applying batches in any order gives the same table when they agree on shared
keys.  The anti-join shuffles only the key columns of the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def merge_by_key(target: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    kept = target.join(updates.select(*key).distinct(), key, "left_anti")
    return kept.unionByName(updates.select(*target.columns))
