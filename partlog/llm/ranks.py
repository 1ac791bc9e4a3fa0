"""Gapless row numbers for groups of any size."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Null-safe equality of the named columns, so that rows with null keys meet too."""
    return reduce(Column.__and__, (left[n].eqNullSafe(right[n]) for n in names))


def number_rows(rows: DataFrame, group: str, bucket: str, order: list[Column], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each ``group``, by ``bucket`` and then by ``order``.

    Only the rows of one (group, bucket) are sorted together.  Buckets are counted first, and each starts
    where the one before it ends, so a group that holds most rows is still spread over all its buckets.
    """
    sizes = rows.groupBy(group, bucket).agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, bucket, F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    inner = F.row_number().over(Window.partitionBy(group, bucket).orderBy(*order)) - 1
    numbered = rows.withColumn("__inner", inner)
    joined = numbered.join(starts, same(numbered, starts, [group, bucket]))
    return joined.select(*(numbered[c] for c in rows.columns if c != name), (F.col("__start") + F.col("__inner")).alias(name))
