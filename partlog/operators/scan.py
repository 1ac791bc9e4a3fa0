"""Ordered scans within a partition of the log, split so no partition lands in one task.

Questions like "the previous offset" or "the latest time among lower offsets"
are window functions over a whole topic partition.  A hot partition can hold a
large share of the log, and a plain ``Window.partitionBy(topic, partition)``
would sort all of it in one task.  Here offsets are cut into fixed-size
buckets: the window runs per (topic, partition, bucket), and one summary row
per bucket carries what earlier buckets contribute.  The summaries are tiny
(one row per ``bucket_size`` offsets) and the join back reuses the windowed
side's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1 << 20


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: str,
    value: str | None = None,
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``prev_order`` (largest ``order`` below each row's) and, with ``value``, ``prior_max``.

    ``prior_max`` is the largest ``value`` over rows of the same ``keys`` with a
    smaller ``order`` (null when there are none, nulls ignored).  ``order`` must
    be a non-negative integer column, unique within ``keys``.
    """
    b = F.floor(F.col(order) / F.lit(bucket_size)).cast("long")
    rows = df.withColumn("_bucket", b)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(order)
    rows = rows.withColumn("_prev_in", F.lag(order).over(inner))
    if value is not None:
        rows = rows.withColumn("_max_in", F.max(value).over(inner.rowsBetween(Window.unboundedPreceding, -1)))

    aggs = [F.max(order).alias("_bucket_last")]
    if value is not None:
        aggs.append(F.max(value).alias("_bucket_max"))
    summary = rows.groupBy(*keys, "_bucket").agg(*aggs)
    across = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.withColumn(
        "_prev_bucket_last", F.max("_bucket_last").over(across.rowsBetween(Window.unboundedPreceding, -1))
    )
    cols = [*keys, "_bucket", "_prev_bucket_last"]
    if value is not None:
        summary = summary.withColumn(
            "_prior_bucket_max", F.max("_bucket_max").over(across.rowsBetween(Window.unboundedPreceding, -1))
        )
        cols.append("_prior_bucket_max")
    joined = rows.join(summary.select(*cols), [*keys, "_bucket"], "left")
    out = joined.withColumn("prev_order", F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last")))
    drop = ["_bucket", "_prev_in", "_prev_bucket_last"]
    if value is not None:
        out = out.withColumn("prior_max", F.greatest(F.col("_max_in"), F.col("_prior_bucket_max")))
        drop += ["_max_in", "_prior_bucket_max"]
    return out.drop(*drop)


def previous_row(df: DataFrame, keys: list[str], order: list[str], bucket: Column, values: list[str]) -> DataFrame:
    """Add ``prev_<v>`` for each of ``values``: that column's value on the previous row of the same ``keys``.

    Rows are ordered by ``order`` (a total order within ``keys``); ``bucket`` is
    a non-decreasing function of that order (say, the hour of a timestamp).
    Windows run per (keys, bucket); the last row of each bucket is carried to
    the next non-empty bucket through a one-row-per-bucket summary.
    """
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    rows = rows.withColumn("_is_first", F.row_number().over(inner) == 1)
    for v in values:
        rows = rows.withColumn(f"_prev_in_{v}", F.lag(v).over(inner))
    last = rows.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order])).alias("_last")
    )
    across = Window.partitionBy(*keys).orderBy("_bucket")
    last = last.withColumn("_prev_last", F.lag("_last").over(across)).select(*keys, "_bucket", "_prev_last")
    joined = rows.join(last, [*keys, "_bucket"], "left")
    for v in values:
        joined = joined.withColumn(
            f"prev_{v}", F.when(F.col("_is_first"), F.col("_prev_last")[v]).otherwise(F.col(f"_prev_in_{v}"))
        )
    return joined.drop("_bucket", "_is_first", "_prev_last", *[f"_prev_in_{v}" for v in values])


def running_max(df: DataFrame, keys: list[str], order: list[str], bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` over rows of the same ``keys`` up to and including this one.

    Same bucketing as :func:`previous_row`: a window per (keys, bucket) plus the
    maximum of all earlier buckets from a one-row-per-bucket summary.
    """
    rows = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_max_in", F.max(value).over(inner))
    summary = rows.groupBy(*keys, "_bucket").agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_before", F.max("_bucket_max").over(across)).select(*keys, "_bucket", "_before")
    joined = rows.join(summary, [*keys, "_bucket"], "left")
    return joined.withColumn(name, F.greatest(F.col("_max_in"), F.col("_before"))).drop("_bucket", "_max_in", "_before")


def next_at_or_after(
    points: DataFrame, rows: DataFrame, keys: list[str], order: str, value: str, name: str, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Each distinct point (``keys``, ``order``) with ``name``: ``value`` of the row of the same keys with the smallest ``order`` at or above it.

    Null where there is none.  Both sides are sorted together from high to low, per bucket of ``order``; a summary with one row
    per bucket tells a bucket which row follows it.  ``rows`` must be unique in (``keys``, ``order``).
    """
    found = F.struct(F.lit(True).alias("is_row"), F.col(value).alias("v"))
    asked = points.select(*keys, order).distinct().withColumn("_row", F.lit(None).cast(rows.select(found.alias("r")).schema["r"].dataType))
    both = asked.unionByName(rows.select(*keys, order, found.alias("_row")))
    both = both.withColumn("_bucket", F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))
    down = Window.partitionBy(*keys, "_bucket").orderBy(F.desc(order), F.desc_nulls_last("_row.is_row"))
    inside = both.withColumn("_next", F.last("_row", ignorenulls=True).over(down.rowsBetween(Window.unboundedPreceding, 0)))
    lowest = both.groupBy(*keys, "_bucket").agg(F.min_by("_row", F.when(F.col("_row").isNotNull(), F.col(order))).alias("_lowest"))
    above = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    after = lowest.select(*keys, "_bucket", F.last("_lowest", ignorenulls=True).over(above).alias("_after"))
    joined = inside.where(F.col("_row").isNull()).join(after, [*keys, "_bucket"])
    return joined.select(*keys, order, F.coalesce("_next", "_after")["v"].alias(name))
