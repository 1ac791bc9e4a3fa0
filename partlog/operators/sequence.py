"""Global positions in a total order, computed without funnelling rows through one task.

Routing new records round-robin needs each row's rank in a global order (and
request-level prefix sums of message counts).  A ``row_number()`` over an
unpartitioned window would sort everything in a single task.  Instead the rows
are range-partitioned and sorted, made stable with a reliable checkpoint, and
each row's rank is its partition's starting offset (a prefix sum over one row
per partition) plus its running position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlog.sources.workdir import shared_dir


def prefix_sum(df: DataFrame, order: list[str], weight: Column | None = None, name: str = "start") -> DataFrame:
    """Add ``name``: the sum of ``weight`` (default 1) over all rows strictly before each row in ``order``.

    ``order`` must be unique per row.  With the default weight this is the
    row's 0-based rank.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = spark.sparkContext.defaultParallelism
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(parts, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(inside), F.lit(0).cast("long")))
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_total"))
    # One row per partition: a bounded table, so the unpartitioned window and the broadcast are cheap.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0).cast("long")))
    return (
        local.join(F.broadcast(starts.select("_pid", "_base")), "_pid")
        .withColumn(name, F.col("_base") + F.col("_local"))
        .drop("_pid", "_w", "_local", "_base")
    )
