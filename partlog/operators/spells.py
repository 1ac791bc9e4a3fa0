"""Times at which a topic's messages were slow, by cumulative sums over all receipts in the order of reading.

A slow receipt adds 1 to a sum and any other takes 1 off, down to 0.  The sum equals the plain running total less its lowest value
so far, so it can be put together from hours that are summed apart, and no topic is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partlog.functions.timeutil import MICROS_PER_HOUR, micros
from partlog.operators.scan import running_max

ORDER = ["received_at", "partition", "offset"]
#: Latencies are counted by about a second first, and one by one only in the second that holds the middle.
COARSE = 1 << 20


def median_latency(receipts: DataFrame) -> DataFrame:
    """``topic``, ``usual``: the latency with rank ceil(n / 2), exactly."""
    second = F.floor(F.col("latency_us") / F.lit(COARSE)).cast("long")
    upto = Window.partitionBy("topic").orderBy("second")
    counts = receipts.groupBy("topic", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("upto", F.sum("n").over(upto)).withColumn("half", F.ceil(F.sum("n").over(Window.partitionBy("topic")) / 2))
    middle = counts.where((F.col("upto") >= F.col("half")) & (F.col("upto") - F.col("n") < F.col("half")))
    # One row for each topic.
    near = receipts.withColumn("second", second).join(F.broadcast(middle.withColumn("before", F.col("upto") - F.col("n")).drop("n", "upto")), ["topic", "second"])
    values = near.groupBy("topic", "latency_us", "before", "half").agg(F.count(F.lit(1)).alias("n"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("topic").orderBy("latency_us"))
    return values.withColumn("rank", rank).where(F.col("rank") >= F.col("half")).groupBy("topic").agg(F.min("latency_us").alias("usual"))


def slow_spells(receipts: DataFrame, factor: int = 10, least: int = 10, bucket_us: int = MICROS_PER_HOUR) -> DataFrame:
    """Spells in which a topic's latency was mostly above ``factor`` times its usual one.

    ``receipts`` are distinct, with their ``latency_us``.  A spell begins where the sum leaves 0 and ends where it is highest
    for the first time before it is 0 again; those that stay below ``least`` are left out.
    """
    bucket = F.floor(micros("received_at") / F.lit(bucket_us)).cast("long")
    slow = F.when(F.col("latency_us") > F.lit(factor) * F.col("usual"), 1).otherwise(-1)
    rows = receipts.select("topic", *ORDER, "latency_us").join(F.broadcast(median_latency(receipts)), "topic").withColumn("b", bucket).withColumn("step", slow.cast("long"))
    inside = Window.partitionBy("topic", "b").orderBy(*ORDER)
    summed = rows.withColumn("total", F.sum("step").over(inside)).withColumn("rank", F.row_number().over(inside))
    summed = summed.withColumn("low", F.min("total").over(inside))
    earlier = Window.partitionBy("topic").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    buckets = summed.groupBy("topic", "b").agg(F.sum("step").alias("sum"), F.min("total").alias("least"), F.count(F.lit(1)).alias("n"))
    buckets = buckets.withColumn("base", F.coalesce(F.sum("sum").over(earlier), none)).withColumn("rows_before", F.coalesce(F.sum("n").over(earlier), none))
    buckets = buckets.withColumn("floor", F.least(none, F.min(F.col("base") + F.col("least")).over(earlier)))
    level = F.col("base") + F.col("total") - F.least("floor", F.col("base") + F.col("low"))
    levels = summed.join(buckets.select("topic", "b", "base", "rows_before", "floor"), ["topic", "b"]).select(
        "topic", *ORDER, "latency_us", level.alias("level"), (F.col("rows_before") + F.col("rank")).alias("rank"))
    marked = running_max(levels.withColumn("_zero", F.when(F.col("level") == 0, F.col("rank"))), ["topic"], ORDER, bucket, "_zero", "after")
    raised = marked.where(F.col("level") > 0).withColumn("after", F.coalesce("after", none))
    peaks = raised.groupBy("topic", "after").agg(
        F.min("received_at").alias("slow_from"), F.max(F.struct("level", (-F.col("rank")).alias("rank"), "received_at")).alias("peak")
    ).where(F.col("peak.level") >= least)
    spells = peaks.select("topic", "after", "slow_from", F.col("peak.received_at").alias("slow_until"), F.col("peak.level").alias("peak"), (-F.col("peak.rank")).alias("last"))
    within = raised.join(spells, ["topic", "after"]).where(F.col("rank") <= F.col("last"))
    return within.groupBy("topic", "after", "slow_from", "slow_until", "peak").agg(F.count(F.lit(1)).alias("receipts"), F.max("latency_us").alias("max_latency_us")).select(
        "topic", "slow_from", "slow_until", "receipts", F.call_function("div", F.col("receipts") + F.col("peak"), F.lit(2)).alias("slow"), "max_latency_us")
