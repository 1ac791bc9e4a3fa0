"""Small stored summaries that answer questions about any period after the records are gone.

Latencies are kept as quantile sketches and message ids as theta sketches.  Sketches of parts merge into one of the whole, so a
summary may be made of any part of the log, in any order, and periods are put together from stored hours or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlog.functions.timeutil import MICROS_PER_HOUR, micros, utc_date, utc_hour

#: Size of a quantile sketch: percentiles are off by less than 0.4% of the values in rank, in some 20 KB.
LATENCY_SKETCH = 800
#: Size of an id sketch as a power of 2: counts are off by about 0.4%, in at most 512 KB.
ID_SKETCH = 16
PERCENTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}


def latency_summaries(receipts: DataFrame) -> DataFrame:
    """Per topic, partition and hour of reading: the number of receipts and a sketch of their latencies."""
    return receipts.groupBy("topic", "partition", utc_hour("received_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("receipts"), F.kll_sketch_agg_bigint("latency_us", LATENCY_SKETCH).alias("sketch"))


def _ending_with(hourly: DataFrame, pieces: int, hours: int) -> DataFrame:
    """For every hour, what ends with it in ``pieces`` periods of ``hours`` hours each, given the sums of one such period by its last hour."""
    later = F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("_later")
    moved = hourly.select("topic", "receipts", "sketch", "hour", later)
    hour = F.timestamp_micros(micros("hour") + F.col("_later") * F.lit(hours * MICROS_PER_HOUR))
    return moved.groupBy("topic", hour.alias("hour")).agg(F.sum("receipts").alias("receipts"), F.kll_merge_agg_bigint("sketch", LATENCY_SKETCH).alias("sketch"))


def latency_periods(summaries: DataFrame) -> DataFrame:
    """Per topic and hour with receipts: number and percentiles of the day and of the week that end with this hour.

    A week is merged from seven days, so that each sketch is read a few dozen times, not once for every hour of a week.
    """
    hourly = _ending_with(summaries, 1, 1)
    day = _ending_with(hourly, 24, 1)
    week = _ending_with(day, 7, 24)
    both = day.withColumn("window_hours", F.lit(24)).unionByName(week.withColumn("window_hours", F.lit(168)))
    found = both.join(hourly.select("topic", "hour"), ["topic", "hour"], "left_semi")
    return found.select("topic", "hour", "window_hours", "receipts", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name) for name, q in PERCENTILES.items()])


def id_summaries(acknowledged: DataFrame, landed: DataFrame) -> DataFrame:
    """Per UTC day: sketches of the ids acknowledged (``id``, ``at``) and of those that landed in the topic."""
    both = acknowledged.select("id", "at", F.lit("acked").alias("kind")).unionByName(landed.select("id", "at", F.lit("landed").alias("kind")))
    return both.groupBy(utc_date("at").alias("day"), "kind").agg(F.theta_sketch_agg("id", ID_SKETCH).alias("sketch"))


def _size(sketch: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")


def loss_periods(summaries: DataFrame, windows: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Per day and window of days that ends with it: ids acknowledged, those of them that never landed, and ids landed but never acknowledged."""

    def merged(kind: str) -> Column:
        return F.theta_union_agg(F.when(F.col("kind") == kind, F.col("sketch")), ID_SKETCH)

    ever = summaries.agg(merged("acked").alias("ever_acked"), merged("landed").alias("ever_landed"))
    window = F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days")
    spread = summaries.select("day", "kind", "sketch", window).select(
        "kind", "sketch", "window_days", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)).alias("later"), "day")
    periods = spread.groupBy(F.date_add("day", F.col("later")).alias("day"), "window_days").agg(merged("acked").alias("acked"), merged("landed").alias("landed"))
    # One row with two sketches of fixed size.
    known = periods.join(summaries.select("day").distinct(), "day", "left_semi").join(F.broadcast(ever))
    return known.select(
        "day", "window_days", _size(F.col("acked")).alias("acked"),
        _size(F.theta_difference("acked", "ever_landed")).alias("lost"), _size(F.theta_difference("landed", "ever_acked")).alias("unacked"))
