"""Delivery checks: the producer's acknowledgement log against what the topic holds and what was read.

Writes come from ``delivery_outcomes`` (one row per attempted write, copies
removed).  A write is *in the topic* when its message id is the decoded id of
a valid record of the main topic.  Per-id facts about the topic are reduced
first (one row per id), so the joins with the write log are one-to-one and a
heavily retried id cannot blow up a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partlog.functions.timeutil import micros
from partlog.operators.sequence import prefix_sum

HOUR_US = 3_600_000_000


def topic_ids(valid: DataFrame) -> DataFrame:
    """Per decoded id of the topic: copies, and the read time of the copy with the smallest (offset, partition)."""
    return valid.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("received_at", "timestamp"), F.struct("offset", "partition")).alias("first_copy"),
    )


def with_topic_facts(writes: DataFrame, ids: DataFrame) -> DataFrame:
    return writes.join(ids.withColumnRenamed("id", "message_id"), "message_id", "left").withColumn(
        "in_topic", F.col("copies").isNotNull()
    )


def reconcile_acks(writes: DataFrame, ids: DataFrame) -> DataFrame:
    w = with_topic_facts(writes, ids)
    acked = F.col("error").isNull()
    return w.groupBy("run_id").agg(
        F.count_if(acked).alias("acked"),
        F.count_if(acked & ~F.col("in_topic")).alias("acked_missing"),
        F.count_if(~acked & F.col("in_topic")).alias("failed_present"),
        F.coalesce(F.sum(F.when(F.col("in_topic"), F.col("copies") - 1)), F.lit(0)).cast("long").alias("extra_copies"),
    )


def delivery_funnel(writes: DataFrame, ids: DataFrame, validated: DataFrame) -> DataFrame:
    w = with_topic_facts(writes, ids)
    acked = F.col("error").isNull()
    in_topic = acked & F.col("in_topic")
    per_run = w.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(acked).alias("acked"),
        F.count_if(in_topic).alias("in_topic"),
        F.count_if(in_topic & F.col("first_copy.received_at").isNotNull()).alias("received"),
    )
    requested = validated.select(F.col("request_id").alias("run_id"), F.col("count").alias("requested"))
    return per_run.join(requested, "run_id", "left").select(
        "run_id", "requested", "attempted", "acked", "in_topic", "received"
    )


def sequence_gaps(writes: DataFrame, ids: DataFrame) -> DataFrame:
    """Per run, maximal ranges of acknowledged sequence numbers whose message never reached the topic.

    Gaps-and-islands: consecutive numbers of a run share ``seq - rank``.  The
    rank is global over (run, seq) rather than per run, so a run with millions
    of missing writes is ranked across many range partitions instead of in one
    window task; the island aggregation then combines map-side.
    """
    missing = with_topic_facts(writes, ids).where(F.col("error").isNull() & ~F.col("in_topic"))
    nums = missing.select("run_id", "seq_number").distinct()
    ranked = prefix_sum(nums, ["run_id", "seq_number"], name="_rank")
    islands = ranked.withColumn("_grp", F.col("seq_number") - F.col("_rank"))
    return islands.groupBy("run_id", "_grp").agg(
        F.min("seq_number").alias("seq_start"), F.max("seq_number").alias("seq_end")
    ).select("run_id", "seq_start", "seq_end", (F.col("seq_end") - F.col("seq_start") + 1).alias("missing"))


def end_to_end_latency(writes: DataFrame, ids: DataFrame) -> DataFrame:
    w = with_topic_facts(writes, ids).where(
        F.col("error").isNull() & F.col("in_topic") & F.col("first_copy.received_at").isNotNull()
    )
    e2e = micros(F.col("first_copy.received_at")) - micros("started_at")
    return w.select("run_id", e2e.alias("_us")).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("_us").alias("min_us"),
        F.max("_us").alias("max_us"),
        F.avg("_us").alias("avg_us"),
    )


def _time_bin(name: str, width_us: int):
    """``floor(t / width_us)`` in exact integer arithmetic (times before 1970 included)."""
    return F.expr(f"({name} - pmod({name}, {int(width_us)}L)) div {int(width_us)}L")


def retry_matches(retries: DataFrame, originals: DataFrame, window_us: int = HOUR_US) -> DataFrame:
    """Each retry record paired with originals of the same id written within ``window_us`` before it.

    A binned range join: a retry falls in time bin ``floor(t / window_us)``, and
    an original can only match retries of its own bin or the next one, so each
    original is listed under both and the join key is (id, bin).  Every pair
    meets in exactly one bin, and a heavily retried id is spread over its time
    bins instead of meeting all of its copies in one task.  Unmatched retries
    keep one row with null original columns.
    """
    r = retries.where(F.col("id") != "").select(
        F.col("partition").alias("retry_partition"),
        F.col("offset").alias("retry_offset"),
        "id",
        micros("timestamp").alias("_rt"),
    ).withColumn("_bin", _time_bin("_rt", window_us))
    o = originals.where(F.col("id") != "").select(
        F.col("id").alias("_oid"),
        F.col("partition").alias("orig_partition"),
        F.col("offset").alias("orig_offset"),
        micros("timestamp").alias("_ot"),
    ).where(F.col("_ot").isNotNull())
    own = _time_bin("_ot", window_us)
    o = o.withColumn("_obin", F.explode(F.array(own, own + 1)))
    cond = (
        (F.col("id") == F.col("_oid"))
        & (F.col("_bin") == F.col("_obin"))
        & (F.col("_ot") >= F.col("_rt") - F.lit(window_us))
        & (F.col("_ot") <= F.col("_rt"))
    )
    return r.join(o, cond, "left").select(
        "retry_partition",
        "retry_offset",
        "id",
        "orig_partition",
        "orig_offset",
        (F.col("_rt") - F.col("_ot")).alias("delay_us"),
    )
