"""The producer as DataFrame operators: validate requests, generate, encode, route, summarize.

``POST /produce`` takes ``{"count": n}``, generates n messages, JSON-encodes
each keyed by its id, and writes them round-robin over the topic's partitions;
its response carries the totals sent and failed and the elapsed milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlog.functions.encoding import message_json
from partlog.functions.ids import derived_uuid
from partlog.functions.jsoncodec import request_count
from partlog.functions.timeutil import micros, rfc3339_utc, utc_hour
from partlog.operators.sequence import prefix_sum
from partlog.wire import COUNT_OUT_OF_RANGE, INVALID_BODY, MAX_COUNT, MIN_COUNT, PAYLOAD_PREFIX, SOURCE


# Messages generated per task slice: a large request is cut into slices so its
# rows spread over many tasks instead of one.
GENERATION_SLICE = 100_000


def validate_requests(requests: DataFrame) -> DataFrame:
    """Adds ``count``, ``status`` and ``error`` to each request row, as the HTTP handler decides them."""
    checked = requests.withColumn("_c", request_count(F.col("body")))
    count = F.col("_c.count")
    in_range = count.between(MIN_COUNT, MAX_COUNT)
    status = F.when(F.col("_c.invalid") | ~in_range, F.lit(400)).otherwise(F.lit(200))
    error = F.when(F.col("_c.invalid"), F.lit(INVALID_BODY)).when(~in_range, F.lit(COUNT_OUT_OF_RANGE))
    return checked.withColumn("count", count).withColumn("status", status).withColumn("error", error).drop("_c")


def request_status_report(validated: DataFrame) -> DataFrame:
    return validated.groupBy(utc_hour("received_at").alias("hour"), "status", "error").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum(F.when(F.col("status") == 200, F.col("count"))), F.lit(0)).cast("long").alias(
            "messages_requested"
        ),
    )


def sequence_numbers(runs: DataFrame, slice_size: int = GENERATION_SLICE) -> DataFrame:
    """One row per (run, seq_number) for seq_number in 0..count-1 of each run row.

    Runs are first cut into slices of ``slice_size`` and the slices
    redistributed, so a million-message run is generated by many tasks.
    """
    spark = runs.sparkSession
    slices = runs.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("count") - 1) / slice_size).cast("long"))).alias("_slice")
    )
    slices = slices.repartition(spark.sparkContext.defaultParallelism)
    lo = F.col("_slice") * F.lit(slice_size)
    hi = F.least(F.col("count"), lo + F.lit(slice_size)) - 1
    return slices.select("*", F.explode(F.sequence(lo, hi)).alias("seq_number")).drop("_slice")


def generate_messages(validated: DataFrame) -> DataFrame:
    """Deterministic messages of every valid request: derived ids, payload text, the request time as clock."""
    runs = validated.where(F.col("status") == 200).select(
        F.col("request_id").alias("run_id"), "count", F.col("received_at").alias("timestamp")
    )
    seqs = sequence_numbers(runs)
    return seqs.select(
        "run_id",
        "seq_number",
        derived_uuid(F.col("run_id"), F.col("seq_number")).alias("id"),
        F.concat(F.lit(PAYLOAD_PREFIX), F.col("seq_number").cast("string")).alias("payload"),
        "timestamp",
        F.lit(SOURCE).alias("source"),
    )


def encode(messages: DataFrame) -> DataFrame:
    """Adds the producer's wire form: key = id bytes, value = canonical JSON bytes."""
    value = message_json(
        F.col("id"), F.col("payload"), rfc3339_utc(F.col("timestamp")), F.col("source"), F.col("seq_number")
    )
    return messages.withColumn("key", F.encode(F.col("id"), "UTF-8")).withColumn("value", F.encode(value, "UTF-8"))


def route(rows: DataFrame, index: Column, ends: DataFrame, topic: str, partitions: int) -> DataFrame:
    """Round-robin placement: row ``index`` i goes to partition i mod n at the partition's next free offset.

    ``ends`` has (partition, end_offset) for the target topic; new offsets
    continue from it without gaps.  The join side has one row per partition.
    """
    placed = rows.withColumn("partition", F.pmod(index, F.lit(partitions)).cast("int")).withColumn(
        "_rank", F.call_function("div", index, F.lit(partitions))
    )
    return (
        placed.join(F.broadcast(ends.select("partition", "end_offset")), "partition", "left")
        .withColumn("offset", F.coalesce(F.col("end_offset"), F.lit(0).cast("long")) + F.col("_rank"))
        .withColumn("topic", F.lit(topic))
        .drop("_rank", "end_offset")
    )


def produce_plan(validated: DataFrame, ends: DataFrame, topic: str, partitions: int, clock: Column, first: int = 0) -> DataFrame:
    """New topic records for every valid request: fresh ids, generated payloads, routed after ``ends``.

    ``first`` is how many records earlier calls have routed after the same ``ends``.

    Each run's messages take consecutive global indexes (a prefix sum of the
    requested counts in request order), so the records of all runs go
    round-robin over the partitions without colliding.
    """
    runs = validated.where(F.col("status") == 200).select(F.col("request_id").alias("run_id"), "count")
    runs = prefix_sum(runs, ["run_id"], F.col("count"), name="_first")
    seqs = sequence_numbers(runs)
    messages = seqs.select(
        "run_id",
        "seq_number",
        F.expr("uuid()").alias("id"),
        F.concat(F.lit(PAYLOAD_PREFIX), F.col("seq_number").cast("string")).alias("payload"),
        clock.alias("timestamp"),
        F.lit(SOURCE).alias("source"),
        (F.col("_first") + F.col("seq_number") + F.lit(first)).alias("_g"),
    )
    routed = route(encode(messages), F.col("_g"), ends, topic, partitions)
    return routed.select(
        "run_id", "topic", "partition", "offset", "key", "value", "timestamp",
        F.lit(None).cast("timestamp").alias("received_at"),
    )


def answers(validated: DataFrame, duration_ms: int) -> DataFrame:
    """The response to each request, once the messages of all valid ones are written."""
    ok = F.col("status") == 200
    return validated.select(
        "request_id",
        "status",
        "error",
        "count",
        F.when(ok, F.col("count")).alias("total_sent"),
        F.when(ok, F.lit(0).cast("long")).alias("total_errors"),
        F.when(ok, F.lit(duration_ms).cast("long")).alias("duration_ms"),
    )


def distinct_writes(outcomes: DataFrame) -> DataFrame:
    """One row per write (run_id, seq_number); repeated log rows are identical copies."""
    return outcomes.distinct()


def produce_summary(writes: DataFrame) -> DataFrame:
    """Per run: writes sent, writes failed, and elapsed whole milliseconds (truncated toward zero)."""
    span_us = F.max(micros("finished_at")) - F.min(micros("started_at"))
    whole_ms = ((F.col("_span") - F.col("_span") % 1000) / 1000).cast("long")
    return writes.groupBy("run_id").agg(
        F.count_if(F.col("error").isNull()).alias("total_sent"),
        F.count_if(F.col("error").isNotNull()).alias("total_errors"),
        span_us.alias("_span"),
    ).select("run_id", "total_sent", "total_errors", whole_ms.alias("duration_ms"))


def producer_throughput(summary: DataFrame) -> DataFrame:
    return summary.where(F.col("duration_ms") > 0).select(
        "run_id",
        "total_sent",
        "duration_ms",
        (F.col("total_sent") * F.lit(1000.0) / F.col("duration_ms")).alias("messages_per_s"),
    )


def write_error_breakdown(writes: DataFrame) -> DataFrame:
    return writes.where(F.col("error").isNotNull()).groupBy(utc_hour("started_at").alias("hour"), "error").agg(
        F.count(F.lit(1)).alias("failures"), F.count_distinct("run_id").alias("runs")
    )


def generate(spark, count: int, run_id: int | None = None, clock: Column | None = None) -> DataFrame:
    """``count`` messages of one produce run as a distributed table (the producer's generation loop).

    With ``run_id`` the ids derive from (run_id, i) and are reproducible;
    without it each message gets a random UUID.  ``clock`` defaults to the
    query's current time.  Rows are generated by ``spark.range``, split over
    the cluster's default parallelism.
    """
    seq = spark.range(0, count).withColumnRenamed("id", "seq_number")
    msg_id = derived_uuid(F.lit(run_id), F.col("seq_number")) if run_id is not None else F.expr("uuid()")
    return seq.select(
        msg_id.alias("id"),
        F.concat(F.lit(PAYLOAD_PREFIX), F.col("seq_number").cast("string")).alias("payload"),
        (clock if clock is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(SOURCE).alias("source"),
        "seq_number",
    )
