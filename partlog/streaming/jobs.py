"""Restartable Structured Streaming jobs over the message-log tables.

Every job reads its tables as streams (files keep arriving in the table
folders), keeps its progress in a checkpoint under the shared folder -- one
per job, input folder and consumer group -- and writes either an exactly-once
Parquet file sink or an update changelog.  Run with ``trigger(availableNow)``
the job processes what has arrived and stops; run again, it resumes from its
checkpoint and handles only new files.  Each function returns the job's
output table as a batch DataFrame.

Deduplication is exact: copies are recognised however late they arrive, with
the seen positions (or ids) kept in a RocksDB state store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from partlog.functions.jsoncodec import allow_nested_duplicate_keys, decode_frame
from partlog.functions.timeutil import ZERO_TIME_MICROS, micros, utc_date
from partlog.operators import offsets as O
from partlog.operators import records as R
from partlog.operators.producer import validate_requests
from partlog.schemas import RECEIPT, REJECT
from partlog.sources.sinks import append_segment, kafka_reader_options, require_kafka
from partlog.sources.tables import read_table, read_table_stream
from partlog.sources.workdir import path_exists, qualified, stable_dir
from partlog.streaming.changelog import batch_writer, read_latest

MAIN_TOPIC = "orders.placed"
MAIN_GROUP = "orders-consumers"


# Version of the jobs' output and state layout.  It is part of every job's
# folder name, so a job whose layout changed starts a new checkpoint instead of
# resuming one it cannot read.
STATE_LAYOUT = "5"


def _job_dir(spark: SparkSession, job: str, folder: str, *identity: str) -> str:
    return stable_dir(spark, job, STATE_LAYOUT, qualified(spark, folder), *identity)


def _run(writer, checkpoint: str) -> None:
    """Start a stream that processes everything available, then stops; re-running resumes from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None) -> None:
    w = df.writeStream.format("parquet").option("path", path).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    _run(w, checkpoint)


def _changelog(df: DataFrame, path: str, checkpoint: str, key: list[str]) -> None:
    _run(df.writeStream.outputMode("update").foreachBatch(batch_writer(path, key)), checkpoint)


def _read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    names = (_struct(schema) if isinstance(schema, str) else schema).names
    return spark.read.schema(schema).parquet(path).select(names)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which spills to local disk and checkpoints incrementally.

    Position and id dedupe state grows with the log; the default in-memory
    store would hold it all on the JVM heap.  A checkpoint keeps the provider
    it was created with, so this only affects new streams.
    """
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def _stream_decoded(records: DataFrame) -> DataFrame:
    """Decoded rows of a stream, copies included."""
    d = decode_frame(records.select(*R.POSITION, "value", "timestamp", "received_at"))
    return d.withColumn("msg_timestamp", F.when(~F.col("rejected"), F.timestamp_micros(F.col("msg_us"))))


def _once(rows: DataFrame) -> DataFrame:
    """Each position once, however late its copies arrive.

    Every position ever seen is remembered (a few dozen bytes each, in the state store).  The rows are shuffled as
    they are, so narrow them to what the job writes first.
    """
    return rows.dropDuplicates(R.POSITION)


def _read_outcome(spark: SparkSession, path: str, schema: StructType, outcome: str) -> DataFrame:
    """One outcome's rows of the consumer's table.

    The table's root is read, where the sink logs the files of finished batches; files that a killed batch left
    behind are not in that log.
    """
    rows = _read_sink(spark, path, StructType([*schema, StructField("outcome", StringType())]))
    return rows.where(F.col("outcome") == outcome).select(schema.names)


def consume(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = MAIN_GROUP) -> str:
    """The consumer as a stream: receipts of valid messages and quarantined rejects, one checkpoint per group.

    Returns the path of one table with both outcomes, which comes from one
    streaming query whose file sink commits each micro-batch exactly once.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "consume-stream", folder, topic, group)
    src = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == topic)
    d = _stream_decoded(src)
    out = d.select(
        "topic", "id", "seq_number", "partition", "offset",
        F.when(~F.col("rejected"), R.latency_us(F.col("received_at"), F.col("msg_us"))).alias("latency_us"),
        F.when(F.col("rejected"), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("rejected"), F.lit("reject")).otherwise(F.lit("receipt")).alias("outcome"),
    )
    _file_sink(_once(out), os.path.join(base, "out"), os.path.join(base, "checkpoint"), ["outcome"])
    return os.path.join(base, "out")


def consume_receipts_stream(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = MAIN_GROUP) -> DataFrame:
    return _read_outcome(spark, consume(spark, folder, topic, group), RECEIPT, "receipt")


def quarantined_stream(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = MAIN_GROUP) -> DataFrame:
    return _read_outcome(spark, consume(spark, folder, topic, group), REJECT, "reject")


def consume_from_latest(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = "orders-latest") -> DataFrame:
    """A new group that starts at the topic's end offsets and keeps that start across restarts.

    File sources have no "latest" position, so the first start saves the end
    offsets it saw; every run (first or restart) reads only records at or
    after them.  A start that a crash left half saved is completed; where it
    then has two offsets for a partition, the earlier one counts.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "consume-latest", folder, topic, group)
    start_path = os.path.join(base, "start_offsets")
    if not path_exists(spark, os.path.join(start_path, "_SUCCESS")):
        log = read_table(spark, folder, "topic_records").where(F.col("topic") == topic)
        starts = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
        starts.write.mode("append").parquet(start_path)
    saved = spark.read.schema(END_OFFSETS).parquet(start_path)
    starts = saved.groupBy("topic", "partition").agg(F.min("end_offset").alias("end_offset"))
    src = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == topic)
    fresh = O.start_from(src, "latest", starts)
    receipts = _once(R.receipts(_stream_decoded(fresh)))
    sink = os.path.join(base, "receipts")
    _file_sink(receipts, sink, os.path.join(base, "checkpoint"))
    return _read_sink(spark, sink, RECEIPT)


def live_consume_latency(
    spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = "orders-live",
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Consume a topic and measure each message's latency against the clock at read time.

    Reads a live broker through Spark's Kafka source, which must be installed,
    when ``bootstrap_servers`` is given; otherwise the topic table as a
    stream.  The read time is the micro-batch's clock.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "live-latency", folder, topic, group)
    if bootstrap_servers:
        require_kafka(spark)
        src = (
            spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic)).load()
            .select("topic", "partition", "offset", "key", "value", "timestamp", F.lit(None).cast("timestamp").alias("received_at"))
        )
    else:
        src = read_table_stream(spark, folder, "topic_records").where(F.col("topic") == topic)
    d = _stream_decoded(src)
    out = d.where(~F.col("rejected")).select(
        "topic", "partition", "offset", "id", "seq_number",
        F.current_timestamp().alias("read_at"),
        (micros(F.current_timestamp()) - F.col("msg_us")).alias("latency_us"),
    )
    sink = os.path.join(base, "latency")
    _file_sink(_once(out), sink, os.path.join(base, "checkpoint"))
    return _read_sink(
        spark, sink,
        "topic string, partition int, offset bigint, id string, seq_number bigint, read_at timestamp, latency_us bigint",
    )


def latency_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latency per topic in one-minute windows of read time, from receipts deduplicated by position.

    Two chained streams: the first keeps each read receipt once (file sink);
    the second aggregates those receipts into event-time windows and writes
    updated windows to a changelog.  Window state is one row per topic and
    minute, so late rows are folded into their window whenever they arrive.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "latency-minute", folder)
    src = read_table_stream(spark, folder, "topic_records").where(F.col("received_at").isNotNull())
    d = _stream_decoded(src).where(~F.col("rejected") & (F.col("msg_us") != F.lit(ZERO_TIME_MICROS)))
    receipts = d.select("topic", "partition", "offset", "received_at", R.latency_us(F.col("received_at"), F.col("msg_us")).alias("latency_us"))
    receipts_path = os.path.join(base, "receipts")
    _file_sink(_once(receipts), receipts_path, os.path.join(base, "checkpoint-receipts"))

    schema = "topic string, partition int, offset bigint, received_at timestamp, latency_us bigint"
    stream = spark.readStream.schema(schema).parquet(receipts_path)
    windows = (
        stream.groupBy("topic", F.window("received_at", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("latency_us").alias("sum_us"), F.max("latency_us").alias("max_us"))
        .select("topic", F.col("w.start").alias("window_start"), "receipts", "sum_us", "max_us")
    )
    table = os.path.join(base, "windows")
    _changelog(windows, table, os.path.join(base, "checkpoint-windows"), ["topic", "window_start"])
    current = read_latest(
        spark, table,
        _struct("topic string, window_start timestamp, receipts bigint, sum_us bigint, max_us bigint"),
        ["topic", "window_start"],
    )
    return current.select(
        "topic", "window_start", "receipts", (F.col("sum_us") / F.col("receipts")).alias("avg_us"), "max_us"
    )


def _struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


END_OFFSETS = "topic string, partition int, end_offset bigint"
LATEST_COMMITS = "group_id string, topic string, partition int, committed_offset bigint"


def end_offsets_stream(spark: SparkSession, folder: str) -> DataFrame:
    """A continuously updated end-offset table: the streaming max offset per partition, one row per partition."""
    base = _job_dir(spark, "end-offsets-stream", folder)
    _maintain_end_offsets(spark, folder, base)
    return _current(spark, base, "end_offsets", END_OFFSETS, O.TP)


def _maintain_end_offsets(spark: SparkSession, folder: str, base: str) -> None:
    src = read_table_stream(spark, folder, "topic_records", ["topic", "partition", "offset"])
    agg = src.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    _changelog(agg, os.path.join(base, "end_offsets"), os.path.join(base, "checkpoint-end-offsets"), O.TP)


def _current(spark: SparkSession, base: str, table: str, ddl: str, key: list[str]) -> DataFrame:
    return read_latest(spark, os.path.join(base, table), _struct(ddl), key)


def group_lag_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group lag kept current from two streams: the topic log and the commit log.

    The log stream maintains end offsets per partition; the commit stream
    maintains each group partition's latest commit (greatest committed_at,
    then committed_offset, whatever order commits arrive in).  Both tables
    hold one row per partition, so the lag is computed from them when read.
    """
    base = _job_dir(spark, "group-lag-stream", folder)
    _maintain_end_offsets(spark, folder, base)
    commits = read_table_stream(
        spark, folder, "offset_commits", ["group_id", "topic", "partition", "committed_at", "committed_offset"]
    )
    latest = commits.groupBy(*O.GROUP_KEY).agg(F.max(F.struct("committed_at", "committed_offset")).alias("c")).select(
        *O.GROUP_KEY, F.col("c.committed_offset").alias("committed_offset")
    )
    _changelog(latest, os.path.join(base, "commits"), os.path.join(base, "checkpoint-commits"), O.GROUP_KEY)
    ends = _current(spark, base, "end_offsets", END_OFFSETS, O.TP)
    topics = read_table(spark, folder, "topics")
    unlisted = ends.join(topics, "topic", "left_anti").select(*O.TP)
    parts = O.listed_partitions(topics).unionByName(unlisted).join(ends, O.TP, "left")
    end = F.coalesce("end_offset", F.lit(0).cast("long"))
    return _current(spark, base, "commits", LATEST_COMMITS, O.GROUP_KEY).join(parts, O.TP).select(
        *O.GROUP_KEY, "committed_offset", end.alias("end_offset"), (end - F.col("committed_offset")).alias("lag")
    )


RUN_WRITES = "run_id bigint, failed boolean, started_at timestamp, finished_at timestamp"
RUN_TOTALS = "run_id bigint, sent bigint, errors bigint, started_at timestamp, finished_at timestamp"
RUN_REQUESTS = "run_id bigint, requested bigint"


def run_progress_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Totals of produce runs while they write: messages asked for, sent, failed and outstanding.

    Requests and writes are streams of their own, so either may arrive first.  Each write is kept once, and every batch of
    them updates the totals of its runs; the table read here has the latest of both.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "run-progress", folder)
    asked, written, totals = (os.path.join(base, name) for name in ("requests", "writes", "totals"))
    valid = validate_requests(read_table_stream(spark, folder, "produce_requests")).where(F.col("status") == 200)
    _file_sink(valid.select(F.col("request_id").alias("run_id"), F.col("count").alias("requested")), asked, os.path.join(base, "checkpoint-requests"))
    outcomes = read_table_stream(spark, folder, "delivery_outcomes").dropDuplicates(["message_id"])
    narrow = outcomes.select("run_id", F.col("error").isNotNull().alias("failed"), "started_at", "finished_at")
    _file_sink(narrow, written, os.path.join(base, "checkpoint-writes"))
    sums = spark.readStream.schema(RUN_WRITES).parquet(written).groupBy("run_id").agg(
        F.count_if(~F.col("failed")).alias("sent"), F.count_if("failed").alias("errors"),
        F.min("started_at").alias("started_at"), F.max("finished_at").alias("finished_at"))
    _changelog(sums, totals, os.path.join(base, "checkpoint-totals"), ["run_id"])
    current = read_latest(spark, totals, _struct(RUN_TOTALS), ["run_id"])
    none = F.lit(0).cast("long")
    sent, errors = F.coalesce("sent", none), F.coalesce("errors", none)
    return _read_sink(spark, asked, RUN_REQUESTS).join(current, "run_id", "full").select(
        "run_id", "requested", sent.alias("sent"), errors.alias("errors"), (F.col("requested") - sent - errors).alias("outstanding"),
        F.call_function("div", micros("finished_at") - micros("started_at"), F.lit(1000)).alias("duration_ms"))


def dedupe_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty message id once, however far apart its copies arrive; empty-id records once per position.

    What identifies a message (its id, or its position where the id is empty)
    is kept in the state store for the life of the checkpoint.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    base = _job_dir(spark, "dedupe-stream", folder)
    d = _stream_decoded(read_table_stream(spark, folder, "topic_records")).where(~F.col("rejected"))
    place = F.when(F.col("id") == "", F.struct(*R.POSITION))
    messages = d.select(*R.POSITION, "id", place.alias("place")).dropDuplicates(["id", "place"]).drop("place")
    sink = os.path.join(base, "messages")
    _file_sink(messages, sink, os.path.join(base, "checkpoint"))
    return _read_sink(spark, sink, "topic string, partition int, offset bigint, id string")


WRITES = "run_id bigint, seq_number bigint, message_id string, started_at timestamp, day date"
ARRIVALS = "partition int, offset bigint, id string, timestamp timestamp, day date"
CONFIRMED = "run_id bigint, seq_number bigint, message_id string, partition int, offset bigint, confirm_us bigint"


def delivery_confirmation_stream(
    spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, within: str = "1 hour"
) -> DataFrame:
    """Join acknowledged writes with the topic's records as two streams, within an hour of each write.

    Both streams are kept as tables partitioned by UTC day.  Each new batch is
    stored first and then joined with the days of the other table that its
    time window reaches, so a pair is found when its later half arrives,
    however late that is.  A batch repeated after a crash finds the same pairs
    again; the result keeps each once.  Writes without an id match nothing.
    """
    allow_nested_duplicate_keys(spark)
    base = _job_dir(spark, "delivery-confirmation", folder, topic, within)
    writes_path, arrivals_path, confirmed_path = (os.path.join(base, t) for t in ("writes", "arrivals", "confirmed"))
    window = F.expr(f"INTERVAL {within}")

    def store(batch: DataFrame, path: str, schema: str, time_column: str) -> DataFrame:
        dated = batch.distinct().withColumn("day", utc_date(time_column))
        return spark.read.schema(schema).parquet(append_segment(dated, path, "day"))

    def reached(rows: DataFrame, path: str, schema: str, first: Column, last: Column) -> DataFrame:
        """The other table's rows on the days from ``first`` to ``last`` of any row; only distinct days are collected."""
        days = rows.select(F.explode(F.sequence(utc_date(first), utc_date(last))).alias("day")).distinct().collect()
        return _read_sink(spark, path, schema).where(F.col("day").isin([r["day"] for r in days])).distinct()

    def confirm(writes: DataFrame, arrivals: DataFrame) -> None:
        in_time = F.col("timestamp").between(F.col("started_at"), F.col("started_at") + window)
        pairs = writes.drop("day").join(arrivals.drop("day"), (F.col("message_id") == F.col("id")) & in_time)
        append_segment(
            pairs.select(
                "run_id", "seq_number", "message_id", "partition", "offset",
                (micros("timestamp") - micros("started_at")).alias("confirm_us"),
            ),
            confirmed_path,
        )

    def add_writes(batch: DataFrame, _: int) -> None:
        new = store(batch, writes_path, WRITES, "started_at")
        confirm(new, reached(new, arrivals_path, ARRIVALS, F.col("started_at"), F.col("started_at") + window))

    def add_arrivals(batch: DataFrame, _: int) -> None:
        new = store(batch, arrivals_path, ARRIVALS, "timestamp")
        confirm(reached(new, writes_path, WRITES, F.col("timestamp") - window, F.col("timestamp")), new)

    acks = (
        read_table_stream(spark, folder, "delivery_outcomes", ["run_id", "seq_number", "message_id", "error", "started_at"])
        .where(F.col("error").isNull() & (F.col("message_id") != "") & F.col("started_at").isNotNull())
        .drop("error")
    )
    recs = read_table_stream(spark, folder, "topic_records").where((F.col("topic") == topic) & F.col("timestamp").isNotNull())
    valid = _stream_decoded(recs).where(~F.col("rejected") & (F.col("id") != "")).select("partition", "offset", "id", "timestamp")
    _run(acks.writeStream.foreachBatch(add_writes), os.path.join(base, "checkpoint-writes"))
    _run(valid.writeStream.foreachBatch(add_arrivals), os.path.join(base, "checkpoint-arrivals"))
    return _read_sink(spark, confirmed_path, CONFIRMED).dropDuplicates(["run_id", "seq_number", "partition", "offset"])
