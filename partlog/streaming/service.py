"""The message service as lasting streams: requests are answered while consumer groups read the growing topic.

The producer's stream serves each batch of requests as one numbered step: its messages go to the topic in a folder that
appears whole or not at all, and the answers follow.  A consumer group's stream writes, for each batch, a step of receipts
and rejects and then a step with the group's offsets, so an offset is only committed once everything before it is
written.  A batch that a stop or a crash cuts short is done again under the same number, and steps that were finished
stay as they are.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from partlog.functions.jsoncodec import allow_nested_duplicate_keys
from partlog.functions.timeutil import micros
from partlog.operators import offsets as O
from partlog.operators import producer as P
from partlog.operators import records as R
from partlog.schemas import ANSWER, OFFSET_COMMITS, TOPIC_RECORDS, B, I, L, S, schema
from partlog.sources.sinks import append_step, kafka_reader_options, numbered, read_steps, require_kafka
from partlog.sources.tables import read_path_stream, read_table, read_table_stream
from partlog.sources.workdir import make_folder, newest_folder, path_exists
from partlog.streaming.jobs import MAIN_GROUP, MAIN_TOPIC, _job_dir, use_rocksdb_state

MAIN_PARTITIONS = 50
#: Where a group begins in partitions that it has no commit for.
EARLIEST, LATEST = -2, -1

STARTS = schema(("topic", S), ("partition", I), ("start_offset", L), ("read_from", L))
READ = schema(
    ("topic", S), ("partition", I), ("offset", L), ("id", S), ("seq_number", L), ("latency_us", L), ("value", B), ("reason", S), ("outcome", S)
)


@dataclass
class GroupReader:
    """A consumer group at work.  ``folder`` holds what it has read, its offsets and its checkpoint."""

    query: StreamingQuery
    folder: str

    def catch_up(self) -> None:
        """Waits until everything that has arrived so far is read."""
        self.query.processAllAvailable()

    def stop(self) -> None:
        """Finishes the records in hand and stops; started again with the same folder, the group goes on from there."""
        while self.query.isActive and self.query.status["isTriggerActive"]:
            time.sleep(0.05)
        self.query.stop()


def _first_starts(spark: SparkSession, folder: str, commits: DataFrame, records: DataFrame, group: str, topics: list[str], start: int) -> DataFrame:
    """Where the group began in each partition: kept from its first start on, however the logs go on."""
    kept = os.path.join(folder, "starts")
    if not path_exists(spark, os.path.join(kept, "step=0")):
        mine = commits.where((F.col("group_id") == group) & F.col("topic").isin(topics))
        ends = records.where(F.col("topic").isin(topics)).groupBy(*O.TP).agg((F.max("offset") + 1).alias("end"))
        committed = O.latest_commits(mine).select(*O.TP, F.col("committed_offset").alias("start_offset"))
        without = F.col("end") if start == LATEST else F.lit(0).cast("long")
        append_step(ends.join(committed, O.TP, "full").select(*O.TP, "start_offset", F.coalesce("start_offset", without).alias("read_from")), kept, 0)
    return read_steps(spark, kept, STARTS).drop("step")


def start_group(
    spark: SparkSession, folder: str, commits: DataFrame, records: DataFrame, arriving: DataFrame, group: str, topics: list[str], start: int = EARLIEST
) -> GroupReader:
    """Starts a consumer group on ``arriving``, a stream of topic records, and returns while it runs.

    The group begins at its latest commit in ``commits``; where it has none, at the earliest record or, with ``LATEST``, after
    the ``records`` that are there at its first start.  Copies of a record are read once.  Latency counts to the time at which
    the record was read, by this group if nobody has read it before.
    """
    allow_nested_duplicate_keys(spark)
    use_rocksdb_state(spark)
    starts = _first_starts(spark, folder, commits, records, group, topics, start)
    # One row for each partition of the group's topics.
    placed = arriving.where(F.col("topic").isin(topics)).join(F.broadcast(starts), O.TP, "left")
    unread = placed.where(F.col("read_from").isNull() | (F.col("offset") >= F.col("read_from")))
    rows = R.decode(unread, ["value", "received_at"]).select(
        *R.POSITION, "id", "seq_number",
        F.when(~F.col("rejected"), micros(F.coalesce("received_at", F.current_timestamp())) - F.col("msg_us")).alias("latency_us"),
        F.when(F.col("rejected"), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("rejected"), F.lit("reject")).otherwise(F.lit("receipt")).alias("outcome"),
    ).dropDuplicates(R.POSITION)
    read, offsets = os.path.join(folder, "read"), os.path.join(folder, "offsets")

    def keep(batch: DataFrame, step: int) -> None:
        session = batch.sparkSession
        if path_exists(session, os.path.join(read, f"step={step}")):
            # The rows are there already, but the stream has yet to remember their positions.
            batch.write.format("noop").mode("overwrite").save()
        written = session.read.schema(READ).parquet(append_step(batch, read, step, "outcome"))
        reached = written.groupBy(*O.TP).agg((F.max("offset") + 1).alias("committed_offset"))
        before = newest_folder(session, offsets, "step") if path_exists(session, offsets) else None
        if before is not None and before < step:
            earlier = session.read.schema(OFFSET_COMMITS).parquet(os.path.join(offsets, f"step={before}"))
            reached = reached.unionByName(earlier.select(*reached.columns)).groupBy(*O.TP).agg(F.max("committed_offset").alias("committed_offset"))
        named = reached.select(F.lit(group).alias("group_id"), *reached.columns)
        append_step(O.as_commits(named, F.lit("service"), F.lit("")).coalesce(1), offsets, step)

    query = rows.writeStream.foreachBatch(keep).option("checkpointLocation", os.path.join(folder, "checkpoint")).start()
    return GroupReader(query, folder)


def group_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: where the group began, how many records it received and rejected, and its committed offset."""
    read = read_steps(spark, os.path.join(folder, "read"), READ).groupBy(*O.TP).agg(
        F.count_if(F.col("outcome") == "receipt").alias("receipts"), F.count_if(F.col("outcome") == "reject").alias("malformed"),
        (F.max("offset") + 1).alias("reached"))
    starts = read_steps(spark, os.path.join(folder, "starts"), STARTS)
    none = F.lit(0).cast("long")
    return starts.join(read, O.TP, "full").select(
        *O.TP, "start_offset", F.coalesce("receipts", none).alias("receipts"), F.coalesce("malformed", none).alias("malformed"),
        F.coalesce("reached", "start_offset").alias("committed_offset"))


def topic_stream(spark: SparkSession, folder: str, appended: str | None = None, bootstrap_servers: str | None = None, topics: list[str] | None = None) -> DataFrame:
    """The topic log as a stream: the records of ``folder`` and those that arrive in ``appended``, or a live broker's."""
    columns = TOPIC_RECORDS.names
    if bootstrap_servers:
        require_kafka(spark)
        live = spark.readStream.format("kafka").options(**kafka_reader_options(bootstrap_servers, ",".join(topics or []))).load()
        return live.withColumn("received_at", F.lit(None).cast("timestamp")).select(*columns)
    log = read_table_stream(spark, folder, "topic_records", columns)
    return log if appended is None else log.unionByName(read_path_stream(spark, make_folder(spark, appended), numbered(TOPIC_RECORDS)).select(*columns))


def serve_requests(spark: SparkSession, folder: str, service: str, topic: str = MAIN_TOPIC, partitions: int = MAIN_PARTITIONS) -> StreamingQuery:
    """Starts answering the requests that have arrived, in batches, and returns while that runs.

    All messages together go round-robin over the partitions, after the offsets that the topic had at the first start.
    """
    allow_nested_duplicate_keys(spark)
    log, out, ends = os.path.join(service, "records"), os.path.join(service, "answers"), os.path.join(service, "ends")
    records = read_table(spark, folder, "topic_records", R.POSITION).where(F.col("topic") == topic)
    append_step(records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")).coalesce(1), ends, 0)

    def serve(batch: DataFrame, step: int) -> None:
        session = batch.sparkSession
        began = time.monotonic()
        validated = P.validate_requests(batch)
        served = read_steps(session, out, ANSWER).where((F.col("step") < step) & (F.col("status") == 200)).agg(F.sum("count")).first()[0] or 0
        after = session.read.schema("partition int, end_offset long").parquet(os.path.join(ends, "step=0"))
        messages = P.produce_plan(validated, after, topic, partitions, F.current_timestamp(), served)
        append_step(messages.select(*TOPIC_RECORDS.names), log, step)
        append_step(P.answers(validated, int((time.monotonic() - began) * 1000)), out, step)

    requests = read_table_stream(spark, folder, "produce_requests", max_files_per_trigger=100)
    return requests.writeStream.foreachBatch(serve).option("checkpointLocation", os.path.join(service, "checkpoint")).trigger(availableNow=True).start()


def run_message_service(
    spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, group: str = MAIN_GROUP, partitions: int = MAIN_PARTITIONS
) -> DataFrame:
    """Answers the requests at hand while the group reads the topic, and stops when it has caught up.

    One row per partition: the group's first offset, the messages appended, what the group received and rejected, and
    its committed offset and lag afterwards.  Run again, it serves only what has arrived since.
    """
    service = _job_dir(spark, "message-service", folder, topic, group)
    appended = os.path.join(service, "records")
    commits, log = read_table(spark, folder, "offset_commits"), read_table(spark, folder, "topic_records", R.POSITION)
    reader = start_group(spark, os.path.join(service, "group"), commits, log, topic_stream(spark, folder, appended), group, [topic])
    producer = serve_requests(spark, folder, service, topic, partitions)
    try:
        producer.awaitTermination()
        reader.catch_up()
    finally:
        producer.stop()
        reader.stop()
    new = read_steps(spark, appended, TOPIC_RECORDS).groupBy("partition").agg(F.count(F.lit(1)).alias("appended"))
    every = log.where(F.col("topic") == topic).select("partition", "offset").unionByName(read_steps(spark, appended, TOPIC_RECORDS).select("partition", "offset"))
    ends = every.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    none = F.lit(0).cast("long")
    return (
        spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
        .join(group_progress(spark, reader.folder).drop("topic"), "partition", "left")
        .join(new, "partition", "left").join(ends, "partition", "left")
        .select(
            "partition", "start_offset", F.coalesce("appended", none).alias("appended"), F.coalesce("receipts", none).alias("receipts"),
            F.coalesce("malformed", none).alias("malformed"), "committed_offset",
            (F.coalesce("end_offset", none) - F.col("committed_offset")).alias("lag"))
    )


def run_consumer_groups(spark: SparkSession, folder: str, start: int = EARLIEST) -> DataFrame:
    """Runs every group of the commit logs on all topics it has commits for, until each has read what is there.

    Groups have streams of their own and don't wait for each other.  One row per group, topic and partition.
    """
    commits = read_table(spark, folder, "offset_commits").unionByName(read_table(spark, folder, "elastic_commits"))
    log = read_table(spark, folder, "topic_records", R.POSITION)
    topics: dict[str, list[str]] = {}
    for row in commits.select("group_id", "topic").distinct().orderBy("group_id", "topic").collect():
        topics.setdefault(row["group_id"], []).append(row["topic"])
    readers = {}
    try:
        for group, names in topics.items():
            base = _job_dir(spark, "consumer-groups", folder, group, str(start))
            readers[group] = start_group(spark, base, commits, log, topic_stream(spark, folder), group, names, start)
        for reader in readers.values():
            reader.catch_up()
    finally:
        for reader in readers.values():
            reader.stop()
    empty = spark.createDataFrame([], "group_id string, topic string, partition int, start_offset long, receipts long, malformed long, committed_offset long")
    for group, reader in readers.items():
        empty = empty.unionByName(group_progress(spark, reader.folder).withColumn("group_id", F.lit(group)))
    return empty
