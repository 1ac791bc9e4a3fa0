"""Batch jobs over the topic log (``topic_records``) of a table folder.

Each job takes the session and the folder holding the tables and returns its
result as a DataFrame.  Jobs that the consumer runs for real (consuming,
quarantining) also write their tables under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.functions.jsoncodec import allow_nested_duplicate_keys, top_level_fields
from partlog.functions.timeutil import ZERO_TIME_MICROS
from partlog.operators import delivery, logs, reports
from partlog.operators import records as R
from partlog.operators.merge import merge_by_key
from partlog.sources.sinks import write_table, write_text
from partlog.sources.tables import read_table
from partlog.sources.workdir import fresh_dir

MAIN_TOPIC = "orders.placed"
RETRY_TOPIC = "orders.placed.retry"


def topic_log(spark: SparkSession, folder: str, topic: str | None = None) -> DataFrame:
    return R.for_topic(read_table(spark, folder, "topic_records"), topic)


def decoded(
    spark: SparkSession, folder: str, topic: str | None = None, carry: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    allow_nested_duplicate_keys(spark)
    return R.decode_records(topic_log(spark, folder, topic), carry, fields)


def valid(
    spark: SparkSession, folder: str, topic: str | None = None, carry: list[str] | None = None,
    fields: list[str] | None = None,
) -> DataFrame:
    allow_nested_duplicate_keys(spark)
    return R.valid_messages(topic_log(spark, folder, topic), carry, fields)


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.decoded_view(decoded(spark, folder))


def quarantine_malformed(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records with reasons, written to a quarantine table for inspection and replay."""
    allow_nested_duplicate_keys(spark)
    rejects = R.decode_records(
        topic_log(spark, folder), carry=["value"], fields=["rejected", "reason"], where=F.col("rejected")
    )
    out = fresh_dir(spark, "quarantine")
    write_table(R.quarantine(rejects), out)
    return read_rejects(spark, out)


def consume(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, out_dir: str | None = None) -> tuple[str, str]:
    """The consumer: read ``topic`` from its earliest offset, decode, quarantine rejects, write receipts.

    Returns the paths of the receipts and quarantine tables.  Both come from one
    pass over the topic: each row is decoded and narrowed to what its table
    keeps (raw bytes only for rejects), copies are dropped, and the rows are
    written once, split by outcome into the ``outcome=receipt`` and
    ``outcome=reject`` folders of one dataset.
    """
    out_dir = out_dir or fresh_dir(spark, "consume")
    allow_nested_duplicate_keys(spark)
    d = R.decode(R.spread_by_position(topic_log(spark, folder, topic)), carry=["value", "received_at"])
    both = d.select(
        "topic", "id", "seq_number", "partition", "offset",
        F.when(~F.col("rejected"), R.latency_us(F.col("received_at"), F.col("msg_us"))).alias("latency_us"),
        F.when(F.col("rejected"), F.col("value")).alias("value"),
        "reason",
        F.when(F.col("rejected"), F.lit("reject")).otherwise(F.lit("receipt")).alias("outcome"),
    ).distinct()
    both.write.mode("errorifexists").option("compression", "snappy").partitionBy("outcome").parquet(out_dir)
    return os.path.join(out_dir, "outcome=receipt"), os.path.join(out_dir, "outcome=reject")


def read_receipts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        "topic string, id string, seq_number bigint, partition int, offset bigint, latency_us bigint"
    ).parquet(path)


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("topic string, partition int, offset bigint, value binary, reason string").parquet(path)


def consume_receipts(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC) -> DataFrame:
    receipts_path, _ = consume(spark, folder, topic)
    return read_receipts(spark, receipts_path)


def receipts_frame(spark: SparkSession, folder: str, topic: str | None = MAIN_TOPIC) -> DataFrame:
    """Receipts of a topic (or all topics) as a lazy DataFrame, without writing them."""
    return R.receipts(
        decoded(spark, folder, topic, carry=["received_at"], fields=["rejected", "id", "seq_number", "msg_us"])
    )


def dedupe_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_records(topic_log(spark, folder))


def peek_records(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC, n: int = 10) -> DataFrame:
    return R.peek(topic_log(spark, folder), topic, n)


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    return R.encode_messages(decoded(spark, folder))


def compact_topic_view(spark: SparkSession, folder: str) -> DataFrame:
    return R.compact_topic_view(topic_log(spark, folder), read_table(spark, folder, "topics"))


def sample_records(spark: SparkSession, folder: str, fraction: float = 0.01) -> DataFrame:
    return R.sample_records(topic_log(spark, folder), fraction)


def dedupe_messages_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return R.dedupe_messages_by_id(valid(spark, folder, carry=["timestamp"], fields=["id", "seq_number"]))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    return R.duplicate_message_report(valid(spark, folder, carry=["timestamp"], fields=["id"]))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    return R.late_messages(valid(spark, folder, carry=["timestamp"], fields=["id", "msg_us", "msg_timestamp"]))


def negative_latency_records(spark: SparkSession, folder: str) -> DataFrame:
    return R.negative_latency_records(valid(spark, folder, carry=["received_at"], fields=["id", "msg_us"]))


def message_payload_search(spark: SparkSession, folder: str, term: str = "refund") -> DataFrame:
    return R.payload_search(valid(spark, folder, fields=["id", "payload"]), term)


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which top-level fields and JSON types each topic's messages carry, counted over distinct records."""
    allow_nested_duplicate_keys(spark)
    log = R.spread_by_position(topic_log(spark, folder).select("topic", "partition", "offset", "value"))
    typed = top_level_fields(log).where(F.col("fields").isNotNull())
    pairs = typed.select("topic", "partition", "offset", F.inline("fields")).distinct()
    return reports.schema_drift_report(pairs)


def id_format_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.id_format_report(valid(spark, folder, fields=["id", "source"]))


def source_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_breakdown(valid(spark, folder, carry=["timestamp"], fields=["id", "source"]))


def payload_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    log = topic_log(spark, folder).withColumn("value_bytes", F.octet_length("value").cast("long"))
    allow_nested_duplicate_keys(spark)
    rows = R.valid_messages(log, carry=["value_bytes"], fields=["payload", "source"])
    return reports.payload_size_stats(rows)


def approx_distinct_ids(spark: SparkSession, folder: str) -> DataFrame:
    allow_nested_duplicate_keys(spark)
    rows = R.decode(topic_log(spark, folder), carry=["timestamp"]).where(~F.col("rejected"))
    return reports.approx_distinct_ids(rows)


def latency_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of all topics with a read time and a real message time, with received_at kept."""
    allow_nested_duplicate_keys(spark)
    d = R.decode_records(
        topic_log(spark, folder),
        carry=["received_at"],
        fields=["id", "seq_number", "msg_us"],
        where=~F.col("rejected") & F.col("received_at").isNotNull() & (F.col("msg_us") != F.lit(ZERO_TIME_MICROS)),
    )
    return d.select("topic", "partition", "offset", "received_at", R.latency_us(F.col("received_at"), F.col("msg_us")).alias("latency_us"))


def latency_stats_by_partition(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_stats_by_partition(latency_receipts(spark, folder))


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latency_percentiles(latency_receipts(spark, folder))


def receipt_log_lines(spark: SparkSession, folder: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Receipt log messages of the topic, also written as a text log under the shared folder."""
    d = decoded(spark, folder, topic, carry=["received_at"], fields=["rejected", "id", "seq_number", "msg_us", "msg_ns"])
    lines = logs.receipt_lines(d)
    out = fresh_dir(spark, "receipt-lines")
    write_table(lines, out)
    text = spark.read.parquet(out)
    write_text(text, os.path.join(out, "_text"))
    return text


def retry_match_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    retries = valid(spark, folder, RETRY_TOPIC, carry=["timestamp"], fields=["id"])
    originals = valid(spark, folder, MAIN_TOPIC, carry=["timestamp"], fields=["id"])
    return delivery.retry_matches(retries, originals)


def upsert_receipts(spark: SparkSession, receipts_table: str, folder: str, topic: str = MAIN_TOPIC) -> DataFrame:
    """Merge the topic's receipts into an existing receipts table, keyed by record position.

    The merged table is written as a new version beside the old one (Parquet
    files are immutable); the new version's path is where readers go next.
    """
    target = read_receipts(spark, receipts_table)
    merged = merge_by_key(target, receipts_frame(spark, folder, topic), ["topic", "partition", "offset"])
    out = fresh_dir(spark, "receipts-version")
    write_table(merged, out)
    return read_receipts(spark, out)


# Reference SQL (DuckDB, one view per table) for the jobs that need no message decoding.

COMPACT_TOPIC_VIEW_SQL = """
WITH d AS (
    SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM topic_records
    WHERE key IS NOT NULL AND topic IN (SELECT topic FROM topics WHERE cleanup_policy = 'compact')),
r AS (SELECT *, row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) AS rn FROM d)
SELECT topic, partition, key, "offset", value, "timestamp" FROM r WHERE rn = 1 AND value IS NOT NULL
"""

PEEK_RECORDS_SQL = """
SELECT DISTINCT topic, partition, "offset", key, value, "timestamp" FROM topic_records
WHERE topic = 'orders.placed' ORDER BY "offset", partition LIMIT 10
"""

DEDUPE_RECORDS_SQL = "SELECT DISTINCT * FROM topic_records"

REFERENCE_SQL = {
    "compact_topic_view": COMPACT_TOPIC_VIEW_SQL,
    "peek_records": PEEK_RECORDS_SQL,
    "dedupe_records": DEDUPE_RECORDS_SQL,
}


def reject_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Which topics send undecodable values, when, and why."""
    allow_nested_duplicate_keys(spark)
    rejects = R.decode_records(
        topic_log(spark, folder), carry=["timestamp"], fields=["reason"], where=F.col("rejected")
    )
    return reports.reject_reasons(rejects)
