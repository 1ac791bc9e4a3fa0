"""Record-level operators over a topic log: dedupe, decode, receipts, rejects, peeks.

A topic log DataFrame has the ``topic_records`` columns.  Rows that share a
position (topic, partition, offset) are copies from a repeated export, so every
operator here works on distinct positions.  Decoding happens before the dedupe
shuffle: each row is decoded where it is read, and only the narrow decoded
columns a job asks for cross the network, never the raw values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partlog.functions.encoding import message_json
from partlog.functions.jsoncodec import decode_frame
from partlog.functions.timeutil import ZERO_TIME_MICROS, micros, rfc3339_utc

POSITION = ["topic", "partition", "offset"]
RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per position; copies are identical, so any copy is kept."""
    return records.dropDuplicates(POSITION)


def for_topic(records: DataFrame, topic: str | None) -> DataFrame:
    return records if topic is None else records.where(F.col("topic") == F.lit(topic))


DECODED = ["rejected", "reason", "id", "payload", "source", "seq_number", "msg_us", "msg_ns", "msg_timestamp"]


def decode(records: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Decode each row's value (no dedupe).  Keeps the position, ``carry`` columns and adds the decoded fields.

    Decoded fields: rejected, reason, id, payload, source, seq_number, msg_us,
    msg_ns and msg_timestamp (see :func:`partlog.functions.jsoncodec.decode_frame`).
    The raw ``value`` is kept only when ``carry`` names it.
    """
    carry = [c for c in (carry or []) if c not in POSITION]
    extra = [c for c in carry if c != "value"]
    out = decode_frame(records.select(*POSITION, *extra, "value"))
    out = out.withColumn("msg_timestamp", F.when(~F.col("rejected"), F.timestamp_micros(F.col("msg_us"))))
    return out.select(*POSITION, *carry, *DECODED)


def spread_by_position(records: DataFrame) -> DataFrame:
    """Hash-partition rows by position when the scan yields fewer tasks than the cluster has cores.

    Decoding is CPU-bound; a log stored in a few large row groups would
    otherwise decode in a handful of tasks.  Partitioning by the position also
    makes the later dedupe shuffle-free, since copies already share a task.  A
    large log is read in many splits and skips this step, so there only the
    narrow decoded columns are shuffled.
    """
    if records.isStreaming:
        return records
    spark = records.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, *POSITION)


def decode_records(
    records: DataFrame,
    carry: list[str] | None = None,
    fields: list[str] | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Decoded fields (all, or ``fields``) for each distinct position, optionally filtered by ``where``.

    Copies of a position are identical rows, so the dedupe is a plain
    ``distinct`` over the projected columns: a hash aggregate that partially
    dedupes map-side, applied after the filter and the projection so that only
    the surviving, narrow rows are shuffled.
    """
    d = decode(spread_by_position(records), carry)
    if where is not None:
        d = d.where(where)
    cols = [*POSITION, *[c for c in (carry or []) if c not in POSITION], *(DECODED if fields is None else fields)]
    return d.select(*cols).distinct()


def valid_messages(records: DataFrame, carry: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Distinct positions whose value decodes."""
    return decode_records(records, carry, fields, where=~F.col("rejected"))


def decoded_view(decoded: DataFrame) -> DataFrame:
    """The decode report: every distinct position with its five fields and the reject flag."""
    return decoded.select(
        "topic", "partition", "offset", "id", "payload", "msg_timestamp", "source", "seq_number", "rejected"
    )


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected positions with their raw value and why they failed (``decoded`` must carry ``value``)."""
    return decoded.where(F.col("rejected")).select("topic", "partition", "offset", "value", "reason")


def latency_us(received_at: Column, msg_us: Column) -> Column:
    """Consumer read time minus message time in microseconds; negative under clock skew."""
    return micros(received_at) - msg_us


def receipts(decoded: DataFrame) -> DataFrame:
    """One receipt per valid position: id, sequence, position and latency (null when never read)."""
    return decoded.where(~F.col("rejected")).select(
        "topic",
        "id",
        "seq_number",
        "partition",
        "offset",
        latency_us(F.col("received_at"), F.col("msg_us")).alias("latency_us"),
    )


def peek(records: DataFrame, topic: str, n: int = 10) -> DataFrame:
    """First ``n`` distinct records of a topic by (offset, partition), values as stored.

    The first positions are found from two narrow columns; only the rows at
    those ``n`` positions are then read in full.
    """
    order = ["offset", "partition"]
    rows = for_topic(records, topic).select(*RECORD_COLUMNS)
    first = rows.select(*order).distinct().orderBy(*order).limit(n)
    return distinct_records(rows.join(F.broadcast(first), order, "left_semi").select(*RECORD_COLUMNS)).orderBy(*order)


def encode_messages(decoded: DataFrame) -> DataFrame:
    """Re-encode each valid decoded message as the producer's canonical JSON, keyed by its id's bytes."""
    valid = decoded.where(~F.col("rejected"))
    value = message_json(
        F.col("id"), F.col("payload"), rfc3339_utc(F.col("msg_timestamp")), F.col("source"), F.col("seq_number")
    )
    return valid.select(
        "topic", "partition", "offset", F.encode(F.col("id"), "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value")
    )


def compact_topic_view(records: DataFrame, topics: DataFrame) -> DataFrame:
    """Latest value per key of compacted topics, with tombstones (null values) removing the key.

    ``max_by`` over (offset) per key is a map-side partial aggregate, so a key
    with many versions never gathers its history in one task.
    """
    compacted = topics.where(F.col("cleanup_policy") == "compact").select("topic")
    # The compacted topic names are bounded by the topic count; broadcasting them keeps
    # the filter map-side.
    keyed = records.where(F.col("key").isNotNull()).join(F.broadcast(compacted), "topic", "left_semi")
    latest = keyed.groupBy("topic", "partition", "key").agg(
        F.max_by(F.struct("offset", "value", "timestamp"), F.col("offset")).alias("r")
    )
    return latest.where(F.col("r.value").isNotNull()).select(
        "topic", "partition", "key", "r.offset", "r.value", "r.timestamp"
    )


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int | None = None) -> DataFrame:
    """Bernoulli sample of distinct records: each position kept independently with ``fraction``.

    The keep decision is a hash of the position and a seed, not a per-row random
    draw, so all copies of a position agree and the dedupe runs on the small
    sample instead of the whole log.
    """
    seed = 0 if seed is None else seed
    bucket = 1 << 30
    h = F.pmod(F.xxhash64(F.col("topic"), F.col("partition"), F.col("offset"), F.lit(seed)), F.lit(bucket))
    kept = records.where(h < F.lit(int(fraction * bucket)))
    return distinct_records(kept.select(*RECORD_COLUMNS))


def dedupe_messages_by_id(valid: DataFrame) -> DataFrame:
    """Exactly-once view: one row per non-empty id (its earliest copy), every empty-id row kept.

    Earliest is the smallest (record timestamp, topic, partition, offset).  One
    aggregation does both cases: rows group by id, except empty ids, which
    group by their own position.  ``min_by`` partially aggregates map-side, so
    an id repeated millions of times still reduces before the shuffle.
    """
    empty = F.col("id") == ""
    group = F.struct(
        F.col("id"),
        F.when(empty, F.col("topic")).alias("t"),
        F.when(empty, F.col("partition")).alias("p"),
        F.when(empty, F.col("offset")).alias("o"),
    )
    order_key = F.struct("timestamp", "topic", "partition", "offset")
    picked = valid.groupBy(group.alias("_g")).agg(
        F.min_by(F.struct("topic", "partition", "offset", "seq_number"), order_key).alias("r"),
        F.count(F.lit(1)).alias("copies"),
    )
    return picked.select("r.topic", "r.partition", "r.offset", F.col("_g.id").alias("id"), "r.seq_number", "copies")


def duplicate_message_report(valid: DataFrame) -> DataFrame:
    """Ids found at more than one position, with their topics and first/last record times."""
    return (
        valid.where(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sort_array(F.collect_set("topic")).alias("topics"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )


def late_messages(valid: DataFrame, lateness_us: int = 3_600_000_000) -> DataFrame:
    """Valid messages written more than ``lateness_us`` after their creation time."""
    delay = micros(F.col("timestamp")) - F.col("msg_us")
    return (
        valid.where(F.col("msg_us") != F.lit(ZERO_TIME_MICROS))
        .select("topic", "partition", "offset", "id", "msg_timestamp", delay.alias("delay_us"))
        .where(F.col("delay_us") > F.lit(lateness_us))
    )


def negative_latency_records(valid: DataFrame) -> DataFrame:
    """Valid messages read before their own creation time (consumer clock behind the producer's)."""
    return (
        valid.where(F.col("received_at").isNotNull())
        .select("topic", "partition", "offset", "id", latency_us(F.col("received_at"), F.col("msg_us")).alias("latency_us"))
        .where(F.col("latency_us") < 0)
    )


def payload_search(valid: DataFrame, term: str) -> DataFrame:
    """Valid messages whose payload contains ``term``, both sides lower-cased."""
    return valid.where(F.lower(F.col("payload")).contains(term.lower())).select(
        "topic", "partition", "offset", "id", "payload"
    )


def split_malformed(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid decoded rows, rejected rows with reason); together they are every decoded position."""
    return decoded.where(~F.col("rejected")), quarantine(decoded)
