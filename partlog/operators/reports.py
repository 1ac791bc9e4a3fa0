"""Topic reports: layout, sizes, time ranges, key statistics and message-level breakdowns.

Reports over "distinct records" dedupe only the narrow columns they need
(position plus a length or a key), never the raw values.  Top-k reports use a
ranked window with a ``<= k`` filter, which Spark plans with a partial
per-task group limit before the shuffle, so a topic with billions of keys
ships at most k candidates per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partlog.functions.ids import UUID_PATTERN
from partlog.functions.timeutil import micros, utc_date, utc_hour, utc_minute
from partlog.operators.offsets import TP, topic_partitions

POSITION = ["topic", "partition", "offset"]


def record_bytes() -> Column:
    """Stored size of a record: key plus value bytes, nulls counting 0."""
    return (F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))).cast("long")


def list_topics(topics: DataFrame, records: DataFrame) -> DataFrame:
    listed = topics.select("topic", F.lit(True).alias("_listed"))
    present = records.select("topic").distinct().withColumn("_present", F.lit(True))
    return listed.join(present, "topic", "full").select(
        "topic",
        F.when(F.col("_listed") & F.col("_present"), "active")
        .when(F.col("_listed"), "empty")
        .otherwise("unlisted")
        .alias("status"),
    )


def describe_topics(topics: DataFrame, records: DataFrame) -> DataFrame:
    sized = records.select(*POSITION, record_bytes().alias("_bytes")).distinct()
    stats = sized.groupBy("topic").agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes"))
    return topics.join(stats, "topic", "left").select(
        "topic",
        "partitions",
        "replication_factor",
        "cleanup_policy",
        F.coalesce(F.col("records"), F.lit(0).cast("long")).alias("records"),
        F.coalesce(F.col("bytes"), F.lit(0).cast("long")).alias("bytes"),
    )


def partition_skew(topics: DataFrame, records: DataFrame) -> DataFrame:
    counts = records.select(*POSITION).distinct().groupBy(*TP).agg(F.count(F.lit(1)).alias("_n"))
    parts = topic_partitions(topics, records)
    per_part = parts.join(counts, TP, "left").select("topic", F.coalesce(F.col("_n"), F.lit(0).cast("long")).alias("_n"))
    stats = per_part.groupBy("topic").agg(
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.min("_n").alias("min_records"),
        F.max("_n").alias("max_records"),
        F.avg("_n").alias("mean_records"),
    )
    return stats.withColumn(
        "skew", F.when(F.col("mean_records") > 0, F.col("max_records") / F.col("mean_records"))
    )


def hourly_rollup(records: DataFrame) -> DataFrame:
    rows = records.select(*POSITION, utc_hour("timestamp").alias("hour"), record_bytes().alias("_bytes")).distinct()
    kept = F.lit(3) - F.grouping("topic") - F.grouping("partition") - F.grouping("hour")
    rolled = rows.rollup("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_bytes").alias("bytes"),
        kept.cast("int").alias("level"),
    )
    return rolled.select("topic", "partition", "hour", "level", "records", "bytes")


def throughput_per_minute(records: DataFrame) -> DataFrame:
    rows = records.select(*POSITION, utc_minute("timestamp").alias("minute"), record_bytes().alias("_bytes")).distinct()
    return rows.groupBy("topic", "minute").agg(F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes"))


def key_counts(records: DataFrame) -> DataFrame:
    """Distinct records per (topic, key), null keys left out."""
    keyed = records.where(F.col("key").isNotNull()).select(*POSITION, "key").distinct()
    return keyed.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))


def top_keys(records: DataFrame, k: int = 10) -> DataFrame:
    w = Window.partitionBy("topic").orderBy(F.desc("records"), F.asc("key"))
    ranked = key_counts(records).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("topic", F.col("rank").cast("int"), "key", "records")


def heavy_hitter_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of their topic's keyed records (exact counts)."""
    counts = key_counts(records)
    totals = counts.groupBy("topic").agg(F.sum("records").alias("_total"))
    # One total per topic: bounded by the topic count, so every key count is checked map-side.
    return (
        counts.join(F.broadcast(totals), "topic")
        .where(F.col("records") >= F.col("_total") * F.lit(share))
        .select("topic", "key", F.col("records").alias("est_records"))
    )


def approx_distinct_ids(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per topic and UTC day; copies cannot change it, so no dedupe."""
    return valid.groupBy("topic", utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def latency_percentiles(receipts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 latency per topic and UTC hour of reading (rank error 1/accuracy)."""
    q = F.percentile_approx("latency_us", [0.5, 0.95, 0.99], accuracy)
    return (
        receipts.groupBy("topic", utc_hour("received_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("receipts"), q.alias("_q"))
        .select(
            "topic",
            "hour",
            "receipts",
            F.col("_q")[0].alias("p50_us"),
            F.col("_q")[1].alias("p95_us"),
            F.col("_q")[2].alias("p99_us"),
        )
    )


def latency_stats_by_partition(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.min("latency_us").alias("min_us"),
        F.max("latency_us").alias("max_us"),
        F.sum("latency_us").alias("sum_us"),
    ).withColumn("avg_us", F.col("sum_us") / F.col("receipts"))


def retention_expired(topics: DataFrame, records: DataFrame, as_of: Column) -> DataFrame:
    """Per partition of delete-policy topics: records past retention and the first offset to keep."""
    policy = topics.where((F.col("cleanup_policy") == "delete") & (F.col("retention_ms") >= 0)).select(
        "topic", "retention_ms"
    )
    # One row per listed topic: bounded by the topic count, so it is broadcast and a
    # dominant topic does not gather in one join task.
    rows = records.select(*POSITION, "timestamp").distinct().join(F.broadcast(policy), "topic")
    expired = micros("timestamp") < micros(as_of) - F.col("retention_ms") * F.lit(1000)
    return rows.groupBy(*TP).agg(
        F.count_if(expired).alias("expired"),
        F.min(F.when(~expired, F.col("offset"))).alias("first_retained_offset"),
    )


def topic_time_ranges(records: DataFrame) -> DataFrame:
    """Offset and time range of each partition; copies do not change min/max, so no dedupe."""
    return records.groupBy(*TP).agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
        F.min_by("timestamp", "offset").alias("first_offset_timestamp"),
    )


def key_partition_consistency(records: DataFrame) -> DataFrame:
    keyed = records.where(F.col("key").isNotNull() & (F.octet_length("key") > 0)).select(*POSITION, "key").distinct()
    per_key = keyed.groupBy("topic", "key").agg(
        F.sort_array(F.collect_set("partition")).alias("partitions"), F.count(F.lit(1)).alias("records")
    )
    return per_key.where(F.size("partitions") > 1)


def id_format_report(valid: DataFrame) -> DataFrame:
    id_class = (
        F.when(F.col("id") == "", "empty").when(F.col("id").rlike(UUID_PATTERN), "uuid").otherwise("other")
    )
    return valid.groupBy("topic", "source", id_class.alias("id_class")).agg(F.count(F.lit(1)).alias("records"))


def source_breakdown(valid: DataFrame) -> DataFrame:
    return valid.groupBy("topic", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("id").alias("ids"),
        F.min("timestamp").alias("first_at"),
        F.max("timestamp").alias("last_at"),
    )


def payload_size_stats(valid: DataFrame) -> DataFrame:
    """Payload byte sizes per topic and source; ``valid`` must carry ``value_bytes`` per record."""
    size = F.octet_length("payload").cast("long")
    return valid.groupBy("topic", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(size).alias("min_bytes"),
        F.max(size).alias("max_bytes"),
        F.avg(size).alias("avg_bytes"),
        F.sum("value_bytes").cast("long").alias("value_bytes"),
    )


def schema_drift_report(fields: DataFrame) -> DataFrame:
    """Records per (topic, field, json_type) from one row per distinct (position, field, json_type)."""
    return fields.groupBy("topic", "field", "json_type").agg(F.count(F.lit(1)).alias("records"))


def reject_reasons(rejects: DataFrame) -> DataFrame:
    """Undecodable records per topic, UTC hour of the record time and reason."""
    return rejects.groupBy("topic", utc_hour("timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("records")
    )


def unread_records(records: DataFrame) -> DataFrame:
    """Per partition: distinct records the topic's consumer never read, with their offset range."""
    unread = records.where(F.col("received_at").isNull()).select(*POSITION).distinct()
    return unread.groupBy(*TP).agg(
        F.count(F.lit(1)).alias("unread"),
        F.min("offset").alias("first_unread_offset"),
        F.max("offset").alias("last_unread_offset"),
    )
