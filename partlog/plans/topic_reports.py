"""Batch jobs reporting on topic layout, offsets and record timing, over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.operators import offsets as O
from partlog.operators import reports
from partlog.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_records")


def _topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topics")


def list_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.list_topics(_topics(spark, folder), _records(spark, folder))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    return O.end_offsets(_records(spark, folder), _topics(spark, folder))


def describe_topics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.describe_topics(_topics(spark, folder), _records(spark, folder))


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    return reports.partition_skew(_topics(spark, folder), _records(spark, folder))


def hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_rollup(_records(spark, folder))


def throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    return reports.throughput_per_minute(_records(spark, folder))


def top_keys(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_keys(_records(spark, folder), k)


def heavy_hitter_keys(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    return reports.heavy_hitter_keys(_records(spark, folder), share)


def retention_expired(spark: SparkSession, folder: str, as_of: str = "2026-03-09T00:00:00Z") -> DataFrame:
    at = F.to_timestamp(F.lit(as_of), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return reports.retention_expired(_topics(spark, folder), _records(spark, folder), at)


def topic_time_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_time_ranges(_records(spark, folder))


def key_partition_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_partition_consistency(_records(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return O.offset_gaps(_records(spark, folder))


def out_of_order_records(spark: SparkSession, folder: str) -> DataFrame:
    return O.out_of_order(_records(spark, folder), "timestamp", "timestamp", "behind_us")


def receive_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    return O.out_of_order(_records(spark, folder), "received_at", "received_at", "ahead_us")


def unread_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records no consumer read, per partition, with the offset range they span."""
    return reports.unread_records(_records(spark, folder))


def offsets_for_time(spark: SparkSession, folder: str, at: str = "2026-03-05T12:00:00Z") -> DataFrame:
    t = F.to_timestamp(F.lit(at), "yyyy-MM-dd'T'HH:mm:ssXXX")
    return O.offsets_for_time(_records(spark, folder), _topics(spark, folder), t)


# Reference SQL (DuckDB, one view per table) stating what each report returns.

_END_OFFSETS_CTE = """
listed AS (SELECT topic, unnest(range(partitions))::INT AS partition FROM topics),
stats AS (
    SELECT topic, partition, max("offset") + 1 AS end_offset, count(DISTINCT "offset") AS record_count
    FROM topic_records GROUP BY topic, partition),
ends AS (
    SELECT coalesce(l.topic, s.topic) AS topic, coalesce(l.partition, s.partition) AS partition,
           coalesce(s.end_offset, 0)::BIGINT AS end_offset, coalesce(s.record_count, 0)::BIGINT AS record_count
    FROM listed l FULL JOIN stats s ON l.topic = s.topic AND l.partition = s.partition)
"""

LIST_TOPICS_SQL = """
SELECT coalesce(t.topic, r.topic) AS topic,
       CASE WHEN t.topic IS NOT NULL AND r.topic IS NOT NULL THEN 'active'
            WHEN t.topic IS NOT NULL THEN 'empty' ELSE 'unlisted' END AS status
FROM topics t FULL JOIN (SELECT DISTINCT topic FROM topic_records) r ON t.topic = r.topic
"""

END_OFFSETS_SQL = "WITH " + _END_OFFSETS_CTE + "SELECT * FROM ends"

DESCRIBE_TOPICS_SQL = """
WITH d AS (
    SELECT DISTINCT topic, partition, "offset",
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS b
    FROM topic_records)
SELECT t.topic, t.partitions, t.replication_factor, t.cleanup_policy,
       count(d.topic)::BIGINT AS records, coalesce(sum(d.b), 0)::BIGINT AS bytes
FROM topics t LEFT JOIN d ON t.topic = d.topic
GROUP BY t.topic, t.partitions, t.replication_factor, t.cleanup_policy
"""

PARTITION_SKEW_SQL = """
WITH parts AS (
    SELECT topic, unnest(range(partitions))::INT AS partition FROM topics
    UNION ALL
    SELECT DISTINCT topic, partition FROM topic_records WHERE topic NOT IN (SELECT topic FROM topics)),
counts AS (SELECT topic, partition, count(DISTINCT "offset") AS n FROM topic_records GROUP BY topic, partition),
per AS (SELECT p.topic, coalesce(c.n, 0) AS n FROM parts p LEFT JOIN counts c USING (topic, partition))
SELECT topic, count(*)::INT AS partitions, min(n)::BIGINT AS min_records, max(n)::BIGINT AS max_records,
       avg(n)::DOUBLE AS mean_records, CASE WHEN avg(n) > 0 THEN max(n) / avg(n) END AS skew
FROM per GROUP BY topic
"""

HOURLY_ROLLUP_SQL = """
WITH d AS (
    SELECT DISTINCT topic, partition, "offset", to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour,
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS b
    FROM topic_records)
SELECT topic, partition, hour, (3 - grouping(topic) - grouping(partition) - grouping(hour))::INT AS level,
       count(*)::BIGINT AS records, sum(b)::BIGINT AS bytes
FROM d GROUP BY ROLLUP (topic, partition, hour)
"""

THROUGHPUT_PER_MINUTE_SQL = """
WITH d AS (
    SELECT DISTINCT topic, partition, "offset", to_timestamp((epoch_us("timestamp") // 60000000) * 60) AS minute,
           coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0) AS b
    FROM topic_records)
SELECT topic, minute, count(*)::BIGINT AS records, sum(b)::BIGINT AS bytes FROM d GROUP BY topic, minute
"""

TOP_KEYS_SQL = """
WITH c AS (
    SELECT topic, key, count(*) AS records
    FROM (SELECT DISTINCT topic, partition, "offset", key FROM topic_records WHERE key IS NOT NULL)
    GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key ASC) AS rank FROM c)
SELECT topic, rank::INT AS rank, key, records::BIGINT AS records FROM r WHERE rank <= 10
"""

HEAVY_HITTER_KEYS_SQL = """
WITH c AS (
    SELECT topic, key, count(*) AS records
    FROM (SELECT DISTINCT topic, partition, "offset", key FROM topic_records WHERE key IS NOT NULL)
    GROUP BY topic, key),
t AS (SELECT topic, sum(records) AS total FROM c GROUP BY topic)
SELECT c.topic, c.key, c.records::BIGINT AS est_records FROM c JOIN t USING (topic) WHERE c.records >= 0.01 * t.total
"""

RETENTION_EXPIRED_SQL = """
WITH d AS (
    SELECT DISTINCT r.topic, r.partition, r."offset",
           epoch_us(r."timestamp") < epoch_us(TIMESTAMPTZ '2026-03-09 00:00:00+00') - t.retention_ms * 1000 AS expired
    FROM topic_records r JOIN topics t ON r.topic = t.topic
    WHERE t.cleanup_policy = 'delete' AND t.retention_ms >= 0)
SELECT topic, partition, count(*) FILTER (WHERE expired)::BIGINT AS expired,
       min("offset") FILTER (WHERE NOT expired) AS first_retained_offset
FROM d GROUP BY topic, partition
"""

TOPIC_TIME_RANGES_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       arg_min("timestamp", "offset") AS first_offset_timestamp
FROM topic_records GROUP BY topic, partition
"""

KEY_PARTITION_CONSISTENCY_SQL = """
WITH d AS (SELECT DISTINCT topic, partition, "offset", key FROM topic_records WHERE key IS NOT NULL AND octet_length(key) > 0)
SELECT topic, key, list_sort(list(DISTINCT partition)) AS partitions, count(*)::BIGINT AS records
FROM d GROUP BY topic, key HAVING count(DISTINCT partition) > 1
"""

OFFSET_GAPS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset" FROM topic_records),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS prev FROM p)
SELECT topic, partition, prev + 1 AS gap_start, "offset" - 1 AS gap_end, "offset" - prev - 1 AS missing
FROM l WHERE "offset" - prev > 1
"""

OUT_OF_ORDER_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records),
l AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM p)
SELECT topic, partition, "offset", "timestamp", (epoch_us(pm) - epoch_us("timestamp"))::BIGINT AS behind_us
FROM l WHERE "timestamp" < pm
"""

RECEIVE_ORDER_VIOLATIONS_SQL = """
WITH p AS (SELECT DISTINCT topic, partition, "offset", received_at FROM topic_records WHERE received_at IS NOT NULL),
l AS (SELECT *, max(received_at) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM p)
SELECT topic, partition, "offset", received_at, (epoch_us(pm) - epoch_us(received_at))::BIGINT AS ahead_us
FROM l WHERE received_at < pm
"""

OFFSETS_FOR_TIME_SQL = "WITH " + _END_OFFSETS_CTE + """,
later AS (
    SELECT topic, partition, min("offset") AS o FROM topic_records
    WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 12:00:00+00' GROUP BY topic, partition)
SELECT e.topic, e.partition, l.o AS "offset" FROM ends e LEFT JOIN later l USING (topic, partition)
"""

UNREAD_RECORDS_SQL = """
SELECT topic, partition, count(*)::BIGINT AS unread, min("offset") AS first_unread_offset,
       max("offset") AS last_unread_offset
FROM (SELECT DISTINCT topic, partition, "offset" FROM topic_records WHERE received_at IS NULL)
GROUP BY topic, partition
"""

REFERENCE_SQL = {
    "unread_records": UNREAD_RECORDS_SQL,
    "list_topics": LIST_TOPICS_SQL,
    "end_offsets": END_OFFSETS_SQL,
    "describe_topics": DESCRIBE_TOPICS_SQL,
    "partition_skew": PARTITION_SKEW_SQL,
    "hourly_rollup": HOURLY_ROLLUP_SQL,
    "throughput_per_minute": THROUGHPUT_PER_MINUTE_SQL,
    "top_keys": TOP_KEYS_SQL,
    "heavy_hitter_keys": HEAVY_HITTER_KEYS_SQL,
    "retention_expired": RETENTION_EXPIRED_SQL,
    "topic_time_ranges": TOPIC_TIME_RANGES_SQL,
    "key_partition_consistency": KEY_PARTITION_CONSISTENCY_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "out_of_order_records": OUT_OF_ORDER_RECORDS_SQL,
    "receive_order_violations": RECEIVE_ORDER_VIOLATIONS_SQL,
    "offsets_for_time": OFFSETS_FOR_TIME_SQL,
}
