"""Batch jobs over the consumer pods' logs (``consumer_logs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.operators import logs
from partlog.operators import offsets as O
from partlog.plans import topic_jobs
from partlog.sources.tables import read_table


def _logs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_logs")


def search_consumer_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.search_logs(_logs(spark, folder))


def tail_consumer_logs(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return logs.tail_logs(_logs(spark, folder), n)


def parse_receipt_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return logs.parse_receipt_lines(_logs(spark, folder))


def log_level_counts(spark: SparkSession, folder: str) -> DataFrame:
    return logs.log_level_counts(_logs(spark, folder))


def consumer_log_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    return logs.error_summary(_logs(spark, folder))


def pod_throughput_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    return logs.pod_throughput(parse_receipt_log_lines(spark, folder))


def reconcile_logs_vs_topic(spark: SparkSession, folder: str, topic: str = topic_jobs.MAIN_TOPIC) -> DataFrame:
    """Per partition of the topic: receipts read, logged with the same id, logged only, and unlogged."""
    receipts = topic_jobs.valid(spark, folder, topic, carry=["received_at"], fields=["id"]).where(
        F.col("received_at").isNotNull()
    ).select("partition", "offset", "id")
    parts = O.listed_partitions(read_table(spark, folder, "topics").where(F.col("topic") == topic)).select("partition")
    return logs.reconcile_logs(receipts, parse_receipt_log_lines(spark, folder), parts)


# Reference SQL (DuckDB, one view per table) stating what the log reports return.

SEARCH_CONSUMER_LOGS_SQL = """
SELECT pod, logged_at, line FROM consumer_logs WHERE contains(line, 'message received')
"""

TAIL_CONSUMER_LOGS_SQL = """
SELECT pod, rank::INT AS rank, logged_at, line FROM (
    SELECT *, row_number() OVER (PARTITION BY pod ORDER BY logged_at DESC, line DESC) AS rank
    FROM consumer_logs WHERE logged_at IS NOT NULL) WHERE rank <= 50
"""

LOG_LEVEL_COUNTS_SQL = """
SELECT pod, to_timestamp((epoch_us(logged_at) // 3600000000) * 3600) AS hour,
       regexp_extract(line, '^[^\\t]*\\t([^\\t]+)\\t', 1) AS level, count(*)::BIGINT AS lines
FROM consumer_logs
WHERE logged_at IS NOT NULL AND regexp_extract(line, '^[^\\t]*\\t([^\\t]+)\\t', 1) <> ''
GROUP BY ALL
"""

CONSUMER_LOG_ERROR_SUMMARY_SQL = """
SELECT pod, to_timestamp((epoch_us(logged_at) // 3600000000) * 3600) AS hour,
       regexp_replace(regexp_replace(coalesce(string_split(line, chr(9))[4], ''), '\\s+$', ''),
                      '[A-Za-z_-]*[0-9][A-Za-z0-9_-]*', '#', 'g') AS message,
       count(*)::BIGINT AS lines
FROM consumer_logs
WHERE logged_at IS NOT NULL AND len(string_split(line, chr(9))) >= 3 AND string_split(line, chr(9))[2] = 'ERROR'
GROUP BY ALL
"""

REFERENCE_SQL = {
    "consumer_log_error_summary": CONSUMER_LOG_ERROR_SUMMARY_SQL,
    "search_consumer_logs": SEARCH_CONSUMER_LOGS_SQL,
    "tail_consumer_logs": TAIL_CONSUMER_LOGS_SQL,
    "log_level_counts": LOG_LEVEL_COUNTS_SQL,
}
