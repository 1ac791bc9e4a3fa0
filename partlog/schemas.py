"""Schemas of the message-log tables and of the jobs' outputs."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

S, I, L, B, T, D = StringType(), IntegerType(), LongType(), BinaryType(), TimestampType(), DoubleType()


def schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TOPICS = schema(
    ("topic", S), ("partitions", I), ("replication_factor", I), ("cleanup_policy", S), ("retention_ms", L),
    ("created_at", T),
)
GROUP_MEMBERS = schema(("group_id", S), ("member_id", S), ("client_id", S), ("host", S), ("joined_at", T))
PRODUCE_REQUESTS = schema(
    ("request_id", L), ("received_at", T), ("remote_addr", S), ("content_type", S), ("body", S)
)
DELIVERY_OUTCOMES = schema(
    ("run_id", L), ("seq_number", L), ("message_id", S), ("topic", S), ("error", S), ("started_at", T),
    ("finished_at", T),
)
TOPIC_RECORDS = schema(
    ("topic", S), ("partition", I), ("offset", L), ("key", B), ("value", B), ("timestamp", T), ("received_at", T)
)
CONSUMER_LOGS = schema(("pod", S), ("logged_at", T), ("line", S))
OFFSET_COMMITS = schema(
    ("group_id", S), ("topic", S), ("partition", I), ("committed_offset", L), ("committed_at", T),
    ("member_id", S), ("metadata", S),
)
EVENTS = schema(
    ("event_id", L), ("ts", TimestampNTZType()), ("user_id", L), ("event_type", S), ("value", D), ("props", S)
)

SCHEMAS: dict[str, StructType] = {
    "topics": TOPICS,
    "group_members": GROUP_MEMBERS,
    "produce_requests": PRODUCE_REQUESTS,
    "delivery_outcomes": DELIVERY_OUTCOMES,
    "topic_records": TOPIC_RECORDS,
    "consumer_logs": CONSUMER_LOGS,
    "offset_commits": OFFSET_COMMITS,
    "elastic_commits": OFFSET_COMMITS,
    "events": EVENTS,
}

# Outputs.
ANSWER = schema(
    ("request_id", L), ("status", I), ("error", S), ("count", L), ("total_sent", L), ("total_errors", L), ("duration_ms", L)
)
RECEIPT = schema(
    ("topic", S), ("id", S), ("seq_number", L), ("partition", I), ("offset", L), ("latency_us", L)
)
REJECT = schema(("topic", S), ("partition", I), ("offset", L), ("value", B), ("reason", S))
