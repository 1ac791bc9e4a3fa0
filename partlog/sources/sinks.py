"""Sinks: Parquet tables, text logs and (where the connector is installed) Kafka topics."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from partlog.sources.workdir import move_folder, path_exists


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a Parquet table with Snappy compression (the producer's codec)."""
    df.write.mode(mode).option("compression", "snappy").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    """Append files to a Parquet table; earlier files are left untouched."""
    df.write.mode("append").option("compression", "snappy").parquet(path)


def append_segment(df: DataFrame, path: str, *partition_by: str) -> str:
    """Append rows to a table as a new folder of files; returns that folder.

    Reading ``path`` gives the rows of all segments, reading the returned folder those of this one.
    """
    segment = os.path.join(path, f"segment=s{uuid.uuid4().hex}")
    df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by).parquet(segment)
    return segment


def append_step(df: DataFrame, path: str, step: int | str, *partition_by: str) -> str:
    """Append rows to a table as its folder ``step=<step>``, whole or not at all; returns that folder.

    A step that is there already stays as it is, so work repeated after a crash adds nothing.  What a crash leaves
    behind lies in a folder that readers pass over.
    """
    target = os.path.join(path, f"step={step}")
    if not path_exists(df.sparkSession, target):
        staged = os.path.join(path, "_staged", uuid.uuid4().hex)
        df.write.mode("errorifexists").option("compression", "snappy").partitionBy(*partition_by).parquet(staged)
        move_folder(df.sparkSession, staged, target)
    return target


def numbered(schema: StructType) -> StructType:
    """The schema of a table's rows together with the number of their ``step``, as streams of such a table need it."""
    return StructType([*schema, *StructType().add("step", LongType())])


def read_steps(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All steps of a table, with the number of each row's ``step``; none where nothing was written yet."""
    schema = numbered(schema)
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def write_text(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one column as a plain text log, one line per row."""
    lines.select(column).write.mode("errorifexists").text(path)


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Producer settings: one acknowledgement per write, Snappy-compressed batches."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "1",
        "kafka.compression.type": "snappy",
    }


def kafka_reader_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    """Consumer settings: subscribe to one topic from the earliest (or latest) offset."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def kafka_available(spark: SparkSession) -> bool:
    """True when Spark's Kafka connector is on the classpath."""
    try:
        spark._jvm.java.lang.Class.forName("org.apache.spark.sql.kafka010.KafkaSourceProvider")
        return True
    except Exception:
        return False


def require_kafka(spark: SparkSession) -> None:
    if not kafka_available(spark):
        raise RuntimeError("A broker is named, but Spark's Kafka connector is not on the classpath.")


def publish_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write records (key, value binary; partition optional) to a live topic, as the producer does."""
    cols = [c for c in ("key", "value", "partition") if c in records.columns]
    records.select(*cols).write.format("kafka").options(**kafka_writer_options(bootstrap_servers, topic)).save()
