"""Reading the message-log tables.

A *table folder* holds one Parquet dataset per table (``<folder>/<name>.parquet``,
a file or a directory of files).  Readers select the columns a job needs so the
scan prunes everything else, and give every table a fixed schema so batch and
streaming reads agree.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from partlog.schemas import SCHEMAS
from partlog.sources.workdir import path_exists


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Batch read of one table, optionally pruned to ``columns``."""
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def read_with_appended(
    spark: SparkSession, folder: str, name: str, appended: str | None, columns: list[str] | None = None
) -> DataFrame:
    """One table together with the rows that jobs appended under ``appended`` (none when it is not given or new)."""
    df = read_table(spark, folder, name, columns)
    if appended is None or not path_exists(spark, appended):
        return df
    more = spark.read.schema(SCHEMAS[name]).parquet(appended)
    return df.unionByName(more.select(*df.columns))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a table whose files keep arriving in its location."""
    df = read_path_stream(spark, table_path(folder, name), SCHEMAS[name], max_files_per_trigger)
    return df.select(*columns) if columns else df


def read_path_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table.

    A table stored as a folder is watched for new files.  A table stored as a
    single file is watched in its parent folder, restricted to files with its
    name, since a file stream source needs a folder to list.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, leaf = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str,
    streaming: bool = False,
    bootstrap_servers: str | None = None,
) -> DataFrame:
    """Records of one topic, as a batch snapshot or a stream.

    ``location`` is a table folder holding ``topic_records``; with
    ``bootstrap_servers`` and Spark's Kafka connector the topic is read from
    the broker instead (earliest offsets; records lost on the broker are an error).
    """
    if bootstrap_servers:
        from partlog.sources.sinks import kafka_reader_options

        reader = spark.readStream if streaming else spark.read
        return reader.format("kafka").options(**kafka_reader_options(bootstrap_servers, topic)).load().select(
            "topic", "partition", "offset", "key", "value", "timestamp"
        )
    df = read_table_stream(spark, location, "topic_records") if streaming else read_table(spark, location, "topic_records")
    return df.where(df["topic"] == topic)
