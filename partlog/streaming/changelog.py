"""Update tables for streaming aggregates: an append-only changelog read back as latest-per-key.

Streaming aggregations in update mode emit, each micro-batch, the new value of
every key that changed.  ``foreachBatch`` appends those rows, tagged with the
batch id, under ``<table>/span=<s>/batch_id=<n>/attempt=<uuid>``; a replayed
batch (after a failure between the write and the checkpoint commit) writes
another attempt with the same rows, so readers lose nothing and count nothing
twice when they keep, per key, a row from the highest batch id.

A span holds a fixed number of batches and starts with the whole table as it
was before, so readers need the newest span only, however long a stream runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from partlog.sources.workdir import newest_folder

#: Batches per span.
SPAN = 64


def _append(rows: DataFrame, path: str, span: int, batch_id: int) -> None:
    target = os.path.join(path, f"span={span}", f"batch_id={batch_id}", f"attempt={uuid.uuid4().hex}")
    rows.write.mode("errorifexists").option("compression", "snappy").parquet(target)


def batch_writer(path: str, key: list[str], span: int = SPAN):
    """A ``foreachBatch`` function appending each batch's updated rows to the changelog at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        now = batch_id // span
        if now and batch_id % span == 0:
            before = _read_span(batch.sparkSession, path, now - 1, batch.schema, key)
            _append(before, path, now, batch_id - 1)
        _append(batch, path, now, batch_id)

    return write


def _read_span(spark: SparkSession, path: str, span: int, schema: StructType, key: list[str]) -> DataFrame:
    full = StructType(schema.fields + StructType.fromDDL("batch_id bigint, attempt string").fields)
    rows = spark.read.schema(full).parquet(os.path.join(path, f"span={span}"))
    w = Window.partitionBy(*key).orderBy(F.desc("batch_id"), F.desc("attempt"))
    return rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(schema.names)


def read_latest(spark: SparkSession, path: str, schema: StructType, key: list[str]) -> DataFrame:
    """Current table: for each key, its row from the latest batch that updated it."""
    span = newest_folder(spark, path, "span")
    return spark.createDataFrame([], schema) if span is None else _read_span(spark, path, span, schema, key)
