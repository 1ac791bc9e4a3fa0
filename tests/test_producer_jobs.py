"""Producer jobs: the laws they must keep (counts, dense offsets, no collisions, round-robin)."""

from __future__ import annotations

import hashlib
import math

import pytest
from pyspark.sql import functions as F

from helpers import data_dir, same_rows, spark_rows
from partlog.plans import topic_jobs
from partlog.sources import sinks
from partlog.sources.tables import read_table
from partlog.sources.workdir import fresh_dir


def test_sample_size_is_within_bounds(spark):
    folder = data_dir("sf0.01")
    sample = topic_jobs.sample_records(spark, folder)
    n = read_table(spark, folder, "topic_records").select("topic", "partition", "offset").distinct().count()
    k = sample.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert sample.select("topic", "partition", "offset").distinct().count() == k


def test_consume_writes_receipts_and_quarantine(spark):
    folder = data_dir("odd")
    receipts_path, rejects_path = topic_jobs.consume(spark, folder, "orders.placed")
    receipts = topic_jobs.read_receipts(spark, receipts_path)
    rejects = topic_jobs.read_rejects(spark, rejects_path)
    positions = read_table(spark, folder, "topic_records").where("topic = 'orders.placed'").select("partition", "offset").distinct()
    assert receipts.count() + rejects.count() == positions.count()
    assert receipts.join(rejects, ["partition", "offset"]).count() == 0
    assert rejects.where("reason IS NULL OR reason = ''").count() == 0


def test_merging_receipts_again_changes_nothing(spark):
    folder = data_dir("sf0.001")
    every = spark_rows(topic_jobs.receipts_frame(spark, folder))
    old = topic_jobs.receipts_frame(spark, folder).where("offset % 2 = 0").withColumn("latency_us", F.lit(-1).cast("long"))
    gone = old.limit(1).withColumn("offset", F.lit(10**12).cast("long"))
    path = fresh_dir(spark, "test-receipts")
    sinks.write_table(old.unionByName(gone), path)
    merged = topic_jobs.upsert_receipts(spark, path, folder)
    assert same_rows(spark_rows(merged), every + spark_rows(spark.read.parquet(path).where("offset = 1000000000000").select(merged.columns)))
    again = fresh_dir(spark, "test-receipts")
    sinks.write_table(merged, again)
    assert same_rows(spark_rows(topic_jobs.upsert_receipts(spark, again, folder)), spark_rows(merged))
