"""Jobs that keep small summaries of the topic log and answer questions about any period from them.

Each adds the summaries of the given tables to a stored table and reads the answer from that table alone.  Runs with the same
``summaries`` folder add to each other; by default each run has a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partlog.functions.timeutil import ZERO_TIME_MICROS, micros
from partlog.operators import summaries as M
from partlog.operators.spells import slow_spells
from partlog.plans import topic_jobs
from partlog.sources.sinks import append_segment, write_table
from partlog.sources.tables import read_table
from partlog.sources.workdir import fresh_dir


def _add(spark: SparkSession, summaries: DataFrame, path: str) -> DataFrame:
    append_segment(summaries, path)
    return spark.read.schema(summaries.schema).parquet(path).select(summaries.columns)


def timed_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Receipts of all topics that were read and carry a message time, with their latency."""
    valid = topic_jobs.valid(spark, folder, None, carry=["received_at"], fields=["msg_us"])
    read = valid.where(F.col("received_at").isNotNull() & (F.col("msg_us") != F.lit(ZERO_TIME_MICROS)))
    return read.withColumn("latency_us", micros("received_at") - F.col("msg_us"))


def latency_slow_spells(spark: SparkSession, folder: str) -> DataFrame:
    """When each topic's messages became slow, and when they recovered.  The decoded receipts are stored, since they are read several times."""
    path = fresh_dir(spark, "timed-receipts")
    receipts = timed_receipts(spark, folder).select("topic", "partition", "offset", "received_at", "latency_us")
    write_table(receipts, path)
    return slow_spells(spark.read.schema(receipts.schema).parquet(path))


def latency_any_period(spark: SparkSession, folder: str, summaries: str | None = None) -> DataFrame:
    """Latency percentiles of the day and week up to each hour.  Records must not be loaded twice."""
    new = M.latency_summaries(timed_receipts(spark, folder))
    return M.latency_periods(_add(spark, new, summaries or fresh_dir(spark, "latency-summaries")))


def losses_any_period(spark: SparkSession, folder: str, topic: str = topic_jobs.MAIN_TOPIC, summaries: str | None = None) -> DataFrame:
    """Estimates of the messages acknowledged, lost and never acknowledged in the day and week up to each day."""
    writes = read_table(spark, folder, "delivery_outcomes").where((F.col("topic") == topic) & F.col("error").isNull())
    landed = topic_jobs.valid(spark, folder, topic, carry=["timestamp"], fields=["id"]).where("id <> ''")
    new = M.id_summaries(writes.select(F.col("message_id").alias("id"), F.col("started_at").alias("at")), landed.select("id", F.col("timestamp").alias("at")))
    return M.loss_periods(_add(spark, new, summaries or fresh_dir(spark, "id-summaries")))
