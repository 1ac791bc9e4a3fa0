"""Streaming jobs: equal to their batch counterparts, restartable, and incremental over appended files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import data_dir, same_rows, spark_rows
from partlog.functions.timeutil import MICROS_PER_MINUTE, ZERO_TIME_MICROS, micros
from partlog.operators import offsets as O
from partlog.operators import records as R
from partlog.plans import group_jobs, topic_jobs
from partlog.sources.tables import read_table
from partlog.streaming import jobs as S
from partlog.streaming.changelog import batch_writer, read_latest


@pytest.fixture(scope="module")
def split_folder(spark):
    """A table folder whose topic log is a directory that receives a second file later.

    The first file holds about half of the records; the second holds the rest
    plus copies of some rows of the first (a repeated export arriving later).
    """
    src = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="partlog-stream-")
    log = read_table(spark, src, "topic_records")
    first = log.where(F.col("offset") % 2 == 0)
    rest = log.where(F.col("offset") % 2 == 1).unionByName(first.where(F.col("offset") % 4 == 0))
    for name in ("topics", "offset_commits", "delivery_outcomes"):
        read_table(spark, src, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    first.write.parquet(os.path.join(folder, "topic_records.parquet"))
    return folder, rest


def test_consume_stream_is_incremental_and_exactly_once(spark, split_folder):
    folder, rest = split_folder
    first_run = S.consume_receipts_stream(spark, folder, group="g1").count()
    assert S.consume_receipts_stream(spark, folder, group="g1").count() == first_run
    rest.write.mode("append").parquet(os.path.join(folder, "topic_records.parquet"))
    got = S.consume_receipts_stream(spark, folder, group="g1")
    expected = topic_jobs.receipts_frame(spark, folder)
    assert got.count() == expected.count() > first_run
    assert same_rows(spark_rows(got), spark_rows(expected))
    other = S.consume_receipts_stream(spark, folder, group="g2")
    assert same_rows(spark_rows(other), spark_rows(expected))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_jobs_equal_batch(spark, folder):
    path = data_dir(folder)
    records = read_table(spark, path, "topic_records")
    topics = read_table(spark, path, "topics")

    ends = O.end_offsets(records, topics).where("record_count > 0").select("topic", "partition", "end_offset")
    assert same_rows(spark_rows(S.end_offsets_stream(spark, path)), spark_rows(ends))

    lag = group_jobs.group_lag(spark, path).where(F.col("committed_offset").isNotNull())
    assert same_rows(spark_rows(S.group_lag_stream(spark, path)), spark_rows(lag))

    valid = R.valid_messages(records, fields=["id"])
    dedup = S.dedupe_messages_stream(spark, path)
    named = dedup.where("id != ''")
    assert named.count() == named.select("id").distinct().count() == valid.where("id != ''").select("id").distinct().count()
    assert dedup.where("id = ''").count() == valid.where("id = ''").count()

    d = R.decode_records(records, carry=["received_at"], fields=["msg_us"], where=~F.col("rejected"))
    rec = d.where(F.col("received_at").isNotNull() & (F.col("msg_us") != ZERO_TIME_MICROS)).select(
        "topic", micros("received_at").alias("r"), (micros("received_at") - F.col("msg_us")).alias("lat")
    )
    minute = F.timestamp_micros(F.floor(F.col("r") / MICROS_PER_MINUTE).cast("long") * MICROS_PER_MINUTE)
    batch = rec.groupBy("topic", minute.alias("window_start")).agg(
        F.count("*").alias("receipts"), F.avg("lat").alias("avg_us"), F.max("lat").alias("max_us")
    )
    assert same_rows(spark_rows(S.latency_per_minute_stream(spark, path)), spark_rows(batch))


def confirmed_pairs(spark, path):
    """The (write, record) pairs by one batch join."""
    acks = read_table(spark, path, "delivery_outcomes").where("error IS NULL").select(
        "run_id", "seq_number", "message_id", "started_at"
    ).distinct()
    recs = R.valid_messages(R.for_topic(read_table(spark, path, "topic_records"), "orders.placed"), carry=["timestamp"], fields=["id"])
    cond = (acks.message_id == recs.id) & (recs.timestamp >= acks.started_at) & (
        recs.timestamp <= acks.started_at + F.expr("INTERVAL 1 HOUR")
    )
    return acks.join(recs, cond).select(
        "run_id", "seq_number", "message_id", "partition", "offset",
        (micros("timestamp") - micros("started_at")).alias("confirm_us"),
    )


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delivery_confirmation_equals_batch_join(spark, folder):
    path = data_dir(folder)
    assert same_rows(spark_rows(S.delivery_confirmation_stream(spark, path)), spark_rows(confirmed_pairs(spark, path)))


def test_delivery_confirmation_keeps_late_rows(spark, tmp_path):
    """The newer half of the week arrives first, then the older half with copies of newer rows."""
    src, folder = data_dir("sf0.001"), str(tmp_path)
    times = {"delivery_outcomes": "started_at", "topic_records": "timestamp"}
    older = {}
    for name, at in times.items():
        rows = read_table(spark, src, name)
        middle = rows.agg(F.percentile(F.unix_micros(at), 0.5)).first()[0]
        rows.where(F.unix_micros(at) > middle).write.parquet(os.path.join(folder, f"{name}.parquet"))
        older[name] = rows.where((F.unix_micros(at) <= middle) | (F.unix_micros(at) % 5 == 0))
    first = S.delivery_confirmation_stream(spark, folder).count()
    assert S.delivery_confirmation_stream(spark, folder).count() == first
    for name, rows in older.items():
        rows.write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))
    got, expected = spark_rows(S.delivery_confirmation_stream(spark, folder)), spark_rows(confirmed_pairs(spark, src))
    assert 0 < first < len(expected)
    assert same_rows(got, expected)


def test_consume_from_latest_reads_only_new_records(spark, tmp_path):
    src = data_dir("sf0.001")
    folder = str(tmp_path)
    log = read_table(spark, src, "topic_records").where(F.col("topic") == "orders.placed")
    log.write.parquet(os.path.join(folder, "topic_records.parquet"))
    assert S.consume_from_latest(spark, folder, group="new").count() == 0
    ends = log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    newer = log.join(ends, ["topic", "partition"]).select(
        "topic", "partition", (F.col("offset") + F.col("end_offset")).alias("offset"), "key", "value", "timestamp", "received_at"
    )
    newer.write.mode("append").parquet(os.path.join(folder, "topic_records.parquet"))
    got = S.consume_from_latest(spark, folder, group="new")
    assert got.count() == R.valid_messages(newer).count()
    assert S.consume_from_latest(spark, folder, group="new").count() == got.count()


def test_dedupe_stream_remembers_ids_across_runs(spark, tmp_path):
    src = data_dir("sf0.001")
    folder = str(tmp_path)
    log = read_table(spark, src, "topic_records")
    first = log.where(F.col("offset") % 3 == 0)
    later = log.where(F.col("offset") % 3 != 0).unionByName(first)
    first.write.parquet(os.path.join(folder, "topic_records.parquet"))
    S.dedupe_messages_stream(spark, folder).count()
    later.write.mode("append").parquet(os.path.join(folder, "topic_records.parquet"))
    got = S.dedupe_messages_stream(spark, folder)
    valid = R.valid_messages(log, fields=["id"])
    named = got.where("id != ''")
    assert named.count() == named.select("id").distinct().count() == valid.where("id != ''").select("id").distinct().count()
    assert got.where("id = ''").count() == valid.where("id = ''").count()


def test_changelog_keeps_old_keys_when_a_span_begins(spark, tmp_path):
    write = batch_writer(str(tmp_path), ["k"], span=3)
    schema = StructType.fromDDL("k string, v bigint")
    for batch_id in range(8):
        rows = [("always", batch_id), (f"only in {batch_id}", batch_id)] + [(None, 0)] * (batch_id == 0)
        for _ in range(1 + (batch_id == 3)):  # one batch is repeated, as after a crash
            write(spark.createDataFrame(rows, schema), batch_id)
    table = read_latest(spark, str(tmp_path), schema, ["k"])
    assert {(r.k, r.v) for r in table.collect()} == {("always", 7), (None, 0)} | {(f"only in {i}", i) for i in range(8)}
    assert table.count() == 10 and all("span=2" in f for f in table.inputFiles())
    assert read_latest(spark, str(tmp_path / "none"), schema, ["k"]).count() == 0


def test_live_latency_is_measured_against_the_clock(spark):
    folder = data_dir("sf0.001")
    before = spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    live = S.live_consume_latency(spark, folder)
    after = spark.range(1).select(F.unix_micros(F.current_timestamp())).first()[0]
    sent = topic_jobs.valid(spark, folder, "orders.placed", fields=["id", "msg_us"])
    both = live.join(sent.drop("id"), ["topic", "partition", "offset"])
    assert live.count() == sent.count() == both.count()
    read_us = F.unix_micros("read_at")
    assert both.where((read_us < before) | (read_us > after) | (F.col("latency_us") != read_us - F.col("msg_us"))).count() == 0
    with pytest.raises(RuntimeError, match="connector"):
        S.live_consume_latency(spark, folder, bootstrap_servers="localhost:1")
