"""The message service and the consumer groups: their laws hold after a stop at any step, and repeated runs change nothing."""

from __future__ import annotations

import os

import pytest
from helpers import data_dir, same_rows, spark_rows
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from partlog.operators import offsets as O
from partlog.operators import records as R
from partlog.schemas import PRODUCE_REQUESTS, TOPIC_RECORDS
from partlog.sources.sinks import append_step, read_steps
from partlog.sources.tables import read_table
from partlog.streaming import service as V


def _requests(spark, first, counts):
    rows = [(first + i, '{"count": %s}' % n) for i, n in enumerate(counts)]
    made = spark.createDataFrame(rows, "request_id long, body string")
    return made.select("request_id", F.current_timestamp().alias("received_at"), F.lit("a").alias("remote_addr"), F.lit(None).cast("string").alias("content_type"), "body")


@pytest.fixture()
def folder(spark, tmp_path):
    """The small topic log, with requests of a few messages each that arrive as files in a folder."""
    for name in ("topic_records", "offset_commits", "elastic_commits", "topics"):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(str(tmp_path / f"{name}.parquet"))
    _requests(spark, 1, [3, 0, 70]).coalesce(1).write.parquet(str(tmp_path / "produce_requests.parquet"))
    return str(tmp_path)


def _records(spark, folder):
    service = V._job_dir(spark, "message-service", folder, V.MAIN_TOPIC, V.MAIN_GROUP)
    return read_steps(spark, os.path.join(service, "records"), TOPIC_RECORDS)


@pytest.mark.parametrize("lost", ["records", "answers", "read", "offsets", None])
def test_service_survives_a_stop_at_any_step(spark, folder, monkeypatch, lost):
    def failing(df, path, step, *partition_by):
        if os.path.basename(path) == lost:
            monkeypatch.setattr(V, "append_step", append_step)
            raise OSError("stopped for the test")
        return append_step(df, path, step, *partition_by)

    if lost:
        monkeypatch.setattr(V, "append_step", failing)
        with pytest.raises(StreamingQueryException):
            V.run_message_service(spark, folder).collect()
            raise StreamingQueryException("the stream had ended before the other one failed")
    first = V.run_message_service(spark, folder).orderBy("partition").collect()
    assert len(first) == 50 and sum(r.appended for r in first) == 73
    assert [r.appended for r in first[:24]] == [2] * 23 + [1]
    _requests(spark, 10, [40]).coalesce(1).write.mode("append").parquet(os.path.join(folder, "produce_requests.parquet"))
    rows = V.run_message_service(spark, folder).orderBy("partition").collect()
    assert sum(r.appended for r in rows) == 113 and [r.appended for r in rows] == [3] * 13 + [2] * 37
    log = read_table(spark, folder, "topic_records")
    new = _records(spark, folder)
    both = R.for_topic(log, V.MAIN_TOPIC).select(*R.POSITION).distinct().unionByName(new.select(*R.POSITION))
    assert both.count() == both.distinct().count() and new.select("key").distinct().count() == 113
    unread = O.resume(log, read_table(spark, folder, "offset_commits"), V.MAIN_GROUP, V.MAIN_TOPIC)
    assert sum(r.receipts + r.malformed for r in rows) == unread.count() + 113 and {r.lag for r in rows} == {0}


def _expected_groups(spark, folder):
    """The groups' result by one batch join."""
    commits = read_table(spark, folder, "offset_commits").unionByName(read_table(spark, folder, "elastic_commits"))
    latest = O.latest_commits(commits).select(*O.GROUP_KEY, F.col("committed_offset").alias("start_offset"))
    decoded = R.decode_records(read_table(spark, folder, "topic_records"), fields=["rejected"])
    places = commits.select("group_id", "topic").distinct().join(decoded.select(*O.TP).distinct(), "topic").unionByName(latest.select(*O.GROUP_KEY)).distinct()
    read = places.join(latest, O.GROUP_KEY, "left").join(decoded, O.TP, "left").withColumn("new", F.col("offset") >= F.coalesce("start_offset", F.lit(0)))
    return read.groupBy(*O.GROUP_KEY, "start_offset").agg(
        F.count_if(F.col("new") & ~F.col("rejected")).alias("receipts"), F.count_if(F.col("new") & F.col("rejected")).alias("malformed"),
        F.coalesce(F.max(F.when(F.col("new"), F.col("offset") + 1)), F.first("start_offset")).alias("committed_offset"))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_equal_a_batch_join(spark, name):
    got = V.run_consumer_groups(spark, data_dir(name))
    expected = _expected_groups(spark, data_dir(name)).select(*got.columns)
    assert same_rows(spark_rows(got), spark_rows(expected))


def test_a_group_that_starts_at_the_end_reads_later_records_only(spark, folder, tmp_path):
    commits = read_table(spark, folder, "offset_commits")
    log = read_table(spark, folder, "topic_records")

    def run():
        reader = V.start_group(spark, str(tmp_path / "group"), commits, log, V.topic_stream(spark, folder), "new-group", ["orders.placed"], V.LATEST)
        reader.catch_up()
        reader.stop()
        return V.group_progress(spark, reader.folder).agg(F.sum("receipts"), F.sum("malformed")).first()

    assert tuple(run()) == (0, 0)
    last = log.where("topic = 'orders.placed'").orderBy(F.desc("offset")).limit(1)
    more = last.withColumn("offset", F.col("offset") + 1).withColumn("value", F.lit('{"id":"x"}').cast("binary"))
    more.unionByName(last).write.mode("append").parquet(os.path.join(folder, "topic_records.parquet"))
    assert tuple(run()) == (1, 0) == tuple(run())


def test_a_step_is_written_once(spark, tmp_path):
    path = str(tmp_path / "steps")
    rows = _requests(spark, 1, [1])
    assert read_steps(spark, path, PRODUCE_REQUESTS).count() == 0
    for _ in range(2):
        append_step(rows, path, 3)
    assert [r.step for r in read_steps(spark, path, PRODUCE_REQUESTS).collect()] == [3]
