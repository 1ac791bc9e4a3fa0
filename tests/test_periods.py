"""Answers from stored summaries stay within their error bounds, and lost messages are written again once."""

from __future__ import annotations

import datetime as dt
import math
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from helpers import data_dir
from pyspark.sql import functions as F

from partlog.functions.timeutil import micros
from partlog.operators import summaries as M
from partlog.operators.scan import next_at_or_after
from partlog.plans import summary_jobs, topic_jobs
from partlog.sources.tables import read_table

HOUR = 3_600_000_000


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_percentiles_of_periods_are_within_one_percent_of_their_rank(spark, tmp_path, name):
    receipts = summary_jobs.timed_receipts(spark, data_dir(name))
    latencies = defaultdict(list)
    for topic, at, latency in receipts.select("topic", micros("received_at"), "latency_us").collect():
        latencies[topic].append((at // HOUR, latency))
    path = str(tmp_path / "summaries")
    for part in (0, 1):
        got = M.latency_periods(summary_jobs._add(spark, M.latency_summaries(receipts.where(F.col("offset") % 2 == part)), path))
    rows = got.withColumn("hour", F.floor(micros("hour") / HOUR)).collect()
    assert len(rows) == 2 * sum(len({h for h, _ in rows}) for rows in latencies.values())
    for row in rows:
        values = sorted(v for h, v in latencies[row.topic] if row.hour - row.window_hours < h <= row.hour)
        assert row.receipts == len(values)
        for column, q in M.PERCENTILES.items():
            rank, off = math.ceil(q * len(values)), 0.01 * len(values)
            low, high = bisect_left(values, row[column]) + 1, bisect_right(values, row[column])
            assert low <= high and low - off <= rank <= high + off


def test_losses_of_periods_are_within_their_error(spark, tmp_path):
    folder = data_dir("sf0.01")
    acked, landed = defaultdict(set), defaultdict(set)
    for r in read_table(spark, folder, "delivery_outcomes").where("topic = 'orders.placed' AND error IS NULL").select("message_id", micros("started_at").alias("at")).collect():
        acked[r.at // (24 * HOUR)].add(r.message_id)
    for r in topic_jobs.valid(spark, folder, "orders.placed", carry=["timestamp"], fields=["id"]).where("id <> ''").select("id", micros("timestamp").alias("at")).collect():
        landed[r.at // (24 * HOUR)].add(r.id)
    ever_acked, ever_landed = set().union(*acked.values()), set().union(*landed.values())
    for _ in range(2):  # a repeated load changes nothing
        rows = summary_jobs.losses_any_period(spark, folder, summaries=str(tmp_path / "ids")).collect()
    assert {(r.day, r.window_days) for r in rows} == {(dt.date(1970, 1, 1) + dt.timedelta(d), w) for d in acked.keys() | landed.keys() for w in (1, 7)}
    for r in rows:
        day = (r.day - dt.date(1970, 1, 1)).days
        a, b = (set().union(*(x[d] for d in range(day - r.window_days + 1, day + 1))) for x in (acked, landed))
        for estimate, true in ((r.acked, len(a)), (r.lost, len(a - ever_landed)), (r.unacked, len(b - ever_acked))):
            assert abs(estimate - true) <= 0.05 * true + 0.001 * len(a | b)


@pytest.mark.parametrize("size", [1, 3, 1 << 20])
def test_next_row_at_or_after_a_point(spark, size):
    rows = spark.createDataFrame([("a", o, o * 10 if o != 9 else None) for o in (2, 3, 9, 20)] + [("b", 1, 5)], "k string, o long, v long")
    points = spark.createDataFrame([("a", o) for o in (0, 2, 4, 9, 10, 20, 21, 21)] + [("b", 2), ("c", 0)], "k string, o long")
    got = {(r.k, r.o): r.next for r in next_at_or_after(points, rows, ["k"], "o", "v", "next", size).collect()}
    assert got == {("a", 0): 20, ("a", 2): 20, ("a", 4): None, ("a", 9): None, ("a", 10): 200, ("a", 20): 200, ("a", 21): None, ("b", 2): None, ("c", 0): None}
