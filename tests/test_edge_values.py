"""Values at the edges of what messages, bodies and log lines may hold, with expected results written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from partlog.functions.duration import parse_go_duration_ns
from partlog.functions.ids import UUID_PATTERN
from partlog.functions.jsoncodec import request_count, rfc3339_parts
from partlog.functions.timeutil import rfc3339_utc
from partlog.operators.logs import parse_receipt_lines


def _values(spark, texts, make):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.select("i", make(F.col("t")).alias("v")).orderBy("i").select("v").collect()]


def test_times_with_wide_zones_and_trailing_newline(spark):
    texts = ["1970-01-02T00:00:00+19:00", "1970-01-01T00:00:00-23:59", "1970-01-01T00:00:00Z\n", "1970-01-01T00:00:00.5Z"]
    assert _values(spark, texts, lambda c: rfc3339_parts(c)["us"]) == [5 * 3600 * 10**6, (23 * 60 + 59) * 60 * 10**6, None, 500_000]


def test_uuid_with_newline_is_none(spark):
    uuid = "00000000-0000-4000-8000-000000000000"
    assert _values(spark, [uuid, uuid + "\n"], lambda c: c.rlike(UUID_PATTERN)) == [True, False]


def test_text_after_null_is_ignored(spark):
    assert [tuple(v) for v in _values(spark, ["null,", "nullx", "null"], request_count)] == [(0, False)] * 3


def test_last_time_of_year_9999(spark):
    last = spark.range(1).select(rfc3339_utc(F.timestamp_micros(F.lit(253402300799999999))))
    assert last.first()[0] == "9999-12-31T23:59:59.999999Z"


def test_durations_too_long_to_hold_are_null(spark):
    found = _values(spark, ["1ms", "9" * 40 + "h"], parse_go_duration_ns)
    assert found[0] == 1_000_000 and found[1] is None


def test_receipt_lines_with_odd_ids_and_latencies(spark):
    line = "2026-03-02T00:00:00Z\tINFO\tc.go:1\tmessage received: id={} seq=1 partition=2 offset=3 latency={}"
    rows = [("p", dt.datetime(2026, 3, 2), line.format(*x)) for x in (("a seq=9 b", "1ms"), ("c", "9999999999999999h"))]
    logs = spark.createDataFrame(rows, "pod string, logged_at timestamp, line string")
    assert [(r.id, r.latency_us) for r in parse_receipt_lines(logs).collect()] == [("a seq=9 b", 1000)]
